"""Feature preparation: standardised numerics followed by one-hot indicators.

The fitted state is small (a mean and population deviation per numeric, a
vocabulary per categorical) and comes from one aggregation; per-segment
preprocessors come from one grouped aggregation.  Applying a preprocessor is a
pure projection (no shuffle), so it runs inside whole-stage code generation.

Rules: x -> (x - mean) / population std over non-NULL values, scale 1 for a
constant column, NULL stays NULL.  Each categorical gets one indicator per
value seen at fitting time, values in ascending order of their own type
(integers numerically, text by code point), NULL a value of its own sorted
last; a value never seen is an error.

Few values become one expression each, inside generated code.  A wide vocabulary is
looked up in a dictionary instead and gives sparse vectors with the same slots.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_LABEL = "null"
#: Values of all categoricals together from which on they are looked up in a dictionary.
WIDE = 500


def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def _fit_aggs(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> list[Column]:
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean__{c}"), F.stddev_pop(x).alias(f"std__{c}")]
    for c in categorical:
        aggs += [F.collect_set(F.col(c).cast("string")).alias(f"vocab__{c}"),
                 F.max(F.col(c).isNull().cast("int")).alias(f"null__{c}")]
    return aggs


def _state_from_row(row, numeric, categorical, integral, order) -> dict:
    means, stds, vocab = [], [], {}
    for c in numeric:
        m, s = row[f"mean__{c}"], row[f"std__{c}"]
        means.append(m)
        stds.append(s if s not in (None, 0.0) else 1.0)
    for c in categorical:
        values = list(row[f"vocab__{c}"] or [])
        values.sort(key=(lambda v: int(v)) if c in integral else (lambda v: v))
        if row[f"null__{c}"]:
            values.append(None)
        vocab[c] = values
    return {"numeric": list(numeric), "categorical": list(categorical), "means": means, "stds": stds,
            "vocab": vocab, "order": order}


class _PreprocessorParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns",
                            TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector output column", TypeConverters.toString)
    order = Param(Params._dummy(), "order", "numeric_first or categorical_first", TypeConverters.toString)
    missingValue = Param(Params._dummy(), "missingValue",
                         "value written into the vector for a missing numeric (NaN by default)",
                         TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="features", order="numeric_first", missingValue=float("nan"),
                         numericCols=[], categoricalCols=[])


class Preprocessor(Estimator, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a :class:`PreprocessorModel` in one aggregation over the input."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol="features", order="numeric_first",
                 missingValue=float("nan")):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PreprocessorModel":
        num, cat = self.getOrDefault("numericCols"), self.getOrDefault("categoricalCols")
        integral = {c for c in cat if _is_integral(dataset.schema[c].dataType)}
        row = dataset.agg(*_fit_aggs(dataset, num, cat)).collect()[0]
        state = _state_from_row(row, num, cat, integral, self.getOrDefault("order"))
        return self._model(state)

    def _model(self, state: dict) -> "PreprocessorModel":
        return PreprocessorModel(state=json.dumps(state), outputCol=self.getOrDefault("outputCol"),
                                 missingValue=self.getOrDefault("missingValue"))

    def fit_by_group(self, dataset: DataFrame, group: str) -> dict:
        """One model per non-NULL value of ``group``, all from a single grouped aggregation."""
        num, cat = self.getOrDefault("numericCols"), self.getOrDefault("categoricalCols")
        integral = {c for c in cat if _is_integral(dataset.schema[c].dataType)}
        rows = dataset.where(F.col(group).isNotNull()).groupBy(group).agg(*_fit_aggs(dataset, num, cat)).collect()
        return {r[group]: self._model(_state_from_row(r, num, cat, integral, self.getOrDefault("order")))
                for r in rows}


class PreprocessorModel(Model, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted statistics and vocabularies; persists with ``save`` / ``load``."""

    state = Param(Params._dummy(), "state", "fitted statistics and vocabularies (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None, outputCol="features", missingValue=float("nan")):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault("state"))

    def numbers(self, missing: float | None = None) -> list[Column]:
        """The standardised numerics; missing ones are NULL unless ``missing`` is given."""
        s, nums = self.fitted, []
        for c, m, sd in zip(s["numeric"], s["means"], s["stds"]):
            e = (F.col(c).cast("double") - F.lit(m)) / F.lit(sd) if m is not None else F.lit(None).cast("double")
            if missing is not None:
                e = F.coalesce(e, F.lit(missing))
            nums.append(e)
        return nums

    def _blocks(self, missing: float | None) -> tuple[list, list]:
        s, nums, cats = self.fitted, self.numbers(missing), []
        for c in s["categorical"]:
            text = F.col(c).cast("string")
            for v in s["vocab"][c]:
                hit = text.isNull() if v is None else F.coalesce(text == F.lit(v), F.lit(False))
                cats.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
        return nums, cats

    def slot_array(self, missing: float | None = None) -> Column:
        """Array of slot values; missing numerics are NULL unless ``missing`` is given."""
        nums, cats = self._blocks(missing)
        parts = nums + cats if self.fitted["order"] == "numeric_first" else cats + nums
        return F.array(*parts)

    def seen(self) -> Column:
        """True when every categorical value of the row was seen at fitting time."""
        s = self.fitted
        ok = F.lit(True)
        for c in s["categorical"]:
            known = [v for v in s["vocab"][c] if v is not None]
            allow_null = None in s["vocab"][c]
            text = F.col(c).cast("string")
            in_vocab = text.isin(known) if known else F.lit(False)
            ok = ok & F.when(text.isNull(), F.lit(allow_null)).otherwise(F.coalesce(in_vocab, F.lit(False)))
        return ok

    def is_wide(self) -> bool:
        return sum(map(len, self.fitted["vocab"].values())) >= WIDE

    def with_sparse_slots(self, dataset: DataFrame, output: str, missing: float) -> DataFrame:
        """``dataset`` with the slots as sparse vectors in ``output``; categories never seen raise an error."""
        s = self.fitted
        numbers = {f"__number_{c}": number for c, number in zip(s["numeric"], self.numbers(missing))}
        held = {c: values for c, values in s["vocab"].items() if values}
        # A mark in front tells the text "null" from a missing value.
        marked = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(NULL_LABEL)).alias(f"__text_{c}") for c in held]
        names = {kind: [f"__{kind}_{c}" for c in held] for kind in ("text", "index", "slots")}
        rows = dataset.select("*", *marked).withColumns(numbers)
        if held:
            labels = [[NULL_LABEL if v is None else f"={v}" for v in values] for values in held.values()]
            rows = StringIndexerModel.from_arrays_of_labels(
                labels, inputCols=names["text"], outputCols=names["index"], handleInvalid="error").transform(rows)
            # The encoder needs the number of values; their names, which can be any text, only get in its way.
            rows = rows.withColumns({name: F.col(name).alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": len(values)}})
                                     for name, values in zip(names["index"], labels)})
            rows = OneHotEncoder(inputCols=names["index"], outputCols=names["slots"], dropLast=False).fit(rows).transform(rows)
        parts = [*numbers, *names["slots"]] if s["order"] == "numeric_first" else [*names["slots"], *numbers]
        rows = VectorAssembler(inputCols=parts, outputCol="__vector", handleInvalid="keep").transform(rows)
        return rows.withColumn(output, F.col("__vector")).select(*dict.fromkeys([*dataset.columns, output]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        missing = self.getOrDefault("missingValue")
        if self.is_wide():
            return self.with_sparse_slots(dataset, self.getOrDefault("outputCol"), missing)
        vec = array_to_vector(self.slot_array(missing))
        checked = F.when(self.seen(), vec).otherwise(F.raise_error(F.lit("category value not seen when fitting")))
        return dataset.withColumn(self.getOrDefault("outputCol"), checked)

    def slot_names(self) -> list[tuple[int, str, str]]:
        """(slot, name, source column) for every vector slot."""
        s = self.fitted
        nums = [(c, c) for c in s["numeric"]]
        cats = [(f"{c}_{NULL_LABEL if v is None else v}", c) for c in s["categorical"] for v in s["vocab"][c]]
        parts = nums + cats if s["order"] == "numeric_first" else cats + nums
        return [(i, name, src) for i, (name, src) in enumerate(parts)]

    def width(self) -> int:
        return len(self.slot_names())

    def indicator_rows(self, key: str) -> Column:
        """Array of (feature, value, indicator) structs for every vocabulary entry of every categorical."""
        s = self.fitted
        items = []
        for c in s["categorical"]:
            text = F.col(c).cast("string")
            for v in s["vocab"][c]:
                hit = text.isNull() if v is None else F.coalesce(text == F.lit(v), F.lit(False))
                items.append(F.struct(F.lit(c).alias("feature"), F.lit(v).cast("string").alias("value"),
                                      F.when(hit, 1.0).otherwise(0.0).alias("indicator")))
        return F.array(*items)

    def with_missing(self, value: float) -> "PreprocessorModel":
        return PreprocessorModel(state=self.getOrDefault("state"), outputCol=self.getOrDefault("outputCol"),
                                 missingValue=value)


def long_slots(model: PreprocessorModel, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., slot, value) with NULL for missing numerics; unseen categories raise."""
    arr = F.when(model.seen(), model.slot_array()).otherwise(
        F.raise_error(F.lit("category value not seen when fitting")))
    return df.select(*keys, F.posexplode(arr).alias("slot", "value")).withColumn("slot", F.col("slot").cast("int"))
