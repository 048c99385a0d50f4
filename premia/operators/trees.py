"""Tree-ensemble premium models, pooled or one per segment.

Training rows never leave the executors: :mod:`premia.operators.boosting` and
:mod:`premia.operators.forests` grow the trees there.  Missing numeric values go into the
vector as a sentinel far below every standardised value, so a split can send
them to the low side; :func:`two_sided_vector` adds a second copy with a
sentinel far above, so a learner can route missing values to either side.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.operators.boosting import HIGH_SENTINEL, LOW_SENTINEL, Booster, training_rows
from premia.operators.forests import Forest, fit_forest
from premia.operators.preprocess import PreprocessorModel
from premia.presets import BoostingParams, ForestParams

#: Rows that a training task reads at most.
ROWS_PER_TASK = 200_000


def estimator_for(params: BoostingParams) -> Booster:
    return Booster(params)


def model_class(family: str):
    return {"boosted": GBTRegressionModel, "forest": Forest}[family]


def family_of(params) -> str:
    return "boosted" if isinstance(params, BoostingParams) else "forest"


def tree_vector(pre: PreprocessorModel) -> Column:
    """Model input: the preprocessor's slots with missing numerics at a low sentinel."""
    return array_to_vector(pre.slot_array(LOW_SENTINEL))


def two_sided_vector(pre: PreprocessorModel) -> Column:
    """Slots plus a second copy of every numeric with missing values at a high sentinel."""
    low = pre.slot_array(LOW_SENTINEL)
    fitted = pre.fitted
    high = []
    for c, m, sd in zip(fitted["numeric"], fitted["means"], fitted["stds"]):
        e = (F.col(c).cast("double") - F.lit(m)) / F.lit(sd) if m is not None else F.lit(None).cast("double")
        high.append(F.coalesce(e, F.lit(HIGH_SENTINEL)))
    return array_to_vector(F.concat(low, F.array(*high)))


@dataclass
class Scope:
    """A fitted preprocessor and model for one scope (a segment, or the whole table)."""

    name: str
    preprocessor: PreprocessorModel
    model: object
    family: str
    two_sided: bool = False

    def with_features(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the model's input in ``features``."""
        if self.preprocessor.is_wide() and not self.two_sided:
            return self.preprocessor.with_sparse_slots(rows, "features", LOW_SENTINEL)
        make = two_sided_vector if self.two_sided else tree_vector
        return rows.withColumn("features", make(self.preprocessor))

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """(keep..., prediction) for rows whose categories the preprocessor has seen."""
        ok = rows.where(self.preprocessor.seen())
        if self.family == "forest":
            return self.model.score(ok, keep)
        vec = self.with_features(ok).select(*keep, "features")
        return self.model.transform(vec).select(*keep, "prediction")


def in_bounded_tasks(rows: DataFrame) -> DataFrame:
    """``rows``, dealt anew if any partition holds more than ``ROWS_PER_TASK`` rows.

    The average says little: of the parts into which Spark splits a Parquet file, those without a row group's middle are empty.
    """
    sizes = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("largest"), F.sum("count").alias("all")).first()
    return rows.repartition(math.ceil(sizes["all"] / ROWS_PER_TASK)) if (sizes.largest or 0) > ROWS_PER_TASK else rows


def fit_scope(name: str, rows: DataFrame, pre: PreprocessorModel, params, label: str,
              two_sided: bool = False) -> Scope:
    scope = Scope(name, pre, None, family_of(params), two_sided)
    if scope.family == "forest":
        scope.model = fit_forest(in_bounded_tasks(rows), pre, params, label)
        return scope
    scope.model = estimator_for(params).fit(training_rows(in_bounded_tasks(rows), pre, label, two_sided))
    return scope


def fit_scopes(jobs: list[tuple], workers: int = 4) -> list[Scope]:
    """Fit several scopes concurrently: each fit is itself a distributed Spark job."""
    if len(jobs) <= 1:
        return [fit_scope(*j) for j in jobs]
    with ThreadPoolExecutor(max_workers=min(workers, len(jobs))) as pool:
        return list(pool.map(lambda j: fit_scope(*j), jobs))


def with_rounds(params, rounds: int | None = None, trees: int | None = None):
    """A copy of a preset with a different training budget."""
    if isinstance(params, BoostingParams) and rounds is not None:
        return replace(params, rounds=rounds)
    if isinstance(params, ForestParams) and trees is not None:
        return replace(params, trees=trees)
    return params
