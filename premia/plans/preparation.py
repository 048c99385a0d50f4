"""Feature-preparation jobs: scaling, indicators, fitted preprocessors, splits and batches."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators.preprocess import Preprocessor, PreprocessorModel, long_slots
from premia.operators.split import epoch_batches as assign_batches
from premia.operators.split import holdout_split as split_rows
from premia.plans.policy_features import POLICY_FEATURES_SQL, load_policy_features
from premia.presets import POLICY_CATEGORICALS, POLICY_NUMERICS, SEGMENT
from premia.session import run_dir


def policy_preprocessor(numeric=POLICY_NUMERICS, categorical=POLICY_CATEGORICALS, **kw) -> Preprocessor:
    return Preprocessor(numericCols=list(numeric), categoricalCols=list(categorical), **kw)


def standardize_policy_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ID, feature, value): the 16 numerics standardised with population mean and deviation."""
    f = load_policy_features(spark, data_dir)
    model = policy_preprocessor(categorical=[]).fit(f)
    names = [n for _, n, _ in model.slot_names()]
    arr = model.slot_array()
    return f.select("ID", F.posexplode(arr).alias("slot", "value")).select(
        "ID", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("slot") + 1).alias("feature"), "value")


def one_hot_policy_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ID, feature, value, indicator) for every vocabulary entry of the five categoricals."""
    f = load_policy_features(spark, data_dir)
    model = policy_preprocessor(numeric=[]).fit(f)
    checked = F.when(model.seen(), model.indicator_rows("ID")).otherwise(
        F.raise_error(F.lit("category value not seen when fitting")))
    return f.select("ID", F.inline(checked))


def fit_policy_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one preprocessor on all policies, save it, reload it, and give (ID, slot, value)."""
    f = load_policy_features(spark, data_dir)
    path = run_dir(spark, "fit_policy_preprocessor") + "/preprocessor"
    policy_preprocessor().fit(f).save(path)
    return long_slots(PreprocessorModel.load(path), f, ["ID"])


def segment_preprocessors(features: DataFrame, root: str | None = None, **kw) -> dict:
    """One fitted preprocessor per segment (single grouped aggregation), saved below ``root`` if given."""
    models = policy_preprocessor(**kw).fit_by_group(features, SEGMENT)
    if root:
        for seg, m in models.items():
            m.save(f"{root}/segment={seg}")
    return models


def fit_preprocessor_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Type_risk, ID, slot, value) under each segment's own statistics and vocabularies."""
    f = load_policy_features(spark, data_dir)
    models = segment_preprocessors(f, run_dir(spark, "fit_preprocessor_by_segment"))
    parts = [long_slots(m, f.where(F.col(SEGMENT) == seg), [SEGMENT, "ID"]) for seg, m in sorted(models.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(scope, slot, slot_name, source) for the pooled ('All') and each segment's preprocessor."""
    f = load_policy_features(spark, data_dir)
    rows = [("All", i, n, s) for i, n, s in policy_preprocessor().fit(f).slot_names()]
    for seg, m in sorted(segment_preprocessors(f).items()):
        rows += [(str(seg), i, n, s) for i, n, s in m.slot_names()]
    return spark.createDataFrame(rows, "scope string, slot int, slot_name string, source string")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42, by: str | None = None) -> DataFrame:
    """(ID, Type_risk, is_test): seeded 80/20 split, exact ceil(0.2 n) test policies per group."""
    f = load_policy_features(spark, data_dir).select("ID", SEGMENT)
    return split_rows(f, "ID", 0.2, seed, by).select("ID", SEGMENT, "is_test")


def epoch_batches(spark: SparkSession, data_dir: str, epochs: int = 10, shards: int = 8, size: int = 64,
                  seed: int = 42) -> DataFrame:
    """(ID, epoch, shard, batch, position) reshuffling the policies into batches of 64 each epoch."""
    return assign_batches(load_policy_features(spark, data_dir), "ID", epochs, shards, size, seed)


# Equivalent SQL (DuckDB) of the jobs above; the tests compare both.
_STD = " UNION ALL ".join(
    f"SELECT ID, '{c}' AS feature, ({c} - avg({c}) OVER ()) / CASE WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 "
    f"THEN 1 ELSE stddev_pop({c}) OVER () END AS value FROM features" for c in POLICY_NUMERICS)
STANDARDIZE_POLICY_NUMERICS_SQL = f"WITH features AS ({POLICY_FEATURES_SQL}) {_STD}"

_INT_CATS = ["Area", "Second_driver", "Payment"]
_VOCAB = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, "
    f"{'CAST(' + c + ' AS DOUBLE)' if c in _INT_CATS else 'NULL::DOUBLE'} AS num FROM features"
    for c in POLICY_CATEGORICALS)
_VALS = " UNION ALL ".join(
    f"SELECT ID, '{c}' AS feature, CAST({c} AS VARCHAR) AS v FROM features" for c in POLICY_CATEGORICALS)
ONE_HOT_POLICY_CATEGORICALS_SQL = f"""
WITH features AS ({POLICY_FEATURES_SQL}), vocab AS ({_VOCAB}), vals AS ({_VALS})
SELECT vals.ID, vocab.feature, vocab.value,
  CASE WHEN vals.v IS NOT DISTINCT FROM vocab.value THEN 1.0 ELSE 0.0 END AS indicator
FROM vals JOIN vocab ON vals.feature = vocab.feature
"""
_SLOTS = f"""
vocab AS ({_VOCAB}),
vslots AS (
  SELECT feature, value,
    row_number() OVER (PARTITION BY feature ORDER BY value IS NULL, num, value COLLATE "binary") - 1 AS pos,
    CASE feature {" ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(POLICY_CATEGORICALS))} END AS fpos
  FROM vocab),
offs AS (SELECT feature, fpos, count(*) AS w FROM vslots GROUP BY feature, fpos),
base AS (SELECT feature, 16 + coalesce(sum(w) OVER (ORDER BY fpos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM offs)
"""
FIT_POLICY_PREPROCESSOR_SQL = f"""
WITH features AS ({POLICY_FEATURES_SQL}), {_SLOTS},
std AS ({_STD}),
nums AS (SELECT ID, CAST(CASE feature {" ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(POLICY_NUMERICS))} END AS INTEGER) AS slot, value FROM std),
vals AS ({_VALS}),
cats AS (
  SELECT vals.ID, CAST(base.start + vslots.pos AS INTEGER) AS slot,
    CASE WHEN vals.v IS NOT DISTINCT FROM vslots.value THEN 1.0 ELSE 0.0 END AS value
  FROM vals JOIN vslots ON vals.feature = vslots.feature JOIN base ON base.feature = vslots.feature)
SELECT * FROM nums UNION ALL SELECT * FROM cats
"""
HOLDOUT_SPLIT_COUNTS_SQL = f"""
WITH features AS ({POLICY_FEATURES_SQL}) SELECT count(*) AS n, CAST(ceil(0.2 * count(*)) AS BIGINT) AS n_test FROM features
"""

# Per-segment preprocessors: the same statistics and vocabularies, partitioned by segment.
_SEG_FEATURES = f"SELECT * FROM ({POLICY_FEATURES_SQL}) WHERE Type_risk IS NOT NULL"
_SEG_NUMS = " UNION ALL ".join(
    f"SELECT Type_risk, ID, {i} AS slot, ({c} - avg({c}) OVER w) / CASE WHEN coalesce(stddev_pop({c}) OVER w, 0) = 0 "
    f"THEN 1 ELSE stddev_pop({c}) OVER w END AS value FROM features WINDOW w AS (PARTITION BY Type_risk)"
    for i, c in enumerate(POLICY_NUMERICS))
_SEG_VOCAB = " UNION ALL ".join(
    f"SELECT DISTINCT Type_risk, '{c}' AS feature, CAST({c} AS VARCHAR) AS value, "
    f"{'CAST(' + c + ' AS DOUBLE)' if c in _INT_CATS else 'NULL::DOUBLE'} AS num FROM features"
    for c in POLICY_CATEGORICALS)
_SEG_VALS = " UNION ALL ".join(
    f"SELECT Type_risk, ID, '{c}' AS feature, CAST({c} AS VARCHAR) AS v FROM features" for c in POLICY_CATEGORICALS)
_SEG_SLOTS = f"""
vocab AS ({_SEG_VOCAB}),
vslots AS (
  SELECT Type_risk, feature, value,
    row_number() OVER (PARTITION BY Type_risk, feature ORDER BY value IS NULL, num, value COLLATE "binary") - 1 AS pos,
    CASE feature {" ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(POLICY_CATEGORICALS))} END AS fpos
  FROM vocab),
offs AS (SELECT Type_risk, feature, fpos, count(*) AS w FROM vslots GROUP BY Type_risk, feature, fpos),
base AS (SELECT Type_risk, feature, 16 + coalesce(sum(w) OVER (PARTITION BY Type_risk ORDER BY fpos
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM offs)
"""
FIT_PREPROCESSOR_BY_SEGMENT_SQL = f"""
WITH features AS ({_SEG_FEATURES}), {_SEG_SLOTS},
nums AS ({_SEG_NUMS}),
vals AS ({_SEG_VALS}),
cats AS (
  SELECT vals.Type_risk, vals.ID, CAST(base.start + vslots.pos AS INTEGER) AS slot,
    CASE WHEN vals.v IS NOT DISTINCT FROM vslots.value THEN 1.0 ELSE 0.0 END AS value
  FROM vals JOIN vslots ON vals.Type_risk = vslots.Type_risk AND vals.feature = vslots.feature
  JOIN base ON base.Type_risk = vslots.Type_risk AND base.feature = vslots.feature)
SELECT Type_risk, ID, CAST(slot AS INTEGER) AS slot, value FROM nums UNION ALL SELECT * FROM cats
"""

_NUMERIC_NAMES = " UNION ALL ".join(f"SELECT {i} AS slot, '{c}' AS slot_name, '{c}' AS source"
                                    for i, c in enumerate(POLICY_NUMERICS))
FEATURE_SLOT_NAMES_SQL = f"""
WITH features AS ({POLICY_FEATURES_SQL}),
pooled AS (SELECT 'All' AS scope, * FROM ({_NUMERIC_NAMES})),
seg AS (SELECT DISTINCT CAST(Type_risk AS VARCHAR) AS scope FROM features WHERE Type_risk IS NOT NULL),
segnums AS (SELECT seg.scope, n.* FROM seg, ({_NUMERIC_NAMES}) n),
pooled_cats AS (
  WITH {_SLOTS}
  SELECT 'All' AS scope, CAST(base.start + vslots.pos AS INTEGER) AS slot,
    vslots.feature || '_' || coalesce(vslots.value, 'null') AS slot_name, vslots.feature AS source
  FROM vslots JOIN base ON base.feature = vslots.feature),
seg_cats AS (
  WITH features AS ({_SEG_FEATURES}), {_SEG_SLOTS}
  SELECT CAST(vslots.Type_risk AS VARCHAR) AS scope, CAST(base.start + vslots.pos AS INTEGER) AS slot,
    vslots.feature || '_' || coalesce(vslots.value, 'null') AS slot_name, vslots.feature AS source
  FROM vslots JOIN base ON base.Type_risk = vslots.Type_risk AND base.feature = vslots.feature)
SELECT scope, CAST(slot AS INTEGER) AS slot, slot_name, source FROM pooled
UNION ALL SELECT scope, CAST(slot AS INTEGER), slot_name, source FROM segnums
UNION ALL SELECT * FROM pooled_cats
UNION ALL SELECT * FROM seg_cats
"""
