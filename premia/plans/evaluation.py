"""Evaluation jobs: error metrics of scored policies, overall and per segment.

The scores here come from a transparent tariff formula over the policy table
(premium = 150 + 0.005 * vehicle value + horsepower), so the metric code can be
checked exactly; the same operators evaluate every trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.functions.labels import segment_name
from premia.operators import metrics as M
from premia.operators.explore import with_overall
from premia.operators.smalltables import checked_broadcast, join_null_safe
from premia.plans.policy_features import POLICY_FEATURES_SQL, load_policy_features


def tariff(value_vehicle, power):
    """A transparent benchmark tariff: 150 + 0.005 * vehicle value + horsepower."""
    return F.lit(150.0) + F.lit(0.005) * value_vehicle + power


def tariff_scores(features: DataFrame) -> DataFrame:
    """(ID, Type_risk, y, p) for policies with a premium and a computable tariff."""
    rows = features.where(F.col("Premium").isNotNull()).select(
        "ID", "Type_risk", F.col("Premium").alias("y"), tariff(F.col("Value_vehicle"), F.col("Power")).alias("p"))
    return rows.where(F.col("p").isNotNull())


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tariff_scores(load_policy_features(spark, data_dir))


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and relative error of each scored policy."""
    return M.row_errors(_scores(spark, data_dir)).select("ID", "y", "p", "abs_error", "rel_error")


def mse_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mse(_scores(spark, data_dir))


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mae(_scores(spark, data_dir))


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.r2(_scores(spark, data_dir))


def within_tolerance(spark: SparkSession, data_dir: str, pct: float = 10.0) -> DataFrame:
    return M.within_tolerance(_scores(spark, data_dir), pct)


def tolerance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent within 10..100 percent per segment and overall."""
    rows = with_overall(_scores(spark, data_dir), segment_name("Type_risk"))
    return M.tolerance_curve(rows, "segment")


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _scores(spark, data_dir).withColumn("segment", segment_name("Type_risk"))
    return M.metrics_by_group(rows, "segment").select("segment", "n", "mse", "mae", "r2", "hit10")


def metrics_with_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment metrics plus a row-weighted 'All' row from the pooled rows."""
    rows = with_overall(_scores(spark, data_dir), segment_name("Type_risk"))
    return M.metrics_by_group(rows, "segment").select("segment", "n", "mse", "mae", "r2", "hit10")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff, segment-mean and overall-mean predictors compared per segment, ranked by mse."""
    f = load_policy_features(spark, data_dir).where(F.col("Premium").isNotNull()).select(
        "ID", "Type_risk", F.col("Premium").alias("y"), "Value_vehicle", "Power")
    seg_means = checked_broadcast(f.groupBy("Type_risk").agg(F.avg("y").alias("p_seg")))
    overall = f.select(F.avg("y")).scalar()
    joined = join_null_safe(f, seg_means, ["Type_risk"])
    preds = joined.select("Type_risk", "y", F.explode(F.array(
        F.struct(F.lit("tariff").alias("model"), tariff(F.col("Value_vehicle"), F.col("Power")).alias("p")),
        F.struct(F.lit("segment_mean").alias("model"), F.col("p_seg").alias("p")),
        F.struct(F.lit("overall_mean").alias("model"), overall.alias("p")),
    )).alias("m")).select("Type_risk", "y", "m.model", "m.p").where(F.col("p").isNotNull())
    rows = with_overall(preds, segment_name("Type_risk"))
    out = M.metrics_by_group(rows, ["model", "segment"], r2=False)
    w = Window.partitionBy("segment").orderBy(F.col("mse").asc_nulls_last(), F.col("model"))
    return out.select("model", "segment", "n", "mse", "mae", "hit10", F.row_number().over(w).cast("int").alias("rank"))


# Equivalent SQL (DuckDB) of the jobs above; the tests compare both.
_SEG = """CASE Type_risk WHEN 1 THEN 'Motorbike' WHEN 2 THEN 'Van' WHEN 3 THEN 'Passenger Car'
  WHEN 4 THEN 'Agricultural Vehicle' ELSE CAST(Type_risk AS VARCHAR) END"""
_SCORED = f"""features AS ({POLICY_FEATURES_SQL}),
scored AS (SELECT ID, Type_risk, Premium AS y, 150 + 0.005 * Value_vehicle + Power AS p FROM features
           WHERE Premium IS NOT NULL AND 150 + 0.005 * Value_vehicle + Power IS NOT NULL)"""
_HIT = "100.0 * count(*) FILTER (WHERE CASE WHEN y = 0 THEN NULL ELSE abs(y - p) / y END <= {t}) / count(*)"
_R2 = """CASE WHEN count(*) < 2 THEN NULL WHEN max(y) = min(y) THEN CASE WHEN max(abs(y - p)) = 0 THEN 1.0 ELSE 0.0 END
  ELSE 1 - sum(pow(y - p, 2)) / (var_pop(y) * count(*)) END"""

ROW_ERRORS_SQL = f"""WITH {_SCORED}
SELECT ID, y, p, abs(y - p) AS abs_error, CASE WHEN y = 0 THEN NULL ELSE abs(y - p) / y END AS rel_error FROM scored"""
MSE_RMSE_SQL = f"WITH {_SCORED} SELECT count(*) AS n, avg(pow(y - p, 2)) AS mse, sqrt(avg(pow(y - p, 2))) AS rmse FROM scored"
MEAN_ABSOLUTE_ERROR_SQL = f"WITH {_SCORED} SELECT count(*) AS n, avg(abs(y - p)) AS mae FROM scored"
R2_SCORE_SQL = f"WITH {_SCORED} SELECT count(*) AS n, {_R2} AS r2 FROM scored"
WITHIN_TOLERANCE_SQL = f"WITH {_SCORED} SELECT count(*) AS n, CASE WHEN count(*) = 0 THEN NULL ELSE {_HIT.format(t=0.1)} END AS hit FROM scored"
_SEGMENTED = f"""{_SCORED}, seg AS (SELECT {_SEG} AS segment, * FROM scored UNION ALL SELECT 'All', * FROM scored)"""
TOLERANCE_CURVE_SQL = f"""WITH {_SEGMENTED}, t AS (SELECT unnest(range(10, 101, 10)) AS threshold)
SELECT segment, CAST(threshold AS INTEGER) AS threshold,
  100.0 * count(*) FILTER (WHERE CASE WHEN y = 0 THEN NULL ELSE abs(y - p) / y END <= threshold / 100.0) / count(*) AS percent
FROM seg, t GROUP BY segment, threshold"""
_METRICS = f"count(*) AS n, avg(pow(y - p, 2)) AS mse, avg(abs(y - p)) AS mae, {_R2} AS r2, {_HIT.format(t=0.1)} AS hit10"
METRICS_BY_SEGMENT_SQL = f"WITH {_SCORED} SELECT {_SEG} AS segment, {_METRICS} FROM scored GROUP BY 1"
METRICS_WITH_OVERALL_SQL = f"WITH {_SEGMENTED} SELECT segment, {_METRICS} FROM seg GROUP BY 1"
COMPARE_MODELS_SQL = f"""
WITH features AS ({POLICY_FEATURES_SQL}),
b AS (SELECT ID, Type_risk, Premium AS y, Value_vehicle, Power FROM features WHERE Premium IS NOT NULL),
sm AS (SELECT Type_risk, avg(y) AS p_seg FROM b GROUP BY Type_risk),
preds AS (
  SELECT 'tariff' AS model, Type_risk, y, 150 + 0.005 * Value_vehicle + Power AS p FROM b
  UNION ALL SELECT 'segment_mean', b.Type_risk, y, p_seg FROM b JOIN sm ON b.Type_risk IS NOT DISTINCT FROM sm.Type_risk
  UNION ALL SELECT 'overall_mean', Type_risk, y, (SELECT avg(y) FROM b) FROM b
), p2 AS (SELECT * FROM preds WHERE p IS NOT NULL),
seg AS (SELECT {_SEG} AS segment, * FROM p2 UNION ALL SELECT 'All', * FROM p2),
m AS (SELECT model, segment, count(*) AS n, avg(pow(y - p, 2)) AS mse, avg(abs(y - p)) AS mae,
        {_HIT.format(t=0.1)} AS hit10 FROM seg GROUP BY model, segment)
SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY mse, model) AS INTEGER) AS rank FROM m
"""
