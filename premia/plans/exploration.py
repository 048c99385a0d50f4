"""Exploration jobs over the policy modelling table (one row per policy).

Each job answers a descriptive question a pricing analyst asks before
modelling: how premiums are distributed per vehicle segment, which values the
categorical features take, and how complete every column is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.labels import segment_name
from premia.operators import explore
from premia.operators.smalltables import join_null_safe
from premia.plans.policy_features import POLICY_FEATURES_SQL, load_policy_features
from premia.presets import POLICY_CATEGORICALS, POLICY_FEATURE_COLUMNS, SEGMENT

CATEGORY_FEATURES = [SEGMENT] + POLICY_CATEGORICALS
CARDINALITY_FEATURES = POLICY_CATEGORICALS + [SEGMENT]
BY_CATEGORY_FEATURES = ["Payment", "Distribution_channel", "Second_driver"]
APPROX_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _segmented(features: DataFrame) -> DataFrame:
    """Rows tagged with their segment name, and once more with 'All'."""
    return explore.with_overall(features, segment_name(SEGMENT))


def premium_summary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, exact median, mean and count of policy premiums per segment and overall."""
    rows = _segmented(load_policy_features(spark, data_dir))
    return explore.summary_stats(rows, "Premium", "segment")


def segments_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicle segment codes among the policies (NULL as its own row)."""
    return explore.distinct_values(load_policy_features(spark, data_dir), SEGMENT)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values per categorical feature (+1, NULL counted) and the derived embedding width."""
    return explore.category_cardinality(load_policy_features(spark, data_dir), CARDINALITY_FEATURES)


def profile_policy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of every column of the policy table, and its row count."""
    return explore.profile_table(load_policy_features(spark, data_dir), dict(POLICY_FEATURE_COLUMNS))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies per segment and per value of each categorical feature."""
    return explore.category_counts(load_policy_features(spark, data_dir), CATEGORY_FEATURES)


def mean_premium_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean premium and policy count per driver age."""
    return explore.mean_curve(load_policy_features(spark, data_dir), "Age", "Premium")


def premium_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width premium histogram per segment and overall, empty bins included."""
    return explore.histogram(_segmented(load_policy_features(spark, data_dir)), "Premium", "segment", bins)


def premium_density(spark: SparkSession, data_dir: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density of premiums per segment and overall, on the histogram's count scale."""
    return explore.density_curve(_segmented(load_policy_features(spark, data_dir)), "Premium", "segment",
                                 points, bins)


def premium_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium quartiles per value of payment, channel and second driver, per segment and overall."""
    return explore.distribution_by_category(
        _segmented(load_policy_features(spark, data_dir)), "Premium", "segment", BY_CATEGORY_FEATURES)


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based premium quantiles per segment and overall, for very large tables."""
    rows = _segmented(load_policy_features(spark, data_dir))
    probs = rows.select("segment").distinct().select("segment", F.explode(F.array(
        *[F.lit(q) for q in APPROX_PROBS])).alias("q"))
    got = explore.approx_quantiles(rows, "Premium", "segment", APPROX_PROBS)
    return join_null_safe(probs, got, ["segment", "q"], "left").select("segment", "q", "premium")


_SEG = """CASE Type_risk WHEN 1 THEN 'Motorbike' WHEN 2 THEN 'Van' WHEN 3 THEN 'Passenger Car'
  WHEN 4 THEN 'Agricultural Vehicle' ELSE CAST(Type_risk AS VARCHAR) END"""
_SEGMENTED = f"""features AS ({POLICY_FEATURES_SQL}),
seg AS (SELECT {_SEG} AS segment, * FROM features UNION ALL SELECT 'All' AS segment, * FROM features)"""

PREMIUM_SUMMARY_SQL = f"""
WITH {_SEGMENTED}
SELECT segment, min(Premium) AS min_premium, max(Premium) AS max_premium,
       quantile_cont(Premium, 0.5) AS median_premium, avg(Premium) AS mean_premium, count(Premium) AS n
FROM seg GROUP BY segment
"""

SEGMENTS_PRESENT_SQL = f"WITH features AS ({POLICY_FEATURES_SQL}) SELECT DISTINCT Type_risk FROM features"

_STACK = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM features" for c in CATEGORY_FEATURES)
CATEGORY_COUNTS_SQL = f"""
WITH features AS ({POLICY_FEATURES_SQL}), s AS ({_STACK})
SELECT feature, value, count(*) AS n FROM s GROUP BY feature, value
"""

CATEGORY_CARDINALITY_SQL = f"""
WITH features AS ({POLICY_FEATURES_SQL}), s AS ({_STACK}),
d AS (SELECT feature, count(*) + 1 AS n_values FROM (SELECT DISTINCT feature, value FROM s) GROUP BY feature)
SELECT feature, n_values, CAST(least(50, floor((n_values + 1) / 2)) AS INTEGER) AS embedding_width FROM d
"""

PROFILE_POLICY_FEATURES_SQL = f"""
WITH features AS ({POLICY_FEATURES_SQL})
SELECT column_name, data_type, non_null, (SELECT count(*) FROM features) AS row_count FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null FROM features"
                      for c, t in POLICY_FEATURE_COLUMNS)}
)
"""

MEAN_PREMIUM_BY_AGE_SQL = f"""
WITH features AS ({POLICY_FEATURES_SQL})
SELECT Age, avg(Premium) AS mean_premium, count(*) AS n FROM features WHERE Age IS NOT NULL GROUP BY Age
"""

PREMIUM_HISTOGRAM_SQL = f"""
WITH {_SEGMENTED},
b AS (
  SELECT segment,
    CASE WHEN min(Premium) = max(Premium) THEN min(Premium) - 0.5 ELSE min(Premium) END AS lo0,
    CASE WHEN min(Premium) = max(Premium) THEN max(Premium) + 0.5 ELSE max(Premium) END AS hi0
  FROM seg WHERE Premium IS NOT NULL GROUP BY segment
),
c AS (
  SELECT s.segment, CAST(least(floor((Premium - lo0) / ((hi0 - lo0) / 20)) + 1, 20) AS INTEGER) AS bin, count(*) AS n
  FROM seg s JOIN b ON s.segment IS NOT DISTINCT FROM b.segment WHERE Premium IS NOT NULL GROUP BY 1, 2
),
g AS (SELECT segment, lo0, hi0, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM b)
SELECT g.segment, g.bin, lo0 + (g.bin - 1) * (hi0 - lo0) / 20 AS lo,
       CASE WHEN g.bin = 20 THEN hi0 ELSE lo0 + g.bin * (hi0 - lo0) / 20 END AS hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.segment IS NOT DISTINCT FROM c.segment AND g.bin = c.bin
"""

PREMIUM_DENSITY_SQL = f"""
WITH {_SEGMENTED},
b AS (
  SELECT segment, min(Premium) AS mn, max(Premium) AS mx, count(Premium) AS n,
         stddev_samp(Premium) * pow(count(Premium), -0.2) AS h
  FROM seg WHERE Premium IS NOT NULL GROUP BY segment HAVING count(DISTINCT Premium) >= 2
),
g AS (SELECT segment, mn, mx, h, unnest(range(0, 200)) AS point FROM b),
gx AS (SELECT *, CASE WHEN point = 199 THEN mx ELSE mn + point * (mx - mn) / 199 END AS x FROM g)
SELECT gx.segment, CAST(point AS INTEGER) AS point, any_value(x) AS x,
       sum(exp(-0.5 * pow((mn + point * (mx - mn) / 199 - s.Premium) / h, 2))) / (h * sqrt(2 * pi())) * (mx - mn) / 20 AS y
FROM gx JOIN seg s ON s.segment IS NOT DISTINCT FROM gx.segment AND s.Premium IS NOT NULL
GROUP BY gx.segment, point, mn, mx, h
"""

_CAT_STACK = " UNION ALL ".join(
    f"SELECT segment, '{c}' AS feature, CAST({c} AS VARCHAR) AS value, Premium FROM seg"
    for c in BY_CATEGORY_FEATURES)
PREMIUM_BY_CATEGORY_SQL = f"""
WITH {_SEGMENTED}, s AS ({_CAT_STACK})
SELECT segment, feature, value, count(Premium) AS n, min(Premium) AS min_premium,
       quantile_cont(Premium, 0.25) AS q1, quantile_cont(Premium, 0.5) AS median_premium,
       quantile_cont(Premium, 0.75) AS q3, max(Premium) AS max_premium
FROM s GROUP BY segment, feature, value
"""
