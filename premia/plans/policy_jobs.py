"""Jobs that ingest renewal deliveries and derive per-policy columns.

Writers put their tables in a fresh folder below the session's shared work
folder (see :mod:`premia.session`) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions import labels
from premia.functions.numbers import category_cross, interaction
from premia.operators.cleaning import exclude_values, impute_mode_lazy
from premia.operators.materialize import materialize
from premia.plans.policy_features import (
    COLLAPSED_POLICIES_SQL, DMY, POLICY_FEATURES_SQL, collapse_typed, load_policy_features, renewals_path,
)
from premia.session import run_dir
from premia.sources.renewals import (
    DELIVERY_KEY, RAW_COLUMNS, drop_redeliveries, ingest_renewals, quarantine_rows, renewal_date_ok,
    split_valid_renewals, typed_renewals, write_ingested,
)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(renewals_path(data_dir))


def ingest_policy_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed renewal table (copies removed), with invalid renewal dates written to a quarantine.

    Copies of a line are equal, so valid and invalid lines are told apart first
    and each part drops its own copies; no line moves twice.
    """
    raw = _raw(spark, data_dir).select(*RAW_COLUMNS, *DELIVERY_KEY)
    valid = typed_renewals(drop_redeliveries(raw.where(renewal_date_ok())))
    quarantine = quarantine_rows(drop_redeliveries(raw.where(~renewal_date_ok())))
    table, _ = write_ingested(valid, quarantine, run_dir(spark, "ingest_policy_renewals"))
    return spark.read.parquet(table)


def build_policy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy modelling table, written once and returned from the written copy."""
    out = run_dir(spark, "build_policy_features") + "/features"
    load_policy_features(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


def collapse_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest kept renewal per policy (renewal date as delivered) with the mean premium."""
    deduped = drop_redeliveries(_raw(spark, data_dir).select(*RAW_COLUMNS, *DELIVERY_KEY))
    deduped = deduped.withColumn("_renewal_text", F.col("Date_last_renewal"))
    valid, _ = split_valid_renewals(deduped)
    collapsed = collapse_typed(valid, ["Date_last_renewal", "_renewal_text", "Premium", "Type_risk",
                                       "source_file", "line_no"])
    return collapsed.select("ID", F.col("_renewal_text").alias("Date_last_renewal"), "Premium", "Type_risk",
                            "source_file", "line_no", "n_renewals")


def impute_fuel_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewals with a missing fuel type filled by the commonest delivered fuel type."""
    needed = ["source_file", "line_no", "ID", "Type_fuel"]
    valid = materialize(drop_redeliveries(_raw(spark, data_dir).where(renewal_date_ok()).select(*needed)))
    return impute_mode_lazy(valid, "Type_fuel")


def exclude_categories(spark: SparkSession, data_dir: str, values: tuple[str, ...] = ("Unknown",),
                       prefixes: tuple[str, ...] = ("2",)) -> DataFrame:
    """Policies whose fuel type is not in ``values`` and whose channel starts with none of ``prefixes``."""
    kept = exclude_values(load_policy_features(spark, data_dir), "Type_fuel", values,
                          "Distribution_channel", prefixes)
    return kept.select("ID", "Type_fuel", "Distribution_channel", "Premium")


def age_driving_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver age times years of driving, per policy."""
    f = load_policy_features(spark, data_dir)
    return f.select("ID", interaction("Age", "Years_driving").alias("interaction"))


def risk_door_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and door count of each policy's latest renewal as one label, such as '3_5'."""
    valid, _ = ingest_renewals(_raw(spark, data_dir))
    latest = collapse_typed(valid, ["Date_last_renewal", "source_file", "line_no", "Type_risk", "N_doors"])
    return latest.select("ID", category_cross("Type_risk", "N_doors").alias("combined"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined renewal lines per delivery file and reason, to chase bad deliveries at their source.

    Copies of a line count once, as in ingestion.  The grouping keys are few
    (files x reasons), so the partial aggregate before the shuffle carries
    almost nothing whatever the table size.
    """
    # Copies of a line are identical, so either all of them are quarantined or
    # none: filtering before the de-duplication shuffles only the bad lines.
    raw = _raw(spark, data_dir).select("source_file", "line_no", "ID", "Date_last_renewal")
    held = quarantine_rows(drop_redeliveries(raw.where(~renewal_date_ok())))
    return held.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("ID").alias("n_policies"),
    )


def premium_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean premium per renewal month and distribution channel, to watch pricing drift between deliveries.

    Every kept renewal line counts (copies once); lines without a premium
    count in ``n_renewals`` but not in the mean.  A fleet policy with a large
    share of all lines is combined map-side like any other row.
    """
    valid, _ = ingest_renewals(_raw(spark, data_dir).select(*RAW_COLUMNS, *DELIVERY_KEY))
    month = F.trunc(F.col("Date_last_renewal"), "month").alias("renewal_month")
    return valid.groupBy(month, "Distribution_channel").agg(
        F.count(F.lit(1)).alias("n_renewals"),
        F.count("Premium").alias("n_priced"),
        F.avg("Premium").alias("mean_premium"),
        F.min("Premium").alias("min_premium"),
        F.max("Premium").alias("max_premium"),
    )


def decode_policy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labels for each policy's segment, drivers, channel and payment codes."""
    f = load_policy_features(spark, data_dir)
    return f.select(
        "ID",
        labels.segment_name_or_all("Type_risk").alias("segment_name"),
        labels.decode_drivers("Second_driver").alias("drivers"),
        labels.decode_channel("Distribution_channel").alias("channel"),
        labels.decode_payment("Payment").alias("payment"),
    )


# Equivalent SQL (DuckDB) of the jobs above; the tests compare both.
_DEDUP = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY ID) AS _rn
  FROM policy_renewals) WHERE _rn = 1"""
INGEST_POLICY_RENEWALS_SQL = f"""
WITH d AS ({_DEDUP})
SELECT * EXCLUDE (_rn) REPLACE (
  {DMY.format(c="Date_start_contract")} AS Date_start_contract,
  {DMY.format(c="Date_last_renewal")} AS Date_last_renewal,
  {DMY.format(c="Date_next_renewal")} AS Date_next_renewal,
  {DMY.format(c="Date_birth")} AS Date_birth,
  {DMY.format(c="Date_driving_licence")} AS Date_driving_licence)
FROM d WHERE {DMY.format(c="Date_last_renewal")} IS NOT NULL
"""

BUILD_POLICY_FEATURES_SQL = POLICY_FEATURES_SQL

COLLAPSE_RENEWALS_SQL = f"""
WITH c AS ({COLLAPSED_POLICIES_SQL})
SELECT ID, Date_last_renewal, Premium, Type_risk, source_file, line_no, n_renewals FROM c
"""

IMPUTE_FUEL_MODE_SQL = f"""
WITH i AS ({INGEST_POLICY_RENEWALS_SQL}),
m AS (SELECT Type_fuel AS m FROM i WHERE Type_fuel IS NOT NULL GROUP BY Type_fuel
      ORDER BY count(*) DESC, Type_fuel COLLATE "binary" ASC LIMIT 1)
SELECT source_file, line_no, ID, coalesce(Type_fuel, (SELECT m FROM m)) AS Type_fuel FROM i
"""

EXCLUDE_CATEGORIES_SQL = f"""
WITH f AS ({POLICY_FEATURES_SQL})
SELECT ID, Type_fuel, Distribution_channel, Premium FROM f
WHERE NOT coalesce(Type_fuel IN ('Unknown'), false) AND NOT coalesce(starts_with(Distribution_channel, '2'), false)
"""

AGE_DRIVING_INTERACTION_SQL = f"""
WITH f AS ({POLICY_FEATURES_SQL}) SELECT ID, CAST(Age AS BIGINT) * CAST(Years_driving AS BIGINT) AS interaction FROM f
"""

RISK_DOOR_CROSS_SQL = f"""
WITH c AS ({COLLAPSED_POLICIES_SQL})
SELECT ID, CAST(Type_risk AS VARCHAR) || '_' || CAST(N_doors AS VARCHAR) AS combined FROM c
"""

DECODE_POLICY_LABELS_SQL = f"""
WITH f AS ({POLICY_FEATURES_SQL})
SELECT ID,
  CASE Type_risk WHEN 1 THEN 'Motorbike' WHEN 2 THEN 'Van' WHEN 3 THEN 'Passenger Car'
    WHEN 4 THEN 'Agricultural Vehicle' ELSE 'All' END AS segment_name,
  CASE WHEN Second_driver = 0 THEN 'one driver' WHEN Second_driver = 1 THEN 'multiple drivers'
    ELSE CAST(Second_driver AS VARCHAR) END AS drivers,
  CASE WHEN Distribution_channel = '0' THEN 'Agent' WHEN Distribution_channel = '1' THEN 'Insurance brokers'
    ELSE 'Other' END AS channel,
  CASE WHEN Payment = 0 THEN 'Annual' WHEN Payment = 1 THEN 'Half-yearly administrative' END AS payment
FROM f
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH d AS ({_DEDUP})
SELECT source_file,
  CASE WHEN Date_last_renewal IS NULL THEN 'missing renewal date' ELSE 'invalid renewal date' END AS reason,
  count(*) AS n_lines, count(DISTINCT ID) AS n_policies
FROM d WHERE {DMY.format(c="Date_last_renewal")} IS NULL
GROUP BY ALL
"""

PREMIUM_DRIFT_BY_MONTH_SQL = f"""
WITH i AS ({INGEST_POLICY_RENEWALS_SQL})
SELECT date_trunc('month', Date_last_renewal)::DATE AS renewal_month, Distribution_channel,
  count(*) AS n_renewals, count(Premium) AS n_priced, avg(Premium) AS mean_premium,
  min(Premium) AS min_premium, max(Premium) AS max_premium
FROM i GROUP BY ALL
"""
