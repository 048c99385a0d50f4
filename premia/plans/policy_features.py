"""Raw renewal deliveries -> one modelling row per policy.

Steps: count each delivered line once, drop lines whose renewal date is
invalid, keep each policy's latest renewal (greatest renewal year; ties by later
date, then greater source file and line) with the premium averaged over all of
its kept renewals, derive ages and durations from the renewal year, and fill
gaps (Length by the mean over all policies, fuel by 'Unknown', channel by 'nan').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.dates import year_diff
from premia.functions.numbers import claims_rate
from premia.operators.cleaning import impute_constant, impute_mean_lazy
from premia.operators.history import latest_per_key
from premia.operators.materialize import materialize, stored_table
from premia.presets import POLICY_FEATURE_COLUMNS
from premia.sources.renewals import RAW_COLUMNS, drop_redeliveries, split_valid_renewals


def renewals_path(data_dir: str) -> str:
    return f"{data_dir}/policy_renewals.parquet"


def kept_renewals(raw: DataFrame) -> DataFrame:
    """Typed renewals, each delivered line once, only lines with a valid renewal date."""
    deduped = drop_redeliveries(raw.select(*RAW_COLUMNS, "source_file", "line_no"))
    valid, _ = split_valid_renewals(deduped)
    return valid


def collapse_typed(kept: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Latest kept renewal per ID with Premium averaged over the ID's kept renewals.

    Adds ``n_renewals``, the number of kept rows of the ID.  ``payload`` picks
    the chosen row's columns to keep (all by default).
    """
    payload = payload or [c for c in kept.columns if c != "ID"]
    renewal = F.col("Date_last_renewal")
    order = [F.year(renewal), renewal, F.col("source_file"), F.col("line_no")]
    return latest_per_key(
        kept, "ID", order, payload,
        extra_aggs=[F.avg("Premium").alias("_premium_mean"), F.count(F.lit(1)).alias("n_renewals")],
    ).withColumn("Premium", F.col("_premium_mean")).drop("_premium_mean")


def collapsed_policies(raw: DataFrame) -> DataFrame:
    """The collapse of raw deliveries, keeping every delivered column of the chosen row."""
    return collapse_typed(kept_renewals(raw))


def derive_policy_columns(collapsed: DataFrame) -> DataFrame:
    """Ages and durations measured in years from the renewal year."""
    last = F.col("Date_last_renewal")
    contract_year = F.year("Date_start_contract")
    years_on_policy = F.year(last) - contract_year
    return collapsed.select(
        "*",
        (F.year(last) - F.col("Year_matriculation")).alias("Years_on_road"),
        year_diff(last, "Date_birth").alias("Age"),
        year_diff(last, "Date_driving_licence").alias("Years_driving"),
        contract_year.alias("Contract_year"),
        years_on_policy.alias("Years_on_policy"),
        claims_rate("N_claims_history", years_on_policy).alias("accidents"),
    )


def unimputed_policy_features(raw: DataFrame) -> DataFrame:
    """The policy modelling table before gap filling (Length and Type_fuel keep their gaps)."""
    wanted = [c for c, _ in POLICY_FEATURE_COLUMNS]
    derived_names = ("ID", "Years_on_road", "Age", "Years_driving", "Contract_year", "Years_on_policy", "accidents")
    needed = ["Date_last_renewal", "Date_start_contract", "Date_birth", "Date_driving_licence",
              "Year_matriculation", "source_file", "line_no"] + [c for c in wanted if c not in derived_names]
    derived = derive_policy_columns(collapse_typed(kept_renewals(raw), sorted(set(needed) - {"ID"})))
    table = derived.select(*[F.col(c).cast(t).alias(c) for c, t in POLICY_FEATURE_COLUMNS])
    return impute_constant(table, "Distribution_channel", "nan")


def fill_policy_gaps(table: DataFrame) -> DataFrame:
    """Length by its mean over all policies, missing fuel as 'Unknown'."""
    return impute_constant(impute_mean_lazy(table, "Length"), "Type_fuel", "Unknown")


def fill_gaps_as_trained(rows: DataFrame, policies: DataFrame) -> DataFrame:
    """``rows`` with their gaps filled as in the policy table; a missing Length takes the mean over ``policies``."""
    rows = impute_constant(impute_constant(rows, "Distribution_channel", "nan"), "Type_fuel", "Unknown")
    return rows.withColumn("Length", F.coalesce("Length", policies.select(F.avg("Length")).scalar()))


def policy_features(raw: DataFrame, impute: bool = True, checkpoint: bool = False) -> DataFrame:
    """The policy modelling table: one row per ID, columns as in POLICY_FEATURE_COLUMNS.

    With ``impute=False`` Length and Type_fuel keep their gaps (for learners
    that route missing values themselves).  With ``checkpoint`` the collapsed
    table is written to the checkpoint folder before the Length mean is taken,
    so the de-duplication and collapse shuffles run once instead of twice.
    """
    table = unimputed_policy_features(raw)
    if checkpoint:
        table = materialize(table)
    return fill_policy_gaps(table) if impute else table


def load_policy_features(spark: SparkSession, data_dir: str, impute: bool = True,
                         checkpoint: bool = True) -> DataFrame:
    """Policy modelling table built from ``<data_dir>/policy_renewals.parquet``.

    With ``checkpoint`` (the default for jobs) the table before gap filling is
    stored once per input snapshot in the work folder and read by every later
    job; the gap filling is a cheap projection over the stored copy.
    """
    raw_path = renewals_path(data_dir)
    if not checkpoint:
        return policy_features(spark.read.parquet(raw_path), impute=impute)
    base = stored_table(spark, "policy_features", [raw_path],
                        lambda: unimputed_policy_features(spark.read.parquet(raw_path)))
    return fill_policy_gaps(base) if impute else base


# Equivalent SQL (DuckDB) of the kept renewals and collapsed policies; the tests compare both.
DMY = "CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime({c}, '%d/%m/%Y')::DATE END"
COLLAPSED_POLICIES_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY ID) AS _rn FROM policy_renewals
  ) WHERE _rn = 1
), t AS (
  SELECT *,
    {DMY.format(c="Date_last_renewal")} AS d_last,
    {DMY.format(c="Date_start_contract")} AS d_start,
    {DMY.format(c="Date_birth")} AS d_birth,
    {DMY.format(c="Date_driving_licence")} AS d_licence
  FROM d
), k AS (SELECT * FROM t WHERE d_last IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY ID ORDER BY year(d_last) DESC, d_last DESC, source_file DESC, line_no DESC) AS _rk,
    avg(Premium) OVER (PARTITION BY ID) AS premium_mean,
    count(*) OVER (PARTITION BY ID) AS n_renewals
  FROM k
)
SELECT * EXCLUDE (Premium, _rn, _rk), premium_mean AS Premium FROM r WHERE _rk = 1
"""

POLICY_FEATURES_SQL = f"""
WITH c AS ({COLLAPSED_POLICIES_SQL}),
f AS (
  SELECT ID, Seniority, Premium, Type_risk, Area, Second_driver,
    CAST(year(d_last) - Year_matriculation AS INTEGER) AS Years_on_road,
    R_Claims_history,
    CAST(year(d_last) - year(d_start) AS INTEGER) AS Years_on_policy,
    CASE WHEN year(d_last) - year(d_start) + 1 = 0 THEN NULL
         ELSE N_claims_history::DOUBLE / (year(d_last) - year(d_start) + 1) END AS accidents,
    Value_vehicle,
    CAST(year(d_last) - year(d_birth) AS INTEGER) AS Age,
    CAST(year(d_last) - year(d_licence) AS INTEGER) AS Years_driving,
    coalesce(Distribution_channel, 'nan') AS Distribution_channel,
    N_claims_history, Power, Cylinder_capacity, Weight, Length, Type_fuel, Payment,
    CAST(year(d_start) AS INTEGER) AS Contract_year, Policies_in_force, Lapse
  FROM c
)
SELECT * REPLACE (coalesce(Length, avg(Length) OVER ()) AS Length, coalesce(Type_fuel, 'Unknown') AS Type_fuel)
FROM f
"""
