"""Claims cost against premium, to find customer groups whose premiums do not cover their claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.dates import year_diff
from premia.functions.labels import segment_name
from premia.operators.explore import with_overall
from premia.plans.policy_features import DMY, kept_renewals, renewals_path
from premia.presets import SEGMENT

GROUPED_BY = ["Area", "Second_driver", "Distribution_channel", "Type_fuel", "Payment", "Renewal_year", "Age"]


def loss_ratios(renewals: DataFrame) -> DataFrame:
    """Per segment, feature and value: renewals, policies, claims, premium, claims cost, and cost / premium.

    Counts every typed renewal with a premium and a claims cost.  Null is a value
    of its own; a null segment counts under 'All' alone.  Values are added up
    before they are shuffled, so a policy with many renewals moves as few rows.
    Policies are counted from one row each that lists the values they occur with.
    """
    rows = renewals.where("Premium IS NOT NULL AND Cost_claims_year IS NOT NULL").select(
        "*", F.year("Date_last_renewal").alias("Renewal_year"), year_diff("Date_last_renewal", "Date_birth").alias("Age"))
    key = ["segment", "feature", "value"]
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in GROUPED_BY])
    sums = with_overall(rows, segment_name(SEGMENT)).where("segment IS NOT NULL").select(
        "segment", F.inline(values), "N_claims_year", "Premium", "Cost_claims_year").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_renewals"), F.sum("N_claims_year").alias("n_claims"), F.sum("Premium").alias("premium"),
        F.sum("Cost_claims_year").alias("claims_cost"))
    found = sums.unionByName(policies_by_value(rows), allowMissingColumns=True).groupBy(*key).agg(
        F.sum("n_renewals").alias("n_renewals"), F.coalesce(F.sum("n_policies"), F.lit(0)).alias("n_policies"),
        F.coalesce(F.sum("n_claims"), F.lit(0)).alias("n_claims"), F.sum("premium").alias("premium"),
        F.sum("claims_cost").alias("claims_cost"))
    return found.withColumn("loss_ratio", F.try_divide("claims_cost", "premium"))


def policies_by_value(rows: DataFrame) -> DataFrame:
    """(segment, feature, value, n_policies): distinct IDs, with 'All' for every segment together."""
    pair = lambda c: F.struct(segment_name(SEGMENT).alias("segment"), F.col(c).cast("string").alias("value"))
    policies = rows.where("ID IS NOT NULL").groupBy("ID").agg(*[F.collect_set(pair(c)).alias(c) for c in GROUPED_BY])

    def counted(c: str) -> Column:
        every = F.array_distinct(F.transform(c, lambda p: F.struct(F.lit("All").alias("segment"), p["value"].alias("value"))))
        own = F.filter(c, lambda p: p["segment"].isNotNull())
        return F.transform(F.concat(own, every), lambda p: F.struct(
            p["segment"].alias("segment"), F.lit(c).alias("feature"), p["value"].alias("value")))

    return policies.select(F.inline(F.flatten(F.array(*map(counted, GROUPED_BY))))).groupBy(
        "segment", "feature", "value").agg(F.count(F.lit(1)).alias("n_policies"))


def loss_ratio_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratios of all renewals with a valid date, each delivered line counted once."""
    return loss_ratios(kept_renewals(spark.read.parquet(renewals_path(data_dir))))


LOSS_RATIO_BY_GROUP_SQL = f"""
WITH lines AS (
  SELECT *, {DMY.format(c="Date_last_renewal")} AS renewed, {DMY.format(c="Date_birth")} AS born
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY ID) AS copy FROM policy_renewals)
  WHERE copy = 1
), kept AS (
  SELECT *, CASE Type_risk WHEN 1 THEN 'Motorbike' WHEN 2 THEN 'Van' WHEN 3 THEN 'Passenger Car'
    WHEN 4 THEN 'Agricultural Vehicle' ELSE Type_risk::VARCHAR END AS name
  FROM lines WHERE renewed IS NOT NULL AND Premium IS NOT NULL AND Cost_claims_year IS NOT NULL
), segments AS (
  SELECT 'All' AS segment, * FROM kept UNION ALL SELECT name, * FROM kept WHERE name IS NOT NULL
), valued AS (
  SELECT segment, ID, N_claims_year, Premium, Cost_claims_year, unnest([
    {{'feature': 'Area', 'value': Area::VARCHAR}}, {{'feature': 'Second_driver', 'value': Second_driver::VARCHAR}},
    {{'feature': 'Distribution_channel', 'value': Distribution_channel}}, {{'feature': 'Type_fuel', 'value': Type_fuel}},
    {{'feature': 'Payment', 'value': Payment::VARCHAR}}, {{'feature': 'Renewal_year', 'value': year(renewed)::VARCHAR}},
    {{'feature': 'Age', 'value': (year(renewed) - year(born))::VARCHAR}}]) AS pair
  FROM segments
)
SELECT segment, pair.feature AS feature, pair.value AS value, count(*) AS n_renewals, count(DISTINCT ID) AS n_policies,
  coalesce(sum(N_claims_year), 0)::BIGINT AS n_claims, sum(Premium) AS premium, sum(Cost_claims_year) AS claims_cost,
  sum(Cost_claims_year) / nullif(sum(Premium), 0) AS loss_ratio
FROM valued GROUP BY ALL
"""
