"""Do incoming quotes still look like the policies that the price models learned from?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.plans.quote_features import load_quotes, quote_features
from premia.plans.training import labelled_policies
from premia.presets import POLICY_CATEGORICALS, POLICY_NUMERICS, SEGMENT
from premia.session import run_dir

GROUP = [SEGMENT, "feature"]


def feature_values(rows: DataFrame) -> DataFrame:
    """(Type_risk, feature, number, label): one row per model feature of each row."""
    value = lambda c, number, label: F.struct(
        F.lit(c).alias("feature"), number.cast("double").alias("number"), label.cast("string").alias("label"))
    return rows.where(F.col(SEGMENT).isNotNull()).select(SEGMENT, F.inline(F.array(
        *[value(c, F.col(c), F.lit(None)) for c in POLICY_NUMERICS],
        *[value(c, F.lit(None), F.col(c)) for c in POLICY_CATEGORICALS])))


def feature_drift(policies: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per segment of the policies and model feature, how far the quotes' values differ.

    ``distance`` is the greatest difference of the cumulative shares of a number
    (Kolmogorov-Smirnov), or half the summed differences of a category's shares.
    ``unseen`` is the share of quotes outside the policies' range or values.
    Nulls are left out; both measures are null if either side has no value.

    Equal values are counted first.  The distinct values are then dealt in ranges, and
    running totals are taken within each range and across the ranges' sums, so that a
    feature with very many values is not sorted in one task.
    """
    both = feature_values(policies).withColumn("policy", F.lit(1)).unionByName(
        feature_values(quotes).withColumn("policy", F.lit(0)))
    filled = F.col("number").isNotNull() | F.col("label").isNotNull()
    counted = both.groupBy(*GROUP, "number", "label").agg(
        F.sum("policy").alias("delivered"), F.count_if(filled & (F.col("policy") == 1)).alias("p"),
        F.count_if(filled & (F.col("policy") == 0)).alias("q"))
    path = run_dir(policies.sparkSession, "feature_values")
    counted.repartitionByRange(*GROUP, "number", "label").withColumn("span", F.spark_partition_id()).write.parquet(path)
    values = policies.sparkSession.read.parquet(path)

    spans = values.groupBy(*GROUP, "span").agg(*[F.sum(c).alias(c) for c in ("delivered", "p", "q")])
    earlier = Window.partitionBy(*GROUP).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*GROUP)
    spans = spans.select(
        *GROUP, "span", F.coalesce(F.sum("p").over(earlier), F.lit(0)).alias("p_before"),
        F.coalesce(F.sum("q").over(earlier), F.lit(0)).alias("q_before"), F.sum("p").over(whole).alias("n_policies"),
        F.sum("q").over(whole).alias("n_quotes"), F.sum("delivered").over(whole).alias("delivered"))

    upto = Window.partitionBy(*GROUP, "span").orderBy("number", "label").rowsBetween(Window.unboundedPreceding, 0)
    p_upto, q_upto = F.col("p_before") + F.sum("p").over(upto), F.col("q_before") + F.sum("q").over(upto)
    n_p, n_q = F.col("n_policies"), F.col("n_quotes")
    number = ~F.col("feature").isin(POLICY_CATEGORICALS)
    judged = values.drop("delivered").join(spans.where("delivered > 0"), [*GROUP, "span"]).select(
        *GROUP, "n_policies", "n_quotes", "p", "q", p_upto.alias("p_upto"), q_upto.alias("q_upto"))
    outside = (F.col("p") == 0) & (~number | (F.col("p_upto") == 0) | (F.col("p_upto") == n_p))
    gap = lambda p, q: F.abs(F.try_divide(F.col(p), n_p) - F.try_divide(F.col(q), n_q))
    return judged.groupBy(*GROUP, "n_policies", "n_quotes").agg(
        F.max(gap("p_upto", "q_upto")).alias("greatest"), (F.sum(gap("p", "q")) / 2).alias("half"),
        F.sum(F.when(outside, F.col("q")).otherwise(0)).alias("new")).select(
        *GROUP, "n_policies", "n_quotes", F.when(number, F.col("greatest")).otherwise(F.col("half")).alias("distance"),
        F.when(n_p > 0, F.try_divide(F.col("new"), n_q)).alias("unseen"))


def quote_drift_by_feature(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Distance between priceable quote requests and the policies with a premium, per segment and model feature."""
    quotes = quote_features(load_quotes(spark, data_dir), as_of).where("error is null")
    return feature_drift(labelled_policies(spark, data_dir), quotes)
