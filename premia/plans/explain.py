"""Explanation jobs: which features the trained tree models rely on.

Importances are read from the fitted models (MLlib's normalised impurity
gain) or counted from the saved tree structure, named through each model's own
preprocessor, and rolled up to their source columns through the recorded
source of every slot, never through name prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.operators.preprocess import PreprocessorModel
from premia.plans import training as tr
from premia.presets import POLICY_NUMERICS

IMPORTANCE_SCHEMA = "scope string, slot int, slot_name string, source string, importance double"


def scope_importances(scope, name: str | None = None) -> list[tuple]:
    imp = scope.model.featureImportances.toArray()
    return [(name or scope.name, i, n, s, float(imp[i]) if i < len(imp) else 0.0)
            for i, n, s in scope.preprocessor.slot_names()]


def feature_importances(spark: SparkSession, data_dir: str, rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """(scope, slot, slot_name, source, importance) for each segment model and the pooled model."""
    scopes = tr.segment_price_models(spark, data_dir, rounds)
    pooled = tr.pooled_price_model(spark, data_dir, rounds)
    rows = [r for s in scopes for r in scope_importances(s)] + scope_importances(pooled, "pooled")
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """(scope, slot, slot_name, splits): internal nodes per slot, read from the saved tree data."""
    frames = []
    for m in spark.read.parquet(f"{root}/manifest").collect():
        names = spark.createDataFrame(
            [(m.scope, i, n) for i, n, _ in PreprocessorModel.load(m.preprocessor).slot_names()],
            "scope string, slot int, slot_name string")
        nodes = spark.read.parquet(f"{m.model}/data")
        counts = (nodes.where(F.col("nodeData.leftChild") >= 0)
                  .groupBy(F.col("nodeData.split.featureIndex").alias("slot")).agg(F.count(F.lit(1)).alias("splits")))
        frames.append(names.join(counts, "slot", "left").select(
            "scope", "slot", "slot_name", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_count_importances(spark: SparkSession, data_dir: str, rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """Splits per slot of each per-segment leaf-limited boosted model."""
    tr.leaf_limited_by_segment(spark, data_dir, rounds)
    params = tr.with_rounds(tr.LEAF_LIMITED_BOOSTING, rounds)
    return split_counts(spark, tr._model_root(spark, data_dir, "leaf_limited_segment", params))


def rollup(importances: DataFrame) -> DataFrame:
    """Sum slot importances per (scope, recorded source column)."""
    return importances.groupBy("scope", "source").agg(F.sum("importance").alias("importance"))


def rollup_importances(spark: SparkSession, data_dir: str, rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """One importance per scope and original feature."""
    return rollup(feature_importances(spark, data_dir, rounds))


def _rank(df: DataFrame, part: list[str]) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.col("importance").desc(), F.col("source").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def importances_by_segment(spark: SparkSession, data_dir: str, rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """Rolled-up importances of each segment's model, ranked within the segment."""
    r = rollup_importances(spark, data_dir, rounds).where(F.col("scope") != "pooled")
    return _rank(r, ["scope"]).select("scope", "source", "importance", "rank")


def rank_importances(spark: SparkSession, data_dir: str, rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """Pooled model's features ranked together, numerics alone and categoricals alone."""
    r = rollup_importances(spark, data_dir, rounds).where(F.col("scope") == "pooled")
    is_num = F.col("source").isin(POLICY_NUMERICS)
    stacked = r.select("source", "importance", F.explode(F.array(
        F.lit("all"), F.when(is_num, F.lit("numeric")).otherwise(F.lit("categorical")))).alias("ranking"))
    return _rank(stacked, ["ranking"]).select("ranking", "source", "importance", "rank")


def validation_curve(spark: SparkSession, data_dir: str, rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """Held-out rmse of the pooled leaf-limited model truncated after each boosting round."""
    scope, split = tr.leaf_limited_pooled(spark, data_dir, rounds)
    test = scope.with_features(split.where(F.col("is_test"))).select(
        "features", F.col("Premium").cast("double").alias("label"))
    losses = scope.model.evaluateEachIteration(test, "squared")
    rows = [(i + 1, float(v) ** 0.5) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "round int, rmse double")
