"""Random forests in separately saved parts, for trees that grow as deep as the data let them.

A tree that is split down to single rows grows with the rows that it learns from, and
Spark's driver holds every tree of a model.  So the rows are dealt into shares of
bounded size and each part of the forest learns from one share (pasting, Breiman, 1999).
Parts are fitted, saved and scored one after the other: only one is in memory at a time.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.operators.preprocess import PreprocessorModel
from premia.operators.trees import fit_scope
from premia.presets import ForestParams
from premia.session import run_dir
from premia.sources.model_store import load_scopes, save_scopes

#: Rows that a part learns from at most, but for the unevenness of a hash; a tree has at most twice as many nodes.
ROWS_PER_PART = 1_000_000


def fit_forest_parts(rows: DataFrame, key: str, pre: PreprocessorModel, params: ForestParams, label: str, root: str,
                     rows_per_part: int = ROWS_PER_PART) -> None:
    """Fit and save a forest of at least ``params.trees`` trees below ``root``, the list of its parts last.

    All rows are used: there are as many parts as the rows need, with equally many trees.
    Rows with equal keys learn together.
    """
    spark = rows.sparkSession
    parts = max(1, math.ceil(rows.count() / rows_per_part))
    per_part, shares = replace(params, trees=math.ceil(params.trees / parts)), run_dir(spark, "forest_shares")
    share = F.pmod(F.xxhash64(F.lit("share"), key), F.lit(parts)).cast("int")
    rows.withColumn("share", share).repartition("share", F.pmod(F.xxhash64(key), F.lit(16))).write.parquet(
        shares, partitionBy="share")
    stored, saved = spark.read.parquet(shares), []
    for r in stored.select("share").distinct().orderBy("share").collect():
        scope = fit_scope(f"part-{r.share}", stored.where(F.col("share") == r.share), pre,
                          replace(per_part, seed=params.seed + r.share), label)
        save_scopes(spark, [scope], f"{root}/part={r.share}")
        saved.append((r.share, f"{root}/part={r.share}"))
    spark.createDataFrame(saved, "part int, folder string").coalesce(1).write.parquet(f"{root}/parts")


def score_forest_parts(rows: DataFrame, root: str, keep: list[str]) -> DataFrame:
    """(keep..., prediction): the mean over the parts, which have equally many trees.

    Rows with a category that the preprocessor has not seen are left out.
    """
    spark = rows.sparkSession
    folders = [r.folder for r in spark.read.parquet(f"{root}/parts").orderBy("part").collect()]
    scored, path = rows.withColumn("_sum", F.lit(0.0)), run_dir(spark, "forest_scores")
    for i, folder in enumerate(folders):
        # Written after each part, so that the next one replaces its model in memory.
        scope = load_scopes(spark, folder)[0]
        scope.score(scored, [*rows.columns, "_sum"]).withColumn("_sum", F.col("_sum") + F.col("prediction")).drop(
            "prediction").write.parquet(f"{path}/{i}")
        scored = spark.read.parquet(f"{path}/{i}")
    return scored.select(*keep, (F.col("_sum") / len(folders)).alias("prediction"))
