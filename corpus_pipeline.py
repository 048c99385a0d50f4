"""A training corpus from raw documents, stage by stage.

Documents of poor quality go, then near-duplicates but one of each group, then
passages of the benchmark.  The rest is mixed to the sources' target weights and
dealt into shards of equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premia.llm.contamination import without_test_items
from premia.llm.mixture import mixed
from premia.llm.near_duplicates import without_near_duplicates
from premia.llm.quality_rules import of_good_quality
from premia.llm.shards import sharded
from premia.llm.tables import documents, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return of_good_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that repeat items of the benchmark."""
    return without_test_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights."""
    return mixed(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharded(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("source mixture", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each stage's result written before the next one reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
