"""Mixing sources to target weights by repeating documents.

Each source gets a target number of words; target over size is its repetition
rate.  A document is taken floor(rate) times, and once more with a probability
equal to the fraction, drawn from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.llm.tables import documents, written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SEED = 17


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The targets share ``total`` times all sizes by weight.  Weights repeat over
    the sources in code point order, null last.  No target exceeds ``most``
    times its source's size; what is cut off goes to the other sources by
    weight.  That ends with ``level * weight`` for every source not cut, and
    the level is the largest one that a prefix of the sources, in the order in
    which they reach their limit, leaves for the rest.
    """
    known = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * float(most)
    weighed = known.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                       (place % len(weights) + 1).cast("int"))).withColumn("_limit", limit)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * float(total) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    levels = weighed.withColumn("_level", left / F.sum("_weight").over(onward))
    level = F.max("_level").over(every)
    return levels.select("source", "source_size", F.least("_limit", level * F.col("_weight")).alias("target"))


def copies(key: Column, target: Column, size: Column) -> Column:
    """How often a document is taken: floor(rate), and one more if its draw falls below the fraction."""
    rate = F.when(size > 0, target / size).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key), 11) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, key) of every row; key stands for the row in draws."""
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text").alias("key"))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per row of ``docs`` (doc_id, source, text): doc_id, size, source_size, target, taken.

    size counts words (0 for a null text), target is the row's source's, taken
    the words that the mix takes of the row, repeats counted.  A null source is
    a source like others; one without words has target 0 and gives none.  Rows
    that are equal in doc_id and text are taken equally often.
    """
    rows = written(measured(docs), "sizes")
    targets = written(source_targets(rows, weights, total, most), "targets").withColumnRenamed("source", "of")
    return rows.join(targets, rows["source"].eqNullSafe(targets["of"])).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies(F.col("key"), F.col("target"), F.col("source_size"))).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, in the same columns."""
    targets = written(source_targets(measured(docs).select("source", "size"), weights, total, most), "targets").select(
        F.col("source").alias("__of"), F.col("source_size").alias("__size"), F.col("target").alias("__target"))
    taken = copies(F.xxhash64(docs["doc_id"], docs["text"]), F.col("__target"), F.col("__size"))
    return docs.join(targets, docs["source"].cast("string").eqNullSafe(targets["__of"])).select(
        *[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), taken)).alias("__copy")).drop("__copy")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that their sources share 150% of the words by weights 3, 1, 2."""
    return mixture(documents(spark, folder))
