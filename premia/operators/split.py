"""Reproducible train/test splits and per-epoch mini-batch assignment.

Both depend only on a seed and the row key (through a 64-bit hash), never on
row order, partitioning or cluster size.

Batches come from positions that are numbered once.  Every epoch puts them in
another order with a keyed permutation, a Feistel network that each row can
compute on its own, so further epochs need no shuffle.

The exact split takes ceil(test * n) keys with the smallest hashes in each
group.  Instead of ranking a whole group in one task, keys are bucketed by the
top bits of their hash (an order-preserving bucketing): bucket counts give
every bucket its offset, buckets wholly below the cut are test, buckets wholly
above are train, and only the one boundary bucket per group is ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premia.operators.smalltables import checked_broadcast, join_null_safe
from premia.workers import send_by_value

BUCKET_BITS = 12
#: Buckets of all shards together when keys are numbered; few enough to look up in every task.
NUMBERING_BUCKETS = 1 << 16
#: Buckets of each group when the rows of a few groups are numbered.
BUCKETS_PER_GROUP = 1 << 13
FEISTEL_ROUNDS = 6


def key_hash(key: str, seed: int, *salt) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.lit(s) for s in salt], F.col(key))


def holdout_split(df: DataFrame, key: str, test: float = 0.2, seed: int = 42, by: str | None = None,
                  out: str = "is_test") -> DataFrame:
    """``df`` plus a boolean ``out``: exactly ceil(test * n) rows per group are test rows."""
    g = [by] if by else ["_grp"]
    keyed = df.withColumn("_h", key_hash(key, seed))
    if not by:
        keyed = keyed.withColumn("_grp", F.lit(0))
    keyed = keyed.withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    counts = keyed.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *g, "_b", "_c",
        F.coalesce(F.sum("_c").over(w_before), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(*g)).alias("_n"),
    ).withColumn("_k", F.ceil(F.col("_n") * F.lit(test)).cast("long"))
    counts = checked_broadcast(counts)
    j = join_null_safe(keyed, counts, g + ["_b"])
    below = F.col("_before") + F.col("_c") <= F.col("_k")
    above = F.col("_before") >= F.col("_k")
    decided = j.where(below | above).withColumn(out, below)
    boundary = j.where(~(below | above))
    rank = F.row_number().over(Window.partitionBy(*g, "_b").orderBy("_h", key))
    boundary = boundary.withColumn(out, rank <= F.col("_k") - F.col("_before"))
    result = decided.unionByName(boundary)
    drop = ["_h", "_b", "_c", "_before", "_n", "_k"] + ([] if by else ["_grp"])
    return result.drop(*drop)


def numbered_within(df: DataFrame, key: str, group: str, buckets: int, seed: int) -> DataFrame:
    """``df`` with ``number``, a seeded place among the rows of the group, from 0 without gaps, and ``n``, their number.

    Keys are ranked only within buckets of their hash; bucket counts give each bucket its offset.
    ``group`` must not be null.
    """
    hashed = df.withColumn("_o", key_hash(key, seed, "number")).withColumn("_b", F.pmod(F.col("_o"), F.lit(buckets)))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = checked_broadcast(hashed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c")).select(
        group, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"), F.sum("_c").over(whole).alias("n")))
    rank = F.row_number().over(Window.partitionBy(group, "_b").orderBy("_o", key))
    return hashed.join(counts, [group, "_b"]).select(*df.columns, (F.col("_before") + rank - 1).alias("number"), "n")


def numbered(df: DataFrame, key: str, shards: int, seed: int) -> DataFrame:
    """(key, shard, number, n): each key's shard, its number there from 0 without gaps, and the shard's size."""
    sharded = df.select(key, F.pmod(key_hash(key, seed), F.lit(shards)).cast("int").alias("shard"))
    return numbered_within(sharded, key, "shard", max(1, NUMBERING_BUCKETS // shards), seed)


def with_folds(df: DataFrame, key: str, by: str, folds: int, seed: int = 42) -> DataFrame:
    """``df`` with ``fold``, 1 to ``folds``: each group is dealt into folds whose sizes differ by at most one."""
    dealt = numbered_within(df, key, by, BUCKETS_PER_GROUP, seed)
    return dealt.select(*df.columns, (F.col("number") % folds + 1).cast("int").alias("fold"))


def permuted(number: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Each number's place in a permutation of 0 to n - 1 that the seed picks.

    A number is a pair of digits, in turn shifted by a hash of the other one.
    The pairs reach slightly beyond n; numbers that end there go on (cycle
    walking, Black and Rogaway, 2002), which keeps the mapping one to one.
    """
    n, seed, place = n.astype(np.uint64), seed.astype(np.uint64), number.astype(np.uint64)
    high = np.ceil(np.sqrt(n)).astype(np.uint64)
    low = (n + high - np.uint64(1)) // high
    shift = lambda digit, seed, step: pd.util.hash_array(digit + pd.util.hash_array(seed + np.uint64(step), categorize=False),
                                                         categorize=False)
    left = np.arange(len(place))
    while len(left):
        h, w, s = high[left], low[left], seed[left]
        a, b = place[left] // w, place[left] % w
        for step in range(0, FEISTEL_ROUNDS, 2):
            a = (a + shift(b, s, step) % h) % h
            b = (b + shift(a, s, step + 1) % w) % w
        place[left] = a * w + b
        left = left[place[left] >= n[left]]
    return place.astype(np.int64)


def epoch_batches(df: DataFrame, key: str, epochs: int = 10, shards: int = 8, size: int = 64,
                  seed: int = 42) -> DataFrame:
    """One row per key and epoch: its shard (fixed), its position in a seeded per-epoch order, its batch.

    A shard is the unit one training task works through, so ``shards`` should
    grow with the data to keep each shard within a task's memory.
    """
    send_by_value()

    @F.pandas_udf("long")
    def place(number: pd.Series, n: pd.Series, order: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), n.to_numpy(), order.to_numpy()))

    per_epoch = numbered(df, key, shards, seed).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    order = F.xxhash64(F.lit(seed), "epoch", "shard")
    positioned = per_epoch.withColumn("position", place("number", "n", order).cast("int"))
    return positioned.select(key, F.col("epoch").cast("int").alias("epoch"), "shard",
                             (F.col("position") / size).cast("int").alias("batch"), "position")
