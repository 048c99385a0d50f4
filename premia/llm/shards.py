"""Shards of nearly equal size by histogram sort.

Every row has a key; shards are key ranges.  The boundaries are found by
counting: one aggregation gives the exact bytes in each of 4096 key ranges, the
next ones split only those ranges in which a boundary lies, until each boundary
is as near to its place as asked.  Then every row moves once, to its shard.

The key starts with the text's checksum, so equal texts stand side by side, and
ends with a hash of the doc_id, so even a third of all rows with one text spread
over as many shards as their size needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.llm.tables import documents, written

SHARDS = 24
KEY_BITS = 63
STEP_BITS = 12
#: Bytes that a row needs besides its text.
ROW_BYTES = 8
#: Rows numbered together, on average.
RUN_ROWS = 5_000


def text_checksum(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 text; 0 for a null one."""
    return F.coalesce(F.crc32(text.cast("string").cast("binary")), F.lit(0)).cast("long")


def row_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text.cast("string")), F.lit(0)) + ROW_BYTES).cast("long")


def row_key(text: Column, doc_id: Column) -> Column:
    return F.shiftleft(text_checksum(text), 31).bitwiseOR(F.xxhash64(doc_id).bitwiseAND((1 << 31) - 1))


def boundaries(rows: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The keys at which shards 1, 2, ... begin, for rows of (key, size).

    A boundary is off by at most ``tolerance`` of a shard, or by the part of a
    single row that reaches over it.  Rows of equal key stay together.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    found: dict[int, int] = {}
    open_at = {i: (0, 0) for i in range(len(goals))}  # boundary -> (key range, bytes before it)
    shift = KEY_BITS
    while open_at:
        wide, shift = shift, max(0, shift - STEP_BITS)
        inside = rows if wide == KEY_BITS else rows.where(
            F.shiftright("key", wide).isin(sorted({at for at, _ in open_at.values()})))
        counts = inside.groupBy(F.shiftright("key", shift).alias("at")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
        ranges: dict[int, list] = {}
        for row in sorted(counts):
            ranges.setdefault(row["at"] >> (wide - shift), []).append(row)
        still = {}
        for i, (at, before) in open_at.items():
            for row in ranges.get(at, []):
                if before + row["size"] >= goals[i]:
                    short, over = goals[i] - before, before + row["size"] - goals[i]
                    if min(short, over) <= tolerance * total / shards or row["n"] == 1 or shift == 0:
                        found[i] = (row["at"] + (over < short)) << shift
                    else:
                        still[i] = (row["at"], before)
                    break
                before += row["size"]
            else:
                found[i] = 0
        open_at = still
    return sorted(found.values())


def shard_of(key: Column, starts: list[int]) -> Column:
    return sum(((key >= F.lit(s)).cast("int") for s in starts), F.lit(0))


def numbered(rows: DataFrame, count: int, shards: int) -> DataFrame:
    """``rows`` (with __shard and __key) plus __slot: positions from 0 without gaps within each shard.

    Each shard is numbered in runs of some thousand rows, which start where the
    rows of the runs before them end.
    """
    runs = max(1, -(-count // (shards * RUN_ROWS)))
    rows = rows.withColumn("__run", F.pmod(F.xxhash64("__key"), F.lit(runs)).cast("int"))
    sizes = rows.groupBy("__shard", "__run").count()
    before = Window.partitionBy("__shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(sizes.select(F.col("__shard").alias("__s"), F.col("__run").alias("__r"),
                                   F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset")), "run-offsets")
    within = F.row_number().over(Window.partitionBy("__shard", "__run").orderBy("__key")) - 1
    placed = rows.withColumn("__within", within)
    return placed.join(offsets, (placed["__shard"] == offsets["__s"]) & (placed["__run"] == offsets["__r"])).withColumn(
        "__slot", F.col("__offset") + F.col("__within")).drop("__s", "__r", "__offset", "__within", "__run")


def shard_table(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, law, shard, slot, grown_shard.

    size is the text's UTF-8 bytes plus 8.  Null texts have no bytes and
    checksum 0.  law is ``bytes``: the shards' sizes are nearly equal.  slot
    numbers a shard's rows from 0.  grown_shard is null: with another number of
    shards all boundaries move.  Rows equal in doc_id and text share a shard.
    """
    rows = written(docs.select("doc_id", row_size(F.col("text")).alias("size"),
                               text_checksum(F.col("text")).alias("text_crc32"),
                               row_key(F.col("text"), F.col("doc_id")).alias("key")), "shard-keys")
    starts = boundaries(rows, shards)
    placed = numbered(rows.withColumn("__shard", shard_of(F.col("key"), starts)).withColumnRenamed("key", "__key"),
                      rows.count(), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("__shard").alias("shard"),
                         F.col("__slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the columns shard and slot, which replace any of these names; each row moves once."""
    rows = docs.drop("shard", "slot").withColumn("__key", row_key(F.col("text"), F.col("doc_id")))
    keys = written(rows.select(F.col("__key").alias("key"), row_size(F.col("text")).alias("size")), "shard-keys")
    placed = numbered(rows.withColumn("__shard", shard_of(F.col("__key"), boundaries(keys, shards))), keys.count(), shards)
    return placed.select(*[placed[c] for c in docs.columns if c not in ("shard", "slot")],
                         F.col("__shard").alias("shard"), F.col("__slot").cast("long").alias("slot"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_table(documents(spark, folder))
