"""Counting the tokens of each document in flat token files.

Such a file is one run of fixed-width token ids without any index; an id that
no text holds ends each document.  Files are read in blocks, all in parallel.
Each block finds its end ids with one vectorised comparison.  A scan over the
blocks' first document starts then closes the documents that cross blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.llm.tables import written

BLOCK_TOKENS = 1 << 21


def _opened(uri: str):
    """A random-access file by its Hadoop-style URI (file:/x, hdfs://..., s3://...) or local path."""
    store, path = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return store.open_input_file(path)


def document_starts(blocks: DataFrame, end_id: int, dtype: str, lead: int, block_tokens: int) -> DataFrame:
    """Per block (path, block, tokens): where documents start in it, and the first ``lead`` ids of each."""
    width = np.dtype(dtype).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, tokens in zip(*[c.to_pylist() for c in batch.columns]):
                first = block * block_tokens
                size = min(block_tokens, tokens - first)
                with _opened(path) as file:
                    # One id before the block tells whether a document starts with it.
                    back = 1 if first else 0
                    data = file.read_at((back + size + lead) * width, (first - back) * width)
                ids = np.frombuffer(data, dtype)
                at = np.flatnonzero(ids[:back + size - 1 if back else size - 1] == end_id) + 1
                if not first:
                    at = np.r_[0, at]
                heads = [ids[i:i + lead].tolist() for i in at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([tokens], pa.int64()),
                     pa.array([at + first - back], pa.list_(pa.int64())), pa.array([heads], pa.list_(pa.list_(pa.int64())))],
                    names=["path", "block", "tokens", "starts", "heads"])

    return blocks.mapInArrow(scan, "path string, block long, tokens long, starts array<long>, heads array<array<long>>")


def token_counts(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", lead: int = 0,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per document in the flat token files below ``path``: file, position, start, n_tokens, head.

    position numbers a file's documents from 0, start is the document's first
    token in the file, n_tokens includes its end id, and head has its first
    ``lead`` ids.  Tokens after the last end id are a document without one.  An
    empty file has no documents.  A file's length must be a multiple of the
    width of ``dtype``.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).select(
        "path", F.floor(F.col("length") / width).cast("long").alias("tokens")).where("tokens > 0")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))).alias(
        "block"), "tokens")
    spread = blocks.repartition(spark.sparkContext.defaultParallelism * 4)
    found = written(document_starts(spread, end_id, dtype, lead, block_tokens), "document-starts")
    # The scan over a file's blocks sees a few numbers of each; the starts themselves stay where they are.
    order = Window.partitionBy("path").orderBy("block")
    after = F.min("first").over(order.rowsBetween(1, Window.unboundedFollowing))
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    seams = written(found.select("path", "block", "tokens", F.get("starts", F.lit(0)).alias("first"), F.size("starts").alias("n"))
                    .select("path", "block", F.coalesce(after, "tokens").alias("after"), before.alias("before")), "block-seams")
    stitched = found.join(seams, ["path", "block"])
    return stitched.select("path", "starts", "after", "before", "heads", F.posexplode("starts").alias("i", "start")).select(
        F.col("path").alias("file"), (F.col("before") + F.col("i")).alias("position"), "start",
        (F.coalesce(F.get("starts", F.col("i") + 1), "after") - F.col("start")).alias("n_tokens"),
        F.get("heads", F.col("i")).alias("head"))
