"""Token ids of documents in ORC files.

One row per document, in ascending doc_id order over all files.  ORC packs the
ids of a stripe with integer run-length encoding; row indexes and Bloom filters
on doc_id let readers skip what they do not ask for, and stripes are read in
parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.llm.tables import documents, written
from premia.session import run_dir

END_ID = 2
#: Texts encoded at once; bounds what a task holds.
BATCH_TEXTS = 200
#: Pieces of text remembered by a worker, and as many again that were not met lately.
KNOWN_PIECES = 300_000
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII characters but letters, apostrophes (which may join letters) and "<" (which may begin a special token).
SIGNS = r"!-&(-;=-@\[-`{-~"
#: A run of letters, a run of signs, or all the rest of a word with other characters in it.
PIECE = re.compile(f"[{LETTERS}{SIGNS}]*+[^ \n{LETTERS}{SIGNS}][^ \n]*|[{LETTERS}]+|[{SIGNS}]+")


class PieceIds(dict):
    """Packed token ids of pieces of text, encoded when they are first asked for."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self[piece] = ids
        return ids

    def forget(self) -> None:
        """Let go of pieces not asked for since the last time that there were too many."""
        if len(self) > KNOWN_PIECES:
            self.older = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    For tokenizers that drop white space and never join characters across it,
    nor letters and other signs except for apostrophes, such as those with word
    ends; there a piece's ids are the same in every text.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known = PieceIds(self.tokenizer)

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids of a text without special tokens; a null text is empty."""
        self.known.forget()
        return np.frombuffer(b"".join(map(self.known.__getitem__, PIECE.findall(text or ""))), "<u4")


def worker_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this Python worker, with all that it remembers from earlier tasks.

    Every task gets this package's functions anew, so the encoder is kept at a
    module that stays imported as long as the worker lives.
    """
    import tokenizers

    kept = getattr(tokenizers, "_worker_encoder", None)
    if kept is None or kept.vocabulary != vocabulary:
        kept = tokenizers._worker_encoder = WordEncoder(vocabulary)
    return kept


def encoded(rows: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, part, ids) from rows of (doc_id, part, text); ``vocabulary`` is the text of a tokenizer file.

    A null text is empty.  ``end_id`` follows the ids of every document.
    """
    held = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(held.value)
        for batch in batches:
            for start in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                found = [np.r_[encoder.ids(text), np.uint32(end_id)].view(np.int32) for text in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(found, pa.list_(pa.int32()))],
                    names=["doc_id", "part", "ids"])

    return rows.mapInArrow(encode, "doc_id long, part int, ids array<int>")


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ``path``; ``part`` numbers the files in doc_id order."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    ranged = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    rows = ranged.sortWithinPartitions("doc_id").select("doc_id", F.spark_partition_id().alias("part"), "text")
    encoded(rows, vocabulary, end_id).write.option("orc.bloom.filter.columns", "doc_id").option(
        "orc.create.index", "true").option("orc.row.index.stride", "1000").orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, part, ids); with ``doc_ids``, their rows alone, by way of the files' indexes."""
    rows = spark.read.schema("doc_id long, part int, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it.  ids_crc32 is the unsigned
    CRC-32 of the ids as little-endian unsigned 32-bit integers.  Rows without
    a doc_id come first; rows that share one follow each other.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            edges, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(edges), pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "part", "n_tokens", "ids_crc32"])

    rows = written(tokens.select("doc_id", "part", "ids").mapInArrow(
        digest, "doc_id long, part int, n_tokens long, ids_crc32 long"), "token-digests")
    before = lambda over: F.coalesce(F.sum("n_tokens").over(over.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", before(Window.orderBy("part")).alias("offset"))
    within = before(Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32"))
    return rows.withColumn("within", within).join(parts, "part").select(
        "doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all documents, store their ids, and describe them from the files.

    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = run_dir(spark, "tokens")
    write_tokens(documents(spark, folder),
                 tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return token_digests(read_tokens(spark, path))
