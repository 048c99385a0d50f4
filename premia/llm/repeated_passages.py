"""Removing passages that a corpus repeats across documents.

A passage is a window of consecutive words.  A word goes when a window that
covers it also starts in a document of smaller doc_id.  Windows are found level
by level: those repeated at one length alone are extended to twice that length,
until the wanted length is reached or no candidate is left.

The first level looks at half a window (25 words for one of 50).  Of the halves
inside each wanted window only the one with the least hash is counted; equal
windows choose the same one, so none is missed and one half in thirteen moves.
Documents with equal words take part once, as the one of least doc_id.

Windows are told apart by 64-bit hashes of their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.tables import among, documents, written
from premia.llm.words import joined_hashes, texts, window_hashes, word_hashes

FIRST_LEVEL = 50


def levels(length: int) -> list[int]:
    """Window lengths from the first one matched in full up to ``length``, each at most twice the one before."""
    sizes = [length]
    while sizes[0] > FIRST_LEVEL:
        sizes.insert(0, -(-sizes[0] // 2))
    return sizes


def least_of_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The least value of every run of ``length`` values."""
    have = 1
    while have < length:
        step = min(have, length - have)
        values = np.minimum(values[: max(0, len(values) - step)], values[step:])
        have += step
    return values


def halves_and_anchors(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all half windows, and for every whole window the least hash among its halves."""
    half = -(-length // 2)
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    halves = window_hashes(word_hashes(words), half)
    return halves, least_of_runs(halves, length - half + 1)


def _list(values: list, kind: pa.DataType) -> pa.Array:
    return pa.array(values, pa.list_(kind))


def outlines(docs: DataFrame, length: int) -> DataFrame:
    """Per row: number of words, SHA-256 of the words joined by blanks, and the anchors of its windows."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, marks, anchors = [], [], []
            for text in texts(batch.column(1)):
                words = text.split()
                counts.append(len(words))
                marks.append(hashlib.sha256(b" ".join(words)).digest())
                anchors.append(np.unique(halves_and_anchors(words, length)[1]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(marks, pa.binary()), _list(anchors, pa.int64())],
                names=["doc_id", "n_words", "words_sha", "anchors"])

    return docs.mapInArrow(outline, "doc_id long, n_words long, words_sha binary, anchors array<long>")


def suspects(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text, starts, windows): the windows whose anchor is among the row's repeated ``anchors``."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, windows = [], []
            for text, anchors in zip(texts(batch.column(1)), batch.column(2)):
                halves, least = halves_and_anchors(text.split(), length)
                at = np.flatnonzero(np.isin(least.view(np.int64), anchors.values.to_numpy()))
                starts.append(at.astype(np.int32))
                windows.append(joined_hashes(halves[at], halves[at + length // 2]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _list(starts, pa.int32()), _list(windows, pa.int64())],
                names=["doc_id", "text", "starts", "windows"])

    return docs.mapInArrow(extend, "doc_id long, text string, starts array<int>, windows array<long>")


def _doubled(found: DataFrame, size: int, longer: int) -> DataFrame:
    """Windows of length ``longer`` whose first and last ``size`` words are both repeated windows."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, windows = [], []
            for at, hashes, again in zip(batch.column(2), batch.column(3), batch.column(4)):
                at, hashes = at.values.to_numpy(), hashes.values.to_numpy()
                alive = np.isin(hashes, again.values.to_numpy())
                at, hashes = at[alive], hashes[alive].view(np.uint64)
                _, first, last = np.intersect1d(at + (longer - size), at, assume_unique=True, return_indices=True)
                starts.append(at[first])
                windows.append(joined_hashes(hashes[first], hashes[last]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _list(starts, pa.int32()), _list(windows, pa.int64())],
                names=["doc_id", "text", "starts", "windows"])

    return found.mapInArrow(extend, "doc_id long, text string, starts array<int>, windows array<long>")


def _repeats(found: DataFrame, later_only: bool) -> DataFrame:
    """(doc_id, again): each document's windows that other documents have too; with ``later_only``, smaller ones."""
    windows = found.select("doc_id", F.explode(F.array_distinct("windows")).alias("window"))
    shared = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").select("window", "first")
    both = windows.join(shared, "window")
    return (both.where("doc_id > first") if later_only else both).groupBy("doc_id").agg(
        F.collect_list("window").alias("again"))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alls, removed, texts_left = [], [], []
            for text, at, hashes, again in zip(texts(batch.column(1)), *[batch.column(i) for i in (2, 3, 4)]):
                words = text.split()
                gone = at.values.to_numpy()[np.isin(hashes.values.to_numpy(), again.values.to_numpy())]
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, gone, 1)
                np.add.at(edges, gone + length, -1)
                stay = np.cumsum(edges[:-1]) == 0
                alls.append(hashlib.sha256(b" ".join(words)).digest())
                removed.append(int(len(words) - stay.sum()))
                texts_left.append(b" ".join([words[i] for i in np.flatnonzero(stay)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(alls, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(texts_left, pa.binary()).cast(pa.string())],
                names=["doc_id", "words_sha", "n_removed", "kept_text"])
    return cut


def shortened(docs: DataFrame, length: int = 50) -> tuple[DataFrame, DataFrame]:
    """Outlines of all rows, and the rows that lose words to earlier documents.

    The first table has doc_id, n_words, words_sha and ``first_id``, the least
    doc_id with the same words when there are enough for a window.  The second
    has doc_id, words_sha, n_removed and kept_text for documents that are no
    full copies.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sizes = levels(length)
    outlined = written(outlines(rows, sizes[0]), "outlines")
    able = outlined.where(f"doc_id is not null and n_words >= {length}")
    firsts = able.groupBy("words_sha").agg(F.min("doc_id").alias("first_id"))
    marked = written(outlined.join(firsts, "words_sha", "left"), "first-copies")
    anchors = marked.where("doc_id = first_id").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where(
        "low < high").select("anchor")
    reach = written(anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")),
                    "repeated-halves")
    found = written(suspects(among(rows, reach.select("doc_id")).join(reach, "doc_id").select("doc_id", "text", "anchors"), sizes[0])
                    .where("size(starts) > 0"), "suspects")
    for size, longer in zip(sizes, sizes[1:]):
        alive = found.join(_repeats(found, later_only=False), "doc_id")
        found = written(_doubled(alive.select("doc_id", "text", "starts", "windows", "again"), size, longer)
                        .where("size(starts) > 0"), "suspects")
        if found.isEmpty():
            break
    hit = found.join(_repeats(found, later_only=True), "doc_id").select("doc_id", "text", "starts", "windows", "again")
    return marked.drop("anchors"), hit.mapInArrow(
        _cut(length), "doc_id long, words_sha binary, n_removed long, kept_text string")


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept_sha256.

    kept_sha256 is the lowercase hex SHA-256 of the words that stay, joined by
    blanks.  Words are separated by blanks and the control characters from tab
    to carriage return, and compared unchanged.  Null and blank texts have no
    words.  Rows that share a doc_id do not shorten each other; a row without a
    doc_id neither loses words nor takes any.  Other columns are ignored.
    """
    rows, cut = shortened(docs, length)
    cut = written(cut.select("doc_id", "words_sha", "n_removed", F.sha2("kept_text", 256).alias("kept")).distinct(),
                  "shortened")
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    return rows.join(cut, ["doc_id", "words_sha"], "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(
            F.coalesce("kept", F.lower(F.hex("words_sha")))).alias("kept_sha256"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 50 words stay in their first document alone."""
    return without_repeated_passages(documents(spark, folder), length=50)
