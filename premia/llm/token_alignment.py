"""Links between the tokens that two tokenizers make of the same texts.

Each tokenization of a text is a token-byte incidence matrix A or B: a row per
token, a column per byte, and a one where the token covers the byte.  The product
A·Bᵀ has an entry for every two tokens that overlap; its value is the number of
bytes they share.  Where two tokens end together, both texts can be cut; the
pieces between the cuts are groups, and the product of the two token-group
matrices links all tokens of a group.

The matrices are in compressed rows, and products are formed row by row after
Gustavson (1978), for many texts at once: a text's bytes and groups have columns
of their own, so texts never meet.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.tables import documents, written

#: Characters of the texts aligned at once; a single text may be longer.
BLOCK_CHARS = 1 << 20
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level vocabularies split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Rows:
    """A sparse matrix in compressed rows: row i has ``columns`` and ``values`` from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.r_[0, np.cumsum(np.bincount(self.columns, minlength=self.width))]
        return Rows(starts, self.row_of_each()[order], self.values[order], len(self.starts) - 1)

    def times(self, other: Rows) -> Rows:
        """The product: row i combines the rows of ``other`` that row i's columns name."""
        lengths = np.diff(other.starts)[self.columns]
        rows = np.repeat(self.row_of_each(), lengths)
        taken = np.repeat(other.starts[self.columns] - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(rows))
        columns, values = other.columns[taken], np.repeat(self.values, lengths) * other.values[taken]
        steps, moves = np.diff(rows), np.diff(columns)
        if ((steps == 0) & (moves < 0)).any():
            order = np.lexsort((columns, rows))
            columns, values = columns[order], values[order]
            moves = np.diff(columns)
        new = np.flatnonzero(np.r_[True, (steps != 0) | (moves != 0)][:len(rows)])
        starts = np.r_[0, np.cumsum(np.bincount(rows[new], minlength=len(self.starts) - 1))]
        return Rows(starts, columns[new], np.add.reduceat(values, new) if len(new) else values, other.width)


def covering(sizes: np.ndarray) -> Rows:
    """Token-byte incidence of tokens that follow each other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return Rows(np.r_[0, ends], np.arange(total), np.ones(total, np.int64), total)


def belonging(groups: np.ndarray, n_groups: int) -> Rows:
    """Token-group incidence of tokens that lie in one group each."""
    return Rows(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int64), n_groups)


def byte_level_vocabulary(file_text: str) -> dict[bytes, int]:
    """Bytes and id of each ordinary token of a byte-level tokenizer file.

    These files spell bytes that print as themselves and all others, in order, as characters from U+0100.
    """
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printing]
    byte_of = {chr(byte): byte for byte in printing} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
    held = json.loads(file_text)
    special = {token["content"] for token in held["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in held["model"]["vocab"].items() if token not in special}


class TokenizerPair:
    """A byte-level vocabulary (A) and a piece model (B), applied to a space and the text."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        vocabulary = byte_level_vocabulary(byte_level)
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_bytes[i] = token
        b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                   for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.token_bytes = a_bytes, b_bytes
        self.sizes = [np.array(list(map(len, held)), np.int64) for held in self.token_bytes]
        self.spelled = {mark: np.array([f"{i}{mark}" for i in range(max(map(len, self.token_bytes)))], object) for mark in ",|;"}

    def tokens(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids of A and of B per text; none if the text is null or empty, or if either doesn't spell it out."""
        pieces = self.b.encode([text or "" for text in texts], num_threads=1)
        found = []
        for text, b in zip(texts, pieces):
            a, full = self.a.encode_ordinary(f" {text}") if text else [], f" {text}".encode()
            spelled = all(b"".join(map(held.__getitem__, ids)) == full for held, ids in zip(self.token_bytes, (a, b)))
            found.append((a, b) if text and spelled else ([], []))
        return found


@dataclass
class Alignment:
    """The tokens of several texts in a row, and how they are linked."""

    ids: tuple[np.ndarray, np.ndarray]
    #: Where each text's tokens begin, with the end of the last.
    edges: tuple[np.ndarray, np.ndarray]
    overlaps: Rows
    #: Places in A and B of each two tokens that end together.
    ends: tuple[np.ndarray, np.ndarray]
    #: The group of each token, counted over all texts.
    groups: tuple[np.ndarray, np.ndarray]

    def within_groups(self) -> Rows:
        """Links between all tokens of a group."""
        a, b = (belonging(groups, len(self.ends[0])) for groups in self.groups)
        return a.times(b.transposed())


def aligned(pair: TokenizerPair, texts: list[str | None]) -> Alignment:
    tokens = pair.tokens(texts)
    ids = tuple(np.fromiter(chain.from_iterable(both[side] for both in tokens), np.int64) for side in (0, 1))
    edges = tuple(np.cumsum([0, *[len(both[side]) for both in tokens]]) for side in (0, 1))
    a, b = (sizes[held] for sizes, held in zip(pair.sizes, ids))
    overlaps = covering(a).times(covering(b).transposed())
    rows, (a_ends, b_ends) = overlaps.row_of_each(), (np.cumsum(a), np.cumsum(b))
    together = a_ends[rows] == b_ends[overlaps.columns]
    ends = rows[together], overlaps.columns[together]
    groups = tuple(np.searchsorted(held, np.arange(len(i))) for held, i in zip(ends, ids))
    return Alignment(ids, edges, overlaps, ends, groups)


def group_digests(pair: TokenizerPair, found: Alignment) -> list[str]:
    """Per text, SHA-256 of its groups as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
    (a, b), (a_ends, b_ends), (a_groups, b_groups) = found.ids, found.ends, found.groups
    # A's tokens of a group come first, so each token moves on by the other side's tokens before it.
    a_places = np.arange(len(a)) + np.r_[0, b_ends + 1][a_groups]
    b_places = np.arange(len(b)) + (a_ends + 1)[b_groups]
    spelled = np.empty(len(a) + len(b), object)
    for ids, places, ends, last in ((a, a_places, a_ends, "|"), (b, b_places, b_ends, ";")):
        spelled[places] = pair.spelled[","][ids]
        spelled[places[ends]] = pair.spelled[last][ids[ends]]
    edges = found.edges[0] + found.edges[1]
    return [hashlib.sha256("".join(spelled[i:j])[:-1].encode()).hexdigest() if i < j else ""
            for i, j in zip(edges, edges[1:])]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """(ids, texts) of ``BLOCK_CHARS`` characters or one text."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for place, value in enumerate(batch.column(1)):
            text = value.as_py()
            if texts and size + len(text or "") > BLOCK_CHARS:
                yield batch.column(0).slice(start, len(texts)), texts
                texts, start, size = [], place, 0
            texts.append(text)
            size += len(text or "")
        if texts:
            yield batch.column(0).slice(start, len(texts)), texts


def with_pair(docs: DataFrame, folder: str | None, align, schema: str) -> DataFrame:
    """``align`` applied in tasks to (TokenizerPair, doc_ids, texts) of each block of ``docs``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_BPE), "rb") as b:
        held = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*held.value)
        for doc_ids, texts in blocks(batches):
            yield align(pair, doc_ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def token_links(docs: DataFrame, within_groups: bool = False, tokenizer_folder: str | None = None) -> DataFrame:
    """(doc_id, place_a, place_b, a, b, weight) per link of ``docs`` (doc_id, text).

    Links join tokens that overlap, with the number of shared bytes as weight, or
    all tokens of a group.  Places count from 0 in each text; a and b are ids.
    Texts without tokens have no links.
    """

    def align(pair: TokenizerPair, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        found = aligned(pair, texts)
        links = found.within_groups() if within_groups else found.overlaps
        a, b = links.row_of_each(), links.columns
        text = np.searchsorted(found.edges[0], a, "right") - 1
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(text)), *map(pa.array, (a - found.edges[0][text], b - found.edges[1][text],
                                                           found.ids[0][a], found.ids[1][b], links.values))],
            names=["doc_id", "place_a", "place_b", "a", "b", "weight"])

    return with_pair(docs, tokenizer_folder, align,
                     "doc_id long, place_a long, place_b long, a long, b long, weight long")


def end_links(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_a, n_b, n_groups, groups_sha256, pairs.

    ``pairs`` holds a number for each two tokens that end together, made of A's
    id in the upper and B's in the lower half.
    """

    def align(pair: TokenizerPair, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        found = aligned(pair, texts)
        packed = (found.ids[0][found.ends[0]] << 32) | found.ids[1][found.ends[1]]
        cuts = np.searchsorted(found.ends[0], found.edges[0])
        counts = [pa.array(np.diff(edges)) for edges in (*found.edges, cuts)]
        return pa.RecordBatch.from_arrays(
            [doc_ids, *counts, pa.array(group_digests(pair, found), pa.string()),
             pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(packed))],
            names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    return with_pair(docs, tokenizer_folder, align,
                     "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>")


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n): how often each pair of ids is linked in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], names=["pair", "n"])

    return links.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def alignment(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    n_links counts tokens that end together, count_sum adds up how often each
    one's pair of ids is linked in all texts, and n_best counts links whose pair is
    the commonest of its B id.  Texts that are null or empty, or that a tokenizer
    doesn't spell out in full, have zeros and an empty digest.

    The table of pair counts goes to every task.  Of two tokens that end together
    one ends with the other, so there are no more pairs than bytes in the tokens of
    both vocabularies, however many texts there are.
    """
    links = written(end_links(docs, tokenizer_folder), "token-links")
    counts = pair_counts(links).toArrow()
    pairs, n = (counts.column(i).to_numpy().astype(np.int64) for i in (0, 1))
    order = np.argsort(pairs)
    pairs, n = pairs[order], n[order]
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, n)
    held = docs.sparkSession.sparkContext.broadcast((pairs, n, n == highest[pairs & 0xFFFFFFFF]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = held.value
        for batch in batches:
            linked = batch.column(5)
            places = np.searchsorted(pairs, linked.flatten().to_numpy())
            edges = np.r_[0, np.cumsum(linked.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
            sums = [np.diff(np.r_[0, np.cumsum(values[places], dtype=np.int64)][edges]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *map(pa.array, (np.diff(edges), *sums)), batch.column(4)],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return links.mapInArrow(add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                    "count_sum long, groups_sha256 string")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the two tokenizers' tokens of each document line up."""
    return alignment(documents(spark, folder))
