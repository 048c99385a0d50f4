"""Spelling variants of words, found with an index of grams of varying length.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  The index holds grams of ``SHORTEST`` to ``LONGEST`` characters: a
gram is frequent if more than ``LIST_WORDS`` places of the vocabulary hold it, and
a word is cut into one gram per place, lengthened for as long as it is frequent.

An edit affects only the grams that span its place, so near words have all other
grams in common.  Per place, a word therefore needs a single list of the index:
that of the least of the unaffected grams that are not frequent.  Where all are
frequent, their lists are merged, and the word is listed under all of them
together.  Words that meet in a list are compared in full.  A list holds at most
``LIST_WORDS`` words, or words that differ in few characters, whatever the data.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.tables import documents, written
from premia.llm.words import mix

MIN_LENGTH = 7
SHORTEST, LONGEST = 3, 6
LIST_WORDS = 50
#: Frequent grams of one length; a larger vocabulary takes a higher limit for them instead.
MAX_GRAMS = 100_000
#: A form is at least this many times as frequent as its variants.
FORM_RATIO = 10

RUN = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % MIN_LENGTH)
#: Characters put before and after a word; no word holds them.
BEFORE, AFTER = b"\x01", b"\x02"
FREQUENT = np.uint64(1 << 63)
#: Characters laid out at once when words are cut into grams.
BLOCK = 1 << 20


def with_slips(run: str, doc_id: int | None, every: int) -> str:
    """The run, without one of its characters in one of ``every`` cases, chosen by checksum of document and run."""
    checksum = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    if checksum % every:
        return run
    at = checksum % len(run)
    return run[:at] + run[at + 1:]


def vocabulary(docs: DataFrame, slip_every: int = 31, min_count: int = 2) -> DataFrame:
    """(word, n): words of at least ``MIN_LENGTH`` letters that occur ``min_count`` times or more.

    Only A to Z are lower-cased.  A null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs = RUN.findall((text.as_py() or "").encode().lower().decode())
                for run, n in Counter(runs).items():
                    found[with_slips(run, doc_id, slip_every)] += n
            words = [word for word in found if len(word) >= MIN_LENGTH]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([found[word] for word in words], pa.int64())], names=["word", "n"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


def letter_blocks(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in ``words``, matrix of padded characters) for words of equal length."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        width = int(length) + LONGEST + SHORTEST - 2
        for start in range(0, len(places), max(1, BLOCK // width)):
            part = places[start:start + max(1, BLOCK // width)]
            padded = [BEFORE * (LONGEST - 1) + words[i].encode("latin-1") + AFTER * (SHORTEST - 1) for i in part]
            yield part, np.frombuffer(b"".join(padded), np.uint8).reshape(len(part), width).astype(np.uint64)


def grams_at(letters: np.ndarray) -> dict[int, np.ndarray]:
    """Per gram length, the gram at each place of each word, packed into an integer."""
    grams, packed = {}, letters
    for length in range(2, LONGEST + 1):
        packed = (packed[:, :-1] << np.uint64(8)) | letters[:, length - 1:]
        grams[length] = packed
    return {length: grams[length] for length in range(SHORTEST, LONGEST + 1)}


def frequent_grams(words: DataFrame) -> np.ndarray | None:
    """The frequent grams in ascending order; None if there are too many, so that every list has to be merged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in letter_blocks(batch.column(0).to_pylist()):
                for packed in grams_at(letters).values():
                    grams, n = np.unique(packed, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))], names=["gram", "n"])

    counts = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    limit = MAX_GRAMS * (LONGEST - SHORTEST + 1)
    found = counts.where(F.col("n") > LIST_WORDS).select("gram").limit(limit + 1).toArrow()
    return None if len(found) > limit else np.sort(found.column(0).to_numpy().astype(np.uint64))


def is_in(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(values.shape, bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def list_keys(letters: np.ndarray, frequent: np.ndarray | None) -> np.ndarray:
    """The index lists that each word needs, one per place of an edit, with repeats."""
    rows, width = letters.shape
    by_length = grams_at(letters)
    starts = width - SHORTEST + 1
    gram, size = by_length[SHORTEST].copy(), np.full((rows, starts), SHORTEST)
    common = np.ones(gram.shape, bool) if frequent is None else is_in(gram, frequent)
    for length in range(SHORTEST + 1, LONGEST + 1) if frequent is not None else ():
        room = width - length + 1
        grows = common[:, :room] & (size[:, :room] == length - 1)
        longer = by_length[length]
        gram[:, :room] = np.where(grows, longer, gram[:, :room])
        size[:, :room] += grows
        common[:, :room] = np.where(grows, is_in(longer, frequent), common[:, :room])
    spread = mix(gram)
    order = (spread >> np.uint64(1)) | np.where(common, FREQUENT, np.uint64(0))
    # least[:, i] and total[:, i] cover the grams that end before place i, then those that start there or later.
    none = np.uint64(2**64 - 1)
    least, total = np.full((rows, width + 1), none), np.zeros((rows, width + 1), np.uint64)
    for length in by_length:
        ends = slice(length, width + 1)
        fits = size[:, :width - length + 1] == length
        least[:, ends] = np.minimum(least[:, ends], np.where(fits, order[:, :width - length + 1], none))
        total[:, ends] += np.where(fits, spread[:, :width - length + 1], np.uint64(0))
    least, total = np.minimum.accumulate(least, axis=1), np.cumsum(total, axis=1, dtype=np.uint64)
    blank = np.full((rows, width + 2 - starts), none)
    after = np.minimum.accumulate(np.hstack([order, blank])[:, ::-1], axis=1)[:, ::-1]
    rest = np.cumsum(np.hstack([spread, blank * np.uint64(0)])[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    first, last = LONGEST - 1, width - SHORTEST + 1
    keys = []
    for at, then in ((slice(first, last), slice(first + 1, last + 1)), (slice(first, last + 1),) * 2):
        rarest = np.minimum(least[:, at], after[:, then])
        keys.append(np.where(rarest < FREQUENT, rarest, mix(total[:, at] + rest[:, then]) | FREQUENT))
    return np.hstack(keys)


def indexed(words: DataFrame) -> DataFrame:
    """(key, word, n): every word under each index list that a near word may share with it."""
    held = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, letters in letter_blocks(batch.column(0).to_pylist()):
                keys = np.sort(list_keys(letters, held.value), axis=1)
                new = np.hstack([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]])
                rows = pa.array(np.repeat(places, new.sum(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows)],
                    names=["key", "word", "n"])

    return words.select("word", "n").mapInArrow(index, "key long, word string, n long")


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): each pair of near words once, the lesser word first."""
    lists = written(indexed(words), "gram-lists")
    others = lists.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    close = (F.col("word") < F.col("other")) & (F.abs(F.length("word") - F.length("other")) <= 1)
    return lists.join(others, "key").where(close & (F.levenshtein("word", "other", 1) == 1)).select(
        "word", "n", "other", "other_n").dropDuplicates(["word", "other"])


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where the forms lead in the end.

    Each form is ``FORM_RATIO`` times as frequent as its variant, so no chain is
    longer than a count has digits; each round doubles the steps taken.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = written(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "variant-roots")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Per row of ``words`` (word, n): word, form, root, n, n_near, form_n.

    form is the near word of largest n, the least of equal ones, if that is at
    least ``FORM_RATIO`` times the word's own; root is where forms lead, or the
    word itself.  ``words`` holds each word once, of letters below U+0100.  An
    empty table gives an empty one.
    """
    words = written(words.select("word", "n"), "vocabulary")
    pairs = written(near_pairs(words), "near-words")
    both = pairs.select("word", "n", "other", "other_n").union(pairs.select("other", "other_n", "word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"), F.first("n").alias("own"))
    accepted = -F.col("best.rank") >= FORM_RATIO * F.col("own")
    near = written(near.select("word", "n_near", F.when(accepted, F.col("best.other")).alias("form"),
                               F.when(accepted, -F.col("best.rank")).alias("form_n")), "word-forms")
    return words.join(near, "word", "left").join(roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n")


def variants_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(vocabulary(documents(spark, folder)))
