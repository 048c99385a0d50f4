"""Benchmark decontamination with a suffix automaton of the test items.

The items' words, lower-cased and without punctuation, go into one generalised
suffix automaton.  Training texts stream through it word by word; its state
gives the longest run of words that ends here and occurs in some item.  Where
that run reaches the window length, its words are contaminated.  An item shorter
than a window counts when it occurs as a whole.

The automaton grows with the benchmark, never with the corpus.  Items are dealt
into automata of at most ``MAX_WORDS`` words; every text passes through each of
them, so a benchmark of any size fits into bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.tables import documents
from premia.llm.words import texts

MAX_WORDS = 500_000
#: Letters, digits and every byte of a non-ASCII character stay; A-Z become a-z; the rest separates words.
PLAIN = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends: list[tuple[int, str | None, int]] = []
        for item, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extend(state, word)
                if at >= window or at == len(words):
                    ends.append((state, item, min(at, window)))
        #: By state, the windows that end a text in this state: their lengths and items.
        self.here: dict[int, dict[int, set[str | None]]] = {}
        for state, item, size in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.here.setdefault(state, {}).setdefault(size, set()).add(item)
        #: By state, the nearest state on its suffix path, itself included, where windows end.
        self.near = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if state in self.here else self.near[self.link[state]]

    def _split(self, state: int, by: int, word: bytes) -> int:
        """A copy of ``state`` for its suffixes that follow ``by``."""
        copy = len(self.next)
        self.next.append(dict(self.next[state]))
        self.length.append(self.length[by] + 1)
        self.link.append(self.link[state])
        self.link[state] = copy
        while by >= 0 and self.next[by].get(word) == state:
            self.next[by][word] = copy
            by = self.link[by]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(known, last, word)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(known, last, word)
        return new

    def tables(self) -> tuple:
        """What matching needs, as plain lists and dictionaries."""
        return self.next, self.link, self.length, self.near, self.here


def matches(tables: tuple, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
    """Word ranges (start, end) that windows cover, one per place where some end, and the items they are from."""
    after, link, length, near, here = tables
    spans, items = [], set()
    state = run = 0
    for at, word in enumerate(words, 1):
        step = after[state].get(word)
        while step is None and state:
            state = link[state]
            run = length[state]
            step = after[state].get(word)
        if step is None:
            continue
        state, run = step, run + 1
        found, longest = near[state], 0
        while found > 0:
            for size, of in here[found].items():
                if size <= run:
                    longest = max(longest, size)
                    items |= of
            found = near[link[found]]
        if longest:
            spans.append((at - longest, at))
    return spans, items


def automata(benchmark: DataFrame, window: int) -> list[tuple]:
    """Tables of the automata of all items, each of at most ``MAX_WORDS`` words or one item."""
    built, some, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = plain_words((row[1] or "").encode())
        if some and held + len(words) > MAX_WORDS:
            built.append(ItemAutomaton(some, window).tables())
            some, held = [], 0
        some.append((row[0], words))
        held += len(words)
    return [*built, ItemAutomaton(some, window).tables()]


def hit_words(words: list[bytes], of: list[tuple]) -> tuple[np.ndarray, list[str]]:
    """Which words lie inside an occurring window, and the ids of the items with such windows, sorted."""
    edges, items = np.zeros(len(words) + 1, np.int64), set()
    for tables in of:
        spans, found = matches(tables, words)
        items |= found
        for start, end in spans:
            edges[start] += 1
            edges[end] -= 1
    return np.cumsum(edges[:-1]) > 0, sorted(i for i in items if i is not None)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  n_hit counts
    the words inside any occurrence of a window; n_items counts the item_ids
    with occurring windows, and items_sha256 is the lowercase hex SHA-256 of
    these, sorted as strings and joined by commas.  Null and empty texts have
    no words.  Items that share an item_id count once; an item without one
    marks words but is not listed.  Other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(automata(benchmark, window))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch.column(1)):
                hit, items = hit_words(words := plain_words(text), held.value)
                n = int(hit.sum())
                rows.append((len(words), n, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), n > 0))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def without_test_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without the passages that repeat test items.

    Each run of hit words is cut out of the text, with the characters between
    them.  A document with more than the share ``most`` of its words hit goes as
    a whole.  Texts without a hit are unchanged, null ones too.  A column
    n_chars, if there is one, follows the new text.
    """
    held = docs.sparkSession.sparkContext.broadcast(automata(benchmark, window))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            left: list[bytes | None] = []
            keep = []
            for value in batch.column(place).cast(pa.binary()):
                text = value.as_py()
                words = plain_words(text or b"")
                hit, _ = hit_words(words, held.value)
                keep.append(not len(words) or hit.mean() <= most)
                left.append(cut_words(text, words, hit) if hit.any() and keep[-1] else text)
            columns = list(batch.columns)
            columns[place] = pa.array(left, pa.binary()).cast(batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep, pa.bool_()))

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("text").isNotNull() & F.col("n_chars").isNotNull(),
                                                       F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return cleaned


def cut_words(text: bytes, words: list[bytes], hit: np.ndarray) -> bytes:
    """``text`` without each run of hit words, from the first character of its first word to the last of its last."""
    lowered, kept, at, since = text.translate(PLAIN), [], 0, 0
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
    ends = []
    for word in words:
        at = lowered.index(word, at)
        ends.append((at, at + len(word)))
        at += len(word)
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(text[since:ends[first][0]])
        since = ends[last - 1][1]
    return b"".join([*kept, text[since:]])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, by windows of ten words."""
    return contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
