"""Words of a text as bytes and as 64-bit hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

M1, M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


def texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time; a null text is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    items = np.empty(len(words), object)
    items[:] = words
    return pd.util.hash_array(items, categorize=False)


def joined_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of sequences from the hashes of their two parts, in order."""
    return mix(first * M2 + mix(second + STEP))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items, by doubling.

    Runs of 1, 2, 4, ... items are built from two runs of half the length;
    the last step lets the two halves overlap, so any length works.
    """
    runs, have = hashes, 1
    while have < length:
        step = min(have, length - have)
        runs = joined_hashes(runs[: max(0, len(runs) - step)], runs[step:])
        have += step
    return runs
