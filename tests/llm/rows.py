"""Small document tables with odd rows, all made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string, component_id string"


def texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 6)))
    made = [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(40)]
    base = [word() for _ in range(120)]
    near = []
    for changes in (0, 0, 1, 2, 4, 9, 14, 20):
        copy = list(base)
        for at in rng.sample(range(120), changes):
            copy[at] = word()
        near.append(" ".join(copy))
    passage = " ".join(base[30:90])
    shared = [f"{' '.join(word() for _ in range(20))}\n{passage}\t{' '.join(word() for _ in range(9))}" for _ in range(4)]
    odd = [None, "", " \n\t", "one", "ONE", "one two", "a b " * 400, " ".join(word() for _ in range(9000)), "x" * 50_000]
    return made + near + shared + odd


def docs(spark: SparkSession) -> DataFrame:
    """Documents with nulls, copies, long texts and columns whose names operators use themselves."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("big", "big", "big", "small", None)[i % 5], None if t is None else len(t),
             7, "x", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame: DataFrame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}
