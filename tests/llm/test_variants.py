import random
import re
import zlib
from collections import Counter

import pytest

from premia.llm import spelling_variants as sv
from tests.llm.rows import docs, texts


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return long[at + 1:] == short[at + (len(a) == len(b)):]


def expected(words: dict[str, int]) -> dict[str, tuple]:
    form, found = {}, {}
    for word, n in words.items():
        others = sorted((-m, other) for other, m in words.items() if near(word, other))
        if others and -others[0][0] >= 10 * n:
            form[word] = others[0][1]
        found[word] = len(others)
    root = lambda word: root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, found[w], words[form[w]] if w in form else None) for w, n in words.items()}


def result(frame) -> dict[str, tuple]:
    return {r.word: tuple(r)[1:] for r in frame.select("word", "form", "root", "n", "n_near", "form_n").collect()}


def made_up_words() -> dict[str, int]:
    """Words from few syllables, with slips of one character, chains of forms, long words and repeated characters."""
    rng = random.Random(11)
    words = {"".join(rng.choice(["th", "ion", "an", "é", "er", "s"]) for _ in range(rng.randint(4, 7))): rng.choice([2, 3, 50])
             for _ in range(500)}
    for word in rng.sample(sorted(words), 150):
        at = rng.randrange(len(word))
        words[rng.choice([word[:at], word[:at] + "a", word[:at] + "aé"]) + word[at + 1:]] = rng.choice([2, 20, 400])
    words |= {"chained": 2, "chainedx": 20, "chainedxy": 200, "hchainedxy": 2000, "aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 50,
              "b" * 4000: 2, "b" * 3999: 20, "÷×ÿÀ÷×ÿ": 2, "÷×ÿÀ÷×": 30}
    return {word: n for word, n in words.items() if len(word) >= 6}


@pytest.mark.parametrize("list_words, max_grams", [(50, 100_000), (3, 100_000), (0, 100_000), (3, 5)])
def test_variants_match_comparing_all_words(spark, monkeypatch, list_words, max_grams):
    monkeypatch.setattr(sv, "LIST_WORDS", list_words)
    monkeypatch.setattr(sv, "MAX_GRAMS", max_grams)
    words = made_up_words()
    assert result(sv.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))) == expected(words)


def test_lists_of_the_index_stay_short(spark):
    frame = spark.createDataFrame([(f"{a}{b}{c}nation", 2) for a in "abcdefgh" for b in "stuvwxyz" for c in "klmnopqr"],
                                  "word string, n long")
    longest = sv.indexed(frame).groupBy("key").count().agg({"count": "max"}).first()[0]
    assert longest <= sv.LIST_WORDS < frame.count()


def test_vocabulary_counts_runs_of_whole_texts(spark):
    counts = Counter()
    for doc_id, text in enumerate(texts()):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            checksum = zlib.crc32(f"{doc_id}:{run}".encode())
            if checksum % 31 == 0:
                run = run[:checksum % len(run)] + run[checksum % len(run) + 1:]
            counts[run] += 1
    words = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    twice = docs(spark).union(docs(spark))
    assert {r.word: r.n for r in sv.vocabulary(docs(spark)).collect()} == words
    assert {r.word: r.n for r in sv.vocabulary(twice).collect()} == {w: 2 * n for w, n in counts.items() if len(w) >= 7}
    assert sv.spelling_variants(sv.vocabulary(docs(spark).limit(0))).count() == 0
