import hashlib
import re

import pytest

from premia.llm.near_duplicates import (
    bucket_members, near_duplicate_groups, stray_links, without_near_duplicates,
)
from premia.llm.repeated_passages import without_repeated_passages
from tests.llm.rows import by_id, docs, texts

WORD = r"[^\x20\x09-\x0D]+"


def shingles(text, k):
    words = re.findall(WORD, (text or "").lower())
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}


@pytest.mark.parametrize("k", [2, 5])
def test_groups_match_comparing_every_pair(spark, k):
    sets = [shingles(t, k) for t in texts()]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicate_groups(docs(spark), k))
    for i, known in enumerate(sets):
        row = found[i]
        assert (row.n_shingles, row.component_id, row.kept) == (len(known), group[i], group[i] == i), i


def test_linked_sets_of_a_bucket_are_found_far_from_its_centre(spark):
    alike = list(range(10))
    sets = spark.createDataFrame([(2, alike), (3, alike[:9]), (4, [*alike[:4], 20, 21, 22])], "id long, shingles array<long>")
    judged = spark.createDataFrame([(2, 1, [7, 8], 4, 10), (3, 1, [7], 5, 10), (4, 1, [7], 4, 10), (5, 1, [7], 9, 10)],
                                   "a long, b long, buckets array<long>, common long, total long")
    linked = spark.createDataFrame([(5, 1), (1, 1)], "id long, component long")
    found = stray_links(bucket_members(judged, linked, 80), sets, 80).collect()
    assert {tuple(sorted(link)) for link in found} == {(2, 3)}


def test_one_document_of_each_group_stays_and_rows_without_id_too(spark):
    rows = docs(spark)
    again = rows.unionByName(rows).unionByName(spark.createDataFrame([(None, "one", *[None] * 6)], rows.schema))
    kept = without_near_duplicates(again, k=2)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    want = [i for i, r in by_id(near_duplicate_groups(rows, 2)).items() if r.kept]
    assert kept.columns == rows.columns
    assert sorted(i for i in ids if i is not None) == sorted(want) and ids.count(None) == 1


@pytest.mark.parametrize("length", [50, 101])
def test_removed_words_match_comparing_every_window(spark, length):
    words = [re.findall(WORD, t or "") for t in texts()]
    first = {}
    for i, w in enumerate(words):
        for s in range(len(w) - length + 1):
            first.setdefault(tuple(w[s:s + length]), i)
    found = by_id(without_repeated_passages(docs(spark), length))
    for i, w in enumerate(words):
        gone = set()
        for s in range(len(w) - length + 1):
            if first[tuple(w[s:s + length])] < i:
                gone.update(range(s, s + length))
        left = " ".join(x for at, x in enumerate(w) if at not in gone)
        assert tuple(found[i]) == (i, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()), i


def test_empty_tables(spark):
    none = docs(spark).limit(0)
    assert near_duplicate_groups(none).count() == without_near_duplicates(none).count() == 0
    assert without_repeated_passages(none).count() == 0
