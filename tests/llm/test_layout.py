import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from premia.llm import token_store
from premia.llm.mixture import mixed, mixture, source_targets
from premia.llm.shards import shard_table, sharded
from premia.llm.token_counts import token_counts
from premia.llm.token_store import WordEncoder, read_tokens, token_digests, write_tokens
from tests.llm.rows import by_id, docs, texts


def test_targets_respect_limits(spark):
    rows = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 30), (None, 500), ("d", 0)], "source string, size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    # Weights a 3, b 1, c 2, d 3, null 1; a, c and d reach their limits, the other two share the rest.
    assert found == {"a": 20.0, "c": 60.0, "d": 0.0, None: pytest.approx(1000.0), "b": pytest.approx(1230.0)}


def test_mixture_takes_what_the_rows_give(spark):
    rows = docs(spark)
    plan = by_id(mixture(rows))
    taken = defaultdict(int)
    for row in mixed(rows).select("doc_id", "text").collect():
        taken[row.doc_id] += len((row.text or "").split())
    assert {i: r.taken for i, r in plan.items()} == {i: taken[i] for i in plan}
    assert all(r.taken <= 2 * r.size for r in plan.values()) and by_id(mixture(rows)) == plan
    assert mixed(rows.limit(0)).count() == 0


def test_shards_are_even_and_numbered(spark):
    rows = [(i, "the same text" if i % 3 == 0 else f"text {i} " * (i % 7), "x") for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    shards, sizes = defaultdict(list), defaultdict(int)
    for row in shard_table(frame).collect():
        assert row.text_crc32 == zlib.crc32(rows[row.doc_id][1].encode())
        shards[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert sorted(shards) == list(range(24)) and max(sizes.values()) - min(sizes.values()) < 200
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sharded(docs(spark)).count() == len(texts()) and sharded(docs(spark).limit(0)).count() == 0


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_stored_tokens_read_back(spark, tmp_path):
    path = f"file://{tmp_path}/tokens"
    write_tokens(docs(spark), tokenizer_file(), path)
    found, start = by_id(token_digests(read_tokens(spark, path))), 0
    with open(tokenizer_file(), encoding="utf-8") as file:
        plain = WordEncoder(file.read()).tokenizer
    for i, text in enumerate(texts()):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), i
        start += len(ids)
    assert [r.doc_id for r in read_tokens(spark, path, [3]).collect()] == [3]


def test_pieces_encode_like_whole_texts(monkeypatch):
    monkeypatch.setattr(token_store, "KNOWN_PIECES", 5)
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    parts = ["it's", "'september", ".'s", "DON'T.", "a<|endoftext|>b", "<|", "e\u0301te", "ΑΣ", "İx", "x1y22", "...", "(a)-b", "É,é", "ª1",
             "\t", "\u00a0", "\x85", "\r\n", "\n", " ", "", "日本a", "a\x00b", "ß?", "×2", "'", "\u0301", "ﬁn", "l'été", "~`{|}"]
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 9)))
        assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("block", [1, 3, 4, 1000])
def test_documents_across_blocks(spark, tmp_path, block):
    files = {"a.bin": [5, 6, 9, 9, 7, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9], "b.bin": [1, 2, 3], "c.bin": [], "d.bin": [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_counts(spark, f"file://{tmp_path}", 9, lead=2, block_tokens=block).collect()
    found = sorted((os.path.basename(r.file), r.position, r.start, r.n_tokens, r["head"][0]) for r in rows)
    assert found == [("a.bin", 0, 0, 3, 5), ("a.bin", 1, 3, 1, 9), ("a.bin", 2, 4, 2, 7), ("a.bin", 3, 6, 9, 1),
                     ("b.bin", 0, 0, 3, 1), ("d.bin", 0, 0, 1, 9)]


def test_document_starts_of_one_file_are_not_gathered(spark, tmp_path, capsys):
    (tmp_path / "a.bin").write_bytes(np.array([5, 9] * 500, "<u2").tobytes())
    counts = token_counts(spark, f"file://{tmp_path}", 9, lead=1, block_tokens=7)
    assert [r.position for r in counts.orderBy("start").collect()] == list(range(500))
    counts.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Window" not in plan and "hashpartitioning" not in plan
