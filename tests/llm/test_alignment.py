import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from premia.llm import token_alignment as ta
from tests.llm.rows import SCHEMA, by_id, docs, texts

ODD = ["▁ is the mark for spaces", "<|endoftext|> <s> </s> <unk>", "tab\tand  spaces   \n\n", "日本語 текст 🙂 é́", "\x00\x01", " ", "ab" * 3000]


@pytest.fixture(scope="module")
def plain():
    """Tokens of a text as (ids, bytes) by each library's own encoder."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, ta.BYTE_BPE))
    a.encode_special_tokens = True
    with open(os.path.join(folder, ta.BYTE_BPE), encoding="utf-8") as file:
        a_bytes = {i: token for token, i in ta.byte_level_vocabulary(file.read()).items()}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECE_BPE))

    def tokens(text):
        if not text:
            return [], []
        first = [(i, a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
        second = [(i, bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        whole = (" " + text).encode()
        return (first, second) if all(b"".join(t for _, t in side) == whole for side in (first, second)) else ([], [])

    return tokens


def spans(tokens):
    """(start, end, id) of each token."""
    found, at = [], 0
    for i, held in tokens:
        found.append((at, at + len(held), i))
        at += len(held)
    return found


def expected(tokenized: dict) -> dict:
    links, digests = {}, {}
    for key, sides in tokenized.items():
        a, b = map(spans, sides)
        ends = {end: i for _, end, i in b}
        links[key] = [(i, ends[end]) for _, end, i in a if end in ends]
        groups, start = [], 0
        for cut in sorted({end for _, end, _ in a} & set(ends)):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= cut) for side in (a, b)))
            start = cut
        digests[key] = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for b in {b for _, b in counts}}
    return {key: (key, len(tokenized[key][0]), len(tokenized[key][1]), len(pairs), len(pairs),
                  sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), digests[key])
            for key, pairs in links.items()}


def test_alignment_matches_comparing_spans(spark, plain, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_CHARS", 3000)
    short = [text for text in texts() if len(text or "") < 3000] + ODD
    rows = [(i, text, None, None, 0, 0, "", "") for i, text in enumerate(short)]
    found = by_id(ta.alignment(spark.createDataFrame(rows, SCHEMA)))
    assert {i: tuple(row) for i, row in found.items()} == expected({i: plain(text) for i, text in enumerate(short)})
    assert found[short.index(ODD[0])].n_a == 0 and found[short.index(ODD[1])].n_a > 0


def test_links_by_shared_bytes_and_by_group(spark, plain):
    frame = spark.createDataFrame([(1, ODD[3]), (2, None), (3, "unbelievably tokenised"), (4, ODD[3])], "doc_id long, text string")
    overlapping, grouped = set(), set()
    for doc_id, text in ((1, ODD[3]), (3, "unbelievably tokenised"), (4, ODD[3])):
        a, b = map(spans, plain(text))
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        group = lambda end: next(cut for cut in cuts if cut >= end)
        for i, (s, e, x) in enumerate(a):
            for j, (t, f, y) in enumerate(b):
                if (shared := min(e, f) - max(s, t)) > 0:
                    overlapping.add((doc_id, i, j, x, y, shared))
                if group(e) == group(f):
                    grouped.add((doc_id, i, j, x, y, 1))
    assert {tuple(r) for r in ta.token_links(frame).collect()} == overlapping
    assert {tuple(r) for r in ta.token_links(frame, within_groups=True).collect()} == grouped


def test_products_match_dense_ones():
    rng = np.random.default_rng(3)
    dense = [rng.integers(0, 3, shape) * (rng.random(shape) < 0.4) for shape in ((7, 9), (9, 5))]

    def sparse(matrix):
        rows, columns = np.nonzero(matrix)
        starts = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(matrix)))]
        return ta.Rows(starts, columns, matrix[rows, columns], matrix.shape[1])

    product = sparse(dense[0]).times(sparse(dense[1]))
    found = np.zeros((7, 5), int)
    found[product.row_of_each(), product.columns] = product.values
    assert (found == dense[0] @ dense[1]).all()


def test_empty_table_and_long_text(spark):
    assert ta.alignment(docs(spark).limit(0)).count() == 0
    found = by_id(ta.alignment(docs(spark)))
    assert len(found) == len(texts()) and found[texts().index("x" * 50_000)].n_links > 0
