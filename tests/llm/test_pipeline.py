"""The whole corpus pipeline on a small table."""

import random

import corpus_pipeline


def test_stages_take_effect_one_after_the_other(spark, tmp_path):
    # All texts are made up.
    rng = random.Random(11)
    sentence = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(n))
    item, clean = sentence(25), [sentence(60) for _ in range(30)]
    texts = [*clean, clean[0], clean[1] + " more", f"{sentence(60)} {item} {sentence(60)}", "too short", None, ""]
    rows = [(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("t1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    assert kept <= {*range(33)} and not kept & {33, 34, 35}
    assert len(kept & {0, 30}) <= 1 and len(kept & {1, 31}) <= 1
    # The only source gives one and a half times its words, so the mix leaves nothing out and repeats some rows.
    assert len(kept) == 31 and len(found) > 31
    assert all(item not in r.text for r in found)
    assert {r.text for r in found if r.doc_id in range(2, 30)} == set(clean[2:])
    assert [c for c in ("doc_id", "text", "lang", "source", "n_chars") if c not in found[0]] == []
