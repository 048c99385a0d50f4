import hashlib
import re
from collections import Counter

from premia.llm.contamination import contamination, without_test_items
from premia.llm.personal_data import personal_data
from premia.llm.quality_rules import of_good_quality, quality_verdicts
from premia.llm.url_filter import url_verdicts
from tests.llm.rows import by_id, docs, texts


def test_hit_words_match_comparing_every_window(spark):
    items = [("b", " ".join(texts()[40].split()[5:40])), ("a", "One, two!"), ("a", "one two"), (None, texts()[3]),
             ("c", None), ("d", "..."), ("e", "a b a")]
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, w[s:s + 10]) for i, t in items if (w := plain(t)) for s in range(max(1, len(w) - 9))]
    found = by_id(contamination(docs(spark), spark.createDataFrame(items, "item_id string, text string")))
    for i, text in enumerate(texts()):
        words, hit, ids = plain(text), set(), set()
        for item, window in windows:
            for s in range(len(words) - len(window) + 1):
                if words[s:s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    ids |= {item} - {None}
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert tuple(found[i]) == (i, len(words), len(hit), len(ids), digest, bool(hit)), i


def test_passages_of_test_items_are_cut_out(spark):
    item = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"
    clean = " ".join(f"clean{i}" for i in range(15))
    rows = [(1, f"{clean}, (W1 w2-w3 w4 w5 w6 w7 w8 w9 w10 w11!) {clean}", 99), (2, item, 5), (3, None, None), (4, clean, 1)]
    found = by_id(without_test_items(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"),
                                     spark.createDataFrame([(1, item)], "item_id long, text string")))
    assert sorted(found) == [1, 3, 4]
    assert found[1].text == f"{clean}, (!) {clean}" and found[1].n_chars == len(found[1].text)
    assert found[3].text is None and found[4].text == clean


def test_quality_measures_and_verdict(spark):
    found = by_id(quality_verdicts(docs(spark)))
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[s:s + 5]) for s in range(len(words) - 4))
        again = {s + k for s in range(len(words) - 4) if windows[tuple(words[s:s + 5])] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert tuple(found[i])[:7] == (i, len(words), sum(map(len, words)), 0, 0, len(again), failed), i
        assert found[i].kept != failed or not failed


def test_noise_fails_where_a_source_is_clean(spark):
    clean = [(i, f"word{i} " + " ".join(f"plain{i * k} text{k}." for k in range(1, 20)), "en", "s") for i in range(300)]
    noisy = [(900, " ".join(f"a{k}###" for k in range(60)), "en", "s"), (901, "same line here\n" * 1 + "x y z\n" * 30, "en", None)]
    rows = spark.createDataFrame(clean + noisy, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in of_good_quality(rows).collect()}
    assert kept == set(range(300))
    assert of_good_quality(rows.limit(0)).count() == 0


def test_noise_fails_however_much_of_a_source_it_is(spark):
    # All texts are made up, those with signs between their words as noise.
    plain = lambda i: " ".join(f"word{i * k} text{k}." for k in range(1, 20))
    noise = lambda i: " ".join(f"a{i * k}##" for k in range(1, 40))
    rows = [(source, n % 100 < percent) for source, percent in (("fair", 0), ("poor", 15), ("bad", 70)) for n in range(300)]
    frame = spark.createDataFrame([(i, noise(i + 1) if noisy else plain(i + 1), "en", source)
                                   for i, (source, noisy) in enumerate(rows)],
                                  "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in of_good_quality(frame).collect()} == {i for i, (_, noisy) in enumerate(rows) if not noisy}


def test_repeating_all_rows_changes_no_verdict(spark):
    # All texts are made up, those with signs or very long words as noise.
    text = lambda i, size, sign="": " ".join(f"{i * k:0{size}d}{sign}" for k in range(1, 20))
    rows = [(text(i + 1, 6), "short") for i in range(50)] + [(text(i + 1, 25), "long") for i in range(80)]
    rows += [(text(i + 1, 6, "##"), "short") for i in range(9)] + [(text(i + 1, 25), "short") for i in range(3)]
    frame = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(rows)],
                                  "doc_id long, text string, lang string, source string")
    repeated = frame.crossJoin(spark.range(10).select()).select(*frame.columns)
    kept = [{r.doc_id for r in of_good_quality(some).collect()} for some in (frame, repeated)]
    assert kept == [set(range(130))] * 2


def test_personal_data_spans(spark):
    # All addresses, numbers and keys here are made up.
    text = ("é mail a.b@c-d.example.org, x@y 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 or 4111 1111 1111 1112 "
            "call +1 (555) 010-9999. token = \"" + "0a" * 20 + "\"")
    rows = spark.createDataFrame([(1, text), (2, None), (3, "7" * 20_000 + "@" + "a" * 20_000)], "doc_id long, text string")
    found = by_id(personal_data(rows))
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 2, 1, 1)
    spans = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in found[1].spans.split(","))]
    assert spans[:5] == [("email", "a.b@c-d.example.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                         ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[2].spans == found[3].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_url_rules_and_classifier(spark):
    # Made-up hosts; those with "casino" are labelled as blocked.
    hosts = [f"{a}{b}" for a in ("casino", "library", "garden", "weather") for b in ("-one", "-two", "s", "-live", "world")]
    labelled = spark.createDataFrame([(f"https://www.{h}.com/en/{n}", h.startswith("casino")) for h in hosts for n in (1, 2)],
                                     "url string, blocked boolean")
    urls = ["http://A.net/x", "http://x.example.net/en/1?q", "http://example.net/fr/", "http://net", "http://b.org/fr/1",
            "http://my-casino.com/en/5", "http://my-garden.com/en/5#t", None, "nothing"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in url_verdicts(pages, labelled).collect()}
    assert found[0] == ("a.net", "/x", "net/", "block")
    assert found[1] == ("x.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2][2:] == ("net/", "block") and found[3][:3] == ("net", "", None) and found[4][2:] == ("org/fr/", "allow")
    assert found[5][3] == "block" and found[6][3] == "allow" and found[7][:3] == found[8][:3] == ("", "", None)
