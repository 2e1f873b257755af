"""Quality, mixing, benchmark overlap, personal data and page text."""

from __future__ import annotations

import re

import numpy as np
import pytest

from cinelens.llm.decontamination import benchmark_overlap
from cinelens.llm.mixing import mixing_plan, with_copies, with_sizes
from cinelens.llm.page_text import extract_text
from cinelens.llm.personal_data import KINDS, luhn, pattern_spans, personal_data, tagger
from cinelens.llm.pii_examples import EXAMPLES
from cinelens.llm.quality import quality_score, train_quality
from made_up import make_docs, odd_texts, words
from pyspark.sql import functions as F


def mixed(docs, **options):
    sized = with_sizes(docs, **options)
    return with_copies(sized, mixing_plan(sized)).collect()


def test_mix_comes_near_its_targets(make_docs):
    sources = ["a"] * 900 + ["b"] * 90 + ["c"] * 300 + [None] * 40
    docs = make_docs([words(5 + i % 40, i) for i in range(len(sources))], sources)
    found = mixed(docs)
    total = sum(r["size"] for r in found)
    taken, targets, sizes = {}, {}, {}
    for r in found:
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    # Share by weight; hand on what a source cannot fill with three copies.
    expected, open_sources = {}, dict(zip(["a", "b", "c", None], [1, 2, 3, 1]))
    while True:
        level = (total - sum(expected.values())) / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if w * level > 3 * sizes[s]]
        if not full:
            break
        expected |= {s: 3 * sizes[s] for s in full}
        open_sources = {s: w for s, w in open_sources.items() if s not in full}
    expected |= {s: w * level for s, w in open_sources.items()}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 45 for s in targets)
    assert sorted((r.doc_id, r.copies) for r in found) == sorted((r.doc_id, r.copies) for r in mixed(docs))


def test_preferred_documents_are_taken_more_often(make_docs):
    docs = make_docs([words(20, i) for i in range(2000)], ["a", "b"] * 1000)
    found = [r for r in mixed(docs, preference=F.when(F.col("doc_id") < 1000, 3.0).otherwise(1.0)) if r.source == "a"]
    share = lambda rows: np.mean([r.copies for r in rows])
    assert share([r for r in found if r.doc_id < 1000]) > 2 * share([r for r in found if r.doc_id >= 1000])


def test_mix_of_odd_rows(make_docs, odd_texts):
    assert mixed(make_docs([])) == []
    assert len(mixed(make_docs(odd_texts, [None, "a"] * 5))) == len(odd_texts)
    assert {r.copies for r in mixed(make_docs([None, ""]))} == {0}


def test_benchmark_overlap(spark, make_docs, odd_texts):
    passage = words(30, 7)
    items = spark.createDataFrame([(1, passage), (12, "tiny item"), (3, None), (2, passage)], "item_id long, text string")
    texts = [f"before {passage.upper()}! after", " ".join(passage.split()[5:14]), f"x {' '.join(passage.split()[5:15])} y", "a tiny, item here", *odd_texts]
    found = {r.doc_id: r for r in benchmark_overlap(make_docs(texts), items).collect()}
    assert [(found[i].n_hit, found[i]["items"]) for i in range(4)] == [(30, ["1", "2"]), (0, []), (10, ["1", "2"]), (2, ["12"])]
    assert all(found[i].n_hit == 0 for i in range(4, len(texts))) and len(found) == len(texts)
    gap = make_docs([" ".join([*passage.split()[:5], "new", *passage.split()[5:10]])])
    assert benchmark_overlap(gap, items).first().n_hit == 0
    assert benchmark_overlap(gap, items, slack=1).first().n_hit > 0
    assert benchmark_overlap(make_docs([]), items).collect() == []


def test_quality_separates_text_from_noise(make_docs, odd_texts):
    good = [words(60 + i % 50, i) + "." for i in range(1600)]
    bad = [" ".join(w + "%%%" for w in words(60, i).upper().split()) for i in range(200)]
    docs = make_docs(good + bad)
    model = train_quality(docs, docs.where("doc_id < 800"), docs.where("doc_id >= 800"))
    scores = np.array([r[0] for r in docs.select(quality_score("text", model)).collect()])
    assert (scores[:1600] > 0.5).mean() > 0.97 and (scores[1600:] < 0.5).mean() > 0.97
    assert 0.6 < model.prior < 0.9  # 800 of 1000
    assert all(0 <= r[0] <= 1 for r in make_docs(odd_texts).select(quality_score("text", model)).collect())
    none = train_quality(make_docs([]), make_docs([]), make_docs([]))
    assert make_docs(["a"]).select(quality_score("text", none)).first()[0] == 0.5


# Invented addresses and numbers in awkward places.
AWKWARD = ["a@b.c_d@e.f", "x@y", "@a.b", "a@@b.c", "1.2.3.4.5.6.7.8", "999.1.1.1", "+1 23 4567 890", "x@a-b.c-d.e..f 4111 1111 1111 1111", "4111-1111  11111111", "+12345678( 9", "", "0001.002.3.4"]


@pytest.mark.parametrize("text", AWKWARD)
def test_patterns_match_a_plain_search(text):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    expected = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in re.findall("[0-9]", m[0])]
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) < 256
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                expected.append((m.start(), kind, m.end()))
    assert pattern_spans(text) == sorted(expected)


def test_tagger_finds_new_spans_and_keeps_pattern_spans(make_docs, odd_texts):
    texts = ["please write to maria.lopez [at] example dot com soon", "é mail joe@example.com now", *odd_texts]
    found = [r[0] for r in make_docs(texts).select(personal_data("text")).collect()]
    spans = [[(s.kind, text[s.start : s.end], s.by_pattern) for s in some] for text, some in zip(texts, found)]
    assert spans[0] == [("email", "maria.lopez [at] example dot com", False)]
    assert spans[1] == [("email", "joe@example.com", True)] and not any(spans[2:])


def test_tagger_generalises_to_held_out_examples():
    held_out = EXAMPLES[::6]
    model = tagger(tuple(e for e in EXAMPLES if e not in held_out))
    parsed = [model._parse(e) for e in held_out]
    right = sum(found == spans for (_, spans), found in zip(parsed, model.spans([t for t, _ in parsed])))
    assert right >= 0.5 * len(held_out) and len(KINDS) == 4


def page(body: str, extra: str = "") -> str:
    return f"""<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Home</li></ul></nav>
    <div class="ad">Buy</div><article><h1>Title</h1>{body}{extra}</article><section class="comments"><p>me too</p></section><footer>&copy; x</footer></body></html>"""


def test_page_text(spark):
    bodies = [f"<p>one {i} &amp; <b>two</b>\n  three<br>four<p>five &lt; {i}</p>" for i in range(20)]
    rows = [(i, f"https://a.example/{i}", page(b, "<p>Read more on our site.</p>")) for i, b in enumerate(bodies)]
    rows += [(100, None, None), (101, "x", ""), (102, "http://b.example", page("<p>cut off he")[:-200]), (103, "http://b.example", "plain text"), (103, "http://b.example", "plain text")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    # What every page of the site says, such as its title, is part of its template.
    assert all(texts[i] == f"one {i} & two three four\nfive < {i}" for i in range(20))
    assert texts[100] == texts[101] == "" and texts[103] == "plain text" and len(found) == len(rows)
    assert all(r.n_chars == len(r.text) for r in found)
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_copies_of_one_page_are_no_template(spark):
    # Fetched again and again, with another advertisement each time.
    rows = [(i, "https://a.example/1", page("<p>the only article</p>").replace("Buy", f"Buy {i % 7}")) for i in range(30)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"Title\nthe only article"} and len(found) == 30


def test_spelled_out_addresses(spark):
    """Made-up addresses that no fixed pattern finds, and text that only looks like one."""
    forms = ["anna (AT) example (DOT) org", "anna.berg at example.org", "anna [ at ] example [ dot ] org", "ANNA at EXAMPLE dot ORG"]
    texts = [f"please write to {form} for details" for form in forms] + ["we met at home. Then we left", "look at this dot", "she looked at example.com for books"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_data("text").alias("spans")).collect()
    assert [[r.text[s.start : s.end] for s in r.spans] for r in rows] == [[form] for form in forms] + [[]] * 3
