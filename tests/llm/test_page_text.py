"""Main text of web pages; all pages are made up."""

from __future__ import annotations

import random

import pytest

from cinelens.llm.page_text import extract_text
from made_up import words

NOTICE = "<div><p>Our shop is closed on Mondays.</p></div>"


def page(article: str, body: str = "<body>", start: str = "<article>", end: str = "</article>", menu: str = "Home") -> str:
    return (
        f'<!doctype html><html><head><title>t</title></head>{body}<nav><ul><li>{menu}</li></ul></nav><div class="ad">Buy now</div>'
        f'{start}{article}{end}<div class="comments"><article class="comment"><p>{words(200, 1)}</p></article></div><footer>&copy; us</footer></body></html>'
    )


def texts(spark, pages):
    rows = [(i, f"https://a.example/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


@pytest.mark.parametrize("frame", [
    {"body": '<body class="single has-sidebar">'}, {"body": '<body class="no-sidebar">'},
    {"start": '<article class="post share-enabled">'}, {"start": '<article><div class="text share-enabled">', "end": "</div></article>"},
    {"body": '<body><form action="/x">'}, {"start": '<div class="comments-open"><main>', "end": "</main></div>"},
], ids=lambda frame: "".join(frame.values()))
def test_names_never_drop_the_article(spark, frame):
    expected = [words(60, i) for i in range(20)]
    assert texts(spark, [page(f"<p>{t}</p>", **frame) for t in expected]) == expected


def test_text_without_article_elements(spark):
    expected = [words(90, i) for i in range(5)]
    frame = lambda t: f'<body><form id="form1"><nav>Home</nav><div class="page-header-wide"><p>{t}</p></div><footer>us</footer></form></body>'
    assert texts(spark, [frame(t) for t in expected]) == expected


@pytest.mark.parametrize("n", [3, 11, 12, 20])
@pytest.mark.parametrize("without", [0, 1])
def test_notices_go_at_every_size(spark, n, without):
    if n - without < 3:
        pytest.skip("two pages are no template")
    expected = [words(30, i) for i in range(n)]
    assert texts(spark, [page(f"<p>{t}</p>" + NOTICE * (i >= without)) for i, t in enumerate(expected)]) == expected


def test_repeated_and_unordered_text_stays(spark):
    """Lines that articles share in any order, or that few pages have, belong to the articles."""
    shared = [words(6, 100 + i) for i in range(4)]
    pick, expected = random.Random(1), []
    for i in range(12):
        lines = pick.sample(shared, 4) if i else shared
        expected.append("\n".join([words(30, i), *lines]))
    assert texts(spark, [page("".join(f"<p>{line}</p>" for line in t.split("\n"))) for t in expected]) == expected


def test_copies_with_changes_keep_their_text(spark):
    lines = [words(40, i) for i in range(20)]
    expected = ["\n".join([*lines, f"version {i}"]) for i in range(9)]
    assert texts(spark, [page("".join(f"<p>{line}</p>" for line in t.split("\n"))) for t in expected]) == expected
