"""The main text of web pages, by deducing each site's template.

Tokens of a page are its blocks of text, each with the path of elements around
it. Tokens that stand once on the same pages of a host share an occurrence
vector and form an equivalence class. A class is valid if enough pages hold it
and all have its tokens in the same order; paths nest the valid classes into
one template. What is left of a page are the template's slots, and those that
no menu, footer, form and the like encloses hold the page's own text.

Vectors are compared by a fingerprint that adds up over pages in any order, so
a host of any size is an ordinary aggregation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.markup import Block, parse
from cinelens.llm.storage import stored
from cinelens.llm.words import text_slices

# Pages of a host that a class needs, at least and as a share of all.
LEAST_PAGES = 3
LEAST_SHARE = 0.5
# A page whose text is nearly all shared is a copy with changes, not an article in a frame.
MOST_SHARED = 0.9

_ASIDE_ELEMENTS = {"head", "nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "fieldset"}
_ASIDE_WORDS = re.compile(
    r"(?:^|[-_.])(?:ad|ads|advert|adverts|advertisement|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|cookies|"
    r"disqus|footer|form|header|login|menu|nav|navbar|navigation|newsletter|notice|notices|popup|promo|related|replies|search|"
    r"share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[-_.])"
)
_MAIN_ELEMENTS = {"article", "main"}
_COMMENT_WORDS = re.compile(r"(?:^|\.)(?:comments?|repl(?:y|ies)|comment-list|disqus_thread)(?:$|\.)")

Path = tuple[str, ...]


@lru_cache(maxsize=100_000)
def _is_aside(element: str) -> bool:
    name, _, roles = element.partition(".")
    return name in _ASIDE_ELEMENTS or bool(roles and _ASIDE_WORDS.search(roles))


@lru_cache(maxsize=100_000)
def _is_main(element: str) -> bool:
    name, _, roles = element.partition(".")
    return name in _MAIN_ELEMENTS and not _COMMENT_WORDS.search(roles)


def _starts(path: Path) -> Iterator[Path]:
    return (path[:i] for i in range(1, len(path) + 1))


def own_blocks(html: str) -> list[Block]:
    """The blocks of a page outside of menus, footers, forms and the like.

    An element that holds most of the main text is none of these, whatever it
    is called. The main text is what the largest article encloses, or all text
    of a page without an article.
    """
    blocks = parse(html)
    sizes: Counter[Path] = Counter()
    for block in blocks:
        for start in _starts(block.path):
            sizes[start] += len(block.text)
    articles = [path for path in sizes if _is_main(path[-1])]
    main = max(articles, key=sizes.__getitem__, default=())
    half = (sizes[main] if main else sum(len(b.text) for b in blocks)) / 2

    def holds_main(path: Path) -> bool:
        if main:
            return path == main[: len(path)] or (path[: len(main)] == main and sizes[path] > half)
        return sizes[path] > half and not _COMMENT_WORDS.search(path[-1].partition(".")[2])

    asides = {path for path in sizes if _is_aside(path[-1]) and path[-1].partition(".")[0] not in ("html", "body") and not holds_main(path)}
    own = [b for b in blocks if not any(start in asides for start in _starts(b.path))]
    return [b for b in own if any(map(_is_main, b.path))] or own


def _number(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _token(block: Block) -> int:
    return _number("text", block.text, *(element.partition(".")[0] for element in block.path))


def _host(url: str | None) -> str:
    found = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "")
    return found[1].lower() if found else ""


def page_tokens(pages: DataFrame) -> DataFrame:
    """One row per page with its ``host``, a number for its text, ``page``, and its ``tokens`` in order.

    Pages of a host with the same text of their own are one page, however
    often they were fetched and whatever stands beside that text. Tokens that
    a page repeats are left out.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "html"):
                hosts, numbers, found = [], [], []
                for url, html in zip(rows.column("url").to_pylist(), rows.column("html").to_pylist()):
                    own = own_blocks(html)
                    once = Counter(map(_token, own))
                    hosts.append(_number("host", _host(url)))
                    numbers.append(_number("page", *(block.text for block in own)))
                    found.append([token for token, n in once.items() if n == 1])
                yield pa.record_batch(
                    [pa.array(hosts, pa.int64()), pa.array(numbers, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                    names=["host", "page", "tokens"])

    return (
        pages.select(F.col("url").cast("string"), F.col("html").cast("string"))
        .mapInArrow(tokens, "host long, page long, tokens array<long>")
        .groupBy("host", "page").agg(F.min("tokens").alias("tokens"))
    )


def templates(tokens: DataFrame) -> DataFrame:
    """The template of each host that has one: ``host`` and its ``texts``, an array of tokens."""
    counts = tokens.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    placed = tokens.select("host", "page", F.posexplode("tokens").alias("position", "token"))
    classes = (
        placed.groupBy("host", "token")
        .agg(F.count(F.lit(1)).alias("pages"), F.expr("bit_xor(xxhash64(page))").alias("vector"))
        .where(F.col("pages") >= LEAST_PAGES)
        .join(counts, "host").where(F.col("pages") >= F.col("host_pages") * LEAST_SHARE)
        .select("host", "token", "vector")
    )
    classes = stored(classes, "token-classes")
    # The order of a class on one page is one number; a valid class has the same on all.
    orders = (
        placed.join(classes, ["host", "token"]).groupBy("host", "vector", "page")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("position", "token"))), lambda x: x.token).alias("tokens"))
        .groupBy("host", "vector").agg(F.min("tokens").alias("tokens"), F.max("tokens").alias("last"))
    )
    return orders.where("tokens = last").groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("texts"))


def slot_text(html: str, texts: set[int]) -> str:
    """Take a site's template out of one page and join what is left."""
    own = own_blocks(html)
    left = [b for b in own if _token(b) not in texts] if texts else own
    size = lambda blocks: sum(len(b.text) for b in blocks)
    return "\n".join(b.text for b in (left if size(left) > (1 - MOST_SHARED) * size(own) else own))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    White space inside a block is one space, blocks are lines in page order.
    A NULL or empty page has an empty text. Pages without a host form a site
    of their own; copies of a page count once in its site's template.
    """
    found = stored(templates(stored(page_tokens(pages), "page-tokens")), "page-templates")

    def host_number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("host", pa.array([_number("host", _host(u)) for u in batch.column("url").to_pylist()], pa.int64()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered: dict[int, set[int]] = {}
        for batch in batches:
            for rows in text_slices(batch, "html"):
                out = []
                for host, html, texts in zip(*(rows.column(c).to_pylist() for c in ("host", "html", "texts"))):
                    if host not in remembered:
                        remembered[host] = set(texts or [])
                    out.append(slot_text(html, remembered[host]))
                yield pa.record_batch({"page_id": rows.column("page_id"), "url": rows.column("url"), "text": out})

    return (
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
        .mapInArrow(host_number, "page_id long, url string, html string, host long")
        .join(found, "host", "left")
        .mapInArrow(extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
