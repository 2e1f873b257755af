"""Personal data in text: fixed patterns, and a tagger for the forms they miss.

The tagger is a linear-chain conditional random field over the shapes of
words. A span always holds a digit or a spelled-out or real ``@``, so only
stretches of text around those are decoded; the rest can hold none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelens.llm import crf
from cinelens.llm.pii_examples import EXAMPLES
from cinelens.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
# Within a run of digits no later start can match where the first did not.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, place in KINDS, end


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: leftmost, not overlapping within a kind."""
    spans, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and _LOCAL.match(text[start - 1]):
                start -= 1
            if start < m.start():
                spans.append((start, 0, m.end()))
                last = m.end()
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= len(found := _digits(m[0])) <= 19 and luhn(found):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_|\w")
# Every address or number has a digit, an @ or a spelled-out one: "at" in brackets, or before a name with a dot.
_MARKED = re.compile(r"[0-9@]|[\[(]\s*at\s*[\])]|\bat\s+[\w-]{1,60}(?:\.\w|\s*[\[(]?\s*dot\b)", re.I)
_NEAR = 40  # characters kept around a marked one


def _shape(token: str) -> str:
    if token[0].isdigit():
        return f"9x{min(len(token), 8)}"
    if token.lower() in ("at", "dot"):
        return token.lower()
    if token[0].isalpha():
        return "word"
    return token if token in "@.+-()[]/:|=,_" else "mark"


class Tagger:
    """Finds spans that resemble the labelled examples."""

    def __init__(self, examples: Iterable[str]):
        self._features: dict[str, int] = {"": 0}
        texts, truths = zip(*map(self._parse, examples))
        tokens = [list(_TOKEN.finditer(t)) for t in texts]
        x = [self._describe(t, ts, grow=True) for t, ts in zip(texts, tokens)]
        y = [self._labels(ts, spans) for ts, spans in zip(tokens, truths)]
        self._model = crf.train(x, y, len(self._features), 1 + 2 * len(KINDS))

    @staticmethod
    def _parse(example: str) -> tuple[str, list[Span]]:
        text, spans = "", []
        for part in re.split(r"(\{\w+:.*?\})(?=\s|$)", example):
            if m := re.fullmatch(r"\{(\w+):(.*)\}", part):
                spans.append((len(text), KINDS.index(m[1]), len(text) + len(m[2])))
                part = m[2]
            text += part
        return text, spans

    @staticmethod
    def _labels(tokens: list[re.Match], spans: list[Span]) -> np.ndarray:
        labels = np.zeros(len(tokens), int)
        for start, kind, end in spans:
            inside = [i for i, t in enumerate(tokens) if start <= t.start() < end]
            labels[inside] = 2 + 2 * kind
            labels[inside[0]] = 1 + 2 * kind
        return labels

    def _describe(self, text: str, tokens: list[re.Match], grow: bool = False) -> np.ndarray:
        """Feature numbers of each token: the shapes within two tokens, and gaps."""
        shapes = ["<", "<", *[_shape(t[0]) for t in tokens], ">", ">"]
        rows = []
        for i, t in enumerate(tokens):
            glued = t.start() > 0 and not text[t.start() - 1].isspace()
            a, b, c, d, e = shapes[i : i + 5]
            names = [f"0{c}", f"-1{b}", f"+1{d}", f"-2{a}", f"+2{e}", f"-{b} {c}", f"+{c} {d}", f"g{glued}{c}"]
            rows.append([self._features.setdefault(n, len(self._features)) if grow else self._features.get(n, 0) for n in names])
        return np.array(rows, int).reshape(-1, 8)

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Spans in each text that are whole enough to be personal data."""
        found: list[list[Span]] = [[] for _ in texts]
        stretches = [(i, a, text[a:b]) for i, text in enumerate(texts) for a, b in _stretches(text)]
        # Similar lengths share a batch, so padding stays small.
        stretches.sort(key=lambda s: len(s[2]))
        for start in range(0, len(stretches), 256):
            some = [(i, at, part, list(_TOKEN.finditer(part))) for i, at, part in stretches[start : start + 256]]
            some = [s for s in some if s[3]]
            if not some:
                continue
            labels = self._model.decode([self._describe(part, tokens) for _, _, part, tokens in some])
            for (i, at, part, tokens), tags in zip(some, labels):
                found[i] += [(at + a, kind, at + b) for a, kind, b in _runs(tokens, tags) if _plausible(KINDS[kind], part[a:b])]
        return [sorted(spans) for spans in found]


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text around marked characters, cut at white space."""
    start = end = -1
    for m in _MARKED.finditer(text):
        if m.start() > end:
            if end >= 0:
                yield start, end
            start = max(end, 0, text.rfind(" ", 0, max(m.start() - _NEAR, 0)))
        end = max(end, text.find(" ", m.end() + _NEAR)) if m.end() + _NEAR < len(text) and text.find(" ", m.end() + _NEAR) >= 0 else len(text)
    if end >= 0:
        yield start, end


def _runs(tokens: list[re.Match], tags: np.ndarray) -> Iterator[Span]:
    at = 0
    while at < len(tags):
        stop = at + 1
        if tags[at]:
            kind = (tags[at] - 1) // 2
            while stop < len(tags) and tags[stop] == 2 + 2 * kind:
                stop += 1
            yield tokens[at].start(), int(kind), tokens[stop - 1].end()
        at = stop


_ADDRESS = re.compile(
    r"[\w.%+-]+\s?[\[(]?\s?(?:@|\bat\b)\s?[\])]?\s?[\w-]+(?:(?:\s?\.|\s?[\[(]?\s?\bdot\b\s?[\])]?\s?)[\w-]+)+", re.I)


def _plausible(kind: str, text: str) -> bool:
    """Whether a tagged span could be a whole address or number of its kind."""
    digits = _digits(text)
    if kind == "email":
        return bool(_ADDRESS.fullmatch(text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and len(re.findall("[0-9]+", text)) > 1


@lru_cache(maxsize=2)
def tagger(examples: tuple[str, ...]) -> Tagger:
    """One trained tagger per table of examples and process; training takes about a second."""
    return Tagger(examples)


def all_spans(texts: list[str], model: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text the pattern spans, and those with the tagger's further spans."""
    marked = [text if _MARKED.search(text) else "" for text in texts]
    for text, more in zip(marked, model.spans(marked)):
        base = pattern_spans(text)
        yield base, sorted(base + [(a, k, b) for a, k, b in more if all(b <= x or a >= y for x, _, y in base)])


_SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def personal_data(text: Column | str, examples: Iterable[str] = EXAMPLES) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers in whole texts.

    An array in text order of kind, start and end in code points, and whether
    a fixed pattern found the span. Spans of the tagger never overlap those.
    NULL and empty texts have none.
    """
    model = tagger(tuple(examples))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    @F.arrow_udf(_SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = [
            [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": (a, k, b) in base} for a, k, b in spans]
            for rows in text_slices(pa.record_batch({"text": texts}))
            for base, spans in all_spans(rows.column("text").to_pylist(), model)
        ]
        return pa.array(found, kind)

    return find(text)
