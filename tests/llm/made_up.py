"""Texts built for the corpus operators; all of them are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_sha256 string, size int, copies int, component string"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns that clash with names the operators use inside."""

    def make(texts, sources=None, ids=None):
        ids = ids or range(len(texts))
        sources = sources or ["a"] * len(texts)
        rows = [(i, t, None, s, None, "x", -1, 7, "c") for i, t, s in zip(ids, texts, sources)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """NULL, empty, blank, tied, repeated, one-word and very long texts."""
    return [None, "", "  \n ", "one", "ONE", "One", words(60, 1), words(60, 1), "é" * 5000 + " " + words(20_000, 2), words(60, 1).upper()]
