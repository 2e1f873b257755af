"""Benchmark passages against a plain search, with items in one file and in several; all texts are made up."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from cinelens.llm import decontamination
from made_up import make_docs


def plain_overlap(text: str | None, items: dict[str, str | None]) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found, hit, names = split(text), set(), set()
    for name, item in items.items():
        item = split(item)
        size = min(10, len(item))
        runs = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i : i + size]) in runs:
                hit |= set(range(i, i + size))
                names.add(name)
    return len(found), len(hit), sorted(names)


@pytest.mark.parametrize("block", [200, 8_000_000])
def test_overlap_equals_a_plain_search(spark, make_docs, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    pick = random.Random(3)
    text = lambda n: "".join(pick.choice(["a", "B", "é", "7", "b"]) + pick.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = {str(i): text(pick.choice([1, 4, 9, 10, 11, 30])) for i in range(40)} | {"none": None, "blank": " . "}
    cuts = [t[pick.randint(0, 9):] for t in items.values() if t]
    texts = [None, "", *(text(pick.randint(0, 40)) + pick.choice(cuts) + text(pick.randint(0, 40)) for _ in range(200))]
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_overlap(make_docs(texts), table).collect()}
    assert found == {i: plain_overlap(t, items) for i, t in enumerate(texts)}


def test_stored_index_is_read_in_small_pieces(spark, monkeypatch):
    """Segments are large rows; a file of many must not be one piece to hold in memory."""
    tables, store = {}, decontamination.stored

    def watched(df, job, **options):
        tables[job] = store(df, job, **options)
        return tables[job]

    monkeypatch.setattr(decontamination, "stored", watched)
    docs = spark.range(20, numPartitions=1).selectExpr("id doc_id", f"repeat(concat('w', id, ' '), {decontamination.SEGMENT_BYTES // 3}) text")
    items = spark.createDataFrame([("a", "w3 w3")], "item_id string, text string")
    found = decontamination.benchmark_overlap(docs, items)
    assert [row.doc_id for row in found.where("n_hit = n_words").collect()] == [3]
    pieces = [file.metadata.row_group(i).num_rows for path in tables["phrase-index"].inputFiles()
              for file in [pq.ParquetFile(path.removeprefix("file://"))] for i in range(file.num_row_groups)]
    assert sum(pieces) == 20 and max(pieces) <= 8
