"""Benchmark passages in a corpus, found with a distributed positional inverted index.

The index is partitioned by document: each row of the index table is a
segment that holds, for some whole documents, every term with the ascending
positions it stands at. A search sends the test passages to the segments. Per
passage a segment starts from the term that is rarest in it and intersects
the position lists of the other terms, shifted by their place in the passage.
Nothing but passages moves between machines, and no term's list outgrows its
segment, however frequent the term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import stored
from cinelens.llm.words import ALPHANUMERIC, Words, release_memory, text_slices

# Test text that a worker holds at a time.
BLOCK_CHARS = 8_000_000
# Text that a segment of the index covers; larger rows would strain the memory of the tasks that store them.
SEGMENT_BYTES = 1 << 18
# Candidate positions looked at together.
_CANDIDATES = 500_000
# Segments that a task searches for one file of items before it reads the next.
_SEGMENTS = 64
# Segments are far larger than usual rows: a task that stores or reads them holds so many at once.
_STORED_TOGETHER = {"parquet.block.row.count.limit": 8, "parquet.page.size.row.check.min": 1}

_INDEX = ("doc_ids array<long>, bounds binary, terms binary, term_bounds binary, positions binary, "
          "hits binary, found_docs binary, found_items array<string>")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, size=SEGMENT_BYTES):
            words = Words(rows.column("text"), ALPHANUMERIC)
            order = np.argsort(words.hashes, kind="stable")
            terms, firsts = np.unique(words.hashes[order], return_index=True)
            blob = lambda x, dtype: [np.ascontiguousarray(x, dtype).tobytes()]
            yield pa.record_batch({
                "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "bounds": blob(words.bounds, "<i4"), "terms": blob(terms, "<u8"),
                "term_bounds": blob(np.append(firsts, len(order)), "<i4"), "positions": blob(order, "<i4"),
                "hits": blob(np.zeros((len(order) + 7) // 8), "u1"), "found_docs": [b""],
                "found_items": pa.array([[]], pa.list_(pa.string())),
            })


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def build_index(docs: DataFrame) -> DataFrame:
    """Index the positions of every word of whole texts.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower
    case. NULL texts have no words. The table can be written and searched again.
    """
    return _texts(docs).mapInArrow(_index, _INDEX)


@dataclass
class Passages:
    """Test passages of one length: their terms and the items they come from."""

    terms: np.ndarray
    items: np.ndarray


def passages_of(items: list[tuple[str | None, str | None]], window: int) -> tuple[list[Passages], list[str | None]]:
    """Every run of ``window`` words of each item; a shorter item is one passage."""
    words = Words(pa.array([text or "" for _, text in items], pa.large_string()), ALPHANUMERIC)
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for i, (start, stop) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if size := min(window, stop - start):
            runs = np.lib.stride_tricks.sliding_window_view(words.hashes[start:stop], size)
            by_length.setdefault(int(size), []).append((runs, i))
    return [
        Passages(np.concatenate([runs for runs, _ in found]), np.repeat([i for _, i in found], [len(runs) for runs, _ in found]))
        for found in by_length.values()
    ], [item for item, _ in items]


class _Segment:
    """One index row, opened for searching."""

    def __init__(self, row: dict):
        read = lambda name, dtype: np.frombuffer(row[name], dtype)
        self.bounds, self.terms = read("bounds", "<i4").astype(np.int64), read("terms", "<u8")
        self.firsts, self.positions = read("term_bounds", "<i4").astype(np.int64), read("positions", "<i4").astype(np.int64)
        # Postings of all terms as one ascending list: (term, position).
        self.span = len(self.positions) + 1
        self.postings = np.repeat(np.arange(len(self.terms)), np.diff(self.firsts)) * self.span + self.positions

    def find(self, passages: Passages, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (passage, first word, last word) of each match."""
        if not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, passages.terms), len(self.terms) - 1)
        possible = np.flatnonzero((self.terms[at] == passages.terms).all(axis=1))
        at = at[possible]
        counts = self.firsts[at + 1] - self.firsts[at]
        places = np.argsort(counts, axis=1, kind="stable")  # the rarest term first
        rows = np.arange(len(at))
        rarest = counts.min(axis=1) if len(at) else np.zeros(0, np.int64)
        group = np.cumsum(rarest) // _CANDIDATES
        for some in np.split(rows, np.flatnonzero(np.diff(group)) + 1):
            many = rarest[some]
            row = np.repeat(some, many)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            place = places[row, 0]
            start = self.positions[self.firsts[at[row, place]] + nth] - place
            first, last = start + place, start + place
            for k in range(1, at.shape[1]):
                place = places[row, k]
                wanted = start + place
                floor = at[row, place] * self.span
                # The nearest posting from ``slack`` words before the expected place on.
                found = np.searchsorted(self.postings, floor + np.maximum(wanted - slack, 0))
                there = self.postings[np.minimum(found, len(self.postings) - 1)] - floor
                keep = (found < len(self.postings)) & (there >= 0) & (wanted >= 0) & (there <= wanted + slack)
                row, start, there = row[keep], start[keep], there[keep]
                first, last = np.minimum(first[keep], there), np.maximum(last[keep], there)
            # Both ends lie in one document.
            inside = np.searchsorted(self.bounds, first, "right") == np.searchsorted(self.bounds, last, "right")
            yield possible[row[inside]], first[inside], last[inside]


def search(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Mark in the index what the passages of ``items`` (``item_id``, ``text``) match.

    A passage is ``window`` consecutive words of an item. With ``slack`` 0 it
    matches as an exact phrase; otherwise each word may stand up to that many
    words from its place beside the rarest one. Items are stored in files of
    bounded size, which the tasks read one after another, so the test set may
    be of any size.
    """
    return index.mapInArrow(_searcher(_item_files(items), window, slack), _INDEX)


def _item_files(items: DataFrame) -> list[str]:
    """Store the items in files of about ``BLOCK_CHARS`` and return where they are."""
    blocks = (items.select(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return stored(texts.repartition(blocks, "item_id", "text"), "benchmark-items").inputFiles()


@lru_cache(maxsize=1)
def _passages_in(path: str, window: int) -> tuple[list[Passages], list[str | None]]:
    store, inner = fs.FileSystem.from_uri(path)
    return passages_of([(row["item_id"], row["text"]) for row in pq.read_table(inner, filesystem=store).to_pylist()], window)


def _searcher(files: list[str], window: int, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SEGMENTS):
                rows = batch.slice(start, _SEGMENTS).to_pylist()
                for file in files:
                    groups, names = _passages_in(file, window)
                    for row in rows:
                        _mark(row, groups, names, slack)
                yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    return run


def _mark(row: dict, groups: list[Passages], names: list[str | None], slack: int) -> None:
    """Add to an index row the words and items that the passages match in it."""
    segment = _Segment(row)
    edges, pairs = np.zeros(segment.span, np.int64), []
    for passages in groups:
        for passage, first, last in segment.find(passages, slack):
            np.add.at(edges, first, 1)
            np.add.at(edges, last + 1, -1)
            docs = np.searchsorted(segment.bounds, first, "right") - 1
            pairs.append(np.unique(np.stack([docs, passages.items[passage]], 1), axis=0))
    if pairs:
        found = np.concatenate(pairs)
        row["hits"] = (np.packbits(np.cumsum(edges[:-1]) > 0) | np.frombuffer(row["hits"], np.uint8)).tobytes()
        row["found_docs"] += found[:, 0].astype("<i4").tobytes()
        row["found_items"] += [names[j] for j in found[:, 1]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            bounds = np.frombuffer(row["bounds"], "<i4").astype(np.int64)
            before = np.concatenate([[0], np.cumsum(np.unpackbits(np.frombuffer(row["hits"], np.uint8)), dtype=np.int64)])
            items: list[set[str]] = [set() for _ in row["doc_ids"]]
            for doc, item in zip(np.frombuffer(row["found_docs"], "<i4"), row["found_items"]):
                items[doc].add(item or "")
            yield pa.record_batch({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": np.diff(bounds),
                "n_hit": np.diff(before[bounds]), "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            })
    release_memory()


_OVERLAP = "doc_id long, n_words long, n_hit long, items array<string>"


def overlap_by_document(searched: DataFrame) -> DataFrame:
    """One row per document: its words, those that a passage covers, and the items matched.

    Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items``, the sorted
    distinct item ids as strings. An item without an id appears as ''.
    """
    return searched.mapInArrow(_count, _OVERLAP)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """How much of each document repeats passages of the test items.

    Stores the index of ``docs``, searches it and counts, as the functions above do.
    """
    run = _searcher(_item_files(items), window, slack)
    return stored(build_index(docs), "phrase-index", **_STORED_TOGETHER).mapInArrow(lambda batches: _count(run(batches)), _OVERLAP)
