"""Removing passages that earlier documents hold, by winnowing over line hashes.

Each line starts a gram of the lines that follow it up to ``min_words / 2``
words. Of the grams that start within that many words of each other the
least hash is a fingerprint, so every run of at least ``min_words`` words has
one, and two copies of the run have the same. Around fingerprints that occur
more than once, the shortest runs with enough words are hashed, and each one
that stands earlier in the corpus is deleted. Whatever longer run repeats is
made up of such runs, so no repeated line is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import stored
from cinelens.llm.words import mix, text_slices


_FACTORS = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def run_hashes(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int = _FACTORS[0]) -> np.ndarray:
    """A hash of each run of lines: the sum of their hashes, each weighed by its place."""
    power = np.cumprod(np.full(len(lines) + 1, factor, np.uint64))
    inverse = np.cumprod(np.full(len(lines) + 1, pow(factor, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.view(np.uint64) * power[:-1])])
    return mix((sums[ends] - sums[starts]) * inverse[starts]).view(np.int64)


def fingerprints(lines: np.ndarray, words: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the window minima of a document's grams."""
    before = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(before, before[:-1] + half)  # the first end that holds enough words
    whole = np.flatnonzero(ends < len(before))
    if not len(whole):
        return whole, np.zeros(0, np.int64)
    grams = run_hashes(lines, whole, ends[whole])
    stops = np.searchsorted(before[whole], before[whole] + half)
    chosen = {start + int(np.argmin(grams[start:stop])) for start, stop in enumerate(np.maximum(stops, np.arange(len(whole)) + 1))}
    some = np.array(sorted(chosen))
    return whole[some], grams[some]


def line_table(docs: DataFrame, half: int) -> DataFrame:
    """Line hashes, words per line and fingerprints of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                out = []
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").cast(pa.large_binary()).to_pylist()):
                    parts = text.split(b"\n")
                    lines = np.array([int.from_bytes(blake2b(x, digest_size=8).digest(), "little", signed=True) for x in parts], np.int64)
                    words = np.array([len(x.split()) for x in parts], np.int64)
                    places, grams = fingerprints(lines, words, half)
                    out.append({"doc_id": doc_id, "lines": lines.tobytes(), "words": words.astype("<i4").tobytes(),
                                "prints": [{"gram": g, "place": p} for p, g in zip(places.tolist(), grams.tolist())]})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("doc_id", pa.int64()), ("lines", pa.binary()), ("words", pa.binary()),
                    ("prints", pa.list_(pa.struct([("gram", pa.int64()), ("place", pa.int32())])))]))

    return docs.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, lines binary, words binary, prints array<struct<gram: long, place: int>>"
    )


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs with ``min_words`` words that start or end at each line.

    Any run with enough words is the union of those inside it.
    """
    before, at = np.concatenate([[0], np.cumsum(words)]), np.arange(len(words))
    ends = np.searchsorted(before, before[:-1] + min_words)
    starts = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    down, up = ends <= len(words), starts >= 0
    runs = np.unique(np.stack([np.concatenate([at[down], starts[up]]), np.concatenate([ends[down], at[up] + 1])]), axis=1)
    return runs[0], runs[1]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same lines as runs that do not touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = starts[1:] > ends[:-1]
    return starts[np.concatenate([[True], apart])], ends[np.concatenate([apart, [True]])]


def candidate_runs(table: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs that hold a fingerprint which occurs more than once, with 128 bits of hash."""
    prints = table.select("doc_id", F.inline("prints"))
    shared = prints.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    places = prints.join(stored(shared, "line-grams"), "gram").groupBy("doc_id").agg(F.collect_set("place").alias("places"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, places, lines, words in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "places", "lines", "words"))):
                lines, places = np.frombuffer(lines, np.int64), np.sort(places)
                starts, ends = shortest_runs(np.frombuffer(words, "<i4"), min_words)
                near = np.searchsorted(places, starts) < np.searchsorted(places, ends)
                starts, ends = starts[near], ends[near]
                first, second = (run_hashes(lines, starts, ends, factor) for factor in _FACTORS)
                out.append(np.stack([np.full(len(starts), doc_id), starts, ends, first, second]))
            if out:
                yield pa.record_batch(list(np.concatenate(out, axis=1)), names=["doc_id", "start", "end", "first", "second"])

    return (
        stored(places, "line-places").join(table.select("doc_id", "lines", "words"), "doc_id")
        .select("doc_id", "places", "lines", "words")
        .mapInArrow(measure, "doc_id long, start long, end long, first long, second long")
    )


def repeated_runs(table: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines that stand earlier in the corpus: ``doc_id`` and its ``runs``."""
    runs = stored(candidate_runs(table, min_words), "line-candidates")
    firsts = (
        runs.groupBy("first", "second").agg(F.min(F.struct("doc_id", "start")).alias("source"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("first", "second", F.col("source.doc_id").alias("source_id"), F.col("source.start").alias("source_start"))
    )
    later = (
        runs.join(stored(firsts, "line-firsts"), ["first", "second"]).where("doc_id != source_id or start != source_start")
        .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            runs = [
                [{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in merged(np.array(starts), np.array(ends))))]
                for starts, ends in zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist())
            ]
            yield pa.record_batch([batch.column("doc_id"), pa.array(runs, kind)], names=["doc_id", "runs"])

    return later.mapInArrow(merge, "doc_id long, runs array<struct<start: long, end: long>>")


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete runs of whole lines with ``min_words`` words or more that stand earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one. Returns ``doc_id``, ``n_lines``, ``n_removed`` and the ``text`` that
    stays. NULL counts as empty; rows without an id are returned unchanged.
    Rows that repeat an id are one place in the corpus: their runs count as
    repeated only if another document has them.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    table = stored(line_table(texts.where("doc_id is not null"), (min_words + 1) // 2), "line-hashes")
    runs = repeated_runs(table, min_words)
    lines = F.split("text", "\n")
    stay = F.expr("filter(split(text, '\\n'), (x, i) -> not exists(runs, r -> i >= r.start and i < r.end))")
    return (
        # The runs grow with the corpus: they are never sent whole to every task.
        texts.join(stored(runs, "line-runs").hint("merge"), "doc_id", "left")
        .withColumn("stay", F.when(F.col("runs").isNotNull(), stay))
        .select("doc_id", F.size(lines).cast("long").alias("n_lines"),
                F.coalesce(F.size(lines) - F.size("stay"), F.lit(0)).cast("long").alias("n_removed"),
                F.coalesce(F.array_join("stay", "\n"), F.col("text")).alias("text"))
    )
