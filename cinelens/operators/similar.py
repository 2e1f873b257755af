"""Films with similar synopses, for a "more like this" list.

A synopsis is a vector of its words, weighted by how often it uses them and
how few other films do. Comparing every film with every other would not scale,
nor would comparing all films that share a word. Films are put in order
several times instead, each time by a few of their words, drawn at random with
heavier ones more likely; films with much weight in common often draw the same
words and so lie close together. Only films close to each other in one of the
orders are compared, always exactly, so the work grows with the number of films.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.session import stored

N_SIMILAR = 10
N_ORDERS = 8
WORDS_PER_ORDER = 3
# Every film is compared with at least this many on each side of it, in each order.
BLOCK = 512

_BLOCKS_PER_TASK = 16
_WORDS_AT_ONCE = 2048


def word_vectors(films: DataFrame) -> DataFrame:
    """``id`` and ``vector``, an array of hashed words with their weights, for films whose synopsis has words.

    A word weighs its count times the logarithm of the share of films with it,
    inverted; one that all films have weighs nothing and is left out.
    """
    words = F.regexp_extract_all(F.lower("overview"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    counts = stored(
        films.select("id", F.explode(words).alias("word")).groupBy("id", "word").agg(F.count(F.lit(1)).alias("n")), "synopsis-words")
    n_films = counts.select("id").distinct().count()
    rarity = counts.groupBy("word").agg(F.log(n_films / F.count(F.lit(1))).alias("rarity")).where("rarity > 0")
    return (
        counts.join(rarity, "word").select("id", F.struct(F.xxhash64("word").alias("word"), (F.col("n") * F.col("rarity")).alias("weight")).alias("x"))
        .groupBy("id").agg(F.sort_array(F.collect_list("x")).alias("vector"))
    )


def _uniform(words: np.ndarray, draws: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on a word and the number of the draw, one column for each draw."""
    x = words.view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x >> np.uint64(12)) + 0.5) / (1 << 52)


def _draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the words drawn for every order.

    The least of exponential numbers divided by squared weights falls on a word
    with a probability in proportion to its squared weight, and on the same word
    in films that share it.
    """
    for batch in batches:
        drawn = []
        for words, weights in zip(batch.column("words"), batch.column("weights")):
            words, weights = words.values.to_numpy(), weights.values.to_numpy()
            least = (-np.log(_uniform(words, N_ORDERS * WORDS_PER_ORDER)) / weights[:, None] ** 2).argmin(0)
            drawn.append(words[least].reshape(N_ORDERS, WORDS_PER_ORDER).tolist())
        yield batch.append_column("drawn", pa.array(drawn, pa.list_(pa.list_(pa.int64()))))


def _in_orders(vectors: DataFrame) -> DataFrame:
    """Each film once for each order, with the words drawn for it there."""
    columns = "id long, words array<long>, weights array<double>"
    films = vectors.select("id", F.col("vector.word").alias("words"), F.col("vector.weight").alias("weights"))
    drawn = films.mapInArrow(_draw, f"{columns}, drawn array<array<long>>")
    return drawn.select("id", "words", "weights", F.posexplode("drawn").alias("ordering", "drawn"))


def _similarities(words: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """Cosines of all pairs among a few films."""
    film = np.repeat(np.arange(len(words)), [len(w) for w in words])
    weight = np.concatenate([w / np.sqrt(w @ w) for w in weights])
    _, column, n = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(n > 1)
    found = np.zeros((len(words), len(words)))
    place = np.full(len(n), -1)
    for start in range(0, len(shared), _WORDS_AT_ONCE):
        some = shared[start : start + _WORDS_AT_ONCE]
        place[:] = -1
        place[some] = np.arange(len(some))
        inside = place[column] >= 0
        dense = np.zeros((len(words), len(some)))
        dense[film[inside], place[column[inside]]] = weight[inside]
        found += dense @ dense.T
    return found


def _closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most similar films among each block and the one before it."""
    before, block = [], []

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        # Where one order ends and the next begins, a film can stand twice.
        ids, words, weights = zip(*{row[0]: row for row in rows}.values())
        ids, found = np.array(ids), _similarities(words, weights)
        np.fill_diagonal(found, 0)
        best = np.argsort(-found, axis=1, kind="stable")[:, :N_SIMILAR]
        values = np.take_along_axis(found, best, 1).ravel()
        keep = values > 0
        return pa.record_batch({
            "id": np.repeat(ids, best.shape[1])[keep], "similar_id": ids[best].ravel()[keep], "similarity": values[keep]})

    for batch in batches:
        words, weights = batch.column("words"), batch.column("weights")
        for i, film in enumerate(batch.column("id").to_pylist()):
            block.append((film, words[i].values.to_numpy(), weights[i].values.to_numpy()))
            if len(block) == BLOCK:
                yield compare(before + block)
                before, block = block, []
    if block:
        yield compare(before + block)


def similar_films(films: DataFrame) -> DataFrame:
    """Up to ten films with the most similar synopsis for every film: ``id``, ``rank``, ``similar_id``, ``similarity``.

    ``films`` holds one row per id. The similarity is the exact cosine of both
    films' word weights; a closer film can be missed if no order brings it near.
    """
    vectors = stored(word_vectors(films), "synopsis-vectors")
    n_tasks = max(1, vectors.count() * N_ORDERS // (BLOCK * _BLOCKS_PER_TASK))
    order = ["ordering", "drawn", "id"]
    pairs = (
        _in_orders(vectors).repartitionByRange(n_tasks, *order).sortWithinPartitions(*order)
        .select("id", "words", "weights").mapInArrow(_closest, "id long, similar_id long, similarity double")
        .groupBy("id", "similar_id").agg(F.max("similarity").alias("similarity"))
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= N_SIMILAR).select("id", "rank", "similar_id", "similarity")
