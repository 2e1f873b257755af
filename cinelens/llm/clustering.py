"""Centroid clustering of vectors by progressive search over Walsh-Hadamard coefficients.

The Walsh-Hadamard transform of integers is exact and stretches every squared
distance by the number of components. Differences of coefficients, added up
from coarse to fine, therefore bound a distance from below at every step. A
centroid whose bound passes the full distance of a known one is strictly
farther and drops out; those that remain go through all coefficients.

Vectors are read from a stored table in every round. Tasks return one row of
sums for each cluster they meet, so a cluster of any size costs little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import stored

SCALE = 256
WIDTH = 64
# Larger components would not leave room for a distance in 64 bits.
LARGEST = 1 << 24

_LEVELS = [(8, 16), (16, 32), (32, 64)]
_ROWS = 2000


def _butterflies(x: np.ndarray) -> np.ndarray:
    half = 1
    while half < WIDTH:
        pairs = x.reshape(len(x), WIDTH // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(x.shape)
        half *= 2
    return x


# Coefficients by how often their sign changes along a vector.
_COARSE_FIRST = np.argsort((np.diff(_butterflies(np.eye(WIDTH, dtype=np.int64)), axis=0) != 0).sum(0), kind="stable")


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """The transform of every row of integers, coarse coefficients first."""
    return _butterflies(x)[:, _COARSE_FIRST]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector, the smaller of equals, and the squared distance.

    Both arguments are transformed.
    """
    coarse = _LEVELS[0][0]
    bounds = ((vectors[:, None, :coarse] - centroids[None, :, :coarse]) ** 2).sum(2)
    known = ((vectors - centroids[bounds.argmin(1)]) ** 2).sum(1)
    row, candidate = np.nonzero(bounds <= known[:, None])
    bound = bounds[row, candidate]
    for start, stop in _LEVELS:
        bound += ((vectors[row, start:stop] - centroids[candidate, start:stop]) ** 2).sum(1)
        near = bound <= known[row]
        row, candidate, bound = row[near], candidate[near], bound[near]
    order = np.lexsort((candidate, bound, row))
    first = order[np.searchsorted(row[order], np.arange(len(vectors)))]
    return candidate[first], bound[first] // WIDTH


def integer_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``, the floor of 256 times each component.

    Keeps vectors with exactly 64 components, all of them finite. Components
    count as at most ``LARGEST`` in size.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("v")), WIDTH), False))
            x = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            finite = np.isfinite(x).all(1)
            scaled = np.clip(np.floor(x[finite] * SCALE), -LARGEST, LARGEST).astype(np.int32)
            yield pa.record_batch([batch.column("vec_id").filter(pa.array(finite)), _lists(scaled)], names=["vec_id", "v"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v")).mapInArrow(
        convert, "vec_id long, v array<int>"
    )


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * WIDTH, rows.reshape(-1))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(start, _ROWS)
            yield rows, rows.column("v").flatten().to_numpy().astype(np.int64).reshape(-1, WIDTH)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay."""
    transformed = walsh_hadamard(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, x in _slices(batches):
            cluster, _ = nearest(walsh_hadamard(x), transformed)
            np.add.at(sums, cluster, x)
            counts += np.bincount(cluster, minlength=len(centroids))
        met = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(met), pa.array(counts[met]), _lists(sums[met])], names=["cluster", "n", "sums"])

    totals = (
        vectors.select("v").mapInArrow(add_up, "cluster long, n long, sums array<long>")
        .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(WIDTH)]).alias("sums"))
    )
    moved = centroids.copy()
    for row in totals.collect():  # one for each centroid
        moved[row.cluster] = np.array(row.sums, np.int64) // row.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of ``clusters`` centroids; returns the assignment and the centroids.

    Centroids start as the vectors with the smallest hashes of seed and id;
    with fewer vectors there are fewer. ``vectors`` comes from
    :func:`integer_vectors`. The assignment has ``vec_id``, ``cluster`` and
    the squared ``distance``. Vectors without an id, or with the same one, are
    assigned like all others.
    """
    vectors = stored(vectors, "cluster-vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(name.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(-1, WIDTH)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    transformed = walsh_hadamard(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in _slices(batches):
            cluster, distance = nearest(walsh_hadamard(x), transformed)
            yield pa.record_batch({"vec_id": rows.column("vec_id"), "cluster": cluster.astype(np.int32), "distance": distance})

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids
