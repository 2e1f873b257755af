"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.llm.storage import stored
from cinelens.llm.words import release_memory


def connected_components(links: DataFrame, piece: int = 1 << 20) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``. Returns ``node`` and ``component``.
    Every pass lets tasks connect the links they hold, up to ``piece`` at once,
    then hangs each node's smaller neighbours, then its larger ones, on the
    smallest neighbour, until the graph is a set of stars. Dense groups take a
    pass or two; the number grows with the logarithm of the longest chain.
    """
    edges = _reduced(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v"), piece)
    while not _are_stars(edges):
        # A node has one smaller neighbour for each piece at most, so no window is large.
        smaller = edges.select("u", "v", F.min("v").over(Window.partitionBy("u")).alias("least"))
        edges = _reduced(smaller.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u > v"), piece)
        edges = _reduced(_hang(edges), piece)
    return _with_centres(edges).distinct()


def _hang(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the least node of its neighbourhood.

    Least neighbours are stored before they are joined, so a node with very many
    links is a skewed join key that can be split, never one task's load.
    """
    both = edges.union(edges.select("v", "u"))
    least = stored(both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("least")), "least-neighbours")
    return both.join(least, F.col("u") == F.col("node")).where("u < v").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _reduced(edges: DataFrame, piece: int) -> DataFrame:
    """Store no more links than given that connect the same nodes, found without a shuffle."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, piece):
                held.append(batch.slice(start, piece))
                size += held[-1].num_rows
                if size >= piece:
                    yield _stars(held)
                    held, size = [], 0
        if held:
            yield _stars(held)
        release_memory()

    return stored(edges.mapInArrow(reduce, "u long, v long"), "links")


def _stars(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link every node to the least one that it reaches through ``links``."""
    ends = [np.concatenate([x.column(name).to_numpy() for x in links]) for name in ("u", "v")]
    nodes, places = np.unique(np.concatenate(ends), return_inverse=True)
    u, v = np.split(places, 2)
    least = np.arange(len(nodes))
    while len(u):
        np.minimum.at(least, np.maximum(u, v), np.minimum(u, v))
        while (least != (further := least[least])).any():
            least = further
        u, v = least[u], least[v]
        u, v = u[u != v], v[u != v]
    hangs = least != np.arange(len(nodes))
    return pa.record_batch({"u": nodes[hangs], "v": nodes[least[hangs]]})


def _with_centres(edges: DataFrame) -> DataFrame:
    """The links of stars, and one from each centre to itself."""
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one centre, and no centre on another node."""
    ends = _with_centres(edges).groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return ends.where("low < high").count() == 0
