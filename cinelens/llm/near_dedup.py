"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Texts are sets of word shingles. Sets that agree in a band of their MinHash
signatures are candidates. A candidate pair is compared one batch of hashes
after another and dropped as soon as the posterior probability of its being
similar enough falls below the chosen miss probability. Survivors are
confirmed on their full sets.

Texts with the same set are collapsed first. The members of a band's bucket
are compared within one task; pairs that earlier links of the bucket already
connect are skipped, so a bucket returns fewer links than it has members. A
bucket too large for a task is dealt out in blocks, each compared on its own
first. Only members that no links connect by then are compared across blocks,
so that many copies of one text cost little more than their number, and no link
between groups is lost.

Sets and signatures are flat files in the shared folder. Tasks map them and
read only the rows they compare, so sets are written once and never shuffled.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.components import connected_components
from cinelens.llm.near_sketch import (
    N_HASHES, ROWS_PER_BAND, band_keys, fingerprints, shingle_sets, signatures,
)
from cinelens.llm.storage import make_folder, mapped, stored
from cinelens.llm.words import release_memory, text_slices
from cinelens.session import run_folder

# Members of a bucket that one block holds; a task compares one or two blocks.
BLOCK = 512
_HASH_BATCH = 32
_PAIRS = 1 << 15


def least_matches(similarity: float, miss: float) -> list[int]:
    """Fewest equal hashes with which a pair stays a candidate after each batch.

    With a uniform prior, m of n equal hashes give the similarity a
    Beta(m + 1, n - m + 1) posterior, whose upper tail at ``similarity`` is the
    chance of at most m successes in n + 1 trials.
    """
    needed = []
    for n in range(_HASH_BATCH, N_HASHES + 1, _HASH_BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return needed


def sketch(docs: DataFrame, folder: str) -> DataFrame:
    """Write the shingle set and signature of every text; returns where they are."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_id, store, root, files, at, row = uuid.uuid4().int >> 65, *fs.FileSystem.from_uri(folder), None, 0, 0
        for batch in batches:
            for rows in text_slices(batch):
                files = files or [store.open_output_stream(f"{root}/{file_id}.{kind}") for kind in ("sets", "signatures")]
                shingles, bounds = shingle_sets(rows.column("text"))
                found, sizes = signatures(shingles, bounds), np.diff(bounds)
                files[0].write(shingles.astype("<u8").tobytes())
                files[1].write(found.astype("<u4").tobytes())
                some = sizes > 0
                places = np.where(some, row + np.cumsum(some) - 1, -1)
                prints = fingerprints(shingles, bounds).view(np.int64)
                bands = iter(band_keys(found).view(np.int64))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "n_shingles": sizes, "first": prints[:, 0], "second": prints[:, 1],
                    "file": np.full(len(sizes), file_id), "row": places, "start": at + bounds[:-1],
                    "bands": pa.array([next(bands) if x else None for x in some], pa.list_(pa.int64())),
                })
                at, row = at + len(shingles), row + len(found)
        for file in files or []:
            file.close()

    make_folder(folder)
    return stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            write, "doc_id long, n_shingles long, first long, second long, file long, row long, start long, bands array<long>"
        ), "near-sketches",
    )


class _Sketches:
    """Random access to the sets and signatures of one folder."""

    def __init__(self, folder: str):
        self._open = lru_cache(maxsize=512)(lambda file, kind, dtype: mapped(f"{folder}/{file}.{kind}", dtype))

    def signatures(self, files: np.ndarray, rows: np.ndarray) -> np.ndarray:
        out = np.empty((len(rows), N_HASHES), np.uint32)
        for file in np.unique(files):
            here = np.flatnonzero(files == file)
            out[here] = self._open(file, "signatures", "<u4").reshape(-1, N_HASHES)[rows[here]]
        return out

    def set(self, file: int, start: int, size: int) -> np.ndarray:
        return self._open(file, "sets", "<u8")[start : start + size]


def _survivors(left: np.ndarray, right: np.ndarray, found: np.ndarray, band: int, needed: list[int]) -> np.ndarray:
    """Which pairs of signatures may be similar, and met in no earlier band."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), int)
    for k, least in enumerate(needed):
        part = slice(k * _HASH_BATCH, (k + 1) * _HASH_BATCH)
        same = found[left[alive], part] == found[right[alive], part]
        bands = same.reshape(len(alive), _HASH_BATCH // ROWS_PER_BAND, ROWS_PER_BAND).all(2)
        earlier = bands[:, : max(band - k * bands.shape[1], 0)].any(1)
        matches = matches + same.sum(1)
        keep = (matches >= least) & ~earlier
        alive, matches = alive[keep], matches[keep]
    return alive


def _pairs(n: int, blocks: np.ndarray, split: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a group in bounded pieces; of a split one, those across its two blocks."""
    first = 0
    while first < n - 1:
        count, rows = 0, first
        while rows < n - 1 and (count == 0 or count + n - 1 - rows <= _PAIRS):
            count, rows = count + n - 1 - rows, rows + 1
        left = np.repeat(np.arange(first, rows), n - 1 - np.arange(first, rows))
        right = np.concatenate([np.arange(i + 1, n) for i in range(first, rows)])
        if split:
            across = blocks[left] != blocks[right]
            left, right = left[across], right[across]
        yield left, right
        first = rows


def _links(group: dict[str, np.ndarray], sketches: _Sketches, percent: int, needed: list[int]) -> Iterator[tuple[int, int]]:
    """Confirmed links that connect whatever is similar in one bucket."""
    ids, sizes, n = group["doc_id"], group["n_shingles"], len(group["doc_id"])
    found = sketches.signatures(group["file"], group["row"])
    sets: dict[int, np.ndarray] = {}
    label = np.unique(group["component"], return_inverse=True)[1]

    def shingles(i: int) -> np.ndarray:
        if i not in sets:
            if len(sets) > 2 * BLOCK:
                sets.clear()
            sets[i] = np.array(sketches.set(group["file"][i], group["start"][i], sizes[i]))
        return sets[i]

    for left, right in _pairs(n, group["block"], bool(group["split"][0])):
        open_pairs = (label[left] != label[right]) & (100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right]))
        left, right = left[open_pairs], right[open_pairs]
        alive = _survivors(left, right, found, int(group["band"][0]), needed)
        for i, j in zip(left[alive].tolist(), right[alive].tolist()):
            if label[i] == label[j]:
                continue
            a, b = shingles(i), shingles(j)
            if len(a) > len(b):
                a, b = b, a
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * common >= percent * (len(a) + len(b) - common):
                yield int(ids[i]), int(ids[j])
                label[label == label[j]] = label[i]


_MEMBER = ["doc_id", "n_shingles", "file", "row", "start", "band", "key", "component", "split", "low", "high", "block"]


def _in_buckets(sketches: DataFrame) -> DataFrame:
    """One row per text class and band."""
    return sketches.select("doc_id", "n_shingles", "file", "row", "start", F.posexplode("bands").alias("band", "key"))


def _first_members(sketches: DataFrame, buckets: DataFrame) -> DataFrame:
    """The members of every shared bucket, dealt into blocks if one task can't hold them.

    The parts of a large bucket differ from band to band, so that copies that
    meet in several bands are linked across parts. There a pair is compared
    again even if it shares an earlier band, where it may lie in two blocks.
    """
    # Shared buckets grow with the corpus: they are never sent whole to every task.
    rows = _in_buckets(sketches).join(buckets.hint("merge"), "key")
    blocks, block = F.ceil(F.col("members") / BLOCK).cast("int"), F.pmod(F.xxhash64("doc_id", "key"), "blocks").cast("int")
    return (
        rows.withColumn("blocks", blocks).withColumn("block", block).withColumn("low", F.col("block")).withColumn("high", F.col("block"))
        .withColumn("band", F.when(F.col("blocks") == 1, F.col("band")).otherwise(0))
        .select(*[F.lit(False).alias(c) if c == "split" else F.col("doc_id").alias(c) if c == "component" else F.col(c) for c in _MEMBER])
    )


def _open_members(sketches: DataFrame, large: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of large buckets that earlier links don't connect, arranged so that all of them meet.

    Most members belong to the bucket's largest group as a rule. They need not meet
    each other, only the blocks of other members; those meet every block.
    """
    rows = stored(
        _in_buckets(sketches).join(large.select("key"), "key").join(groups, F.col("doc_id") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "doc_id")).drop("node"), "near-large-buckets")
    sizes = rows.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("members")).where("members > main.n")
    blocks = [F.ceil(n / BLOCK).cast("int").alias(name) for n, name in
              ((F.col("members") - F.col("main.n"), "others"), (F.col("main.n"), "mains"))]
    place = F.xxhash64("doc_id")
    return (
        rows.join(stored(sizes.select("key", F.col("main.component").alias("main"), *blocks), "near-open-buckets"), "key")
        .withColumn("in_main", F.col("component") == F.col("main"))
        .withColumn("block", F.when(F.col("in_main"), F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, if(in_main, others, others + mains) - 1)")))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .withColumn("split", F.col("low") != F.col("high")).select(*_MEMBER)
    )


def _connected(sketches: DataFrame, folder: str, percent: int, miss: float) -> DataFrame:
    """Groups of text classes that chains of similar ones connect."""
    counts = _in_buckets(sketches).groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = stored(counts, "near-buckets")
    links = stored(similar_links(_first_members(sketches, buckets), folder, percent, miss), "near-links")
    groups = connected_components(links)
    large = stored(buckets.where(F.col("members") > BLOCK), "near-large")
    if large.isEmpty():
        return groups
    rest = stored(similar_links(_open_members(sketches, large, groups), folder, percent, miss), "near-links")
    return groups if rest.isEmpty() else connected_components(groups.union(rest).toDF("a", "b"))


def similar_links(members: DataFrame, folder: str, percent: int, miss: float) -> DataFrame:
    """Compare what shares a bucket; returns confirmed links ``a``, ``b``."""
    needed = least_matches(percent / 100, miss)
    key = ["key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = _Sketches(folder)
        for groups in _whole_groups(batches, key):
            links = [link for group in groups for link in _links(group, sketches, percent, needed)]
            if links:
                yield pa.record_batch({"a": [a for a, _ in links], "b": [b for _, b in links]})
        release_memory()

    return members.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[list[dict[str, np.ndarray]]]:
    """Groups of rows with equal keys, from sorted batches that may cut them."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        rest = {name: np.concatenate([rest[name], x]) for name, x in new.items()} if rest else new
        changes = np.flatnonzero(np.any([np.diff(rest[k]) != 0 for k in key], axis=0)) + 1
        if len(changes):
            cuts = [0, *changes.tolist()]
            yield [{name: x[a:b] for name, x in rest.items()} for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
            rest = {name: x[cuts[-1] :] for name, x in rest.items()}
    if rest:
        yield [rest]


def near_duplicates(docs: DataFrame, percent: int = 75, miss: float = 1e-4) -> DataFrame:
    """Group documents that a chain of similar ones connects.

    Two documents are linked if their shingle sets share at least ``percent``
    of their union. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` for every row. Texts without words
    are linked with nothing, NULL counts as empty, and a row with a NULL id
    takes part but names no group. Repeated rows fall into one group.
    """
    folder = run_folder(docs.sparkSession, "near-sets")
    sketches = sketch(docs, folder)
    same = ["first", "second"]
    classes = stored(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null"), "near-classes"
    )
    groups = _connected(sketches.join(classes, [*same, "doc_id"]), folder, percent, miss)
    # The links are stored by now, and nothing else reads the sets written above.
    store, path = fs.FileSystem.from_uri(folder)
    store.delete_dir(path)
    named = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc_id").alias("component")
    )
    return (
        sketches.select("doc_id", "n_shingles", *same).join(stored(named, "near-groups"), same, "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
