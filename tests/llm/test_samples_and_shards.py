"""Clusters, shards and fill-in-middle samples against plain versions; all rows are made up."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from math import comb
from re import findall

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelens.llm import clustering, queries
from cinelens.llm.fill_in_middle import fill_in_middle, restored
from cinelens.llm.sharding import communication_matrix, hypergeometric, shuffled_shards
from made_up import make_docs, odd_texts, words


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple[int, int, list[int]]]:
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:k]]
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v), []).append(v)
        centroids = [[sum(x) // len(members[c]) for x in zip(*members[c])] if c in members else centroids[c] for c in range(len(centroids))]
    return {i: (nearest(v), distance(v, centroids[nearest(v)]), centroids[nearest(v)]) for i, v in vectors.items()}


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(3)
    centres = pick.normal(0, 0.3, (6, 64))
    found = {i: [float(x) for x in centres[i % 6] + pick.normal(0, 0.1, 64)] for i in range(300)}
    found |= {1000 + i: found[5] for i in range(60)}  # repeated vectors tie
    return found


def test_clusters_equal_plain_ones(spark, vectors, scratch):
    odd = [(1, None), (2, []), (3, [1.0] * 63), (4, [1.0] * 63 + [None]), (5, [1.0] * 63 + [float("nan")]), (6, [float("inf")] * 64)]
    rows = [*vectors.items(), *((-i, v) for i, v in odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x")).repartition(5).write.parquet(
        f"{scratch}/embeddings.parquet")
    expected = plain_clusters({i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}, 40, 5)
    found = {r.vec_id: r for r in queries.vector_clusters(spark, scratch).collect()}
    assert {i: (r.cluster, r.distance) for i, r in found.items()} == {i: e[:2] for i, e in expected.items()}
    total = sum(e[1] for e in expected.values())
    for i, (cluster, _, centroid) in expected.items():
        r = found[i]
        assert (r.inertia, r.cluster_inertia) == (total, sum(e[1] for e in expected.values() if e[0] == cluster))
        assert r.centroid_sha256 == sha256(",".join(map(str, centroid)).encode()).hexdigest()


def test_few_and_far_vectors(spark):
    make = lambda rows: clustering.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert clustering.cluster_vectors(make([]))[0].collect() == []
    far = clustering.cluster_vectors(make([(None, [3e38] * 64), (7, [-3e38] * 64), (7, [0.0] * 64)]), clusters=1, rounds=0)[0]
    assert sorted((r.vec_id or 0, r.distance) for r in far.collect()) == [(0, 64 << 50), (7, 0), (7, 64 << 48)]


def test_drawn_numbers_follow_the_distribution(spark):
    draws = 5000
    for total, marked, taken in [(10, 4, 3), (50, 49, 7), (7, 7, 3), (7, 0, 3), (7, 3, 7), (1000, 3, 2), (0, 0, 0), (400, 150, 80)]:
        numbers = hypergeometric(F.lit(total), F.lit(marked), F.lit(taken), (F.col("id") + 0.5) / draws)
        found = Counter(r.k for r in spark.range(draws).select(numbers.alias("k")).collect())
        for k in range(taken + 1):
            p = comb(marked, k) * comb(total - marked, taken - k) / comb(total, taken)
            assert abs(found[k] / draws - p) <= 1.5 / draws


def test_matrix_adds_up(spark):
    sizes = [(part, part * 7 % 50) for part in range(1200)]
    matrix = communication_matrix(spark.createDataFrame(sizes, "part long, n long"), 7, 1).collect()
    assert sorted((r.part, sum(r.shares)) for r in matrix) == sizes
    shards = [sum(x) for x in zip(*(r.shares for r in matrix))]
    assert sum(shards) == sum(n for _, n in sizes) and max(shards) - min(shards) <= 1


def test_shards_hold_every_row_once(spark, make_docs, odd_texts):
    docs = make_docs(odd_texts * 50, ids=[None, 3] * (25 * len(odd_texts))).withColumn("Slot", F.lit("old")).repartition(6)
    found = shuffled_shards(docs, 7)
    assert [c.lower() for c in found.columns] == [*(c.lower() for c in docs.columns if c != "Slot"), "shard", "slot"]
    rows = found.collect()
    assert Counter(r[:9] for r in rows) == Counter(r[:9] for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s in range(7) for i in range(sizes[s])} and len(rows) == sum(sizes.values())
    assert shuffled_shards(make_docs([])).collect() == []


def test_every_place_is_as_likely(spark):
    """The first row reaches every shard, and no two seeds give the same shuffle."""
    docs = spark.range(0, 12, 1, 3).cache()
    found = [{r.id: (r.shard, r.slot) for r in shuffled_shards(docs, 3, seed).collect()} for seed in range(0, 36, 3)]
    shards = Counter(f[0][0] for f in found)
    assert len(shards) == 3
    assert len({tuple(sorted(f.items())) for f in found}) == len(found)


def plain_sample(text: str, doc_id: int | None) -> tuple:
    lines = findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), output


def test_samples_equal_plain_ones(spark, make_docs, odd_texts):
    pick = random.Random(4)
    shared = "\n".join(words(40, i) for i in range(60))
    parts = ["\n", "\n\n", "é\n", "𝄞", "a b\n", "<P", "> ", "<", "S>", "<M>", "a" * 3000, "\n" * 500, shared, words(300, 8), "\r\n"]
    texts = [*odd_texts, *("".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(300))]
    # A sentinel at every place around the end of a chunk.
    texts += [words(400, 9)[:i] + "<S>" + words(400, 9)[i:] for i in range(0, 1500, 7)]
    ids = [None, *range(1, len(texts))]
    found = fill_in_middle(make_docs(texts, ids=ids).repartition(3)).withColumn("restored", restored("output", "form")).collect()
    expected = {i: plain_sample(t or "", i) for i, t in zip(ids, texts)}
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found} == expected
    assert {r.doc_id: r.restored for r in found} == {i: t or "" for i, t in zip(ids, texts)}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(make_docs([])).collect() == []
