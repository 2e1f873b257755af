"""Similar films, films as of a crawl and weekly risers, each against a plain-Python version."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
import regex
from pyspark.sql import functions as F

import brute
from cinelens.operators.history import versions_in_force
from cinelens.operators.similar import similar_films
from cinelens.plans import collection
from cinelens.schemas import FILM_FIELDS, FILM_SCHEMA
from cinelens.sources.tables import read_films, read_messages
from cinelens.streaming.trending import trending_films
from test_streaming import _split_messages, _stream


def cosines(synopses: dict[int, str | None]) -> dict[int, dict[int, float]]:
    counts = {i: Counter(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (s or "").lower())) for i, s in synopses.items()}
    counts = {i: c for i, c in counts.items() if c}
    films = Counter(w for c in counts.values() for w in c)
    vectors = {i: {w: n * math.log(len(counts) / films[w]) for w, n in c.items()} for i, c in counts.items()}
    norm = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in vectors.items()}
    dot = lambda a, b: sum(x * vectors[b].get(w, 0) for w, x in vectors[a].items())
    return {a: {b: dot(a, b) / norm[a] / norm[b] for b in vectors if b != a and norm[a] and norm[b]} for a in vectors}


def test_similar_films_are_the_nearest(spark, odd):
    films = read_films(spark, odd, "film_snapshot")
    true = cosines({r.id: r.overview for r in films.select("id", "overview").collect()})
    found = defaultdict(list)
    for r in collection.similar_films(spark, odd).orderBy("id", "rank").collect():
        found[r.id].append((r.rank, r.similar_id, r.similarity))
    for i, rows in found.items():
        assert [rank for rank, _, _ in rows] == list(range(1, len(rows) + 1)) and len({other for _, other, _ in rows}) == len(rows) <= 10
        assert all(math.isclose(similarity, true[i][other], rel_tol=1e-9) and similarity > 0 for _, other, similarity in rows)
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
    best = sum(sum(sorted(others.values())[-10:]) for others in true.values())
    assert sum(x for rows in found.values() for _, _, x in rows) >= 0.98 * best


def test_copies_and_common_words(spark):
    """Made up: many films with one synopsis, one word that all have, films without words."""
    texts = ["the Quick-fox"] * 900 + ["the\n QUICK fox!"] * 3 + ["the cat"] * 2 + ["the", "", " - ", None]
    films = spark.createDataFrame(list(enumerate(texts)), "id long, overview string")
    found = similar_films(films).collect()
    per_film = Counter(r.id for r in found)
    assert set(per_film) == set(range(905)) and all(per_film[i] == 10 for i in range(903)) and per_film[903] == 1
    assert all(math.isclose(r.similarity, 1) for r in found)
    assert similar_films(films.limit(0)).collect() == [] and similar_films(films.limit(1)).collect() == []


def coordinates(r):
    return r.timestamp, r.topic, r.partition, r.offset


def test_films_at_crawl_equal_a_lookup(spark, odd):
    versions = defaultdict(dict)
    for r in read_messages(spark, odd).collect():
        film = brute.decode(r.value, FILM_SCHEMA)
        if film is not None and film[0] is not None:
            versions[film[0]][coordinates(r)] = film
    snapshot = {r.id: brute.plain(tuple(r)) for r in read_films(spark, odd, "film_snapshot").select(*FILM_FIELDS).collect()}
    expected = Counter()
    for page in spark.read.parquet(f"{odd}/listing_pages.parquet").collect():
        for i, entry in enumerate(page.results or []):
            if entry is None or entry.id is None:
                continue
            key = max((k for k in versions[entry.id] if k[0] <= page.fetched_at), default=None)
            film = versions[entry.id][key] if key else snapshot.get(entry.id, (entry.id, *[None] * 24))
            at, topic, partition, offset = key or [None] * 4
            expected[(page.crawl_id, page.page, i + 1, *brute.plain(film), topic, partition, offset, at)] += 1
    found = Counter(brute.plain(tuple(r)) for r in collection.films_at_crawl(spark, odd).collect())
    assert found == expected and any(k[-1] for k in found) and any(not k[-1] for k in found)


@pytest.mark.parametrize("slice_seconds", [1, 7, 10_000])
def test_any_slices_give_the_same_versions(spark, slice_seconds):
    at = lambda s: datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=s)
    versions = [(i % 3, (at(i * 7 % 40), f"t{i % 2}", i)) for i in range(60)]
    entries = [(n, n % 4, at(n % 45)) for n in range(80)]
    found = versions_in_force(
        spark.createDataFrame(entries, "n long, id long, at timestamp"),
        spark.createDataFrame(versions, "id long, version struct<timestamp: timestamp, topic: string, offset: long>"), slice_seconds)
    latest = lambda film, time: max((v for i, v in versions if i == film and v[0] <= time), default=None)
    got = {r.n: r.version and (r.version.topic, r.version.offset) for r in found.collect()}
    assert got == {n: (v := latest(i, t)) and v[1:] for n, i, t in entries}


def test_weekly_risers_over_batches(spark, odd, scratch):
    records = defaultdict(dict)
    for r in read_messages(spark, odd).withColumn("day", F.to_date("timestamp")).collect():
        film = brute.decode(r.value, FILM_SCHEMA)
        if film is not None and film[0] is not None and film[FILM_FIELDS.index("popularity")] is not None:
            records[r.day][(film[0], coordinates(r))] = film[FILM_FIELDS.index("popularity")]
    expected = []
    for day in records:
        films = defaultdict(dict)
        for n in range(7):
            for (film, key), popularity in records.get(day - timedelta(n), {}).items():
                films[film][key] = popularity
        gains = [(f[max(f)] - f[min(f)], film, f[max(f)]) for film, f in films.items()]
        risers = sorted((-gain, film, popularity) for gain, film, popularity in gains if gain > 0)[:20]
        expected += [(day, rank, film, popularity, -gain) for rank, (gain, film, popularity) in enumerate(risers, 1)]
    source = _split_messages(odd, 4)
    found = trending_films(spark, odd, output=scratch, stream=_stream(spark, source))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    # A second run finds nothing new and changes nothing.
    assert sorted(map(tuple, trending_films(spark, odd, output=scratch, stream=_stream(spark, source)).collect())) == sorted(expected)


def test_a_late_record_can_empty_a_list(spark, scratch):
    """Made up: a film rises, then an earlier record turns out to have been higher."""
    batches = [[(1, 5.0, 3), (1, 6.0, 4)], [(1, 9.0, 2)]]
    for n, batch in enumerate(batches):
        rows = [("films", 0, 10 * n + i, f'{{"id":{film},"popularity":{p}}}'.encode(), datetime(2024, 1, day, tzinfo=UTC)) for i, (film, p, day) in enumerate(batch)]
        (spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, timestamp timestamp")
         .withColumn("key", F.lit(None).cast("binary")).coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
        found = trending_films(spark, "", output=f"{scratch}/out", stream=_stream(spark, f"{scratch}/in"))
        assert len(found.collect()) == (1, 0)[n]
