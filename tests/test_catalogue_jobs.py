"""Company ranking, films under several ids, refreshes from listings and message delays, each against a plain-Python version."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations, permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

import brute
from cinelens.operators.companies import company_ranking
from cinelens.operators.groups import connected_groups
from cinelens.operators.refresh import newest_entries, refresh_films
from cinelens.operators.same_film import same_film_groups, similar_names
from cinelens.plans import collection
from cinelens.schemas import FILM_FIELDS, FILM_SCHEMA, LISTING_PAGE_SCHEMA
from cinelens.sources.streams import subscribe_films
from cinelens.sources.tables import read_films, read_listing, read_messages
from cinelens.streaming.delays import listing_to_message_delay
from test_streaming import _split_messages, _stream


def standings(casts: list[set[str]]) -> dict[str, tuple[int, float]]:
    """Partners and scores from the system of equations, solved at once."""
    ties = Counter(pair for names in casts for pair in permutations(names, 2))
    names = sorted({a for a, _ in ties})
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    weights = np.zeros((n, n))
    for (a, b), films in ties.items():
        weights[place[a], place[b]] = films
    scores = np.linalg.solve(np.eye(n) - 0.85 * weights / weights.sum(0), np.full(n, 0.15 / n))
    return {name: (int((weights[i] > 0).sum()), scores[i]) for name, i in place.items()}


def assert_standings(found, expected):
    assert {r.company: r.n_partners for r in found} == {name: n for name, (n, _) in expected.items()}
    assert all(abs(r.score / expected[r.company][1] - 1) <= 1e-6 for r in found)


def test_company_scores_solve_their_equations(spark, odd):
    rows = read_films(spark, odd, "film_snapshot").where("status = 'Released'").select("production_companies.name").collect()
    assert_standings(collection.company_ranking(spark, odd).collect(), standings([set(r.name or ()) - {None} for r in rows]))


def test_a_hub_a_pair_and_loners(spark):
    """Made up: one company works with all others, two only with each other, some with nobody."""
    casts = [["Hub", f"c{i}"] for i in range(30)] * 2 + [["x", "y", "x", None]] + [["alone"], ["alone", "alone"], [None], [], None]
    kind = "status string, production_companies array<struct<name: string>>"
    films = spark.createDataFrame([("Released", names and [(n,) for n in names]) for names in casts] + [("released", [("x",), ("z",)])], kind)
    found = company_ranking(films).collect()
    assert_standings(found, standings([set(names or ()) - {None} for names in casts]))
    assert abs(sum(r.score for r in found) - 1) < 1e-9
    assert company_ranking(films.where("status is null")).collect() == []


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def union(links) -> dict[int, int]:
    """The smallest id of the group of every linked id."""
    group = {}
    for a, b in links:
        a_ids, b_ids = (group.get(x, {x}) for x in (a, b))
        both = a_ids | b_ids
        group.update(dict.fromkeys(both, both))
    return {x: min(ids) for x, ids in group.items()}


def test_no_near_equal_titles_are_missed(spark):
    """Made-up titles of few different letters, so that parts repeat and overlap."""
    rng = random.Random(5)
    names = set()
    for size in [*range(7, 45)] * 2 + [95, 130]:
        name = "".join(rng.choice("abé") for _ in range(size))
        for _ in range(5):
            names.add(name)
            for _ in range(rng.randint(1, 1 + size // 10)):
                at = rng.randrange(len(name))
                name = name[:at] + rng.choice(["", name[at] + "a", "b"]) + name[at + 1 :]
    near = {frozenset(p) for p in combinations(sorted(names), 2) if abs(len(p[0]) - len(p[1])) < 15 and edits(*p) <= max(map(len, p)) // 10}
    found = similar_names(spark.createDataFrame([("2001", n) for n in names], "release_date string, name string")).collect()
    assert {frozenset((r.long, r.short)) for r in found} == near and len(near) > 200


def test_groups_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(190)]
    rng.shuffle(links)
    frame = spark.createDataFrame(links, "a long, b long")
    assert {r.id: r.group_id for r in connected_groups(frame).collect()} == union([(a, b) for a, b in links if a != b])
    assert connected_groups(frame.limit(0)).collect() == []


def test_same_films_equal_all_comparisons(spark, odd):
    rows = [tuple(r) for r in read_films(spark, odd).select("id", "release_date", "original_title").collect()]
    for page in read_listing(spark, odd).collect():
        rows += [(e.id, e.release_date, e.original_title) for e in page.results or [] if e and e.id is not None]
    dates = defaultdict(set)
    for i, date, title in rows:
        name = " ".join(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (title or "").lower()))
        if date and name:
            dates[date].add((name, i))
    links = [(a, b) for films in dates.values() for (x, a), (y, b) in combinations(films, 2) if a != b and edits(x, y) <= max(len(x), len(y)) // 10]
    groups = union(links)
    sizes = Counter(groups.values())
    found = {r.id: (r.group_id, r.group_size) for r in collection.same_film_groups(spark, odd).collect()}
    assert found == {i: (g, sizes[g]) for i, g in groups.items()} and found


def test_variants_of_a_title(spark):
    """Made up: punctuation and case never matter, dates always do, short titles must be equal."""
    rows = [(1, "2001", "The Long Road"), (2, "2001", "the LONG -- road!"), (3, "2001", "The Lung Road"), (4, "2002", "The Long Road"), (5, "2001", "Ring"),
            (6, "2001", "Rings"), (7, None, "The Long Road"), (8, "", "The Long Road"), (9, "2001", "?!"), (10, "2001", "...?"), (3, "1999", "Other"), (11, "1999", "other")]
    films = spark.createDataFrame(rows, "id long, release_date string, original_title string")
    assert sorted(map(tuple, same_film_groups(films).collect())) == [(i, 1, 4) for i in (1, 2, 3, 11)]


def test_refresh_takes_the_newest_entries(spark, odd, scratch):
    snapshot = {r.id: r.asDict(recursive=True) for r in read_films(spark, odd, "film_snapshot").collect()}
    newest = {}
    for page in read_listing(spark, odd).collect():
        for i, entry in enumerate(page.results or []):
            if entry is not None and entry.id is not None:
                newest[entry.id] = max(newest.get(entry.id, ((),)), ((page.fetched_at, page.crawl_id, page.page, i), entry), key=lambda x: x[0])
    expected = {}
    for i in snapshot.keys() | newest.keys():
        film = {**dict.fromkeys(FILM_FIELDS), **snapshot.get(i, {}), "id": i, "listed_at": None}
        if i in newest:
            (film["listed_at"], *_), entry = newest[i]
            film |= {f: v for f, v in entry.asDict(recursive=True).items() if f in FILM_FIELDS}
        expected[i] = film
    refreshed = collection.refresh_from_listing(spark, odd, output=scratch)
    rows = refreshed.collect()
    assert len(rows) == len(expected) and {r.id: r.asDict(recursive=True) for r in rows} == expected
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/to_fetch").collect()) == sorted(newest.keys() - snapshot.keys())
    again = refresh_films(refreshed.select(*FILM_FIELDS), newest_entries(read_listing(spark, odd)))
    assert {r.id: r.asDict(recursive=True) for r in again.collect()} == expected


def delays(pages, sent: dict[int, set[datetime]]) -> list[tuple]:
    rows = []
    for page in pages:
        for i, entry in enumerate(page.results or []):
            if entry is not None and entry.id is not None:
                at = min((t for t in sent.get(entry.id, ()) if timedelta(0) <= t - page.fetched_at <= timedelta(7)), default=None)
                rows.append((page.crawl_id, page.page, i + 1, entry.id, at, at and (at - page.fetched_at) / timedelta(seconds=1)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("pages_first", [True, False])
def test_delays_over_batches_and_restarts(spark, odd, scratch, pages_first):
    sent = defaultdict(set)
    for r in read_messages(spark, odd).collect():
        film = brute.decode(r.value, FILM_SCHEMA)
        if film is not None and film[0] is not None:
            sent[film[0]].add(r.timestamp)
    pages = read_listing(spark, odd)
    expected = delays(pages.collect(), sent)
    (pages if pages_first else pages.limit(0)).coalesce(1).write.parquet(f"{scratch}/pages")
    source = _split_messages(odd, 3)

    def run():
        stream = subscribe_films(spark, f"{scratch}/pages", schema=LISTING_PAGE_SCHEMA, max_files_per_trigger=1)
        return sorted(map(tuple, listing_to_message_delay(spark, odd, f"{scratch}/out", stream, _stream(spark, source)).collect()), key=repr)

    first = run()
    if pages_first:
        assert first == expected
        return
    assert first == []
    pages.repartition(2).write.mode("append").parquet(f"{scratch}/pages")
    assert run() == expected and any(r[4] for r in expected) and not all(r[4] for r in expected)
    assert run() == expected


def test_late_messages_correct_delays(spark, scratch):
    """Made-up messages: too early, too late, on the last moment, then earlier ones that come late."""
    start = datetime(2024, 1, 1, 12, tzinfo=UTC)
    listed = spark.createDataFrame([(1, 1, [(7,), (None,), (8,), (7,)], start)], "crawl_id long, page int, results array<struct<id: int>>, fetched_at timestamp")
    listed.coalesce(1).write.parquet(f"{scratch}/pages")
    week = timedelta(7)
    batches = [([(7, -timedelta(seconds=1)), (7, week + timedelta(microseconds=1)), (8, week)], (None, week)),
               ([(7, timedelta(3)), (8, timedelta(5))], (timedelta(3), timedelta(5))), ([(7, timedelta(4)), (8, timedelta(0))], (timedelta(3), timedelta(0)))]
    for n, (sent, expected) in enumerate(batches):
        rows = [(f'{{"id":{film}}}'.encode(), "films", 0, 10 * n + i, start + after) for i, (film, after) in enumerate(sent)]
        (spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
         .withColumn("key", F.lit(None).cast("binary")).coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
        stream = subscribe_films(spark, f"{scratch}/pages", schema=LISTING_PAGE_SCHEMA)
        found = {r.position: r.delay_seconds for r in listing_to_message_delay(spark, "", f"{scratch}/out", stream, _stream(spark, f"{scratch}/in")).collect()}
        seven, eight = (x if x is None else x.total_seconds() for x in expected)
        assert found == {1: seven, 3: eight, 4: seven}
