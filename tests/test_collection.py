"""Upserts, change feeds, change events and duplicate accounting, against plain-Python walks."""

from __future__ import annotations

import datetime

import pyarrow.parquet as pq
import pytest

from brute import decode, plain
from cinelens.operators import collection as K
from cinelens.operators import messages as M
from cinelens.plans import collection as plans
from cinelens.schemas import COORDINATES, FILM_FIELDS, FILM_SCHEMA
from cinelens.sources.tables import read_films, read_messages


def _naive(ts):
    if isinstance(ts, datetime.datetime) and ts.tzinfo is not None:
        return ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return ts


def _doc_of(row: dict):
    return plain(tuple(row[f] for f in FILM_FIELDS))


def _records(folder):
    out = []
    for m in pq.read_table(f"{folder}/film_messages.parquet").to_pylist():
        d = decode(m["value"], FILM_SCHEMA)
        if d is not None and d[0] is not None:
            out.append((d, m["topic"], m["partition"], m["offset"], _naive(m["timestamp"])))
    return out


def _order(rec):
    d, topic, partition, offset, ts = rec
    return (ts, topic, partition, offset)


def _snapshot(folder):
    return {r["id"]: _doc_of(r) for r in pq.read_table(f"{folder}/film_snapshot.parquet").to_pylist()}


def _brute_upsert(folder):
    current = {i: (doc, (None, None, None, None)) for i, doc in _snapshot(folder).items()}
    latest = {}
    for rec in _records(folder):
        fid = rec[0][0]
        if fid not in latest or _order(rec) > _order(latest[fid]):
            latest[fid] = rec
    for fid, (d, topic, partition, offset, ts) in latest.items():
        current[fid] = (d, (topic, partition, offset, ts))
    return current


def _spark_rows(df, with_coords=True):
    out = {}
    for r in df.collect():
        coords = tuple(_naive(r[c]) for c in COORDINATES) if with_coords else None
        out[r.id] = (plain(tuple(r[f] for f in FILM_FIELDS)), coords)
    return out


def test_upsert_matches_brute_force(spark, odd):
    got = _spark_rows(plans.upsert_by_id(spark, odd))
    want = _brute_upsert(odd)
    assert set(got) == set(want)
    assert got == want
    assert plans.upsert_by_id(spark, odd).count() == len(want)


def test_change_feed_matches_brute_force(spark, odd):
    old = _snapshot(odd)
    new = {i: d for i, (d, _) in _brute_upsert(odd).items()}
    want = {}
    for fid in set(old) | set(new):
        if fid not in old:
            want[fid] = ("insert", new[fid])
        elif fid not in new:
            want[fid] = ("delete", None)
        elif old[fid] != new[fid]:
            want[fid] = ("update", new[fid])
    got = {}
    for r in plans.change_feed(spark, odd).collect():
        got[r.id] = (r.op, plain(tuple(r[f] for f in FILM_FIELDS)))
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(got[k][1] == want[k][1] for k in want if want[k][0] != "delete")


def test_change_feed_reports_deletes(spark, odd):
    old = read_films(spark, odd, "film_snapshot")
    new = old.where("id % 2 = 0")
    ops = {r.op for r in K.change_feed(old, new).collect()}
    assert ops == {"delete"}


def _brute_events(folder):
    snapshot = _snapshot(folder)
    by_id = {}
    for rec in _records(folder):
        by_id.setdefault(rec[0][0], []).append(rec)
    events = set()
    for fid, recs in by_id.items():
        current = snapshot.get(fid)
        for d, topic, partition, offset, ts in sorted(recs, key=_order):
            if current is None:
                events.add(("insert", topic, partition, offset, ts, d))
            elif d != current:
                events.add(("update", topic, partition, offset, ts, d))
            current = d
    return events


@pytest.mark.parametrize("slice_width", ["1 minute", "10 minutes", "3650 days"])
def test_change_events_walk(spark, odd, slice_width):
    snapshot = read_films(spark, odd, "film_snapshot")
    decoded = M.decode_films(read_messages(spark, odd))
    rows = K.change_events(snapshot, decoded, slice_width).collect()
    got = {(r.op, r.topic, r.partition, r.offset, _naive(r.timestamp), plain(tuple(r[f] for f in FILM_FIELDS)))
           for r in rows}
    assert len(rows) == len(got)
    assert got == _brute_events(odd)


def test_recrawl_and_distinct_counts(spark, odd):
    rows = pq.read_table(f"{odd}/film_details.parquet").to_pylist()
    per_id = {}
    for r in rows:
        per_id.setdefault(r["id"], []).append(repr(_doc_of(r)))
    want = {i: (len(v), len(set(v))) for i, v in per_id.items() if len(v) >= 2}
    got = {r.id: (r.n_rows, r.n_versions) for r in plans.recrawl_duplicates(spark, odd).collect()}
    assert got == want

    exact = {r.original_language: r.n_distinct_films
             for r in plans.distinct_films_by_language(spark, odd).collect()}
    approx = plans.approx_distinct_films_by_language(spark, odd).collect()
    for r in approx:
        n = exact[r.original_language]
        assert abs(r.est_distinct_films - n) <= 0.05 * n


def test_upsert_keeps_newer_stored_version(spark, odd):
    decoded = M.decode_films(read_messages(spark, odd))
    once = K.upsert_by_id(read_films(spark, odd, "film_snapshot"), decoded)
    # Applying the same messages again to the result changes nothing: nothing is newer.
    twice = K.upsert_by_id(once, decoded)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def _doc(fid, title):
    doc = dict.fromkeys(FILM_FIELDS)
    doc.update(id=fid, title=title, status="Released")
    return doc


@pytest.mark.parametrize("slice_width", ["1 minute", "1 hour"])
def test_change_events_skip_records_older_than_the_stored_version(spark, slice_width):
    from cinelens.schemas import DECODED_SCHEMA

    def at(minute):
        return datetime.datetime(2026, 1, 1, 0, minute)

    # Made-up stored collection: film 1 was last written by the message at minute 10.
    stored = spark.createDataFrame(
        [tuple(_doc(1, "v10").values()) + ("t", 0, 10, at(10))], DECODED_SCHEMA)
    records = [
        (_doc(1, "v5"), 5),     # older than the stored version: skipped
        (_doc(1, "v10"), 10),   # the stored version itself: skipped
        (_doc(1, "v20"), 20),   # newer and different: update
        (_doc(1, "v20"), 21),   # same document again: nothing
        (_doc(1, "v30"), 30),   # update
        (_doc(2, "a"), 3),      # film never stored: insert
        (_doc(2, "a"), 4),      # repeat: nothing
        (_doc(2, "b"), 59),     # update
    ]
    decoded = spark.createDataFrame(
        [tuple(d.values()) + ("t", 0, minute, at(minute)) for d, minute in records], DECODED_SCHEMA)
    got = sorted((r.id, r.offset, r.op, r.title) for r in K.change_events(stored, decoded, slice_width).collect())
    assert got == [(1, 20, "update", "v20"), (1, 30, "update", "v30"),
                   (2, 3, "insert", "a"), (2, 59, "update", "b")]


def test_popularity_drift_matches_brute_force(spark, odd):
    stored = {r["id"]: r for r in pq.read_table(f"{odd}/film_snapshot.parquet").to_pylist()}
    latest = {}
    for rec in _records(odd):
        fid = rec[0][0]
        if fid not in latest or _order(rec) > _order(latest[fid]):
            latest[fid] = rec
    popularity, vote_count = FILM_FIELDS.index("popularity"), FILM_FIELDS.index("vote_count")
    want = {fid: (stored[fid]["popularity"], rec[0][popularity], stored[fid]["vote_count"], rec[0][vote_count])
            for fid, rec in latest.items() if fid in stored}
    got = {r.id: (r.stored_popularity, r.latest_popularity, r.stored_vote_count, r.latest_vote_count)
           for r in plans.popularity_drift(spark, odd).collect()}
    assert got == want
    assert len(got) > 0


def test_late_messages_slices_agree(spark, odd):
    from cinelens.operators import messages as msgs

    messages = read_messages(spark, odd)
    fine = {tuple(r) for r in msgs.late_messages_by_topic(messages, slice_size=7).collect()}
    whole = {tuple(r) for r in msgs.late_messages_by_topic(messages, slice_size=10**12).collect()}
    assert fine == whole
    assert sum(r[3] for r in fine) > 0


def test_withdrawn_and_pending_films(spark, odd):
    landed = {r["id"] for r in pq.read_table(f"{odd}/film_details.parquet", columns=["id"]).to_pylist()}
    stored = {r["id"] for r in pq.read_table(f"{odd}/film_snapshot.parquet", columns=["id"]).to_pylist()}
    messaged = {}
    for d, topic, partition, offset, ts in _records(odd):
        seen = messaged.setdefault(d[0], [0, ts, ts])
        seen[0] += 1
        seen[1], seen[2] = min(seen[1], ts), max(seen[2], ts)
    withdrawn = {r.id for r in plans.withdrawn_films(spark, odd).collect()}
    assert withdrawn == stored - landed - set(messaged)
    pending = {r.id: [r.n_messages, r.first_seen, r.last_seen] for r in plans.pending_films(spark, odd).collect()}
    assert pending == {i: v for i, v in messaged.items() if i not in landed and i not in stored}
    assert withdrawn and pending


@pytest.mark.parametrize("report", ["language_stats", "genre_counts", "top_countries", "payback_by_rating"])
def test_latest_reports_equal_reports_over_brute_force_upsert(spark, odd, report):
    from cinelens.operators import reports as R
    from cinelens.plans import reports as report_plans

    rows = [doc for doc, _ in _brute_upsert(odd).values()]
    current = spark.createDataFrame(rows, FILM_SCHEMA)
    want = [tuple(r) for r in getattr(R, report)(current).collect()]
    got = [tuple(r) for r in getattr(report_plans, f"latest_{report}")(spark, odd).collect()]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(a == b or (isinstance(a, float) and abs(a - b) <= 1e-9 * max(1.0, abs(b)))
                   for a, b in zip(g, w)), (g, w)


def test_applied_changes_equal_the_general_change_feed(spark, odd):
    snapshot = read_films(spark, odd, "film_snapshot")
    decoded = M.decode_films(read_messages(spark, odd))
    general = K.change_feed(snapshot, K.upsert_by_id(snapshot, decoded))
    direct = K.applied_changes(snapshot, decoded)
    assert general.exceptAll(direct).count() == 0 and direct.exceptAll(general).count() == 0
