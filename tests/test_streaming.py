"""Streaming jobs: several micro-batches, restarts, and equality with the batch forms."""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brute import decode
from cinelens.operators import charts as C
from cinelens.operators import messages as M
from cinelens.operators import reports as R
from cinelens.operators import statistics as S
from cinelens.plans import collection as batch
from cinelens.plans import reports as batch_reports
from cinelens.sources.streams import subscribe_films
from cinelens.schemas import CHART_FIELDS, CHART_SCHEMA, FILM_SCHEMA
from cinelens.sources.tables import read_films, read_messages
from cinelens.streaming import history, landing, live, rebuild, upserts


def _split_messages(folder: str, parts: int) -> str:
    """Copy the message table into ``parts`` files of a fresh folder, in offset-blind row order."""
    table = pq.read_table(f"{folder}/film_messages.parquet")
    out = tempfile.mkdtemp(prefix="cinelens-stream-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out}/part-{i:03d}.parquet")
        os.utime(f"{out}/part-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def _stream(spark, folder):
    return subscribe_films(spark, folder, max_files_per_trigger=1)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_land_films_over_batches_and_restart(spark, odd, scratch):
    source = _split_messages(odd, 4)
    staged = tempfile.mkdtemp(prefix="cinelens-stage-")
    # First run sees two files, the restart sees all four, a third run sees nothing new.
    for name in sorted(os.listdir(source))[:2]:
        os.link(f"{source}/{name}", f"{staged}/{name}")
    landing.land_films(spark, odd, output=scratch, stream=_stream(spark, staged))
    for name in sorted(os.listdir(source))[2:]:
        os.link(f"{source}/{name}", f"{staged}/{name}")
    landing.land_films(spark, odd, output=scratch, stream=_stream(spark, staged))
    landed = landing.land_films(spark, odd, output=scratch, stream=_stream(spark, staged))
    expected = M.decode_films(read_messages(spark, odd))
    assert _same(landed, expected)
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert landed.count() + rejects.count() == read_messages(spark, odd).count()


def test_land_routed_films(spark, odd, scratch):
    landed = landing.land_routed_films(spark, odd, output=scratch, stream=_stream(spark, _split_messages(odd, 3)))
    routes = spark.read.parquet(f"{odd}/topic_routes.parquet")
    expected = M.land_routed(M.decode_films(read_messages(spark, odd)), routes)
    assert _same(landed, expected)
    assert os.path.isdir(f"{scratch}/collections/collection=film_corrections")


def test_stream_upsert_equals_batch(spark, odd, scratch):
    source = _split_messages(odd, 5)
    result = upserts.stream_upsert_films(spark, odd, output=scratch, stream=_stream(spark, source))
    assert _same(result, batch.upsert_by_id(spark, odd))
    # A restart with no new data leaves the collection as it is.
    again = upserts.stream_upsert_films(spark, odd, output=scratch, stream=_stream(spark, source))
    assert _same(again, result)


def test_stream_change_events_end_on_the_upserted_document(spark, odd, scratch):
    events = upserts.stream_change_events(spark, odd, output=scratch, stream=_stream(spark, _split_messages(odd, 3)))
    assert events.count() == events.select("topic", "partition", "offset").distinct().count()
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    last = events.withColumn("n", F.row_number().over(
        Window.partitionBy("id").orderBy(*[F.desc(c) for c in ["timestamp", "topic", "partition", "offset"]])
    )).where("n = 1").drop("n", "op")
    current = batch.upsert_by_id(spark, odd)
    joined = last.join(current, ["id"], "left_anti")
    assert joined.count() == 0
    docs = last.select(*[c for c in current.columns]).exceptAll(current)
    assert docs.count() == 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_stream_change_events_equal_walk_however_batches_are_cut(spark, odd, scratch, parts):
    from cinelens.operators import collection as K
    from cinelens.sources.tables import read_films

    source = _split_messages(odd, parts)
    staged = tempfile.mkdtemp(prefix="cinelens-stage-")
    # The job stops before the last file and is started again.
    for names in (sorted(os.listdir(source))[:-1], sorted(os.listdir(source))[-1:]):
        for name in names:
            os.link(f"{source}/{name}", f"{staged}/{name}")
        events = upserts.stream_change_events(spark, odd, output=scratch, stream=_stream(spark, staged))
    walk = K.change_events(read_films(spark, odd, "film_snapshot"), M.decode_films(read_messages(spark, odd)))
    assert _same(events, walk.select(*events.columns))


def test_live_reports_equal_batch_after_a_restart(spark, odd, scratch):
    source = _split_messages(odd, 3)
    staged = tempfile.mkdtemp(prefix="cinelens-stage-")
    for names in (sorted(os.listdir(source))[:2], sorted(os.listdir(source))[2:]):
        for name in names:
            os.link(f"{source}/{name}", f"{staged}/{name}")
        output = live.live_reports(spark, odd, S.REPORTS, charts=True, output=scratch, stream=_stream(spark, staged))
    decoded = M.decode_films(read_messages(spark, odd))
    for report in S.REPORTS:
        want = getattr(R, report)(decoded)
        got = live.read_ordered_version(spark, f"{output}/{report}", want.columns)
        # Sums merged across micro-batches may differ from one pass in the last bit.
        assert _close([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]), report
    charts = live.read_chart_versions(spark, f"{output}/chart_series")
    assert _same(charts, C.chart_series(decoded))


def test_live_latest_charts_equal_batch(spark, odd, scratch):
    got = live.live_latest_chart_series(spark, odd, output=scratch)
    assert _same(got, batch_reports.latest_chart_series(spark, odd))


def test_upserts_keep_only_recent_versions_of_their_run(spark, odd, scratch):
    from cinelens.sources.tables import read_films

    source = _split_messages(odd, 5)
    upserts.start_upserts(spark, _stream(spark, source), read_films(spark, odd, "film_snapshot"),
                          scratch, trigger={"availableNow": True}, keep_versions=2)
    versions = sorted(d for d in os.listdir(f"{scratch}/collection") if d.startswith("version="))
    assert versions == ["version=3", "version=4"]
    assert _same(spark.read.parquet(f"{scratch}/collection/version=4"), batch.upsert_by_id(spark, odd))


def test_command_line_streaming_jobs(spark, odd, scratch):
    from cinelens.__main__ import main

    main(["land", "--tables", odd, "--output", f"{scratch}/land", "--routed"])
    assert os.path.isdir(f"{scratch}/land/collections/collection=films")
    main(["upsert", "--tables", odd, "--output", f"{scratch}/upsert", "--events"])
    assert _same(spark.read.parquet(f"{scratch}/upsert/collection/version=0"), batch.upsert_by_id(spark, odd))
    assert os.path.isdir(f"{scratch}/upsert/events")
    main(["live", "--tables", odd, "--output", f"{scratch}/live"])
    assert os.path.isdir(f"{scratch}/live/language_stats/version=0")
    assert os.path.isdir(f"{scratch}/live/chart_series/version=0/chart=5")


def test_popularity_history_corrects_days_of_late_records(spark, odd, scratch):
    got = history.popularity_history(spark, odd, output=scratch, stream=_stream(spark, _split_messages(odd, 4)))
    days: dict = {}
    for m in pq.read_table(f"{odd}/film_messages.parquet").to_pylist():
        film = decode(m["value"], FILM_SCHEMA)
        if film is not None and film[0] is not None:
            named = dict(zip(FILM_SCHEMA.fieldNames(), film))
            version = (m["timestamp"], m["topic"], m["partition"], m["offset"])
            days.setdefault((film[0], m["timestamp"].date()), {})[version] = [named[x] for x in history.MEASURES]
    want, before = [], {}
    for (film, day), records in sorted(days.items()):
        latest, last = records[max(records)], before.get(film)
        change = None if last is None or latest[0] is None else latest[0] - last
        want.append((film, day, len(records), *latest, change))
        before[film] = latest[0]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want


def test_rebuilt_collection_holds_backup_and_messages(spark, odd, scratch):
    charts = rebuild.rebuild_collection(spark, odd, output=scratch, topic_format="json")
    films = read_films(spark, odd, "film_snapshot").unionByName(
        M.decode_films(read_messages(spark, odd)).select(*FILM_SCHEMA.fieldNames()))
    assert spark.read.json(f"{scratch}/films").count() == films.count()
    want = C.chart_series(films).collect()
    assert _close([tuple(r) for r in charts.collect()], [tuple(r) for r in want])
    again = rebuild.rebuild_collection(spark, odd, output=scratch, topic_format="json")
    assert _close([tuple(r) for r in again.collect()], [tuple(r) for r in want])


def test_commands_read_other_formats(spark, odd, scratch):
    from cinelens.__main__ import main

    films = read_films(spark, odd)
    films.write.option("compression", "gzip").json(f"{scratch}/tables/film_details.json")
    main(["analyse", "--tables", f"{scratch}/tables", "--output", f"{scratch}/charts", "--format", "json",
          "--option", "mode=FAILFAST"])
    assert _same(spark.read.schema(CHART_SCHEMA).parquet(f"{scratch}/charts").select(*CHART_FIELDS), C.chart_series(films))
    read_messages(spark, odd).write.json(f"{scratch}/tables/film_messages.json")
    main(["land", "--tables", f"{scratch}/tables", "--output", f"{scratch}/land", "--format", "json"])
    assert spark.read.parquet(f"{scratch}/land/films").count() == M.decode_films(read_messages(spark, odd)).count()
