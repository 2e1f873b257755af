"""Listing crawls: flattening, enrichment, rejects and coverage laws."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq

from cinelens.operators import charts as C
from cinelens.operators import listing as L
from cinelens.plans import analysis, ingest
from cinelens.sources.tables import read_films, read_listing


def test_flatten_counts_every_element(spark, odd):
    pages = pq.read_table(f"{odd}/listing_pages.parquet").to_pylist()
    assert ingest.flatten_listing(spark, odd).count() == sum(len(p["results"] or []) for p in pages)


def test_enriched_and_missing_cover_every_entry(spark, odd):
    pages, films = read_listing(spark, odd), read_films(spark, odd)
    entries = L.listing_entries(pages)
    key = ["crawl_id", "page", "position"]
    matched = L.enrich_listing(pages, films).select(*key).distinct()
    missing = L.missing_details(pages, films).select(*key)
    assert matched.join(missing, key).count() == 0
    assert matched.count() + missing.count() == entries.select(*key).distinct().count()


def test_collect_films_publishes_each_entry_once(spark, odd, scratch):
    first = ingest.collect_films(spark, odd, output=scratch)
    n = first.count()
    assert n == ingest.enrich_listing(spark, odd).where("page between 1 and 500").count()
    again = ingest.collect_films(spark, odd, output=scratch)
    assert again.count() == n
    assert spark.read.parquet(f"{scratch}/missing_details").count() == ingest.missing_details(spark, odd).count()
    assert first.where("value is null").count() == 0


def test_crawl_charts_write_rejects_and_charts(spark, odd, scratch):
    charts = analysis.crawl_chart_series(spark, odd, output=scratch)
    from cinelens.operators import charts as C

    direct = C.chart_series(ingest.enrich_listing(spark, odd))
    assert charts.exceptAll(direct).count() == 0 and direct.exceptAll(charts).count() == 0
    assert spark.read.parquet(f"{scratch}/missing_details").count() == ingest.missing_details(spark, odd).count()


def test_analyse_films_writes_one_folder_per_chart(spark, odd, scratch):
    import os

    written = analysis.analyse_films(spark, odd, output=scratch)
    assert sorted(d for d in os.listdir(scratch) if d.startswith("chart=")) == sorted(
        f"chart={c}" for c in ["1_1", "1_2", "2", "3_1", "3_2", "4_1", "5", "6", "7"])
    assert written.schema.fieldNames() == ["chart", "series", "position", "x", "y", "label"]
    assert dict(written.dtypes)["chart"] == "string"


def test_most_popular_is_bounded_and_ranked(spark, odd):
    rows = ingest.most_popular(spark, odd).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert len({r.id for r in rows}) == len(rows) <= 10_000


def test_command_line_analysis(spark, odd, scratch):
    import os

    from cinelens.__main__ import main

    main(["analyse", "--tables", odd, "--output", f"{scratch}/charts"])
    assert len([d for d in os.listdir(f"{scratch}/charts") if d.startswith("chart=")]) == 9


def test_half_published_run_neither_loses_nor_repeats(spark, odd, scratch):
    want = ingest.collect_films(spark, odd, output=scratch).collect()
    # A run that dies while its files are moved has some of them but no success marker.
    os.remove(f"{scratch}/messages/version=0/_SUCCESS")
    got = ingest.collect_films(spark, odd, output=scratch).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_ranking_history_over_crawls(spark):
    from cinelens.schemas import LISTING_PAGE_SCHEMA

    def page(crawl, number, ids, day):
        results = None if ids is None else [{"id": i} for i in ids]
        return {"crawl_id": crawl, "page": number, "results": results, "fetched_at": datetime.datetime(2024, 1, day)}

    pages = spark.createDataFrame([
        page(9, 1, [5, None, 7, 5], 1), page(9, 2, [8], 1),
        page(4, 1, [7, 5], 2),
        page(6, 1, None, 3),
        page(7, 1, [5], 4),
    ], LISTING_PAGE_SCHEMA)
    got = sorted(tuple(r) for r in L.ranking_history(pages).collect())
    assert got == [
        (4, 5, 2, 1, 1, 2), (4, 7, 1, 3, 1, 2),
        (7, 5, 1, None, 1, 3),
        (9, 5, 1, None, 1, 1), (9, 7, 3, None, 3, 1), (9, 8, 21, None, 21, 1),
    ]
    films = spark.createDataFrame([(5,), (5,), (8,)], "id long")
    left = L.resume_crawl(pages, films, n_pages=2).collect()
    assert sorted((r.crawl_id, r.kind, r.page, r.id or 0) for r in left) == [
        (4, "film", 1, 7), (4, "page", 2, 0), (6, "page", 1, 0), (6, "page", 2, 0), (7, "page", 2, 0), (9, "film", 1, 7),
    ]


def test_jobs_feed_each_other(spark, odd, scratch):
    """Collect publishes, land lands what was published, analyse charts what was landed."""
    from cinelens.__main__ import main
    from cinelens.plans.analysis import read_chart_series
    from cinelens.schemas import FILM_SCHEMA
    from cinelens.sources.sinks import read_table_or_empty

    main(["collect", "--tables", odd, "--output", f"{scratch}/collect"])
    main(["land", "--tables", odd, "--messages", f"{scratch}/collect/messages", "--output", f"{scratch}/land", "--sink-format", "orc"])
    main(["analyse", "--tables", odd, "--films", f"{scratch}/land/films", "--output", f"{scratch}/charts", "--format", "orc"])
    landed = read_table_or_empty(spark, f"{scratch}/land/films", FILM_SCHEMA, "orc")
    collected = L.enrich_listing(read_listing(spark, odd), read_films(spark, odd), L.MAX_PAGES).select(*FILM_SCHEMA.fieldNames())
    assert landed.count() > 0 and landed.exceptAll(collected).count() == 0 and collected.exceptAll(landed).count() == 0
    expected = C.chart_series(collected)
    assert sorted(map(str, read_chart_series(spark, f"{scratch}/charts").collect())) == sorted(map(str, expected.collect()))
