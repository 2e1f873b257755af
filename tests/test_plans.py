"""Physical plans: filters reach the scan, nested fields are pruned, no Python runs per row."""

from __future__ import annotations

from cinelens.operators import charts as C
from cinelens.operators import collection as K
from cinelens.operators import companies
from cinelens.operators import messages as M
from cinelens.operators import reports as R
from cinelens.operators.same_film import similar_names
from cinelens.session import stored
from cinelens.sources.tables import read_films, read_messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(R.language_stats(read_films(spark, sf001)))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Released)]" in plan


def test_genre_report_reads_only_genre_names(spark, sf001):
    plan = _plan(R.genre_counts(read_films(spark, sf001)))
    assert "ReadSchema: struct<genres:array<struct<name:string>>,status:string>" in plan


def test_chart_series_scans_and_aggregates_once(spark, sf001):
    plan = _plan(C.chart_series(read_films(spark, sf001)))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning(dim") == 2  # the aggregation, then the windows
    assert plan.count("Exchange") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_no_sort_below_report_aggregates(spark, sf001):
    plan = _plan(R.language_stats(read_films(spark, sf001)))
    head, _, below = plan.partition("HashAggregate")
    assert "Sort [" not in below


def test_latest_version_is_combined_before_the_shuffle(spark, sf001):
    decoded = M.decode_films(read_messages(spark, sf001))
    plan = _plan(K.latest_versions(decoded))
    assert "partial_max_by" in plan


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    from cinelens.plans import collection, ingest, reports

    queries = [reports.chart_series, reports.film_derived_fields, ingest.decode_films,
               ingest.listing_coverage, collection.upsert_by_id, reports.payback_by_rating]
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = [sorted(map(repr, q(spark, odd).collect())) for q in queries]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]


def test_company_links_stay_off_the_driver(spark, monkeypatch):
    """However small links are on disk, no pass broadcasts them."""
    plans, store = [], companies.stored

    def watched(df, job):
        if job == "company-scores":
            plans.append(_plan(df))
        return store(df, job)

    monkeypatch.setattr(companies, "stored", watched)
    films = spark.sql("select 'Released' status, array(named_struct('name', 'a'), named_struct('name', concat('b', id))) production_companies from range(9)")
    assert companies.company_ranking(films).count() == 10
    assert plans and not any("Broadcast" in p for p in plans)


def test_parts_of_titles_are_never_held_whole(spark):
    """Titles that are small on disk are cut into many more rows, which no task should have to hold."""
    names = stored(spark.sql("select '2001' release_date, concat('The long road ', id) name from range(10)"), "titles")
    pairs = similar_names(names)
    assert "BroadcastHashJoin" not in _plan(pairs)
    assert pairs.count() == 90
