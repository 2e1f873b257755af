"""Reports: the edge fixture, the single-pass statistics and the SQL statements run on DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from brute import plain
from cinelens.operators import charts as C
from cinelens.operators import reports as R
from cinelens.operators import statistics as S
from cinelens.plans.sql import sql_statements
from fixture_films import EXPECTED, edge_films


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rows(df):
    return [plain(tuple(r)) for r in df.collect()]


@pytest.mark.parametrize("report", list(EXPECTED))
def test_edge_fixture(spark, ansi, report):
    got = _rows(getattr(R, report)(edge_films(spark)))
    assert _close(tuple(got), tuple(EXPECTED[report])), got


@pytest.mark.parametrize("report", S.REPORTS)
def test_statistics_rebuild_every_report(spark, sf001, report):
    from cinelens.sources.tables import read_films

    films = read_films(spark, sf001)
    direct = _rows(getattr(R, report)(films))
    rebuilt = _rows(S.report_from_statistics(S.report_statistics(films), report))
    own_dimension = S.report_statistics(films, (S.REPORT_DIMENSIONS[report],))
    assert direct == rebuilt == _rows(S.report_from_statistics(own_dimension, report))


def test_edge_fixture_charts(spark):
    bars = {(r.chart, r.series, r.position): (r.x, r.y, r.label)
            for r in C.chart_series(edge_films(spark)).collect()}
    assert bars[("1_1", "avg_rating", 3)] == (None, 0.2, "0.2")
    assert bars[("1_2", "n_films", 3)] == (None, 0.0, "0")
    assert bars[("2", "n_films", 1)] == ("1990-1999", 3 / 500, "3")
    assert bars[("2", "avg_rating", 1)] == ("1990-1999", 6.8, "6.8")
    assert bars[("3_2", "avg_popularity", 2)] == ("Drama", 19.2, "19.2")
    assert bars[("4_1", "avg_budget", 5)] == ("3", 100.0, "100.0")
    assert bars[("5", "n_films", 10)] == ("A", 0.004, "4")
    assert bars[("6", "avg_popularity", 1)] == (None, 5.0, "5.0")
    assert bars[("6", "avg_popularity", 2)] == ("0", 2.0, "2.0")
    assert bars[("7", "popularity_per_film", 1)] == (None, None, None)
    assert bars[("7", "popularity_per_film", 5)] == ("8.*", 26.7, "26.7")
    counts = {}
    for chart, series, _ in bars:
        counts[(chart, series)] = counts.get((chart, series), 0) + 1
    assert counts == {
        ("1_1", "avg_rating"): 5, ("1_2", "n_films"): 5, ("2", "n_films"): 3, ("2", "avg_rating"): 3,
        ("3_1", "n_films"): 3, ("3_2", "avg_popularity"): 3, ("4_1", "avg_budget"): 5,
        ("5", "avg_rating"): 10, ("5", "n_films"): 10, ("6", "avg_popularity"): 5,
        ("7", "popularity_per_film"): 5,
    }


def _duck(folder: str):
    con = duckdb.connect()
    for t in ["film_details", "film_snapshot", "film_messages", "listing_pages", "topic_routes"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normal(v):
    import datetime

    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, tuple):
        return tuple(_normal(x) for x in v)
    return v


# Queries whose result order is part of their definition.
ORDERED = set(S.REPORTS) | {"flatten_listing", "most_popular", "distinct_films_by_language",
                             "listing_coverage", "redelivery_by_topic", "late_messages_by_topic",
                             "crawl_rank_stability"}


def _plan_functions():
    from cinelens.plans import analysis, collection, ingest, reports

    fns = {}
    for module in (reports, ingest, collection, analysis):
        for name in dir(module):
            fns.setdefault(name, getattr(module, name))
    return fns


@pytest.mark.parametrize("name", sorted(sql_statements()))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, tables):
    from conftest import tables as table_set

    folder = table_set(tables)
    df = _plan_functions()[name](spark, folder)
    rel = _duck(folder).sql(sql_statements()[name])
    assert df.columns == rel.columns
    got = [_normal(plain(tuple(r))) for r in df.collect()]
    want = [_normal(plain(tuple(r))) for r in rel.fetchall()]
    if name not in ORDERED:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert got == want


def test_cube_holds_the_reports_and_one_total(spark, odd):
    from cinelens.plans import reports
    cube = [r.asDict() for r in reports.report_cube(spark, odd).collect()]
    by = lambda *keys: [r for r in cube if tuple(k for k in ("language", "decade", "rating") if r[f"by_{k}"]) == keys]
    [total] = by()
    for keys in [("language",), ("decade", "rating"), ("language", "decade", "rating")]:
        assert sum(r["n_films"] for r in by(*keys)) == total["n_films"]
    decades = {r["decade"]: (r["n_films"], pytest.approx(r["avg_rating"])) for r in by("decade") if r["decade"] is not None}
    assert decades == {r.decade: (r.n_films, r.avg_rating) for r in reports.decade_stats(spark, odd).collect()}
    assert any(r["original_language"] is None for r in by("language"))


def test_quantiles_lie_within_a_percent(spark, odd):
    from collections import defaultdict

    from cinelens.plans import reports
    from cinelens.sources.tables import read_films
    ratings = defaultdict(list)
    for film in read_films(spark, odd).where("status = 'Released' and vote_average is not null").collect():
        for genre in film.genres or []:
            ratings[genre and genre.name].append(film.vote_average)
    found = reports.rating_quantiles(spark, odd).collect()
    assert {(r.genre, r.percent) for r in found} == {(g, p) for g in ratings for p in (10, 25, 50, 75, 90)}
    for r in found:
        values = ratings[r.genre]
        assert r.n_ratings == len(values) and r.rating in values
        assert sum(v < r.rating for v in values) <= (r.percent + 1) / 100 * len(values)
        assert sum(v <= r.rating for v in values) >= (r.percent - 1) / 100 * len(values)
