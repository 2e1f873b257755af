"""Laws of the reports on generated film collections."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelens.operators import reports as R
from cinelens.schemas import FILM_FIELDS, FILM_SCHEMA

GENRES = ["Action", "Drama", "Comedy", None]
STATUSES = ["Released", "Released", "Released", "released", "Planned", None]

_genre_lists = st.one_of(st.none(), st.lists(st.sampled_from(GENRES), max_size=4))
_films = st.lists(
    st.fixed_dictionaries({
        "id": st.integers(1, 20),
        "status": st.sampled_from(STATUSES),
        "original_language": st.sampled_from(["en", "fr", "EN", None]),
        "vote_average": st.one_of(st.none(), st.integers(0, 40).map(lambda q: q / 4)),
        "popularity": st.one_of(st.none(), st.integers(0, 800).map(lambda q: q / 8)),
        "genres": _genre_lists,
    }),
    max_size=30,
)
_settings = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, films):
    rows = []
    for f in films:
        doc = dict.fromkeys(FILM_FIELDS)
        doc.update(f)
        if f["genres"] is not None:
            doc["genres"] = [None if g is None else {"id": 1, "name": g} for g in f["genres"]]
        rows.append(tuple(doc[k] for k in FILM_FIELDS))
    return spark.createDataFrame(rows, FILM_SCHEMA)


@_settings
@given(films=_films)
def test_genre_counts_sum_to_named_elements(spark, films):
    df = _frame(spark, films)
    total = sum(r.n_films for r in R.genre_counts(df).collect())
    expected = sum(1 for f in films if f["status"] == "Released"
                   for g in (f["genres"] or []) if g is not None)
    assert total == expected


@_settings
@given(films=_films, parts=st.integers(1, 7))
def test_reports_survive_repartitioning(spark, films, parts):
    df = _frame(spark, films)
    for report in (R.language_stats, R.genre_popularity, R.popularity_per_film_by_rating):
        a = [tuple(r) for r in report(df).collect()]
        b = [tuple(r) for r in report(df.repartition(parts)).collect()]
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                assert (u == v) or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-12))


@_settings
@given(films=_films)
def test_popularity_per_film_equals_mean_without_nulls(spark, films):
    complete = [f for f in films if f["popularity"] is not None and f["vote_average"] is not None]
    df = _frame(spark, complete)
    means = {r.rating_bucket: r.avg_popularity for r in R.popularity_by_rating(df).collect()}
    per_film = {r.rating_bucket: r.popularity_per_film for r in R.popularity_per_film_by_rating(df).collect()}
    assert means.keys() == per_film.keys()
    for k in means:
        assert math.isclose(means[k], per_film[k], rel_tol=1e-12)
