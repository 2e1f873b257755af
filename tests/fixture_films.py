"""A twelve-row film collection covering the reports' edge cases.

Made up for the tests: repeated rows, zero budgets, a 10.0 rating, empty
and NULL dates and arrays, a NULL language, a half-even rounding case, a
tie at the top-ten boundary and statuses the filter must drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.schemas import FILM_FIELDS, FILM_SCHEMA


def _names(values, kind):
    if values is None:
        return None
    if kind == "genres":
        return [{"id": i, "name": n} for i, n in enumerate(values)]
    if kind == "countries":
        return [{"iso_3166_1": n, "name": n} for n in values]
    return [{"english_name": n, "iso_639_1": n, "name": n} for n in values]


_ROWS = [
    # id, status, language, date, rating, popularity, budget, revenue, genres, countries, spoken
    (1, "Released", "en", "1999-03-31", 8.0, 40.0, 60000000, 180000000, ["Action", "Drama"], ["A", "B", "C"], ["en", "fr"]),
    (1, "Released", "en", "1999-03-31", 8.0, 40.0, 60000000, 180000000, ["Action", "Drama"], ["A", "B", "C"], ["en", "fr"]),
    (2, "Released", "en", "1990-01-01", 4.5, 10.0, 0, 5000000, ["Drama"], ["A"], ["en"]),
    (3, "Released", "fr", "2000-01-01", 10.0, 2.0, 1000000, 500000, ["Comedy"], ["B"], ["fr"]),
    (4, "Released", "fr", "", 1.5, 6.0, 2000000, 0, [], [], []),
    (5, "Released", "ja", None, 0.0, 1.0, 500000, None, None, None, None),
    (6, "Released", None, "2009-12-31", 0.25, 3.0, 4000000, 4000000, ["Drama", "Drama"], ["A"], ["en"]),
    (7, "Released", "en", "2021-06-15", 8.75, None, 100000000, 250000000, ["Action"],
     ["D", "E", "F", "G", "H", "I", "J", "K", "L"], ["en", "fr", "de"]),
    (8, "Released", "de", "2021-07-01", None, 5.0, 3000000, 9000000, ["Comedy"], ["C"], ["de"]),
    (9, "Planned", "en", "2030-01-01", 9.0, 99.0, 1, 1, ["Action"], ["A"], ["en"]),
    (10, "released", "en", "2010-01-01", 9.0, 99.0, 1, 1, ["Action"], ["A"], ["en"]),
    (11, None, "en", "2010-01-01", 9.0, 99.0, 1, 1, ["Action"], ["A"], ["en"]),
]


def edge_films(spark: SparkSession) -> DataFrame:
    rows = []
    for (fid, status, lang, date, rating, pop, budget, revenue, genres, countries, spoken) in _ROWS:
        doc = dict.fromkeys(FILM_FIELDS)
        doc.update(
            id=fid, status=status, original_language=lang, release_date=date,
            vote_average=rating, popularity=pop, budget=budget, revenue=revenue,
            genres=_names(genres, "genres"),
            production_countries=_names(countries, "countries"),
            spoken_languages=_names(spoken, "spoken"),
        )
        rows.append(tuple(doc[f] for f in FILM_FIELDS))
    return spark.createDataFrame(rows, FILM_SCHEMA)


# Expected report rows, in report order.
EXPECTED = {
    "language_stats": [("de", 1, None), ("ja", 1, 0.0), (None, 0, 0.25), ("fr", 2, 5.75), ("en", 4, 7.3125)],
    "decade_stats": [(1990, "1990-1999", 3, 20.5 / 3), (2000, "2000-2009", 2, 5.125), (2020, "2020-2029", 2, 8.75)],
    "genre_counts": [("Comedy", 2), ("Action", 3), ("Drama", 5)],
    "genre_popularity": [("Comedy", 3.5), ("Drama", 19.2), ("Action", 40.0)],
    "budget_by_language_count": [(-1, 500000.0), (0, 2000000.0), (1, 2000000.0), (2, 60000000.0), (3, 100000000.0)],
    "top_countries": [("D", 1, 8.75), ("E", 1, 8.75), ("F", 1, 8.75), ("G", 1, 8.75), ("H", 1, 8.75),
                      ("I", 1, 8.75), ("J", 1, 8.75), ("B", 3, 26.0 / 3), ("C", 3, 8.0), ("A", 4, 5.1875)],
    "popularity_by_rating": [(None, 5.0), (0, 2.0), (1, 4.0), (4, 10.0), (8, 40.0)],
    "popularity_per_film_by_rating": [(None, 5.0, 0, None), (0, 4.0, 2, 2.0), (1, 8.0, 2, 4.0),
                                      (4, 10.0, 1, 10.0), (8, 80.0, 3, 80.0 / 3)],
    "payback_by_rating": [(None, 1, 400.0, 200.0), (0, 1, 200.0, 0.0), (1, 2, 125.0, -75.0),
                          (4, 0, None, None), (8, 3, 1150.0 / 3, 550.0 / 3)],
}
