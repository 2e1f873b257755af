"""The catalogue reports: small, ordered aggregates over released films.

Each report is one lazy DataFrame transformation: filter released films,
group on one key, aggregate, order. Catalyst pushes the status filter
into the Parquet scan, prunes every column (and nested field) a report
does not read, and aggregates in two phases, so each report is one scan
and one shuffle of per-partition partial results, whatever the skew of
its key. Orders always break ties on the key, so results are stable.

Counts follow the catalogue's convention: ``n_films`` counts rows whose
key is not NULL, so a NULL key forms its own group with a count of 0 but
a real mean. Means skip NULL measures and include zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.derived import (
    decade_bucket,
    decade_label,
    language_count,
    payback_index,
    payback_ratio,
    rating_bucket,
    rating_label,
    roi_pct,
)

RELEASED = "Released"
TOP_COUNTRIES = 10


def released_films(films: DataFrame) -> DataFrame:
    """Films whose status is exactly ``'Released'``.

    Case- and space-sensitive: ``'released'``, ``'Released '`` and NULL
    are dropped. Repeated rows stay repeated.
    """
    return films.where(F.col("status") == F.lit(RELEASED))


def explode_names(films: DataFrame, array_col: str, alias: str, *keep: str) -> DataFrame:
    """One row per element of an array of named objects: the element's ``name`` plus ``keep`` columns.

    NULL and empty arrays give no row; repeated elements and elements
    with a NULL name are kept. Only the elements' ``name`` is read from
    storage.
    """
    return films.select(F.explode(array_col).alias("_element"), *keep).select(
        F.col("_element.name").alias(alias), *keep
    )


def language_stats(films: DataFrame) -> DataFrame:
    """Film count and mean rating per original language, by ascending mean rating."""
    return (
        released_films(films)
        .groupBy("original_language")
        .agg(
            F.count("original_language").alias("n_films"),
            F.avg("vote_average").alias("avg_rating"),
        )
        .orderBy(F.asc_nulls_first("avg_rating"), F.asc_nulls_first("original_language"))
    )


def decade_stats(films: DataFrame) -> DataFrame:
    """Film count and mean rating per release decade, in decade order; undated films dropped."""
    d = decade_bucket("release_date")
    return (
        released_films(films)
        .select(d.alias("d"), "vote_average")
        .where(F.col("d").isNotNull())
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("n_films"), F.avg("vote_average").alias("avg_rating"))
        .select(
            (F.col("d") * 10).alias("decade"),
            decade_label("d").alias("decade_label"),
            "n_films",
            "avg_rating",
        )
        .orderBy("decade")
    )


def _genre_elements(films: DataFrame) -> DataFrame:
    # One row per genres element of a released film; NULL and empty arrays give none.
    return explode_names(released_films(films), "genres", "genre", "popularity")


def genre_counts(films: DataFrame) -> DataFrame:
    """Released films per genre name, a film counting once per genre element."""
    return (
        _genre_elements(films)
        .groupBy("genre")
        .agg(F.count("genre").alias("n_films"))
        .orderBy(F.asc("n_films"), F.asc_nulls_first("genre"))
    )


def genre_popularity(films: DataFrame) -> DataFrame:
    """Mean popularity per genre name; a film listing a genre twice weighs twice."""
    return (
        _genre_elements(films)
        .groupBy("genre")
        .agg(F.avg("popularity").alias("avg_popularity"))
        .orderBy(F.asc_nulls_first("avg_popularity"), F.asc_nulls_first("genre"))
    )


def budget_by_language_count(films: DataFrame) -> DataFrame:
    """Mean budget by number of spoken languages (-1 for a NULL list)."""
    return (
        released_films(films)
        .groupBy(language_count("spoken_languages").alias("n_languages"))
        .agg(F.avg(F.col("budget").cast("double")).alias("avg_budget"))
        .orderBy("n_languages")
    )


def top_countries(films: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` production countries with most films, with mean rating, shown by ascending count.

    The top ``k`` are chosen by count descending, ties by name ascending
    (NULL first); Spark plans this as a per-partition top-k merged in one
    task, which holds at most ``k`` rows per partition.
    """
    per_country = (
        explode_names(released_films(films), "production_countries", "country", "vote_average")
        .groupBy("country")
        .agg(F.count("country").alias("n_films"), F.avg("vote_average").alias("avg_rating"))
    )
    top = per_country.orderBy(F.desc("n_films"), F.asc_nulls_first("country")).limit(k)
    return top.orderBy(F.asc("n_films"), F.asc_nulls_first("country"))


def popularity_by_rating(films: DataFrame) -> DataFrame:
    """Mean popularity per rating bucket (first character of the rating's text)."""
    return (
        released_films(films)
        .groupBy(rating_bucket("vote_average").alias("rating_bucket"))
        .agg(F.avg("popularity").alias("avg_popularity"))
        .orderBy(F.asc_nulls_first("rating_bucket"))
    )


def popularity_per_film_by_rating(films: DataFrame) -> DataFrame:
    """Total popularity over film count per rating bucket.

    Unlike a mean, films with NULL popularity stay in the denominator; the
    NULL bucket counts 0 films and so has no per-film value.
    """
    return (
        released_films(films)
        .select(rating_bucket("vote_average").alias("rating_bucket"), "popularity")
        .groupBy("rating_bucket")
        .agg(F.sum("popularity").alias("sum_popularity"), F.count("rating_bucket").alias("n_films"))
        .withColumn(
            "popularity_per_film",
            F.col("sum_popularity") / F.when(F.col("n_films") > 0, F.col("n_films").cast("double")),
        )
        .orderBy(F.asc_nulls_first("rating_bucket"))
    )


def payback_by_rating(films: DataFrame) -> DataFrame:
    """Mean payback index and return on investment per rating bucket.

    Only priced films count: a non-zero, non-NULL budget and a non-NULL
    revenue. The payback index is 100 + 100 x revenue / budget (200 at
    break-even); the return on investment is 100 x revenue / budget - 100.
    """
    r = released_films(films)
    return (
        r.groupBy(rating_bucket("vote_average").alias("rating_bucket"))
        .agg(
            F.count(payback_ratio("revenue", "budget")).alias("n_priced"),
            F.avg(payback_index("revenue", "budget")).alias("avg_payback_index"),
            F.avg(roi_pct("revenue", "budget")).alias("avg_roi_pct"),
        )
        .orderBy(F.asc_nulls_first("rating_bucket"))
    )


def film_derived_fields(films: DataFrame) -> DataFrame:
    """Per film document (every status, repeats kept): the values reports group or average on."""
    d = decade_bucket("release_date")
    b = rating_bucket("vote_average")
    return films.select(
        "id",
        (d * 10).alias("decade"),
        decade_label(d).alias("decade_label"),
        b.alias("rating_bucket"),
        rating_label(b).alias("rating_label"),
        language_count("spoken_languages").alias("n_languages"),
        payback_index("revenue", "budget").alias("payback_index"),
        roi_pct("revenue", "budget").alias("roi_pct"),
    )


def report_cube(films: DataFrame) -> DataFrame:
    """Film counts and means for every combination of language, decade and rating bucket, with all subtotals.

    ``by_language``, ``by_decade`` and ``by_rating`` tell what a row is grouped
    by; a key that is not grouped by is NULL. Films without a decade or rating
    bucket form groups of their own. All eight groupings are added up from the
    finest one, so films are shuffled as group sums, once.
    """
    keys = ["original_language", "decade", "rating_bucket"]
    measures = {"rating": "vote_average", "popularity": "popularity", "budget": "budget"}
    finest = (
        released_films(films)
        .select("original_language", (decade_bucket("release_date") * 10).alias("decade"),
                rating_bucket("vote_average").alias("rating_bucket"), *measures.values())
        .groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count(m).alias(f"n_{name}") for name, m in measures.items()],
            *[F.sum(F.col(m).cast("double")).alias(f"sum_{name}") for name, m in measures.items()])
    )
    grouped = [(F.grouping(key) == 0).alias(by) for key, by in zip(keys, ["by_language", "by_decade", "by_rating"])]
    means = [F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"avg_{name}") for name in measures]
    cube = finest.cube(*keys).agg(*grouped, F.sum("n").alias("n_films"), *means)
    return cube.where("n_films > 0").select("by_language", "by_decade", "by_rating", *keys, "n_films", *[f"avg_{name}" for name in measures])


# Of the ranks of a genre's ratings, the share that a threshold may be off by is one in this number.
QUANTILE_ACCURACY = 1000


def rating_quantiles(films: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)) -> DataFrame:
    """Per genre the rating below which ``percent`` percent of its released films lie.

    Thresholds are ratings that occur in the genre, read from summaries of
    bounded size that tasks merge, so a genre of any size needs no sort.
    """
    ratings = explode_names(released_films(films), "genres", "genre", "vote_average").where("vote_average is not null")
    shares = F.array(*[F.lit(p / 100) for p in percents])
    return (
        ratings.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.percentile_approx("vote_average", shares, QUANTILE_ACCURACY).alias("thresholds"))
        .select("genre", "n_ratings", F.explode(F.arrays_zip(F.array(*map(F.lit, percents)).alias("percent"), F.col("thresholds").alias("rating"))).alias("x"))
        .select("genre", "x.percent", "n_ratings", "x.rating")
    )
