"""Single-pass report statistics: every report's groups from one scan and one shuffle.

Computing the reports one by one scans the collection once per report.
Instead, each released film is expanded into one small key row per
report dimension it contributes to (its language, decade, language
count and rating bucket, plus one row per genre and per production
country), and a single two-phase aggregation sums the measures every
report needs per ``(dimension, key)``. The result has one row per group
of any report, so it stays tiny however large the collection grows, and
the hot keys (a dominant language, a common genre) are absorbed by the
map-side partial aggregation before the shuffle.

Means are rebuilt as ``sum / count`` exactly as Spark's ``avg`` computes
them, so every report derived here equals its standalone form.

The same statistics are additive, which is what lets a streaming query
keep them as its aggregation state and re-derive every report after
each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelens.functions.derived import (
    decade_bucket,
    decade_label,
    language_count,
    payback_index,
    payback_ratio,
    rating_bucket,
    roi_pct,
)
from cinelens.operators.reports import TOP_COUNTRIES, released_films

# Report dimensions a film contributes keys to.
LANGUAGE, DECADE, GENRE, LANGUAGE_COUNT, COUNTRY, RATING = (
    "language", "decade", "genre", "n_languages", "country", "rating",
)

_KEY = T.StructType([
    T.StructField("dim", T.StringType()),
    T.StructField("k_text", T.StringType()),
    T.StructField("k_num", T.IntegerType()),
])


def _key_sql(dim: str, text: str = "CAST(NULL AS STRING)", num: str = "CAST(NULL AS INT)") -> str:
    return f"named_struct('dim', '{dim}', 'k_text', {text}, 'k_num', {num})"


_EMPTY_KEYS = "CAST(array() AS ARRAY<STRUCT<dim: STRING, k_text: STRING, k_num: INT>>)"

# The key each scalar dimension takes from a film, and the array each
# element dimension expands (one key per element, by its name).
_SCALAR_KEYS = {
    LANGUAGE: _key_sql(LANGUAGE, text="original_language"),
    DECADE: _key_sql(DECADE, num="_decade"),
    LANGUAGE_COUNT: _key_sql(LANGUAGE_COUNT, num="_languages"),
    RATING: _key_sql(RATING, num="_rating"),
}
_ELEMENT_KEYS = {
    GENRE: f"coalesce(transform(genres.name, n -> {_key_sql(GENRE, text='n')}), {_EMPTY_KEYS})",
    COUNTRY: f"coalesce(transform(production_countries.name, n -> {_key_sql(COUNTRY, text='n')}), {_EMPTY_KEYS})",
}
DIMENSIONS = (LANGUAGE, DECADE, GENRE, LANGUAGE_COUNT, COUNTRY, RATING)


def _keys_sql(dims: tuple[str, ...]) -> str:
    # Every key a released film contributes to the chosen dimensions.
    parts = []
    scalars = [_SCALAR_KEYS[d] for d in dims if d in _SCALAR_KEYS]
    if scalars:
        parts.append(f"array({', '.join(scalars)})")
    parts += [_ELEMENT_KEYS[d] for d in dims if d in _ELEMENT_KEYS]
    return f"concat({', '.join(parts)})"


def report_statistics(films: DataFrame, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Per ``(dim, k_text, k_num)`` group: the sums and counts all reports need.

    ``dims`` restricts the dimensions computed (all by default; see
    ``REPORT_DIMENSIONS`` for what each report reads). Columns: ``dim``,
    ``k_text``, ``k_num``, ``n_keyed`` (rows whose key is not NULL), and
    ``sum_*`` / ``n_*`` pairs for rating, popularity, budget, the payback
    index and the return on investment.
    """
    derived = released_films(films).select(
        "original_language",
        "genres",
        "production_countries",
        "vote_average",
        "popularity",
        F.col("budget").cast("double").alias("budget"),
        decade_bucket("release_date").alias("_decade"),
        language_count("spoken_languages").alias("_languages"),
        rating_bucket("vote_average").alias("_rating"),
        payback_ratio("revenue", "budget").alias("payback_ratio"),
        payback_index("revenue", "budget").alias("payback_index"),
        roi_pct("revenue", "budget").alias("roi_pct"),
    )
    rows = derived.selectExpr(
        f"inline({_keys_sql(tuple(dims))})", "vote_average", "popularity", "budget",
        "payback_ratio", "payback_index", "roi_pct",
    )
    return rows.groupBy("dim", "k_text", "k_num").agg(
        F.expr("count(CASE WHEN k_text IS NOT NULL OR k_num IS NOT NULL THEN 1 END)").alias("n_keyed"),
        F.sum("vote_average").alias("sum_rating"),
        F.count("vote_average").alias("n_rating"),
        F.sum("popularity").alias("sum_popularity"),
        F.count("popularity").alias("n_popularity"),
        F.sum("budget").alias("sum_budget"),
        F.count("budget").alias("n_budget"),
        F.count("payback_ratio").alias("n_priced"),
        F.sum("payback_index").alias("sum_payback_index"),
        F.sum("roi_pct").alias("sum_roi_pct"),
    )


# Columns and types of ``report_statistics`` output.
STATISTICS_SCHEMA = T.StructType(_KEY.fields + [
    T.StructField("n_keyed", T.LongType()),
    T.StructField("sum_rating", T.DoubleType()),
    T.StructField("n_rating", T.LongType()),
    T.StructField("sum_popularity", T.DoubleType()),
    T.StructField("n_popularity", T.LongType()),
    T.StructField("sum_budget", T.DoubleType()),
    T.StructField("n_budget", T.LongType()),
    T.StructField("n_priced", T.LongType()),
    T.StructField("sum_payback_index", T.DoubleType()),
    T.StructField("sum_roi_pct", T.DoubleType()),
])


def _ratio(total: str, n: str) -> str:
    return f"{total} / CASE WHEN {n} > 0 THEN CAST({n} AS DOUBLE) END"


def group_measures(stats: DataFrame) -> DataFrame:
    """Turn sums and counts into the reports' means, one row per group.

    Decade groups with no decade (undated films) are dropped here, as the
    decade report drops them.
    """
    return stats.where(f"NOT (dim = '{DECADE}' AND k_num IS NULL)").selectExpr(
        "dim",
        "k_text",
        "k_num",
        "n_keyed",
        f"{_ratio('sum_rating', 'n_rating')} AS avg_rating",
        f"{_ratio('sum_popularity', 'n_popularity')} AS avg_popularity",
        f"{_ratio('sum_budget', 'n_budget')} AS avg_budget",
        "sum_popularity",
        f"{_ratio('sum_popularity', 'n_keyed')} AS popularity_per_film",
        "n_priced",
        f"{_ratio('sum_payback_index', 'n_priced')} AS avg_payback_index",
        f"{_ratio('sum_roi_pct', 'n_priced')} AS avg_roi_pct",
    )


def report_from_statistics(stats: DataFrame, report: str, k: int = TOP_COUNTRIES) -> DataFrame:
    """One report, in its standalone columns and order, rebuilt from ``report_statistics``."""
    g = group_measures(stats)
    dim = F.col("dim")
    if report == "language_stats":
        return (g.where(dim == LANGUAGE)
                .select(F.col("k_text").alias("original_language"),
                        F.col("n_keyed").alias("n_films"), "avg_rating")
                .orderBy(F.asc_nulls_first("avg_rating"), F.asc_nulls_first("original_language")))
    if report == "decade_stats":
        return (g.where(dim == DECADE)
                .select((F.col("k_num") * 10).alias("decade"), decade_label("k_num").alias("decade_label"),
                        F.col("n_keyed").alias("n_films"), "avg_rating")
                .orderBy("decade"))
    if report == "genre_counts":
        return (g.where(dim == GENRE)
                .select(F.col("k_text").alias("genre"), F.col("n_keyed").alias("n_films"))
                .orderBy(F.asc("n_films"), F.asc_nulls_first("genre")))
    if report == "genre_popularity":
        return (g.where(dim == GENRE)
                .select(F.col("k_text").alias("genre"), "avg_popularity")
                .orderBy(F.asc_nulls_first("avg_popularity"), F.asc_nulls_first("genre")))
    if report == "budget_by_language_count":
        return (g.where(dim == LANGUAGE_COUNT)
                .select(F.col("k_num").alias("n_languages"), "avg_budget")
                .orderBy("n_languages"))
    if report == "top_countries":
        top = (g.where(dim == COUNTRY)
               .select(F.col("k_text").alias("country"), F.col("n_keyed").alias("n_films"), "avg_rating")
               .orderBy(F.desc("n_films"), F.asc_nulls_first("country")).limit(k))
        return top.orderBy(F.asc("n_films"), F.asc_nulls_first("country"))
    if report == "popularity_by_rating":
        return (g.where(dim == RATING)
                .select(F.col("k_num").alias("rating_bucket"), "avg_popularity")
                .orderBy(F.asc_nulls_first("rating_bucket")))
    if report == "popularity_per_film_by_rating":
        return (g.where(dim == RATING)
                .select(F.col("k_num").alias("rating_bucket"), "sum_popularity",
                        F.col("n_keyed").alias("n_films"), "popularity_per_film")
                .orderBy(F.asc_nulls_first("rating_bucket")))
    if report == "payback_by_rating":
        return (g.where(dim == RATING)
                .select(F.col("k_num").alias("rating_bucket"), "n_priced",
                        "avg_payback_index", "avg_roi_pct")
                .orderBy(F.asc_nulls_first("rating_bucket")))
    raise ValueError(f"unknown report {report!r}")


# The statistics dimension each report is derived from.
REPORT_DIMENSIONS = {
    "language_stats": LANGUAGE,
    "decade_stats": DECADE,
    "genre_counts": GENRE,
    "genre_popularity": GENRE,
    "budget_by_language_count": LANGUAGE_COUNT,
    "top_countries": COUNTRY,
    "popularity_by_rating": RATING,
    "popularity_per_film_by_rating": RATING,
    "payback_by_rating": RATING,
}

REPORTS = (
    "language_stats",
    "decade_stats",
    "genre_counts",
    "genre_popularity",
    "budget_by_language_count",
    "top_countries",
    "popularity_by_rating",
    "popularity_per_film_by_rating",
    "payback_by_rating",
)
