"""Report and chart queries over a folder of catalogue tables.

Each function takes a Spark session and the folder holding the tables
and returns a lazy DataFrame. The plain reports read the landed
collection (``film_details``); the ``latest_*`` forms read the current
collection instead: the stored snapshot with the message stream applied
by film id, one latest document per film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators import charts as C
from cinelens.operators import collection as K
from cinelens.operators import messages as M
from cinelens.operators import reports as R
from cinelens.schemas import CHART_FIELDS, CHART_SCHEMA, FILM_FIELDS
from cinelens.session import run_folder
from cinelens.sources.sinks import write_reports
from cinelens.sources.tables import read_films, read_messages


def films(spark: SparkSession, folder: str) -> DataFrame:
    """The landed collection, every document as landed."""
    return read_films(spark, folder)


def current_films(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """The current collection: snapshot plus decoded messages, latest document per id.

    With ``fields``, only those and the status every report filters by are
    read from the snapshot and carried through the upsert.
    """
    snapshot = read_films(spark, folder, "film_snapshot")
    decoded = M.decode_films(read_messages(spark, folder))
    return K.upsert_by_id(snapshot, decoded, ("status", *fields) if fields else FILM_FIELDS)


def released_films(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents whose status is exactly 'Released', repeats kept."""
    return R.released_films(films(spark, folder))


def film_derived_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed document: decade, rating bucket and label, language count, payback index and ROI."""
    return R.film_derived_fields(films(spark, folder))


def language_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Film count and mean rating per original language, by ascending mean rating."""
    return R.language_stats(films(spark, folder))


def decade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Film count and mean rating per release decade, in decade order; undated films dropped."""
    return R.decade_stats(films(spark, folder))


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Released films per genre name, by ascending count."""
    return R.genre_counts(films(spark, folder))


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean popularity per genre name, by ascending mean."""
    return R.genre_popularity(films(spark, folder))


def budget_by_language_count(spark: SparkSession, folder: str) -> DataFrame:
    """Mean budget by number of spoken languages (-1 for none listed)."""
    return R.budget_by_language_count(films(spark, folder))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten production countries with most films, with mean rating, by ascending count."""
    return R.top_countries(films(spark, folder))


def popularity_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean popularity per rating bucket."""
    return R.popularity_by_rating(films(spark, folder))


def popularity_per_film_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Total popularity over film count per rating bucket (what the payback chart plots)."""
    return R.popularity_per_film_by_rating(films(spark, folder))


def payback_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean payback index and return on investment of priced films per rating bucket."""
    return R.payback_by_rating(films(spark, folder))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """All nine charts as one long table of ordered, scaled, labelled bars."""
    return C.chart_series(films(spark, folder))


def chart_language_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Chart 1_1: mean rating per language, one decimal, in rating order."""
    return C.chart(films(spark, folder), "1_1")


def chart_language_count(spark: SparkSession, folder: str) -> DataFrame:
    """Chart 1_2: film count per language, in the rating order of chart 1_1."""
    return C.chart(films(spark, folder), "1_2")


def chart_decades(spark: SparkSession, folder: str) -> DataFrame:
    """Chart 2: films per decade over 500 (labelled with the count) and mean rating."""
    return C.chart(films(spark, folder), "2")


def chart_genre_count(spark: SparkSession, folder: str) -> DataFrame:
    """Chart 3_1: film count per genre."""
    return C.chart(films(spark, folder), "3_1")


def chart_genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Chart 3_2: mean popularity per genre, one decimal."""
    return C.chart(films(spark, folder), "3_2")


def chart_budget_by_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Chart 4_1: mean budget in millions by number of spoken languages."""
    return C.chart(films(spark, folder), "4_1")


def chart_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Chart 5: mean rating and films over 1,000 for the ten leading countries."""
    return C.chart(films(spark, folder), "5")


def chart_rating_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Chart 6: mean popularity per rating band."""
    return C.chart(films(spark, folder), "6")


def chart_rating_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Chart 7: popularity per film per rating band."""
    return C.chart(films(spark, folder), "7")


def latest_language_stats(spark: SparkSession, folder: str) -> DataFrame:
    """language_stats over the current collection (latest document per film)."""
    return R.language_stats(current_films(spark, folder, "original_language", "vote_average"))


def latest_decade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """decade_stats over the current collection (latest document per film)."""
    return R.decade_stats(current_films(spark, folder, "release_date", "vote_average"))


def latest_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """genre_counts over the current collection (latest document per film)."""
    return R.genre_counts(current_films(spark, folder, "genres", "popularity"))


def latest_genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """genre_popularity over the current collection (latest document per film)."""
    return R.genre_popularity(current_films(spark, folder, "genres", "popularity"))


def latest_budget_by_language_count(spark: SparkSession, folder: str) -> DataFrame:
    """budget_by_language_count over the current collection (latest document per film)."""
    return R.budget_by_language_count(current_films(spark, folder, "spoken_languages", "budget"))


def latest_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """top_countries over the current collection (latest document per film)."""
    return R.top_countries(current_films(spark, folder, "production_countries", "vote_average"))


def latest_popularity_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """popularity_by_rating over the current collection (latest document per film)."""
    return R.popularity_by_rating(current_films(spark, folder, "vote_average", "popularity"))


def latest_popularity_per_film_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """popularity_per_film_by_rating over the current collection (latest document per film)."""
    return R.popularity_per_film_by_rating(current_films(spark, folder, "vote_average", "popularity"))


def latest_payback_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """payback_by_rating over the current collection (latest document per film)."""
    return R.payback_by_rating(current_films(spark, folder, "vote_average", "budget", "revenue"))


def latest_chart_series(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The nine charts over the current collection, one latest document per film.

    The chart series is written to ``output`` (a fresh run folder by
    default), one sub-folder per chart, and the written table returned.
    """
    output = output or run_folder(spark, "latest_chart_series")
    write_reports(C.chart_series(current_films(spark, folder)), output)
    return spark.read.schema(CHART_SCHEMA).parquet(output).select(*CHART_FIELDS)


def report_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and means by language, decade and rating bucket, with all subtotals."""
    return R.report_cube(films(spark, folder))


def rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rating thresholds of every genre."""
    return R.rating_quantiles(films(spark, folder))
