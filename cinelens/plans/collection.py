"""Collection queries: duplicates, distinct counts, upserts and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.operators import collection as K
from cinelens.operators import history
from cinelens.operators import messages as M
from cinelens.operators import refresh, similar
from cinelens.operators.companies import company_ranking as ranked_companies
from cinelens.operators.revenue import estimate_revenue as estimated_revenue
from cinelens.operators.same_film import same_film_groups as grouped_films
from cinelens.session import run_folder, stored
from cinelens.sources.sinks import write_table
from cinelens.sources.tables import read_films, read_listing, read_messages


def recrawl_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per film stored more than once: rows, distinct versions and exact repeats."""
    return K.recrawl_duplicates(read_films(spark, folder))


def distinct_films_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language of released films: rows and distinct films."""
    return K.distinct_films_by_language(read_films(spark, folder))


def approx_distinct_films_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language of released films: rows and a sketch estimate of distinct films."""
    return K.approx_distinct_films_by_language(read_films(spark, folder))


def upsert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The stored snapshot with the whole message stream applied by film id."""
    snapshot = read_films(spark, folder, "film_snapshot")
    return K.upsert_by_id(snapshot, M.decode_films(read_messages(spark, folder)))


def change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What applying the message stream changes in the stored snapshot.

    Computed from the upsert's own join, so the snapshot is read and
    shuffled once.
    """
    snapshot = read_films(spark, folder, "film_snapshot")
    return K.applied_changes(snapshot, M.decode_films(read_messages(spark, folder)))


def popularity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each stored film's popularity and votes moved by its latest message."""
    snapshot = read_films(spark, folder, "film_snapshot")
    return K.popularity_drift(snapshot, M.decode_films(read_messages(spark, folder)))


def withdrawn_films(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot films that no longer appear in the landed collection or the message stream."""
    return K.withdrawn_films(read_films(spark, folder, "film_snapshot"), read_films(spark, folder),
                             M.decode_films(read_messages(spark, folder)))


def pending_films(spark: SparkSession, folder: str) -> DataFrame:
    """Films sent in messages that have no landed or stored document yet."""
    return K.pending_films(M.decode_films(read_messages(spark, folder)), read_films(spark, folder),
                           read_films(spark, folder, "film_snapshot"))


def estimate_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """What each budgeted film of the stored snapshot is estimated to earn."""
    return estimated_revenue(read_films(spark, folder, "film_snapshot"))


def similar_films(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored film, the ten films with the most similar synopsis."""
    return similar.similar_films(read_films(spark, folder, "film_snapshot"))


def films_at_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing entry with its film's document as it stood when the page was fetched."""
    return history.films_at_crawl(read_listing(spark, folder), read_films(spark, folder, "film_snapshot"), read_messages(spark, folder))


def company_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Production companies by their standing in the network of co-productions."""
    return ranked_companies(read_films(spark, folder, "film_snapshot"))


def same_film_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ids under which one film is stored or listed."""
    columns = ["id", "release_date", "original_title"]
    listed = read_listing(spark, folder).select(F.explode("results").alias("entry")).select(*[f"entry.{c}" for c in columns])
    return grouped_films(read_films(spark, folder).select(*columns).unionByName(listed))


def refresh_from_listing(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The stored collection with what crawl listings say; films still to be fetched go to ``<output>/to_fetch``."""
    snapshot = read_films(spark, folder, "film_snapshot")
    newest = stored(refresh.newest_entries(read_listing(spark, folder)), "newest-entries")
    output = output or run_folder(spark, "refresh_from_listing")
    write_table(refresh.films_to_fetch(snapshot, newest), f"{output}/to_fetch")
    return refresh.refresh_films(snapshot, newest)
