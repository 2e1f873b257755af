"""The stored collection brought up to date from crawl listings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.schemas import FILM_FIELDS, FILM_SCHEMA, LISTING_RESULT_FIELDS

# What listing entries and documents have in common.
LISTED_FIELDS = [f for f in FILM_FIELDS if f in LISTING_RESULT_FIELDS and f != "id"]


def newest_entries(pages: DataFrame) -> DataFrame:
    """``id``, ``listed_at`` and ``entry``, the newest listing entry of every listed film.

    The page fetched last counts, then the greater crawl, page and position.
    """
    entries = pages.select("fetched_at", "crawl_id", "page", F.posexplode("results").alias("position", "entry")).where("entry.id is not null")
    entry = F.struct(*[F.col("entry").getField(f).cast(FILM_SCHEMA[f].dataType).alias(f) for f in LISTED_FIELDS])
    newest = F.max_by(F.struct("fetched_at", entry.alias("entry")), F.struct("fetched_at", "crawl_id", "page", "position"))
    return (
        entries.groupBy(F.col("entry.id").cast("long").alias("id")).agg(newest.alias("newest"))
        .select("id", F.col("newest.fetched_at").alias("listed_at"), "newest.entry")
    )


def refresh_films(snapshot: DataFrame, newest: DataFrame) -> DataFrame:
    """Every stored or listed film: listed fields from its ``newest`` entry, the others as stored, then ``listed_at``.

    ``snapshot`` holds one row per id. Doing it again changes nothing.
    """
    listed = F.col("entry").isNotNull()
    fields = [F.when(listed, F.col("entry").getField(f)).otherwise(F.col(f)).alias(f) if f in LISTED_FIELDS else F.col(f) for f in FILM_FIELDS]
    return snapshot.select(*FILM_FIELDS).join(newest, "id", "full").select(*fields, "listed_at")


def films_to_fetch(snapshot: DataFrame, newest: DataFrame) -> DataFrame:
    """The ``id`` of every listed film without a stored document, once."""
    return newest.join(snapshot, "id", "left_anti").select("id")
