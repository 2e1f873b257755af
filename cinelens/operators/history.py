"""Films as they stood at an earlier time: an as-of join of listing entries with message versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.operators.messages import decode_films
from cinelens.schemas import COORDINATES, FILM_FIELDS, VERSION_ORDER

# Seconds of a film's history that one task orders at a time.
SLICE_SECONDS = 6 * 3600


def versions_in_force(entries: DataFrame, versions: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add to every entry the latest ``version`` of its ``id`` that is not after its ``at``.

    ``versions`` holds ``id`` and ``version``, a struct that starts with its
    timestamp and orders versions. A film's history is cut into slices of time.
    Each slice is searched on its own and takes the latest version of all
    slices before it from a table with one row per film and slice, so the
    messages of a film that is sent very often are spread over many tasks.
    """
    columns = entries.columns
    rows = entries.select("id", "at", F.struct(*columns).alias("entry")).unionByName(
        versions.select("id", F.col("version.timestamp").alias("at"), "version"), allowMissingColumns=True
    ).withColumn("slice", F.floor(F.unix_micros("at") / (slice_seconds * 1_000_000)))
    upto = Window.partitionBy("id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("id", "slice").agg(F.max("version").alias("last")).select(
        "id", "slice", F.max("last").over(earlier).alias("before"))
    found = rows.withColumn("inside", F.max("version").over(upto)).where("entry is not null")
    return found.join(slices, ["id", "slice"]).select("entry.*", F.coalesce("inside", "before").alias("version"))


def films_at_crawl(pages: DataFrame, snapshot: DataFrame, messages: DataFrame) -> DataFrame:
    """Every listing entry with its film's document as it stood when the page was fetched.

    That is the latest message of the film up to then, by timestamp, topic,
    partition and offset; without one, the ``snapshot`` document; without that
    too, only the id. Message payloads are moved for the versions found alone.
    """
    entries = (
        pages.select("crawl_id", "page", F.col("fetched_at").alias("at"), F.posexplode("results.id").alias("position", "id"))
        .where("id is not null")
        .select("crawl_id", "page", (F.col("position") + 1).alias("position"), F.col("id").cast("long").alias("id"), "at")
    )
    version = F.struct(*VERSION_ORDER).alias("version")
    found = versions_in_force(entries, decode_films(messages).where("id is not null").select("id", version))
    needed = found.where("version is not null").select("version.*").distinct()
    documents = (
        decode_films(messages.join(needed, COORDINATES, "left_semi")).dropDuplicates(COORDINATES)
        .select(version, F.struct(*FILM_FIELDS).alias("sent"))
    )
    kept = snapshot.select(F.col("id").alias("kept_id"), F.struct(*FILM_FIELDS).alias("kept"))
    without = F.when(F.col("version").isNull(), F.col("id"))
    film = F.coalesce("sent", "kept")
    return found.join(documents, "version", "left").join(kept, without == F.col("kept_id"), "left").select(
        "crawl_id", "page", "position", "id", *[film.getField(f).alias(f) for f in FILM_FIELDS if f != "id"],
        *[F.col("version").getField(c).alias(c) for c in COORDINATES],
    )
