"""The stored collection: upserts by id, change feeds, drift and duplicate accounting.

Messages order a film's versions by ``(timestamp, topic, partition,
offset)``. One film can hold a large share of all messages, so nothing
here gathers a film's messages into one task:

* the latest version per film is a ``max_by`` aggregate, which Spark
  combines per partition before the shuffle, so a hot film sends one
  candidate per map task rather than all its messages;
* the change-event walk splits each film's timeline into time slices,
  compares neighbours inside a slice with a window, and links slices
  through one boundary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.functions.derived import film_document
from cinelens.operators.reports import released_films
from cinelens.schemas import COORDINATES, FILM_FIELDS, VERSION_ORDER

INSERT, UPDATE, DELETE = "insert", "update", "delete"

# Width of the time slices a film's message timeline is cut into for the change walk.
DEFAULT_SLICE = "10 minutes"


def _version_key() -> Column:
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def _document(fields: Sequence[str]) -> Column:
    return film_document() if tuple(fields) == tuple(FILM_FIELDS) else F.struct(*fields)


def latest_versions(decoded: DataFrame, fields: Sequence[str] = FILM_FIELDS) -> DataFrame:
    """Per film id: its latest decoded record (document and coordinates).

    Records with a NULL id are ignored. Identical redelivered records tie
    and are interchangeable. Columns: ``id``, ``doc`` (``fields``) and
    the four coordinates.
    """
    latest = (
        decoded.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(_document(fields).alias("doc"), *COORDINATES), _version_key()).alias("m"))
    )
    return latest.select("id", "m.doc", *[F.col(f"m.{c}").alias(c) for c in COORDINATES])


def _applied(collection: DataFrame, decoded: DataFrame, fields: Sequence[str] = FILM_FIELDS) -> DataFrame:
    # The collection full-outer-joined with each film's latest message:
    # ``s.*`` the stored side, ``m.*`` the message side, ``take`` whether
    # the message replaces the stored row.
    has_coords = all(c in collection.columns for c in COORDINATES)
    stored = collection.select(
        "id",
        _document(fields).alias("doc"),
        *[(F.col(c) if has_coords else F.lit(None).cast(t)).alias(c)
          for c, t in zip(COORDINATES, ("string", "int", "long", "timestamp"))],
    )
    latest = latest_versions(decoded, fields)
    s, m = stored.alias("s"), latest.alias("m")
    joined = s.join(m, F.col("s.id") == F.col("m.id"), "full_outer")
    stored_key = F.struct(*[F.col(f"s.{c}") for c in VERSION_ORDER])
    message_key = F.struct(*[F.col(f"m.{c}") for c in VERSION_ORDER])
    take = F.col("m.id").isNotNull() & (
        F.col("s.id").isNull() | F.col("s.timestamp").isNull() | (message_key > stored_key)
    )
    return joined.withColumn("take", take)


def upsert_by_id(collection: DataFrame, decoded: DataFrame, fields: Sequence[str] = FILM_FIELDS) -> DataFrame:
    """Apply decoded messages to a collection keyed by film id; the latest message wins.

    ``collection`` holds one document per id (the 25 film fields and,
    optionally, the coordinates of the message that wrote it). An id with
    a message takes that message's document whole, plus its coordinates;
    a partial document leaves its missing fields NULL. When the stored
    row carries coordinates, a message older than them does not replace
    it. Ids without messages keep their stored row. Output: the film
    ``fields`` (fewer than all 25 are all that is read and shuffled) and 4
    coordinates, one row per id.
    """
    take = F.col("take")
    return _applied(collection, decoded, fields).select(
        *[F.when(take, F.col(f"m.doc.{f}")).otherwise(F.col(f"s.doc.{f}")).alias(f)
          for f in fields],
        *[F.when(take, F.col(f"m.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in COORDINATES],
    )


def applied_changes(collection: DataFrame, decoded: DataFrame) -> DataFrame:
    """What applying decoded messages changes in a collection, from the upsert's own join.

    The same rows ``change_feed(collection, upsert_by_id(collection,
    decoded))`` gives, without joining the collection twice: ``insert``
    for a film only in the messages, ``update`` when the winning message's
    document differs from the stored one. Applying messages never
    deletes.
    """
    op = (F.when(F.col("s.id").isNull(), F.lit(INSERT))
          .when(~F.col("m.doc").eqNullSafe(F.col("s.doc")), F.lit(UPDATE)))
    return (
        _applied(collection, decoded)
        .where("take")
        .select(op.alias("op"), *[F.col(f"m.doc.{f}").alias(f) for f in FILM_FIELDS])
        .where(F.col("op").isNotNull())
    )


def change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Differences between two collections keyed by id, with each changed film's new document.

    ``insert`` when the id is only in ``new``, ``delete`` when only in
    ``old`` (all fields but ``id`` NULL), ``update`` when any of the 25
    fields differ. Comparison is exact and NULL-safe; arrays compare
    element by element.
    """
    o = old.select("id", film_document().alias("doc")).alias("o")
    n = new.select("id", film_document().alias("doc")).alias("n")
    joined = o.join(n, F.col("o.id") == F.col("n.id"), "full_outer")
    op = (F.when(F.col("o.id").isNull(), F.lit(INSERT))
          .when(F.col("n.id").isNull(), F.lit(DELETE))
          .when(~F.col("o.doc").eqNullSafe(F.col("n.doc")), F.lit(UPDATE)))
    return joined.select(
        op.alias("op"),
        *[(F.coalesce(F.col("n.id"), F.col("o.id")) if f == "id" else F.col(f"n.doc.{f}")).alias(f)
          for f in FILM_FIELDS],
    ).where(F.col("op").isNotNull())


def change_events(collection: DataFrame, decoded: DataFrame, slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """One event per record that changes its film's stored document, walking records in version order.

    Each film starts from its row in ``collection`` (or none). A record
    equal in all 25 fields to the current document emits nothing (so a
    redelivery emits at most once); otherwise it emits ``insert`` (no
    current document) or ``update`` with its coordinates and full
    document, and becomes current. When the collection rows carry the
    coordinates of the message that wrote them, records not newer than
    that version are skipped: they were applied before.

    A record's predecessor is the previous record of its film in version
    order. To keep a film with a huge share of messages from landing in
    one task, each film's timeline is cut into slices of ``slice_width``:
    predecessors inside a slice come from a window over ``(id, slice)``;
    the first record of a slice takes the last record of the film's
    previous slice, found from one summary row per slice; the stored
    document and version are joined at that summary level too, so no
    per-record join with the collection is needed.
    """
    walked = _walk(collection, decoded.withColumn("fresh", F.lit(True)), slice_width)
    return walked.where(F.col("op").isNotNull()).drop("fresh", "after_fresh")


def late_films(collection: DataFrame, decoded: DataFrame) -> DataFrame:
    """Ids of the films for which ``decoded`` holds a record older than their stored version."""
    first = (decoded.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.min(_version_key()).alias("first_version")))
    stored = collection.where(F.col("timestamp").isNotNull()).select("id", _version_key().alias("stored_version"))
    return first.join(stored, "id").where("first_version < stored_version").select("id")


def revised_events(base: DataFrame, known: DataFrame, decoded: DataFrame,
                   slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """What records that arrive after newer ones of their film change in its events.

    ``base`` is the collection before any record, ``known`` the records applied
    so far and ``decoded`` the new ones. An event depends only on a record and the
    one before it, so a new record settles its own event and that of the next
    record. A known record that no longer changes its film's document comes
    back with a NULL ``op``, which withdraws its event.
    """
    records = known.withColumn("fresh", F.lit(False)).unionByName(decoded.withColumn("fresh", F.lit(True)))
    # A redelivered record is known already.
    once = records.where(F.col("id").isNotNull()).groupBy("id", *COORDINATES).agg(
        F.min("fresh").alias("fresh"), F.first(film_document()).alias("doc")
    ).select("doc.*", *COORDINATES, "fresh")
    walked = _walk(base, once, slice_width)
    changed = (F.col("fresh") & F.col("op").isNotNull()) | (~F.col("fresh") & F.col("after_fresh"))
    return walked.where(changed).drop("fresh", "after_fresh")


def _walk(collection: DataFrame, decoded: DataFrame, slice_width: str) -> DataFrame:
    # Every record newer than its film's stored version, with the operation it
    # causes (NULL for none) and whether the record before it is ``fresh``.
    version = _version_key()
    recs = (
        decoded.where(F.col("id").isNotNull())
        .select(film_document().alias("doc"), *COORDINATES, "id", "fresh")
        .withColumn("slice", F.window("timestamp", slice_width).getField("start"))
    )
    in_slice = Window.partitionBy("id", "slice").orderBy(*[F.col(c) for c in VERSION_ORDER])
    recs = (
        recs.withColumn("version", version)
        .withColumn("prev_doc", F.lag("doc").over(in_slice))
        .withColumn("prev_version", F.lag("version").over(in_slice))
        .withColumn("prev_fresh", F.lag("fresh").over(in_slice))
        .withColumn("last_in_slice", F.lead("version").over(in_slice).isNull())
    )

    # One row per (film, slice): the record the previous slice ended on, and the stored version.
    has_version = all(c in collection.columns for c in VERSION_ORDER)
    stored = collection.select(
        F.col("id").alias("stored_id"),
        film_document().alias("stored_doc"),
        (F.struct(*[F.col(c) for c in VERSION_ORDER]) if has_version
         else F.lit(None).cast(recs.schema["version"].dataType)).alias("stored_version"),
    )
    stored = stored.withColumn(
        "stored_version", F.when(F.col("stored_version.timestamp").isNotNull(), F.col("stored_version")))
    by_slice = Window.partitionBy("id").orderBy("slice")
    boundary = (
        recs.where("last_in_slice")
        .select("id", "slice", F.col("doc").alias("last_doc"), F.col("version").alias("last_version"),
                F.col("fresh").alias("last_fresh"))
        .withColumn("before_doc", F.lag("last_doc").over(by_slice))
        .withColumn("before_version", F.lag("last_version").over(by_slice))
        .withColumn("before_fresh", F.lag("last_fresh").over(by_slice))
        .join(stored, F.col("id") == F.col("stored_id"), "left")
        .select("id", "slice", "before_doc", "before_version", "before_fresh", "stored_doc", "stored_version")
    )
    walked = recs.join(boundary, ["id", "slice"], "left")

    def kept(v: Column) -> Column:
        # Newer than the stored version, or the stored row has none.
        return F.col("stored_version").isNull() | (v > F.col("stored_version"))

    prev = (F.when(F.col("prev_version").isNotNull() & kept(F.col("prev_version")), F.col("prev_doc"))
            .when(F.col("before_version").isNotNull() & kept(F.col("before_version")), F.col("before_doc"))
            .otherwise(F.col("stored_doc")))
    op = (F.when(prev.isNull(), F.lit(INSERT))
          .when(~F.col("doc").eqNullSafe(prev), F.lit(UPDATE)))
    return walked.where(kept(F.col("version"))).select(
        op.alias("op"), *COORDINATES, *[F.col(f"doc.{f}").alias(f) for f in FILM_FIELDS],
        "fresh", F.coalesce("prev_fresh", "before_fresh", F.lit(False)).alias("after_fresh"),
    )


def recrawl_duplicates(films: DataFrame) -> DataFrame:
    """Per id stored more than once: rows, distinct versions and exact repeats.

    Versions are compared on all 25 fields exactly. Duplicate versions
    are collapsed per partition before the shuffle, so a film stored very
    often sends one row per distinct version and map task.
    """
    versions = films.groupBy("id", film_document().alias("doc")).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2).select(
        "id", "n_rows", "n_versions", (F.col("n_rows") - F.col("n_versions")).alias("n_exact_repeats")
    )


def distinct_films_by_language(films: DataFrame) -> DataFrame:
    """Per original language of released films: rows and distinct film ids."""
    released = released_films(films)
    return released.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_distinct_films")
    ).orderBy(F.asc_nulls_first("original_language"))


# Log2 of the number of HyperLogLog buckets: 2^14 buckets give a relative
# standard error of about 0.8%, so estimates stay well inside 5%.
SKETCH_LG_K = 14


def approx_distinct_films_by_language(films: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per original language of released films: exact rows and a HyperLogLog distinct-id estimate.

    Each partition builds one compact sketch per language and only the
    sketches are shuffled and merged, so the cost does not grow with how
    often a film repeats, and the estimate depends only on which ids
    occur. The sketches (``hll_sketch_agg``) are mergeable: kept per day
    or per crawl, they combine later with ``hll_union_agg``.
    """
    return released_films(films).groupBy("original_language").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("est_distinct_films"),
    ).orderBy(F.asc_nulls_first("original_language"))


def popularity_drift(collection: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per film both stored and messaged: how popularity and votes moved to its latest message.

    The latest message per film is picked by version, as the upsert
    picks it, but carrying only the measures (combined per partition
    before the shuffle). Films only in one of the two give no row.
    """
    latest = (
        decoded.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct("popularity", "vote_count", "vote_average", "timestamp"), _version_key()).alias("m"))
        .select("id", F.col("m.popularity").alias("latest_popularity"),
                F.col("m.vote_count").alias("latest_vote_count"),
                F.col("m.vote_average").alias("latest_vote_average"),
                F.col("m.timestamp").alias("latest_timestamp"))
    )
    stored = collection.select(
        "id",
        F.col("popularity").alias("stored_popularity"),
        F.col("vote_count").alias("stored_vote_count"),
        F.col("vote_average").alias("stored_vote_average"),
    )
    return stored.join(latest, "id", "inner").select(
        "id",
        "stored_popularity",
        "latest_popularity",
        (F.col("latest_popularity") - F.col("stored_popularity")).alias("popularity_change"),
        "stored_vote_count",
        "latest_vote_count",
        (F.col("latest_vote_count") - F.col("stored_vote_count")).alias("vote_count_change"),
        "stored_vote_average",
        "latest_vote_average",
        "latest_timestamp",
    )


def withdrawn_films(snapshot: DataFrame, landed: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored snapshot documents whose film is neither landed nor in the message stream.

    One anti-join on film id against the distinct ids of the landed
    collection and the messages; the ids are de-duplicated per partition
    before the shuffle, so a film sent very often costs one row per map
    task.
    """
    live_ids = landed.select("id").unionByName(decoded.where(F.col("id").isNotNull()).select("id")).distinct()
    return snapshot.join(live_ids, "id", "left_anti").select(*FILM_FIELDS)


def pending_films(decoded: DataFrame, landed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Films that arrive in messages but have no document landed or stored yet.

    Per such film id: how many decoded messages carry it and when it was
    first and last seen. Messages are counted per partition before the
    shuffle, so a film sent very often adds one row per map task.
    """
    known = landed.select("id").unionByName(snapshot.select("id")).distinct()
    per_film = decoded.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return per_film.join(known, "id", "left_anti").orderBy("id")
