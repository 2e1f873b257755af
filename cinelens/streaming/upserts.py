"""Streaming upserts: the film collection kept current by id, and its change stream.

The collection is a versioned table: micro-batch ``n`` reads version
``n-1`` (the stored snapshot before the first batch), applies the
batch's decoded messages by film id and writes version ``n`` to its own
folder, so the version being read is never overwritten and a replayed
batch rewrites only its own version. Every stored row keeps the
coordinates of the message that wrote it, so a record older than the
stored version, arriving in a later batch, does not replace it.

Rewriting the whole collection per batch is the price of plain Parquet;
a table format with ``MERGE`` (Delta Lake, Apache Iceberg) would
rewrite only the files holding changed ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructType

from cinelens.operators import collection as K
from cinelens.operators import messages as M
from cinelens.schemas import DECODED_SCHEMA, EVENT_SCHEMA, FILM_FIELDS
from cinelens.session import run_folder
from cinelens.sources.sinks import (
    append_batch,
    drop_version,
    latest_version,
    read_table_or_empty,
    read_versioned,
    write_version,
)
from cinelens.sources.tables import read_films
from cinelens.streaming.landing import messages_of
from cinelens.streaming.runner import RUN_TO_END, run_stream

SNAPSHOT = "film_snapshot"


def unversioned(snapshot: DataFrame) -> DataFrame:
    """A stored snapshot with empty message coordinates: every message is newer."""
    coords = DECODED_SCHEMA.fields[len(FILM_FIELDS):]
    return snapshot.select(*FILM_FIELDS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in coords])


def stored_collection(spark: SparkSession, path: str, base: DataFrame, below: int | None = None) -> DataFrame:
    """The latest collection version under ``path`` (below ``below``), else ``base``."""
    current = read_versioned(spark, path, DECODED_SCHEMA, latest_version(spark, path, below))
    return current if current is not None else base


def append_events(stored: DataFrame, base: DataFrame, decoded: DataFrame, output: str, batch_id: int) -> None:
    """Append one micro-batch's change events, and corrections where records arrived late.

    Films whose new records all follow their stored version are walked from
    there. For the others the earlier records are read again, and whatever the
    late ones change is written as rows that replace the events of before.
    """
    spark = decoded.sparkSession
    late = K.late_films(stored, decoded).persist()
    try:
        events = K.change_events(stored, decoded.join(late, "id", "left_anti")).withColumn("revises", F.lit(False))
        if not late.isEmpty():
            records = read_table_or_empty(spark, f"{output}/records", StructType([*DECODED_SCHEMA.fields]).add("batch_id", LongType()))
            known = records.where(F.col("batch_id") < batch_id).drop("batch_id").join(late, "id", "left_semi")
            revised = K.revised_events(base, known, decoded.join(late, "id", "left_semi"))
            events = events.unionByName(revised.withColumn("revises", F.lit(True)))
        append_batch(events, f"{output}/events", batch_id)
    finally:
        late.unpersist()
    append_batch(decoded, f"{output}/records", batch_id)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The change events under ``path``, each as its last correction left it."""
    schema = StructType([*EVENT_SCHEMA.fields]).add("revises", BooleanType()).add("batch_id", LongType())
    events = read_table_or_empty(spark, path, schema)
    record = ["topic", "partition", "offset"]
    revised = events.where("revises").groupBy(*record).agg(F.max("batch_id").alias("revised_in"))
    return (
        events.join(revised, record, "left")
        .where("op is not null and (revised_in is null or batch_id >= revised_in)")
        .select(*EVENT_SCHEMA.fieldNames())
    )


def start_upserts(
    spark: SparkSession,
    stream: DataFrame,
    snapshot: DataFrame,
    output: str,
    events: bool = False,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
    keep_versions: int = 2,
) -> StreamingQuery:
    """Keep ``<output>/collection`` current by id as messages arrive.

    Each micro-batch writes a new collection version; undecodable records
    go to ``<output>/rejects``. With ``events=True`` every applied record
    that changes its film's document is appended to ``<output>/events``
    (see ``read_events``), and all applied records to ``<output>/records``.
    ``after_batch``, if given, is called with each new collection version
    and the batch id. Of the versions this run writes, the newest
    ``keep_versions`` are kept and older ones deleted once superseded;
    versions left by earlier runs are never touched.
    """
    base = unversioned(snapshot)
    collection_path = f"{output}/collection"
    written: list[int] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = stored_collection(spark, collection_path, base, below=batch_id)
        marked = M.mark_decoded(batch).persist()
        try:
            decoded = M.decode_films(marked)
            if events:
                append_events(stored, base, decoded, output, batch_id)
            write_version(K.upsert_by_id(stored, decoded), collection_path, batch_id)
            append_batch(M.film_rejects(marked), f"{output}/rejects", batch_id)
        finally:
            marked.unpersist()
        if after_batch is not None:
            after_batch(read_versioned(spark, collection_path, DECODED_SCHEMA, batch_id), batch_id)
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > max(keep_versions, 1):
            drop_version(spark, collection_path, written.pop(0))

    return run_stream(stream, apply, f"{output}/_checkpoint", trigger=trigger)


def stream_upsert_films(spark: SparkSession, folder: str, output: str | None = None,
                        stream: DataFrame | None = None) -> DataFrame:
    """The stored snapshot kept current by the folder's message stream; returns the latest version."""
    output = output or run_folder(spark, "stream_upsert_films")
    snapshot = read_films(spark, folder, SNAPSHOT)
    start_upserts(spark, stream if stream is not None else messages_of(spark, folder), snapshot, output,
                  trigger=RUN_TO_END)
    return stored_collection(spark, f"{output}/collection", unversioned(snapshot))


def stream_change_events(spark: SparkSession, folder: str, output: str | None = None,
                         stream: DataFrame | None = None) -> DataFrame:
    """One change event per applied message that changes a film's document; returns the event table.

    Runs the streaming upsert and, per micro-batch, walks each film's new
    records in version order from its stored document. Where micro-batches
    are cut, and in which order records arrive, makes no difference.
    """
    output = output or run_folder(spark, "stream_change_events")
    snapshot = read_films(spark, folder, SNAPSHOT)
    start_upserts(spark, stream if stream is not None else messages_of(spark, folder), snapshot, output,
                  events=True, trigger=RUN_TO_END)
    return read_events(spark, f"{output}/events")
