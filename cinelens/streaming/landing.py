"""Landing jobs: the message stream appended to the film collection.

``start_landing`` decodes every record and appends the decoded
documents to the collection, duplicates included, and the undecodable
records to a reject table. Given the topic routes, it lands each topic
into its routed collection with a document id instead, as a routed
sink does. Each micro-batch's outputs are keyed by its batch id, so a
replayed batch replaces its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinelens.operators import messages as M
from cinelens.schemas import DECODED_SCHEMA, LISTING_PAGE_SCHEMA, ROUTED_SCHEMA
from cinelens.session import run_folder
from cinelens.sources.sinks import append_batch, is_folder, read_table_or_empty
from cinelens.sources.streams import subscribe_films
from cinelens.sources.tables import FILE_FORMATS, read_topic_routes
from cinelens.streaming.runner import RUN_TO_END, message_columns, run_stream

MESSAGES = "film_messages"
FILES_PER_BATCH = 1000


def messages_of(spark: SparkSession, folder: str, table: str = MESSAGES, **kw) -> DataFrame:
    """The message table ``<folder>/<table>.parquet`` opened as a file stream.

    The table is one file or a folder of part files. A micro-batch takes in at
    most ``FILES_PER_BATCH`` files unless told otherwise. ``fmt`` and
    ``options`` name another file format, or a source such as ``kafka`` that
    needs no folder.
    """
    fmt = kw.pop("fmt", "parquet")
    if fmt not in FILE_FORMATS:
        return message_columns(subscribe_films(spark, fmt=fmt, **kw))
    return message_columns(_table_stream(spark, folder, table, fmt, **kw))


def pages_of(spark: SparkSession, folder: str, table: str = "listing_pages", fmt: str = "parquet") -> DataFrame:
    """The stored listing pages ``<folder>/<table>.<fmt>`` opened as a file stream."""
    return _table_stream(spark, folder, table, fmt, schema=LISTING_PAGE_SCHEMA)


def _table_stream(spark: SparkSession, folder: str, table: str, fmt: str, **kw) -> DataFrame:
    kw = {"max_files_per_trigger": FILES_PER_BATCH, **kw, "fmt": fmt}
    path = f"{folder.rstrip('/')}/{table}.{fmt}"
    if is_folder(spark, path):
        return subscribe_films(spark, path, **kw)
    return subscribe_films(spark, folder, file_glob=f"{table}.{fmt}", **kw)


def published_messages(spark: SparkSession, path: str) -> DataFrame:
    """What ``publish_films`` wrote under ``path``, opened as a stream that follows later runs."""
    options = {"recursiveFileLookup": "true"}  # runs and crawls are folders, not columns of a message
    return message_columns(subscribe_films(spark, path, options=options, max_files_per_trigger=FILES_PER_BATCH))


def start_landing(
    stream: DataFrame,
    output: str,
    routes: DataFrame | None = None,
    trigger: dict | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Land ``stream`` under ``output``, documents in file format ``fmt``.

    Without routes, decoded films go to ``<output>/films``; with routes,
    to ``<output>/collections/collection=<name>/`` with their document
    id and id strategy. Rejects go to ``<output>/rejects``.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        marked = M.mark_decoded(batch).persist()
        try:
            decoded = M.decode_films(marked)
            if routes is None:
                append_batch(decoded, f"{output}/films", batch_id, fmt=fmt, options=options)
            else:
                routed = M.land_routed(decoded, routes)
                append_batch(routed, f"{output}/collections", batch_id, ("collection",), fmt, options)
            append_batch(M.film_rejects(marked), f"{output}/rejects", batch_id)
        finally:
            marked.unpersist()

    return run_stream(stream, land, f"{output}/_checkpoint", trigger=trigger)


def land_films(spark: SparkSession, folder: str, output: str | None = None,
               stream: DataFrame | None = None) -> DataFrame:
    """Land every message of the folder's stream; returns the landed collection.

    The collection holds the 25 film fields plus each record's
    coordinates; nothing is de-duplicated.
    """
    output = output or run_folder(spark, "land_films")
    start_landing(stream if stream is not None else messages_of(spark, folder), output, trigger=RUN_TO_END)
    return read_table_or_empty(spark, f"{output}/films", DECODED_SCHEMA)


def land_routed_films(spark: SparkSession, folder: str, output: str | None = None,
                      stream: DataFrame | None = None) -> DataFrame:
    """Land each message in its topic's collection; returns every landed document.

    Topics without a route land in the default collection ``films``.
    """
    output = output or run_folder(spark, "land_routed_films")
    routes = read_topic_routes(spark, folder)
    start_landing(stream if stream is not None else messages_of(spark, folder), output,
                  routes=routes, trigger=RUN_TO_END)
    return read_table_or_empty(spark, f"{output}/collections", ROUTED_SCHEMA)
