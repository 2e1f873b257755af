"""Rebuilding a lost film collection from its backup and the message topic.

The backup's documents are published as messages again, everything the topic
then holds is landed in a new collection, and the charts are drawn from that.
Topic and collection are folders of files in formats of the caller's choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.operators import charts as C
from cinelens.operators import messages as M
from cinelens.schemas import FILM_SCHEMA, MESSAGE_SCHEMA
from cinelens.session import run_folder
from cinelens.sources.sinks import latest_version, read_table_or_empty, versions, write_table
from cinelens.sources.streams import subscribe_films
from cinelens.sources.tables import read_films
from cinelens.streaming.landing import messages_of, start_landing
from cinelens.streaming.runner import RUN_TO_END, message_columns
from cinelens.streaming.upserts import SNAPSHOT

BACKUP_TOPIC = "film_backup"


def republish(films: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Publish every document once as a keyless message; returns the folder that holds them.

    An attempt that stopped half way has no ``_SUCCESS`` marker: it is never
    read, and the next one starts anew beside it.
    """
    done = latest_version(films.sparkSession, path)
    if done is None:
        done = max(versions(films.sparkSession, path, unfinished=True), default=-1) + 1
        messages = M.encode_films(films).select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit(BACKUP_TOPIC).alias("topic"),
            F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
        write_table(messages.select(*MESSAGE_SCHEMA.fieldNames()), f"{path}/version={done}",
                    fmt=fmt, mode="error", options=options)
    return f"{path}/version={done}"


def rebuild_collection(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topic_format: str = "parquet",
    topic_options: dict[str, str] | None = None,
    collection_format: str = "json",
    collection_options: dict[str, str] | None = None,
) -> DataFrame:
    """Charts over a collection rebuilt from the stored snapshot and the message stream.

    Every snapshot document and every decodable message lands once in
    ``<output>/films``, duplicates included; what does not decode goes to
    ``<output>/rejects``. A rerun with the same ``output`` goes on where a
    stopped one was.
    """
    output = output or run_folder(spark, "rebuild_collection")
    backup = republish(read_films(spark, folder, SNAPSHOT), f"{output}/topic", topic_format, topic_options)
    republished = message_columns(subscribe_films(spark, backup, fmt=topic_format, options=topic_options))
    start_landing(messages_of(spark, folder).unionByName(republished), output, trigger=RUN_TO_END,
                  fmt=collection_format, options=collection_options)
    landed = read_table_or_empty(spark, f"{output}/films", FILM_SCHEMA, collection_format, collection_options)
    return C.chart_series(landed)
