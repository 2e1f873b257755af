"""Streaming sources for the film message stream.

A message stream has the columns of Spark's Kafka source (see
``MESSAGE_SCHEMA``). In production it is a topic subscription; a folder of
Parquet or JSON files with the same columns stands in for a broker, and
the file source then picks up new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelens.schemas import MESSAGE_SCHEMA


def subscribe_films(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Open the film message stream.

    ``fmt="kafka"`` subscribes to a topic; pass the broker and topic in
    ``options`` (``kafka.bootstrap.servers``, ``subscribe``). For file
    formats ``path`` is the folder to watch and ``file_glob`` optionally
    restricts which files in it are messages. ``max_files_per_trigger``
    bounds how much one micro-batch takes in. ``schema`` is that of the files,
    should they hold something else than messages.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if path is None:
        return reader.load()
    reader = reader.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
