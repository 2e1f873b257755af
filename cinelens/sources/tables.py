"""Batch scans of the catalogue's tables, always with an explicit schema.

Tables are read by name from a folder that holds one ``<name>.parquet``
per table. Parquet is the default storage, but any Spark data source
works: pass ``fmt`` and ``options`` (for example ``fmt="json"`` for a
document export, or ``fmt="mongodb"`` with connection options when the
MongoDB connector is on the classpath). Giving the schema up front skips
inference and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelens.schemas import (
    FILM_SCHEMA,
    LISTING_PAGE_SCHEMA,
    MESSAGE_SCHEMA,
    TOPIC_ROUTE_SCHEMA,
)

FILE_FORMATS = ("parquet", "json", "orc", "csv", "avro", "text")


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``folder`` with ``schema``.

    For file formats the path is ``<folder>/<name>.<fmt>``; for other
    sources (``mongodb``, ``jdbc``, ...) the options name the table and
    ``folder`` is ignored.
    """
    reader = spark.read.schema(schema).format(fmt).options(**(options or {}))
    if fmt in FILE_FORMATS:
        return reader.load(f"{folder.rstrip('/')}/{name}.{fmt}")
    return reader.load()


def read_films(spark: SparkSession, folder: str, name: str = "film_details", **kw) -> DataFrame:
    """The landed film collection (one row per landed document)."""
    return read_table(spark, folder, name, FILM_SCHEMA, **kw)


def read_listing(spark: SparkSession, folder: str, name: str = "listing_pages", **kw) -> DataFrame:
    """Stored listing pages of popularity crawls."""
    return read_table(spark, folder, name, LISTING_PAGE_SCHEMA, **kw)


def read_messages(spark: SparkSession, folder: str, name: str = "film_messages", **kw) -> DataFrame:
    """The raw film message stream, read as a bounded batch."""
    return read_table(spark, folder, name, MESSAGE_SCHEMA, **kw)


def read_topic_routes(spark: SparkSession, folder: str, name: str = "topic_routes", **kw) -> DataFrame:
    """Topic-to-collection routing table."""
    return read_table(spark, folder, name, TOPIC_ROUTE_SCHEMA, **kw)
