"""Ingest queries: listing crawls, message decoding, routing and document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from cinelens.operators import listing as L
from cinelens.operators import messages as M
from cinelens.schemas import ROUTED_SCHEMA
from cinelens.session import run_folder
from cinelens.sources.inferred import read_films_inferred as read_inferred
from cinelens.sources.sinks import publish_films, read_published, write_table
from cinelens.sources.tables import (
    read_films,
    read_listing,
    read_messages,
    read_topic_routes,
)


def flatten_listing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing entry: crawl, page, 1-based position and the entry's fields."""
    return L.flatten_listing(read_listing(spark, folder))


def enrich_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing entry joined to every stored document of its film."""
    return L.enrich_listing(read_listing(spark, folder), read_films(spark, folder))


def missing_details(spark: SparkSession, folder: str) -> DataFrame:
    """Listing entries whose film has no stored document."""
    return L.missing_details(read_listing(spark, folder), read_films(spark, folder))


def listing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl: pages, failed pages, entries, distinct films and entries without a document."""
    return L.listing_coverage(read_listing(spark, folder), read_films(spark, folder))


def most_popular(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 most popular distinct films, ranked."""
    return L.most_popular(read_films(spark, folder))


def encode_films(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document as a bare JSON message value."""
    return M.encode_films(read_films(spark, folder))


def decode_films(spark: SparkSession, folder: str) -> DataFrame:
    """Typed film rows with message coordinates, for every record that decodes."""
    return M.decode_films(read_messages(spark, folder))


def film_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records that do not decode, with coordinates and raw bytes."""
    return M.film_rejects(read_messages(spark, folder))


def decode_quality_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, decoded, rejected, partial documents, NULL keys, offsets."""
    return M.decode_quality_by_topic(read_messages(spark, folder))


def assign_document_id(spark: SparkSession, folder: str) -> DataFrame:
    """Document id of every decoded record, by its topic's id strategy."""
    decoded = M.decode_films(read_messages(spark, folder))
    return M.assign_document_id(decoded, read_topic_routes(spark, folder))


def route_by_topic(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Route decoded messages to collections, writing each collection to its own folder.

    The documents land under ``<output>/collection=<name>/``; the result
    lists where each record went.
    """
    output = output or run_folder(spark, "route_by_topic")
    decoded = M.decode_films(read_messages(spark, folder))
    routes = read_topic_routes(spark, folder)
    write_table(M.land_routed(decoded, routes), output, partition_by=("collection",))
    landed = spark.read.schema(ROUTED_SCHEMA).parquet(output)
    return landed.select("collection", "topic", "partition", "offset", "id")


def read_films_inferred(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Read the message payloads as JSON documents with an inferred schema, conformed by name.

    Only values that are one complete JSON object are kept; they are
    written as JSON lines and read back by Spark's JSON source, which
    infers their schema.
    """
    output = output or run_folder(spark, "read_films_inferred")
    M.json_objects(read_messages(spark, folder)).write.mode("overwrite").text(output)
    return read_inferred(spark, output)


# A published film message with the listing entry it was collected for.
PUBLISHED_SCHEMA = StructType([
    StructField("crawl_id", LongType()),
    StructField("page", IntegerType()),
    StructField("position", IntegerType()),
    StructField("id", LongType()),
    StructField("value", BinaryType()),
    StructField("key", BinaryType()),
])


def publish_listed_films(spark: SparkSession, folder: str, fmt: str, options: dict[str, str]) -> None:
    """Publish the documents of listing pages 1-500 to the topic that ``options`` name."""
    publish_films(_listed_documents(spark, folder), "", _ENTRY_KEY, fmt=fmt, options=options)


_ENTRY_KEY = ["crawl_id", "page", "position"]


def _listed_documents(spark: SparkSession, folder: str) -> DataFrame:
    entries = L.listing_entries(read_listing(spark, folder), max_page=L.MAX_PAGES)
    return entries.join(read_films(spark, folder), "id", "inner").select(
        *_ENTRY_KEY, "id", M.encode_film_value().alias("value"))


def collect_films(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Collection job: walk listing pages 1-500, fetch each film's documents, publish them.

    Each listing entry matched to a stored document becomes one keyless
    JSON message in ``<output>/messages``, partitioned by crawl
    (published at most once per entry across reruns); entries with no
    document go to
    ``<output>/missing_details``. Returns the published messages.
    """
    output = output or run_folder(spark, "collect_films")
    pages = read_listing(spark, folder)
    films = read_films(spark, folder)
    publish_films(_listed_documents(spark, folder), f"{output}/messages", _ENTRY_KEY, partition_by=("crawl_id",))
    write_table(L.missing_details(pages, films, max_page=L.MAX_PAGES), f"{output}/missing_details")
    published = read_published(spark, f"{output}/messages", PUBLISHED_SCHEMA)
    return published.select(*_ENTRY_KEY, "id", "value")


def redelivery_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, distinct records and redelivered copies."""
    return M.redelivery_by_topic(read_messages(spark, folder))


def late_messages_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records arriving later than a record before them, and by how much."""
    return M.late_messages_by_topic(read_messages(spark, folder))


def crawl_rank_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl: repeated entries, popularity inversions and listing-rank shifts."""
    return L.crawl_rank_stability(read_listing(spark, folder))


def ranking_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawl's popularity ranking with each film's previous rank, best rank and crawls listed."""
    return L.ranking_history(read_listing(spark, folder))


def resume_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages and film documents that every stored crawl still has to fetch."""
    return L.resume_crawl(read_listing(spark, folder), read_films(spark, folder))
