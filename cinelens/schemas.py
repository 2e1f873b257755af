"""Explicit schemas for every table the catalogue reads or writes.

The film document schema is used end to end: to read the landed
collection, to decode message payloads and to conform inferred JSON.
All fields are nullable, because every field of a film document may be
missing or null in the source.
"""

from __future__ import annotations

from pyspark.sql import types as T

_GENRE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

_COLLECTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("backdrop_path", T.StringType()),
])

_COMPANY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("logo_path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("origin_country", T.StringType()),
])

_COUNTRY = T.StructType([
    T.StructField("iso_3166_1", T.StringType()),
    T.StructField("name", T.StringType()),
])

_SPOKEN_LANGUAGE = T.StructType([
    T.StructField("english_name", T.StringType()),
    T.StructField("iso_639_1", T.StringType()),
    T.StructField("name", T.StringType()),
])

# One film detail document, in stored column order.
FILM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("adult", T.BooleanType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("belongs_to_collection", _COLLECTION),
    T.StructField("budget", T.LongType()),
    T.StructField("genres", T.ArrayType(_GENRE)),
    T.StructField("homepage", T.StringType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("production_companies", T.ArrayType(_COMPANY)),
    T.StructField("production_countries", T.ArrayType(_COUNTRY)),
    T.StructField("release_date", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("spoken_languages", T.ArrayType(_SPOKEN_LANGUAGE)),
    T.StructField("status", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
])

FILM_FIELDS: list[str] = FILM_SCHEMA.fieldNames()

# One entry of a listing page, as the listing API returns it.
LISTING_RESULT_SCHEMA = T.StructType([
    T.StructField("adult", T.BooleanType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
    T.StructField("id", T.IntegerType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.IntegerType()),
])

LISTING_RESULT_FIELDS: list[str] = LISTING_RESULT_SCHEMA.fieldNames()

# One stored listing page of a popularity crawl.
LISTING_PAGE_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("results", T.ArrayType(LISTING_RESULT_SCHEMA)),
    T.StructField("total_pages", T.IntegerType()),
    T.StructField("total_results", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The columns of a message-bus record, as Spark's Kafka source exposes them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Where a record sits in the message stream; orders versions of a film.
COORDINATES: list[str] = ["topic", "partition", "offset", "timestamp"]

# Order of a film's versions: later timestamp wins, then topic, partition, offset.
VERSION_ORDER: list[str] = ["timestamp", "topic", "partition", "offset"]

# Which collection each topic lands in, and how its document ids are made.
TOPIC_ROUTE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("id_strategy", T.StringType()),
])

# One bar of a chart: the long-form table every chart is written as.
CHART_SCHEMA = T.StructType([
    T.StructField("chart", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("x", T.StringType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("label", T.StringType()),
])

CHART_FIELDS: list[str] = CHART_SCHEMA.fieldNames()

# A decoded film message: the document followed by its coordinates.
DECODED_SCHEMA = T.StructType(FILM_SCHEMA.fields + [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

_COORDINATE_FIELDS = DECODED_SCHEMA.fields[len(FILM_FIELDS):]

# A change event: the operation, the message that caused it and the new document.
EVENT_SCHEMA = T.StructType([T.StructField("op", T.StringType())] + _COORDINATE_FIELDS + FILM_SCHEMA.fields)

# A routed landed document: its collection, document id and id strategy, then the record.
ROUTED_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("id_strategy", T.StringType()),
] + _COORDINATE_FIELDS + FILM_SCHEMA.fields)
