"""How long after its listing page was fetched each listed film's message was sent.

Pages and messages are read as one stream. Each micro-batch looks for the
messages of its new listing entries among all that were sent, and for older
entries among its new messages only. What it finds is added to a table, where
the earliest message of an entry counts, so that late pages and messages
correct earlier answers, however late they come.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelens.operators.history import versions_in_force
from cinelens.operators.messages import decode_films
from cinelens.session import run_folder
from cinelens.sources.sinks import append_batch, read_table_or_empty
from cinelens.streaming.history import UTC_DAY
from cinelens.streaming.landing import messages_of, pages_of
from cinelens.streaming.runner import RUN_TO_END, run_stream

# The topic keeps its messages this long.
DAYS = 7

_ENTRY = ["crawl_id", "page", "position", "id"]
_ARRIVALS = T.StructType([
    T.StructField("crawl_id", T.LongType()), T.StructField("page", T.IntegerType()), T.StructField("position", T.IntegerType()),
    T.StructField("id", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType()),
])
_DELAYS = T.StructType([*_ARRIVALS, T.StructField("sent_at", T.TimestampType())])


def entries_and_messages(pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Listing entries with the time of their fetch, and the ids and times of decoded messages, which have no page."""
    entries = pages.select("crawl_id", "page", F.col("fetched_at").alias("timestamp"), F.posexplode("results.id").alias("place", "id"))
    entries = entries.where("id is not null").select("crawl_id", "page", (F.col("place") + 1).alias("position"), F.col("id").cast("long").alias("id"), "timestamp")
    sent = decode_films(messages).where("id is not null").select("id", "timestamp")
    return entries.unionByName(sent, allowMissingColumns=True).withColumn("day", F.expr(UTC_DAY))


def _mirrored(time: str) -> Column:
    """Time run backwards, so that the first message after a fetch is the last one before it."""
    return F.timestamp_micros(-F.unix_micros(time))


def first_sent(entries: DataFrame, messages: DataFrame) -> DataFrame:
    """Add to every entry ``found``, when the first message with its ``id`` was sent in the days from its ``timestamp`` on."""
    sent = messages.select("id", F.struct(_mirrored("timestamp").alias("timestamp")).alias("version")).distinct()
    found = versions_in_force(entries.withColumn("at", _mirrored("timestamp")), sent).withColumn("found", _mirrored("version.timestamp"))
    in_time = F.unix_micros("found") - F.unix_micros("timestamp") <= DAYS * 86_400_000_000
    return found.withColumn("found", F.when(in_time, F.col("found"))).drop("at", "version")


def start_message_delays(pages: DataFrame, messages: DataFrame, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table under ``<output>/delays`` current as pages and messages arrive."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_batch(batch, f"{output}/arrivals", batch_id, partition_by=("day",))
        # A replayed batch must not see what came after it.
        arrivals = read_table_or_empty(spark, f"{output}/arrivals", _ARRIVALS).where(F.col("batch_id") <= batch_id)
        new = arrivals.where(F.col("batch_id") == batch_id)
        # Days are folders, so that only those within reach of the batch are read.
        days = new.select("day", F.isnotnull("crawl_id").alias("listed")).distinct().collect()
        after = {row.day + timedelta(n) for row in days if row.listed for n in range(DAYS + 1)}
        before = {row.day - timedelta(n) for row in days if not row.listed for n in range(DAYS + 1)}
        sent = arrivals.where("crawl_id is null").where(F.col("day").isin(after))
        added = first_sent(new.where("crawl_id is not null").drop("batch_id"), sent).withColumnRenamed("found", "sent_at")
        known = _earliest(read_table_or_empty(spark, f"{output}/delays", _DELAYS).where(F.col("batch_id") < batch_id).where(F.col("day").isin(before)))
        earlier = first_sent(known, new.where("crawl_id is null")).where("found < coalesce(sent_at, found + interval 1 second)")
        append_batch(added.unionByName(earlier.drop("sent_at").withColumnRenamed("found", "sent_at")), f"{output}/delays", batch_id, ("day",))

    return run_stream(entries_and_messages(pages, messages), update, f"{output}/_checkpoint", trigger=trigger)


def _earliest(delays: DataFrame) -> DataFrame:
    return delays.groupBy(*_ENTRY, "timestamp", "day").agg(F.min("sent_at").alias("sent_at"))


def read_message_delays(spark: SparkSession, output: str) -> DataFrame:
    """Every entry once, with ``sent_at`` and ``delay_seconds``; both are NULL where no message came within the days."""
    delay = (F.unix_micros("sent_at") - F.unix_micros("timestamp")) / 1_000_000
    return _earliest(read_table_or_empty(spark, f"{output}/delays", _DELAYS)).select(*_ENTRY, "sent_at", delay.alias("delay_seconds"))


def listing_to_message_delay(spark: SparkSession, folder: str, output: str | None = None,
                             pages: DataFrame | None = None, messages: DataFrame | None = None) -> DataFrame:
    """The delay of every listing entry, over the folder's whole streams of pages and messages."""
    output = output or run_folder(spark, "listing_to_message_delay")
    pages = pages if pages is not None else pages_of(spark, folder)
    start_message_delays(pages, messages if messages is not None else messages_of(spark, folder), output, trigger=RUN_TO_END)
    return read_message_delays(spark, output)
