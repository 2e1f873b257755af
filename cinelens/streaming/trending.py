"""The films whose popularity rose most in the week up to each day, kept current from the message stream.

Each micro-batch stores the first and last record of every film and day that
it holds. They merge in any order, and repeats change nothing, so late and
redelivered records need no special care: the lists of the week from their day
on are simply made anew.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelens.operators.listing import PAGE_SIZE
from cinelens.operators.messages import decode_films
from cinelens.schemas import DECODED_SCHEMA, VERSION_ORDER
from cinelens.session import run_folder
from cinelens.sources.sinks import append_batch, read_table_or_empty, replace_partitions
from cinelens.streaming.history import UTC_DAY
from cinelens.streaming.landing import messages_of
from cinelens.streaming.runner import RUN_TO_END, run_stream

DAYS = 7

_RECORD = T.StructType([DECODED_SCHEMA[c] for c in (*VERSION_ORDER, "popularity")])
_DAY = T.StructField("day", T.DateType())
_ENDS = T.StructType([DECODED_SCHEMA["id"], _DAY]).add("first", _RECORD).add("last", _RECORD).add("batch_id", T.LongType())
_LISTS = T.StructType([_DAY]).add("rank", T.IntegerType()).add("id", T.LongType()).add("popularity", T.DoubleType()).add("gain", T.DoubleType())


def first_and_last(records: DataFrame) -> DataFrame:
    """The first and last record of every film and day, from decoded messages."""
    record = F.struct(*VERSION_ORDER, "popularity")
    return (
        records.where("id is not null and popularity is not null")
        .groupBy("id", F.expr(UTC_DAY).alias("day")).agg(F.min(record).alias("first"), F.max(record).alias("last"))
    )


def weekly_risers(ends: DataFrame, days: list[date], n: int = PAGE_SIZE) -> DataFrame:
    """The lists of ``days``: the ``n`` films that rose most since the first record of the week.

    ``ends`` comes from :func:`first_and_last`, in any number of parts.
    """
    week = F.explode(F.expr(f"sequence(day, date_add(day, {DAYS - 1}))"))
    films = (
        ends.select("id", "first", "last", week.alias("day")).where(F.col("day").isin(days))
        .groupBy("day", "id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("day", "id", "last.popularity", (F.col("last.popularity") - F.col("first.popularity")).alias("gain"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), "id"))
    return films.where("gain > 0").withColumn("rank", rank).where(F.col("rank") <= n).select("day", "rank", "id", "popularity", "gain")


def start_trending_films(stream: DataFrame, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the lists under ``<output>/lists`` current as messages arrive."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_batch(first_and_last(decode_films(batch)), f"{output}/ends", batch_id, partition_by=("day",))
        ends = read_table_or_empty(spark, f"{output}/ends", _ENDS).where(F.col("batch_id") <= batch_id)
        # Days are folders, so both lists of days are short and cost no scan of the records.
        known = {row.day for row in ends.select("day").distinct().collect()}
        touched = {row.day for row in ends.where(F.col("batch_id") == batch_id).select("day").distinct().collect()}
        changed = sorted({day + timedelta(n) for day in touched for n in range(DAYS)} & known)
        if changed:
            read = sorted({day - timedelta(n) for day in changed for n in range(DAYS)} & known)
            lists = weekly_risers(ends.where(F.col("day").isin(read)), changed)
            # A row without a rank stands for each day, so that a list that is now empty replaces the old one.
            marks = spark.createDataFrame([(day,) for day in changed], "day date")
            replace_partitions(lists.unionByName(marks, allowMissingColumns=True), f"{output}/lists", ("day",))

    return run_stream(stream, update, f"{output}/_checkpoint", trigger=trigger)


def read_trending_films(spark: SparkSession, output: str) -> DataFrame:
    """The lists as they stand: ``day``, ``rank``, ``id``, ``popularity`` and ``gain``."""
    return read_table_or_empty(spark, f"{output}/lists", _LISTS).where("rank is not null").select("day", "rank", "id", "popularity", "gain")


def trending_films(spark: SparkSession, folder: str, output: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """The weekly risers of every day, over the folder's whole message stream."""
    output = output or run_folder(spark, "trending_films")
    start_trending_films(stream if stream is not None else messages_of(spark, folder), output, trigger=RUN_TO_END)
    return read_trending_films(spark, output)
