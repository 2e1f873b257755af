"""Daily popularity series of every film, kept current from the message stream.

Each micro-batch stores its records' measures by day and rebuilds the days it
touches, so a late record corrects the day it belongs to, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from cinelens.operators import messages as M
from cinelens.schemas import COORDINATES, DECODED_SCHEMA, VERSION_ORDER
from cinelens.session import run_folder
from cinelens.sources.sinks import append_batch, read_table_or_empty, replace_partitions
from cinelens.streaming.landing import messages_of
from cinelens.streaming.runner import RUN_TO_END, run_stream

MEASURES = ["popularity", "vote_average", "vote_count"]
_KEY = [DECODED_SCHEMA["id"], StructField("day", DateType())]
_VALUES = [DECODED_SCHEMA[m] for m in MEASURES]
_SERIES = StructType([*_KEY, StructField("n_updates", LongType()), *_VALUES])
_UPDATES = StructType([*_KEY, *_VALUES, *[DECODED_SCHEMA[c] for c in COORDINATES], StructField("batch_id", LongType())])

# The date in UTC, whatever the session's time zone.
UTC_DAY = "date_from_unix_date(cast(floor(unix_seconds(timestamp) / 86400) as int))"


def daily_series(updates: DataFrame) -> DataFrame:
    """Per film and day: its distinct records, and the measures of the latest one.

    Copies of a record are merged first, so a film with very many records is
    spread over many tasks until one row per map task is left.
    """
    records = updates.groupBy("id", "day", *COORDINATES).agg(*[F.first(m).alias(m) for m in MEASURES])
    latest = F.max_by(F.struct(*MEASURES), F.struct(*VERSION_ORDER))
    days = records.groupBy("id", "day").agg(F.count(F.lit(1)).alias("n_updates"), latest.alias("latest"))
    return days.select("id", "day", "n_updates", "latest.*")


def start_popularity_history(stream: DataFrame, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily series under ``<output>/series`` current as messages arrive."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = M.decode_films(batch).where(F.col("id").isNotNull()).select("id", F.expr(UTC_DAY).alias("day"), *MEASURES, *COORDINATES)
        append_batch(new, f"{output}/updates", batch_id, partition_by=("day",))
        # A replayed batch must not see records that came after it.
        updates = read_table_or_empty(spark, f"{output}/updates", _UPDATES).where(F.col("batch_id") <= batch_id)
        # One value per day of the batch; it lets the scan skip all other days.
        days = [row.day for row in updates.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if days:
            replace_partitions(daily_series(updates.where(F.col("day").isin(days))), f"{output}/series", ("day",))

    return run_stream(stream, update, f"{output}/_checkpoint", trigger=trigger)


def read_popularity_history(spark: SparkSession, output: str) -> DataFrame:
    """The series with each film's change in popularity since its row before."""
    before = F.lag("popularity").over(Window.partitionBy("id").orderBy("day"))
    return read_table_or_empty(spark, f"{output}/series", _SERIES).withColumn("popularity_change", F.col("popularity") - before)


def popularity_history(spark: SparkSession, folder: str, output: str | None = None,
                       stream: DataFrame | None = None) -> DataFrame:
    """Popularity and votes of every film by day, over the folder's whole message stream."""
    output = output or run_folder(spark, "popularity_history")
    start_popularity_history(stream if stream is not None else messages_of(spark, folder), output, trigger=RUN_TO_END)
    return read_popularity_history(spark, output)
