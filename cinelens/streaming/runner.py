"""Running a micro-batch job to completion or continuously.

Every streaming job here writes through ``foreachBatch`` into outputs
keyed by the batch id (see ``cinelens.sources.sinks``), and keeps its
source offsets and any aggregation state in a checkpoint folder. Spark
replays an interrupted batch with the same id and the same data, and the
batch's writes replace the interrupted attempt's, so a restart neither
skips nor repeats a record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cinelens.schemas import MESSAGE_SCHEMA

BatchFunction = Callable[[DataFrame, int], None]

# Process everything available now, then stop.
RUN_TO_END = {"availableNow": True}


def run_stream(
    stream: DataFrame,
    batch_fn: BatchFunction,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``batch_fn`` per micro-batch.

    The default trigger processes everything available and stops (the
    call then returns once the query has finished); pass for example
    ``{"processingTime": "1 minute"}`` to keep the job running.
    """
    trigger = trigger or RUN_TO_END
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def message_columns(stream: DataFrame) -> DataFrame:
    """Keep exactly the message-bus columns (the Kafka source adds more)."""
    return stream.select(*MESSAGE_SCHEMA.fieldNames())
