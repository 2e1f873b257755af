"""Sinks: tables, chart series, published messages and versioned snapshots.

Every writer here is safe to re-run. Batch outputs overwrite their own
path; per-micro-batch outputs go to a partition named after the batch id
and overwrite only that partition, so a micro-batch replayed after a
failure replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    mode: str = "overwrite",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as a table at ``path``, optionally partitioned."""
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_reports(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Persist chart bars as one table partitioned by chart.

    Each chart lands in its own folder (``chart=1_1``, ``chart=2``, ...),
    so a dashboard reads one chart without scanning the others.
    """
    write_table(df, path, partition_by=("chart",), fmt=fmt)


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Add one micro-batch's rows to the table at ``path``, idempotently.

    Rows are written under ``batch_id=<n>`` (inside any other partition
    columns) with dynamic partition overwrite, so replaying batch ``n``
    replaces what an interrupted attempt of it wrote.
    """
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    replace_partitions(rows, path, (*partition_by, "batch_id"), fmt, options)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to the table at ``path`` in place of the partitions it has rows for."""
    write_table(df, path, partition_by, fmt, options={**(options or {}), "partitionOverwriteMode": "dynamic"})


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """The highest fully written version under ``path`` (optionally below ``below``), or None.

    A version counts only once its ``_SUCCESS`` marker exists, so a
    version whose writer died half way is never read.
    """
    return max((n for n in versions(spark, path) if below is None or n < below), default=None)


def versions(spark: SparkSession, path: str, unfinished: bool = False) -> list[int]:
    """The fully written versions under ``path``, or all that were begun."""
    jvm, hpath, fs = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    folders = [s.getPath() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("version=")]
    return [int(f.getName().split("=", 1)[1]) for f in folders
            if unfinished or fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]


def write_version(df: DataFrame, path: str, version: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as version ``version`` of the versioned table at ``path``.

    Versions are separate folders, so readers of an older version are
    never disturbed, and rewriting a version (after a replay) is safe.
    """
    write_table(df, f"{path.rstrip('/')}/version={version}", partition_by=partition_by)


def drop_version(spark: SparkSession, path: str, version: int) -> None:
    """Delete one version folder of a versioned table.

    Callers only drop versions they wrote themselves earlier in the same
    run, once a newer version is complete.
    """
    jvm, hpath, fs = _hadoop_fs(spark, path)
    folder = jvm.org.apache.hadoop.fs.Path(hpath, f"version={version}")
    if fs.exists(folder):
        fs.delete(folder, True)


def read_versioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    version: int | None = None,
) -> DataFrame | None:
    """Read one version (the latest by default) of a versioned table."""
    if version is None:
        version = latest_version(spark, path)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/version={version}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several part files."""
    _, hpath, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    _, hpath, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def read_table_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The table at ``path`` restricted to ``schema``'s columns, or an empty frame if none was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt).options(**(options or {}))
    return reader.load(path).select(*schema.fieldNames())


def read_published(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Everything that finished runs of ``publish_films`` wrote under ``path``."""
    runs = [f"{path.rstrip('/')}/version={n}" for n in versions(spark, path)]
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).format(fmt).load(runs).select(*schema.fieldNames())


def publish_films(
    df: DataFrame,
    path: str,
    entry_key: Sequence[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Publish rows as keyless messages (a NULL ``key`` and a JSON ``value``).

    To a message folder (``fmt="parquet"`` or ``"json"``) publication is
    exactly-once per ``entry_key``: each run writes a ``version=<n>`` folder
    of its own, without the entries that earlier runs published. Only
    folders with a ``_SUCCESS`` marker count (see ``read_published``), so
    a run that stops half way has published nothing and the next one does
    it all. The check reads only the entry-key columns, never the values.
    ``partition_by`` (columns of ``entry_key``, such as the crawl)
    partitions the folder for its readers. Messages also get a topic, partition,
    offset and timestamp, so they can be consumed like a topic's.

    With ``fmt="kafka"`` rows go to the topic named in ``options``; the
    Kafka sink is at-least-once, so consumers de-duplicate on the entry key.
    """
    out = df.withColumn("key", F.lit(None).cast("binary"))
    if fmt == "kafka":
        out.select("key", "value").write.format("kafka").options(**(options or {})).save()
        return
    spark = df.sparkSession
    published = read_published(spark, path, out.schema, fmt).select(*entry_key)
    run = max(versions(spark, path, unfinished=True), default=-1) + 1
    # The coordinates that a broker would give: a run is a partition of the topic.
    out = out.join(published, list(entry_key), "left_anti").select(
        "*", F.lit(path.rstrip("/").rsplit("/", 1)[-1]).alias("topic"), F.lit(run).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    write_table(out, f"{path.rstrip('/')}/version={run}", partition_by, fmt, mode="error")
