"""Live reports: every report and chart kept current as film messages arrive.

One streaming aggregation keeps ``report_statistics`` (sums and counts
per report group) as its state, in complete output mode: the state is
one row per group of any report, so it stays small however many
messages arrive, and the checkpointed state store makes a restart
neither lose nor double-count a record. After each micro-batch the
reports and charts are re-derived from the full statistics and written
as a new version, which readers pick up atomically.

``live_latest_chart_series`` instead keeps the de-duplicated collection
current (one latest document per film, see ``streaming.upserts``) and
redraws the charts from each new collection version, because replacing
a film's document has to withdraw its old contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelens.operators import charts as C
from cinelens.operators import messages as M
from cinelens.operators import statistics as S
from cinelens.schemas import CHART_FIELDS, CHART_SCHEMA
from cinelens.session import run_folder
from cinelens.sources.sinks import drop_version, latest_version, write_version
from cinelens.sources.tables import read_films
from cinelens.streaming.landing import messages_of
from cinelens.streaming.runner import RUN_TO_END, run_stream
from cinelens.streaming.upserts import SNAPSHOT, start_upserts

_ROW = "_row"


def _ordered(df: DataFrame) -> DataFrame:
    # Record the frame's order, so that a reader can restore it.
    return df.withColumn(_ROW, F.monotonically_increasing_id())


def read_ordered_version(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """The latest version of a small ordered result, in its written order."""
    version = latest_version(spark, path)
    if version is None:
        return None
    return spark.read.parquet(f"{path}/version={version}").orderBy(_ROW).select(*columns)


def live_statistics(decoded_stream: DataFrame, dims: tuple[str, ...] = S.DIMENSIONS) -> DataFrame:
    """The streaming aggregation the live reports are derived from."""
    return S.report_statistics(decoded_stream, dims)


def start_live_reports(
    stream: DataFrame,
    output: str,
    reports: tuple[str, ...] = S.REPORTS,
    charts: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``reports`` (and the chart series) current under ``output``.

    Each report is written to ``<output>/<report>/version=<batch>``, the
    charts to ``<output>/chart_series/version=<batch>/chart=<id>``.
    """
    # Charts need every dimension; reports alone keep state only for theirs.
    dims = S.DIMENSIONS if charts else tuple(d for d in S.DIMENSIONS
                                             if d in {S.REPORT_DIMENSIONS[r] for r in reports})
    stats = live_statistics(M.decode_films(stream), dims)

    written: list[int] = []

    def publish(batch_stats: DataFrame, batch_id: int) -> None:
        batch_stats = batch_stats.persist()
        try:
            for name in reports:
                write_version(_ordered(S.report_from_statistics(batch_stats, name)), f"{output}/{name}", batch_id)
            if charts:
                write_version(C.charts_from_statistics(batch_stats), f"{output}/chart_series", batch_id,
                              partition_by=("chart",))
        finally:
            batch_stats.unpersist()
        # Of the versions this run wrote, a reader may still hold the last but one.
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 2:
            superseded = written.pop(0)
            for name in (*reports, *(["chart_series"] if charts else [])):
                drop_version(batch_stats.sparkSession, f"{output}/{name}", superseded)

    return run_stream(stats, publish, f"{output}/_checkpoint", output_mode="complete", trigger=trigger)


def live_reports(
    spark: SparkSession,
    folder: str,
    reports: tuple[str, ...] = S.REPORTS,
    charts: bool = True,
    output: str | None = None,
    stream: DataFrame | None = None,
) -> str:
    """Run the live reports over the folder's message stream to its end; returns ``output``."""
    output = output or run_folder(spark, "live_reports")
    stream = stream if stream is not None else messages_of(spark, folder)
    start_live_reports(stream, output, reports, charts, trigger=RUN_TO_END)
    return output


def live_report(spark: SparkSession, folder: str, report: str, output: str | None = None) -> DataFrame:
    """One report kept current over the message stream; returns its latest version."""
    output = live_reports(spark, folder, (report,), charts=False, output=output)
    result = read_ordered_version(spark, f"{output}/{report}", _columns(spark, report))
    return result if result is not None else _empty_report(spark, report)


def _columns(spark: SparkSession, report: str) -> list[str]:
    return _empty_report(spark, report).columns


def _empty_report(spark: SparkSession, report: str) -> DataFrame:
    empty = spark.createDataFrame([], S.STATISTICS_SCHEMA)
    return S.report_from_statistics(empty, report)


def read_chart_versions(spark: SparkSession, path: str) -> DataFrame:
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], CHART_SCHEMA)
    return spark.read.schema(CHART_SCHEMA).parquet(f"{path}/version={version}").select(*CHART_FIELDS)


def live_chart_series(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The nine charts kept current over the message stream (every decoded record counts)."""
    output = live_reports(spark, folder, (), charts=True, output=output)
    return read_chart_versions(spark, f"{output}/chart_series")


def live_latest_chart_series(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The nine charts kept current over the de-duplicated collection.

    Each micro-batch upserts the collection into a new version and
    redraws the charts from it into ``<output>/chart_series``.
    """
    output = output or run_folder(spark, "live_latest_chart_series")

    def redraw(collection: DataFrame, batch_id: int) -> None:
        write_version(C.chart_series(collection), f"{output}/chart_series", batch_id,
                      partition_by=("chart",))

    snapshot = read_films(spark, folder, SNAPSHOT)
    start_upserts(spark, messages_of(spark, folder), snapshot, output, after_batch=redraw, trigger=RUN_TO_END)
    return read_chart_versions(spark, f"{output}/chart_series")


def live_language_stats(spark: SparkSession, folder: str) -> DataFrame:
    return live_report(spark, folder, "language_stats")


def live_decade_stats(spark: SparkSession, folder: str) -> DataFrame:
    return live_report(spark, folder, "decade_stats")


def live_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    return live_report(spark, folder, "genre_counts")


def live_genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return live_report(spark, folder, "genre_popularity")


def live_budget_by_language_count(spark: SparkSession, folder: str) -> DataFrame:
    return live_report(spark, folder, "budget_by_language_count")


def live_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return live_report(spark, folder, "top_countries")


def live_popularity_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return live_report(spark, folder, "popularity_by_rating")


def live_popularity_per_film_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return live_report(spark, folder, "popularity_per_film_by_rating")


def live_payback_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return live_report(spark, folder, "payback_by_rating")
