"""The analysis jobs: read the collection, compute every report, write the charts.

``analyse_films`` is the catalogue's main batch job and entry point
(``python -m cinelens analyse``). ``crawl_chart_series`` runs the three
stages end to end over a crawl: the documents a listing crawl collects
become the collection the charts are drawn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators import charts as C
from cinelens.operators import listing as L
from cinelens.schemas import CHART_FIELDS, CHART_SCHEMA
from cinelens.session import run_folder
from cinelens.sources.sinks import write_reports, write_table
from cinelens.sources.tables import read_films, read_listing


def read_chart_series(spark: SparkSession, path: str) -> DataFrame:
    """Read a chart-series table written partitioned by chart."""
    return spark.read.schema(CHART_SCHEMA).parquet(path).select(*CHART_FIELDS)


def analyse_films(spark: SparkSession, folder: str, output: str | None = None,
                  fmt: str = "parquet", options: dict[str, str] | None = None, films: DataFrame | None = None) -> DataFrame:
    """Read the landed collection, compute all reports, write the nine charts by chart.

    Reads ``film_details`` with the explicit film schema and writes the
    chart series to ``output`` (a fresh run folder by default), one
    sub-folder per chart. ``fmt`` and ``options`` name a collection kept in
    another format or store; ``films`` is a collection already read. Returns
    the written table.
    """
    output = output or run_folder(spark, "analyse_films")
    films = read_films(spark, folder, fmt=fmt, options=options) if films is None else films
    write_reports(C.chart_series(films), output)
    return read_chart_series(spark, output)


def crawl_chart_series(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Charts over the documents a listing crawl collects, with its rejects.

    Listing entries are joined to every stored document of their film
    (a film listed twice counts twice); entries with no document go to
    ``<output>/missing_details``; the charts go to ``<output>/chart_series``.
    """
    output = output or run_folder(spark, "crawl_chart_series")
    pages = read_listing(spark, folder)
    films = read_films(spark, folder)
    write_table(L.missing_details(pages, films), f"{output}/missing_details")
    write_reports(C.chart_series(L.enrich_listing(pages, films)), f"{output}/chart_series")
    return read_chart_series(spark, f"{output}/chart_series")
