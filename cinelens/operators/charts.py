"""Chart series: every report turned into ordered, scaled, labelled bars.

All nine charts are one long table, ``(chart, series, position, x, y,
label)``, built in a single plan from ``report_statistics``: one scan of
the collection, one aggregation shuffle, then window functions over the
few group rows (partitioned by report dimension) to number the bars in
each report's order. Nothing is collected to the driver.

Mean series are rounded to one decimal, half to even on the exact binary
value, and labelled with that text; count series plot the count (scaled
for charts 2 and 5) and are labelled with the exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.functions.derived import (
    decade_label,
    format_one_decimal,
    one_decimal_value,
    rating_label,
    scale_measure,
)
from cinelens.operators.reports import TOP_COUNTRIES
from cinelens.operators.statistics import (
    COUNTRY,
    DECADE,
    GENRE,
    LANGUAGE,
    LANGUAGE_COUNT,
    RATING,
    group_measures,
    report_statistics,
)

# Chart ids and the series each holds, in the order they are drawn.
CHARTS: dict[str, tuple[str, ...]] = {
    "1_1": ("avg_rating",),
    "1_2": ("n_films",),
    "2": ("n_films", "avg_rating"),
    "3_1": ("n_films",),
    "3_2": ("avg_popularity",),
    "4_1": ("avg_budget",),
    "5": ("avg_rating", "n_films"),
    "6": ("avg_popularity",),
    "7": ("popularity_per_film",),
}

# Display divisors of count series: chart 2 plots films / 500, chart 5 films / 1000.
DECADE_COUNT_SCALE = 500.0
COUNTRY_COUNT_SCALE = 1000.0
# Chart 4_1 plots mean budget in millions.
BUDGET_SCALE = 1_000_000.0


def _bar(chart: str, series: str, position: str, x: str, mean: str | None = None,
         count_scale: float | None = None) -> str:
    # One bar as SQL: a mean bar carries its value, a count bar its count and divisor.
    if count_scale is None:
        value = f"'mean', CAST({mean} AS DOUBLE), 'count', CAST(NULL AS BIGINT), 'scale', CAST(NULL AS DOUBLE)"
    else:
        value = f"'mean', CAST(NULL AS DOUBLE), 'count', n_keyed, 'scale', CAST({count_scale} AS DOUBLE)"
    return (f"named_struct('chart', '{chart}', 'series', '{series}', 'position', {position}, "
            f"'x', {x}, {value})")


# The bars each report dimension contributes, in chart order.
_BARS_SQL = f"""CASE dim
  WHEN '{LANGUAGE}' THEN array(
    {_bar("1_1", "avg_rating", "p1", "k_text", mean="avg_rating")},
    {_bar("1_2", "n_films", "p1", "k_text", count_scale=1)})
  WHEN '{DECADE}' THEN array(
    {_bar("2", "n_films", "p1", "x_label", count_scale=DECADE_COUNT_SCALE)},
    {_bar("2", "avg_rating", "p1", "x_label", mean="avg_rating")})
  WHEN '{GENRE}' THEN array(
    {_bar("3_1", "n_films", "p1", "k_text", count_scale=1)},
    {_bar("3_2", "avg_popularity", "p2", "k_text", mean="avg_popularity")})
  WHEN '{LANGUAGE_COUNT}' THEN array(
    {_bar("4_1", "avg_budget", "p1", "CAST(k_num AS STRING)", mean=f"avg_budget / {BUDGET_SCALE}")})
  WHEN '{COUNTRY}' THEN array(
    {_bar("5", "avg_rating", "p2", "k_text", mean="avg_rating")},
    {_bar("5", "n_films", "p2", "k_text", count_scale=COUNTRY_COUNT_SCALE)})
  WHEN '{RATING}' THEN array(
    {_bar("6", "avg_popularity", "p1", "x_label", mean="avg_popularity")},
    {_bar("7", "popularity_per_film", "p1", "x_label", mean="popularity_per_film")})
END"""

# Per dimension, the report order bars are numbered in (p1), and a second
# order (p2): genres by mean popularity for chart 3_2, and the top countries by
# ascending count (p1 ranks countries by count descending to pick the top k).
_FIRST_ORDER_SQL = f"""CASE dim
  WHEN '{LANGUAGE}' THEN avg_rating
  WHEN '{GENRE}' THEN CAST(n_keyed AS DOUBLE)
  WHEN '{COUNTRY}' THEN -CAST(n_keyed AS DOUBLE)
  ELSE CAST(k_num AS DOUBLE) END"""
_SECOND_ORDER_SQL = f"""CASE dim
  WHEN '{GENRE}' THEN avg_popularity
  WHEN '{COUNTRY}' THEN CAST(n_keyed AS DOUBLE)
  ELSE first_num END"""


def charts_from_statistics(stats: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """All chart bars from ``report_statistics`` output."""
    dim, num = F.col("dim"), F.col("k_num")
    x_label = F.when(dim == DECADE, decade_label(num)).when(dim == RATING, rating_label(num))
    measured = group_measures(stats).select(
        "*",
        x_label.alias("x_label"),
        F.expr(_FIRST_ORDER_SQL).alias("first_num"),
        F.expr(f"CASE WHEN dim IN ('{LANGUAGE}', '{GENRE}', '{COUNTRY}') THEN k_text END").alias("first_text"),
    ).withColumn("second_num", F.expr(_SECOND_ORDER_SQL))
    by_first = Window.partitionBy("dim").orderBy(F.asc_nulls_first("first_num"), F.asc_nulls_first("first_text"))
    by_second = Window.partitionBy("dim").orderBy(F.asc_nulls_first("second_num"), F.asc_nulls_first("first_text"))
    ranked = (
        measured.select("*", F.row_number().over(by_first).alias("p1"))
        .where(f"dim <> '{COUNTRY}' OR p1 <= {int(k)}")
        .select("*", F.row_number().over(by_second).alias("p2"))
    )
    bars = ranked.selectExpr(f"inline({_BARS_SQL})")
    is_count = F.col("count").isNotNull()
    return bars.select(
        "chart", "series", "position", "x",
        F.when(is_count, scale_measure("count", F.col("scale"))).otherwise(one_decimal_value("mean")).alias("y"),
        F.when(is_count, F.col("count").cast("string")).otherwise(format_one_decimal("mean")).alias("label"),
    )


def chart_series(films: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """All nine charts over a film collection, in one scan and one shuffle."""
    return charts_from_statistics(report_statistics(films), k)


# The statistics dimension each chart is drawn from.
CHART_DIMENSIONS = {
    "1_1": LANGUAGE, "1_2": LANGUAGE, "2": DECADE, "3_1": GENRE, "3_2": GENRE,
    "4_1": LANGUAGE_COUNT, "5": COUNTRY, "6": RATING, "7": RATING,
}


def chart(films: DataFrame, chart_id: str) -> DataFrame:
    """The bars of one chart, in series and position order.

    Only the chart's own report dimension is computed.
    """
    if chart_id not in CHARTS:
        raise ValueError(f"unknown chart {chart_id!r}")
    stats = report_statistics(films, (CHART_DIMENSIONS[chart_id],))
    return (charts_from_statistics(stats).where(F.col("chart") == chart_id)
            .orderBy("series", "position"))
