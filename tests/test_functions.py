"""Derived-value functions, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelens.functions import (
    decade_label,
    decade_bucket,
    language_count,
    format_one_decimal,
    one_decimal_value,
    payback_index,
    rating_bucket,
    rating_label,
    roi_pct,
)


def _eval(spark, values, ddl, fn):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_decade_prefix(spark, ansi):
    dates = ["1999-03-31", "1987", "", None, "17/04/1999", "19", "2021-06-15"]
    assert _eval(spark, dates, "d string", decade_bucket) == [199, 198, None, None, None, 19, 202]


def test_decade_label(spark):
    assert _eval(spark, [198, None, 202], "d int", decade_label) == ["1980-1989", None, "2020-2029"]


def test_rating_bucket_follows_text_form(spark, ansi):
    ratings = [7.8, 10.0, 0.0, 0.0005, 9.999, None, 0.25, float("nan"), -1.0]
    assert _eval(spark, ratings, "v double", rating_bucket) == [7, 1, 0, 5, 9, None, 0, None, None]


def test_rating_bucket_by_floor(spark, ansi):
    ratings = [7.8, 10.0, 0.0, 0.0005, None, float("nan")]
    got = _eval(spark, ratings, "v double", lambda c: rating_bucket(c, method="floor"))
    assert got == [7, 10, 0, 0, None, None]


def test_rating_label(spark):
    assert _eval(spark, [7, 0, None, 1], "b int", rating_label) == ["7.*", "0", None, "1.*"]


def test_language_count_null_is_minus_one(spark, ansi):
    df = spark.createDataFrame(
        [([("a",), ("a",)],), ([],), (None,), ([None],)], "s array<struct<name:string>>"
    )
    assert [r[0] for r in df.select(language_count("s")).collect()] == [2, 0, -1, 1]


def test_one_decimal_rounds_exact_binary_half_even(spark, ansi):
    values = [0.25, 0.35, 6.45, 0.05, 1234567.25, None, 2.0, 10.0]
    assert _eval(spark, values, "x double", format_one_decimal) == [
        "0.2", "0.3", "6.5", "0.1", "1234567.2", None, "2.0", "10.0"]
    assert _eval(spark, values, "x double", one_decimal_value) == [
        0.2, 0.3, 6.5, 0.1, 1234567.2, None, 2.0, 10.0]


@pytest.mark.parametrize("revenue,budget,index,roi", [
    (180, 60, 400.0, 200.0), (60, 60, 200.0, 0.0), (0, 10, 100.0, -100.0),
    (5, 0, None, None), (None, 10, None, None), (10, None, None, None),
])
def test_payback(spark, ansi, revenue, budget, index, roi):
    df = spark.createDataFrame([(revenue, budget)], "revenue long, budget long")
    row = df.select(payback_index("revenue", "budget"), roi_pct("revenue", "budget")).first()
    assert (row[0], row[1]) == (index, roi)
