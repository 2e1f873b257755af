"""Revenue estimates: better than a constant, and blind to the test films' revenues."""

from __future__ import annotations

import math
from statistics import mean, median

from pyspark.sql import functions as F

from cinelens.operators.revenue import estimate_revenue
from cinelens.sources.tables import read_films


def test_estimates_beat_the_median(spark, sf001):
    films = read_films(spark, sf001, "film_snapshot").select("id", "budget", "revenue")
    rows = estimate_revenue(films).collect()
    test = [r for r in rows if r.is_test]
    middle = median(r.revenue for r in rows if not r.is_test and (r.revenue or 0) > 0)
    error = mean(abs(math.log10(r.est_revenue / r.revenue)) for r in test)
    assert error <= 0.85 * mean(abs(math.log10(middle / r.revenue)) for r in test)
    other = films.withColumn("revenue", F.when((F.col("revenue") > 0) & (F.col("id") % 3 == 0), 1).otherwise(F.col("revenue")))
    again = {r.id: r.est_revenue for r in estimate_revenue(other).collect()}
    assert all(math.isclose(again[r.id], r.est_revenue, rel_tol=1e-9) for r in rows)


def test_few_or_no_training_films(spark):
    schema = "id long, budget long, revenue long"
    only_test = spark.createDataFrame([(3, 10, 100), (4, 10, None), (5, 0, 7)], schema)
    assert sorted((r.id, r.is_test, r.est_revenue) for r in estimate_revenue(only_test).collect()) == [(3, True, None), (4, False, None)]
    one = spark.createDataFrame([(1, 10, 100), (4, 50, None)], schema)
    assert [round(r.est_revenue) for r in estimate_revenue(one).collect()] == [100, 100]
