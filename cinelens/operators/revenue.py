"""Revenue estimates: what a budgeted film earns, learned from films with known figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One priced film in this many, by id, is held out to test the estimates.
TEST_SHARE = 3


def estimate_revenue(films: DataFrame) -> DataFrame:
    """Per film with a budget: its estimated revenue, and whether it is a test film.

    Revenue grows with a power of the budget, so a line is fitted to the
    logarithms of both over the priced films (budget and revenue above 0)
    outside the test share. The fit is one aggregate row of sums, whatever the
    number of films. Without spread in the budgets the estimate is the training
    films' geometric mean revenue; without training films it is NULL.
    """
    priced = F.coalesce((F.col("budget") > 0) & (F.col("revenue") > 0), F.lit(False))
    is_test = priced & (F.col("id") % TEST_SHARE == 0)
    x, y = F.log10("budget"), F.log10("revenue")
    line = films.where(priced & ~is_test).agg(F.struct(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"), F.avg(y).alias("mean")
    )).scalar()
    return (
        films.where(F.col("budget") > 0)
        .select("id", "budget", "revenue", is_test.alias("is_test"), line.alias("line"))
        .select("id", "budget", "revenue", "is_test",
                F.pow(F.lit(10.0), F.coalesce(F.col("line.intercept") + F.col("line.slope") * x, F.col("line.mean")))
                .alias("est_revenue"))
    )
