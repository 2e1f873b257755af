"""Production companies ranked by their standing in the network of co-productions.

A company's score is a small equal share plus most of what its partners pass
on, each in proportion to the films made together. Plain repetition of that
rule gets 15 % closer with each pass; since ties hold both ways, steps that
also look at the scores before (Chebyshev's method) get 44 % closer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.operators.reports import released_films
from cinelens.session import stored

PASSED_ON = 0.85
TOLERANCE = 1e-6
# Passes between two tables of scores; only these are checked for convergence.
PASSES_PER_TABLE = 6
# Links that one task passes scores along.
LINKS_PER_TASK = 250_000
# Sums of scores, which add up to 1, are not exact beyond this.
_ROUNDING = 1e-14


def company_ties(films: DataFrame) -> DataFrame:
    """``company``, ``partner`` and ``n_films`` made together, in both directions."""
    names = F.expr("array_distinct(filter(production_companies.name, n -> n is not null))")
    casts = released_films(films).select(names.alias("names")).where("size(names) > 1")
    pairs = casts.select("names", F.explode("names").alias("company")).select("company", F.explode("names").alias("partner"))
    return pairs.where("company != partner").groupBy("company", "partner").agg(F.count(F.lit(1)).alias("n_films"))


def company_ranking(films: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``company``, ``n_partners`` and ``score`` of every company that made a released film with another.

    Scores add up to 1, and each is within ``tolerance`` of its exact value,
    relative to it, as far as sums of doubles allow.
    """
    ties = stored(company_ties(films), "company-ties")
    companies = stored(ties.groupBy("company").agg(F.count(F.lit(1)).alias("n_partners"), F.sum("n_films").alias("n_films")), "companies")
    n = companies.count()
    if not n:
        return companies.select("company", "n_partners", F.lit(0.0).alias("score"))
    # A company's row for itself carries its own scores into the next pass, so that each pass reads them once.
    links = stored(
        ties.join(companies.select(F.col("company").alias("partner"), F.col("n_films").alias("of")), "partner")
        .select("partner", "company", (PASSED_ON * F.col("n_films") / F.col("of")).alias("share"), F.lit(0.0).alias("own"))
        .unionByName(companies.select(F.col("company").alias("partner"), "company", F.lit(0.0).alias("share"), F.lit(1.0).alias("own"))),
        "company-links")
    # Every pass needs all links, so they are dealt out and sorted once and stay in place; only scores move.
    tasks = links.count() // LINKS_PER_TASK + 1
    links = links.repartition(tasks, "partner").sortWithinPartitions("partner").persist()
    try:
        scores = _converged_scores(companies, links, n, tasks, tolerance)
    finally:
        links.unpersist()
    # The scores that the last pass started from are those it checked.
    return companies.join(scores, "company").select("company", "n_partners", F.col("before").alias("score"))


def _converged_scores(companies: DataFrame, links: DataFrame, n: int, tasks: int, tolerance: float) -> DataFrame:
    """Pass scores along the links, which lie in ``tasks`` partitions by partner, until they hardly change."""
    base = (1 - PASSED_ON) / n
    scores = companies.select("company", F.lit(1 / n).alias("score"), F.lit(0.0).alias("before"), F.lit(1.0).alias("missing"))
    weight = missing = None
    # The scores' total error is at most what a pass would still change, divided by the share not passed on.
    while missing is None or missing > max(tolerance * base * (1 - PASSED_ON), _ROUNDING):
        for _ in range(PASSES_PER_TABLE):
            weight = 1.0 if weight is None else 1 / (1 - PASSED_ON**2 * weight / (2 if weight == 1 else 4))
            given = scores.withColumnRenamed("company", "partner").repartition(tasks, "partner")
            passed = given.join(links.hint("merge"), "partner").groupBy("company").agg(
                (F.sum(F.col("share") * F.col("score")) + base).alias("next"),
                F.sum(F.col("own") * F.col("score")).alias("score"), F.sum(F.col("own") * F.col("before")).alias("before"))
            scores = passed.select(
                "company", (weight * (F.col("next") - F.col("before")) + F.col("before")).alias("score"),
                F.col("score").alias("before"), F.abs(F.col("next") - F.col("score")).alias("missing"))
        scores = stored(scores, "company-scores")
        missing = scores.agg(F.sum("missing")).first()[0]
    return scores
