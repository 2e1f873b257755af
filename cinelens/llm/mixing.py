"""Mixing sources to target weights by Pareto order sampling.

Sources share the words of the whole corpus by weight; a source may be
repeated up to a limit, and what it cannot fill is shared among the others.
A document's expected number of copies is its source's target over its size,
times the document's preference. The whole part is taken for certain. For the
rest, documents are ranked by their random odds divided by their inclusion
odds, and taken in that order until the source's target is reached, so the
size of the sample is fixed while probabilities may differ.

Random numbers are hashes of the document, so reruns choose the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
_BINS = 1 << 16


def word_count(text: Column | str) -> Column:
    """Number of white-space separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """One row per source: its size and its target, both in words.

    Sources are ordered by code point with NULL last, and weigh ``weights`` in
    turn. Targets are ``min(weight * level, max_repeats * size)``, with the one
    level at which they add up to the size of the corpus.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    )
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources fill up in the order of most / weight. The level of each is what it
    # and all later ones would share if the earlier ones were full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sources.withColumn("level", level)
        # The shared level rises while sources fill up, and is right where the first stays open.
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "preferred", "target")
    )


def _odds(p: Column) -> Column:
    return p / (1 - p)


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def _with_odds(rows: DataFrame, sources: DataFrame, max_repeats: float | Column) -> DataFrame:
    """Add the certain copies and the rank of each document for one more."""
    found = sources.withColumnRenamed("source", "source_name")
    expected = F.least(
        (max_repeats if isinstance(max_repeats, Column) else F.lit(max_repeats)).cast("double"),
        F.coalesce(F.try_divide(F.col("target") * F.col("preference"), F.col("preferred")), F.lit(0.0)),
    )
    return (
        rows.join(found, F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")
        .withColumn("expected", expected)
        .withColumn("certain", F.floor(F.col("expected") + 1e-9))
        .withColumn("chance", F.greatest(F.lit(0.0), F.col("expected") - F.col("certain")))
        # A chance of nothing ranks last.
        .withColumn("rank", F.when(F.col("chance") > 0, _odds(F.col("draw")) / _odds(F.col("chance"))))
    )


def with_sizes(docs: DataFrame, seed: int = 17, preference: Column | None = None) -> DataFrame:
    """Add what sampling needs: a document's words, preference and random number.

    ``preference`` scales the chance of a document beside others of its source.
    """
    bits = 1 << 52
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.xxhash64("doc_id"), "size"), F.lit(bits)) + 0.5) / bits
    wish = F.lit(1.0) if preference is None else preference.cast("double")
    return docs.withColumn("size", word_count("text")).withColumn("preference", wish).withColumn("draw", draw)


def _bin(rank: Column) -> Column:
    return F.floor(rank / (1 + rank) * _BINS)


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Decide per source how much the mix takes, and up to which rank.

    ``sizes`` comes from :func:`with_sizes`. The plan has one row per source.
    """
    sources = stored(source_targets(sizes, weights, max_repeats), "mixing-sources")
    rows = _with_odds(sizes, sources, max_repeats)
    ranked = rows.where("rank is not null").withColumn("bin", _bin(F.col("rank")))
    certain = rows.groupBy("source").agg((F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("missing"))
    # The cut is found in a histogram of ranks, then among the documents of one bin.
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    )
    last_bin = (
        bins.join(certain, _same_source(bins, certain)).where("before < missing")
        .groupBy(bins["source"]).agg(F.max(F.struct("bin", "before", "missing")).alias("cut"))
        .select("source", "cut.*")
    )
    last_bin = stored(last_bin, "mixing-bins")
    inside = Window.partitionBy(ranked["source"]).orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranked.join(last_bin, _same_source(ranked, last_bin) & (ranked["bin"] == last_bin["bin"]))
        .select(ranked["source"], ranked["bin"], "rank", "size", "missing",
                (F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("taken_before"))
        .groupBy(F.col("source").alias("cut_source"))
        # A document that passes the target is taken if at least half of it is wanted.
        .agg(F.max(F.when(F.col("taken_before") + F.col("size") / 2 <= F.col("missing"), F.col("rank"))).alias("last_rank"),
             F.first("bin").alias("last_bin"))
    )
    plan = sources.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
    return stored(plan.withColumn("max_repeats", F.lit(max_repeats)), "mixing-plan")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add how often the mix takes each row: ``source_size``, ``target`` and ``copies``.

    ``sized`` comes from :func:`with_sizes` and may hold the texts; it is read
    in place. A NULL source is a source. Rows without words get the copies that
    their source's rate gives. Rows that tie in everything are taken together.
    """
    chosen = F.coalesce((_bin(F.col("rank")) < F.col("last_bin")) | (F.col("rank") <= F.col("last_rank")), F.lit(False))
    return _with_odds(sized, plan, F.col("max_repeats")).withColumn(
        "copies", (F.col("certain") + chosen.cast("int")).cast("int")
    ).drop("preferred", "preference", "draw", "expected", "certain", "chance", "rank", "last_rank", "last_bin", "max_repeats")
