"""Groups of ids that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.session import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the smallest id of its group, for every id in the links ``a`` and ``b``.

    Each pass links every id with smaller ones of its group, until all are linked
    with the smallest alone. The number of passes grows with the logarithm of a
    group's extent. A group is never gathered in one place, however large.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("other")).distinct()
    pairs, before, now = stored(pairs, "links"), None, ()
    while now != before:
        # An id's links go to the smallest id known to the other end,
        jumped = stored(_with_least(pairs, "other").select("id", F.coalesce("least", "other").alias("other")).distinct(), "links")
        # then all ends of an id's links are tied to the smallest of them.
        ends = F.explode(F.array("id", "other")).alias("id")
        pairs = _with_least(jumped, "id").select(ends, F.col("least").alias("other")).where("id != other").distinct()
        pairs = stored(pairs, "links")
        before, now = now, tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "other"))).first())
    return pairs.withColumnRenamed("other", "group_id").unionByName(
        pairs.select(F.col("other").alias("id"), F.col("other").alias("group_id")).distinct())


def _with_least(pairs: DataFrame, end: str) -> DataFrame:
    """Add the ``least`` id that the id at one ``end`` of a pair is linked with, if any is smaller than it."""
    least = pairs.groupBy(F.col("id").alias(end)).agg(F.min("other").alias("least"))
    return pairs.join(least, end, "left")
