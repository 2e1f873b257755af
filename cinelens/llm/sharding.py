"""A uniform shuffle of documents into shards of exact sizes.

Every partition of the input sends a drawn number of rows to every shard. The
numbers form a matrix whose rows add up to the partitions' sizes and whose
columns add up to the shards', drawn from the hypergeometric distribution that
a shuffle of all rows would give. Each partition puts its rows in random order
and deals them out by its row of the matrix. After the exchange the shards'
rows are put in random order again, in bins that one task can hold.

All of it is built-in functions. The matrix is drawn in two steps, first for
blocks of partitions, then for the partitions of each block, so its work is
spread over tasks too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.llm.storage import stored

# Rows of one shard that a task orders at a time.
ROWS_PER_BIN = 5_000
PARTITIONS_PER_BLOCK = 512

# monotonically_increasing_id counts a partition's rows in its lower bits.
_ROW_BITS = 33
_UNIFORM_BITS = 1 << 52


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _uniform(*names: Column) -> Column:
    """A number between 0 and 1 that depends on ``names``."""
    return (F.pmod(F.xxhash64(*names), F.lit(_UNIFORM_BITS)) + 0.5) / _UNIFORM_BITS


def hypergeometric(total: Column, marked: Column, taken: Column, chance: Column) -> Column:
    """How many of ``taken`` rows are marked, if ``marked`` of all ``total`` rows are.

    ``chance`` between 0 and 1 picks the number from the distribution's sums.
    Numbers farther than nine standard deviations and 20 from the mean are
    left out; together they are less likely than ``chance`` can express.
    """
    total, marked, taken = (c.cast("double") for c in (total, marked, taken))
    share = marked / F.greatest(total, F.lit(1.0))
    mean = taken * share
    spread = 9 * F.sqrt(mean * (1 - share) * (total - taken) / F.greatest(total - 1, F.lit(1.0))) + 20
    least = F.greatest(F.lit(0.0), taken + marked - total, F.floor(mean - spread).cast("double"))
    most = F.least(taken, marked, F.ceil(mean + spread).cast("double"))

    def next_weight(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (taken - k) / ((k + 1) * (total - marked - taken + k + 1))

    def add_up(so_far: Column, k: Column) -> Column:
        return F.struct(next_weight(so_far.weight, k).alias("weight"), (so_far.all + so_far.weight).alias("all"))

    def pick(numbers: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("all"))

        def count(limit: Column) -> Column:
            def passed(so_far: Column, k: Column) -> Column:
                upto = so_far.all + so_far.weight
                return F.struct(
                    next_weight(so_far.weight, k).alias("weight"), upto.alias("all"),
                    (so_far.number + (upto < limit).cast("long")).alias("number"),
                )

            zero = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("all"), F.lit(0).cast("long").alias("number"))
            return F.aggregate(numbers, zero, passed, lambda x: x.number)

        return _with(F.aggregate(numbers, start, add_up, lambda x: x.all) * chance, count)

    numbers = F.transform(F.sequence(least.cast("long"), most.cast("long")), lambda k: k.cast("double"))
    return F.least(most.cast("long"), least.cast("long") + _with(numbers, pick))


def _deal(groups: DataFrame, seed: int) -> DataFrame:
    """Split each group's ``shares`` among its ``members``, in proportion to chance.

    ``members`` are structs of ``part`` and ``n``; a group's shares add up to
    its members' rows. Returns ``part`` and ``shares``, a number for each shard.
    """

    def serve(member: Column, shares: Column) -> Column:
        """The member's rows by shard: one draw for each shard from what is left."""

        def draw(left: Column, share: Column) -> Column:
            found = hypergeometric(left.total, share, left.taken, _uniform(F.lit(seed), member.part, F.size(left.drawn)))
            return _with(found, lambda x: F.struct(
                (left.total - share).alias("total"), (left.taken - x).alias("taken"), F.concat(left.drawn, F.array(x)).alias("drawn")))

        zero = F.struct(
            F.aggregate(shares, F.lit(0).cast("long"), lambda a, b: a + b).alias("total"),
            member.n.alias("taken"), F.expr("cast(array() as array<bigint>)").alias("drawn"))
        return F.aggregate(shares, zero, draw, lambda x: x.drawn)

    def next_member(so_far: Column, member: Column) -> Column:
        return _with(serve(member, so_far.left), lambda drawn: F.struct(
            F.zip_with(so_far.left, drawn, lambda a, b: a - b).alias("left"),
            F.concat(so_far.served, F.array(F.struct(member.part.alias("part"), drawn.alias("shares")))).alias("served")))

    nobody = F.expr("cast(array() as array<struct<part: bigint, shares: array<bigint>>>)")
    zero = F.struct(F.col("shares").alias("left"), nobody.alias("served"))
    return groups.select(F.explode(F.aggregate("members", zero, next_member, lambda x: x.served)).alias("x")).select("x.*")


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """How many rows each partition sends to each shard: ``part`` and ``shares``.

    ``sizes`` holds ``part`` and its rows ``n``. Shards differ by one row at most.
    """
    members = lambda part: F.sort_array(F.collect_list(F.struct(F.col(part).alias("part"), "n"))).alias("members")
    block = F.floor(F.col("part") / PARTITIONS_PER_BLOCK)
    blocks = sizes.groupBy(block.alias("block")).agg(F.sum("n").alias("n"))
    everything = blocks.groupBy().agg(members("block"), F.sum("n").alias("n")).where("n > 0")
    even = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.floor((F.col("n") + shards - 1 - i) / shards))
    by_block = _deal(everything.select("members", even.alias("shares")), seed).withColumnRenamed("part", "block")
    inside = sizes.groupBy(block.alias("block")).agg(members("part"))
    return _deal(inside.join(by_block, "block"), seed + 1)


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 12) -> DataFrame:
    """Deal all rows into ``shards`` at random; sizes differ by one row at most.

    Adds ``shard``, from 0, and ``slot``, the row's place in its shard, from 0
    without gaps. Columns of these names are replaced; all others stay as they
    are, and rows need no ids. Runs over equally partitioned input agree.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = stored(
        docs.select(F.struct(*kept).alias("row"), F.rand(seed).alias("draw")).sortWithinPartitions("draw")
        .select("row", F.monotonically_increasing_id().alias("place")),
        "shuffled-partitions",
    )
    part, index = F.shiftright("place", _ROW_BITS), F.col("place").bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    matrix = stored(communication_matrix(sizes, shards, seed), "communication-matrix")
    before = lambda so_far, n: F.concat(so_far, F.array(F.element_at(so_far, -1) + n))
    ends = matrix.select("part", F.aggregate("shares", F.array(F.lit(0).cast("long")), before).alias("ends"))

    n_bins = F.greatest(F.lit(1), F.ceil(F.sum("n").over(Window.partitionBy()) / (shards * ROWS_PER_BIN)))
    bins = sizes.select("part", n_bins.alias("n_bins"))
    plan = stored(ends.join(bins, "part"), "shard-ends")
    again = F.xxhash64(F.lit(seed), "place")
    dealt = (
        rows.withColumn("part", part).join(plan, "part")
        .withColumn("shard", (F.size(F.filter("ends", lambda end: end <= index)) - 1).cast("int"))
        .select("row", "place", "shard", again.alias("again"), F.pmod(again, F.col("n_bins")).alias("bin"))
    )
    earlier = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard", "bin").orderBy("again", "place")
    return (
        dealt.join(stored(bases, "shard-bins"), ["shard", "bin"])
        .select("row.*", "shard", (F.col("base") + F.row_number().over(inside) - 1).alias("slot"))
    )
