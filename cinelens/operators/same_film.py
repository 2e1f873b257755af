"""Films that are stored or listed under several ids.

Two ids are taken for one film if they share a release date and their original
titles are nearly equal. Titles of one date are not all compared: when a title
is cut into one more part than it may have edits, one part stands unchanged in
every title it matches, near its old place. Only titles with such a part in
common are compared, so that even a date shared by very many films is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.operators.groups import connected_groups
from cinelens.session import stored

# A title may have one edit for each ten characters of the longer title.
CHARS_PER_EDIT = 10


def dated_names(films: DataFrame) -> DataFrame:
    """Distinct ``id``, ``release_date`` and ``name``, the lower-cased words of the original title."""
    words = F.regexp_extract_all(F.lower("original_title"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    names = films.select("id", "release_date", F.array_join(words, " ").alias("name"))
    return names.where("id is not null and release_date != '' and name != ''").distinct()


def _parts(names: DataFrame) -> DataFrame:
    """Each title cut into one more part than it may have edits."""
    return (
        names.withColumn("size", F.length("name")).where(F.col("size") >= CHARS_PER_EDIT)
        .withColumn("edits", F.expr(f"int(size div {CHARS_PER_EDIT})")).withColumn("part", F.explode(F.expr("sequence(0, edits)")))
        .withColumn("start", F.expr("int(part * size div (edits + 1))"))
        .withColumn("text", F.expr("substring(name, start + 1, int((part + 1) * size div (edits + 1)) - start)"))
        .select("release_date", "size", "part", "text", F.col("name").alias("long"))
    )


def _places(names: DataFrame) -> DataFrame:
    """What stands in each title where the parts of equally long or longer titles can have moved to.

    The first part without an edit whose number equals the edits before it has
    moved by no more than its number, and from the end by no more than the edits left.
    """
    # Titles of `size` characters may have at most a tenth more than this one.
    longer = F.expr(f"sequence(greatest(own, {CHARS_PER_EDIT}), greatest(int(own * {CHARS_PER_EDIT} div {CHARS_PER_EDIT - 1}), {CHARS_PER_EDIT}))")
    return (
        names.withColumn("own", F.length("name")).where(F.col("own") >= CHARS_PER_EDIT - 1)
        .withColumn("size", F.explode(longer)).withColumn("edits", F.expr(f"int(size div {CHARS_PER_EDIT})"))
        .withColumn("part", F.explode(F.expr("sequence(0, edits)")))
        .withColumn("start", F.expr("int(part * size div (edits + 1))"))
        .withColumn("chars", F.expr("int((part + 1) * size div (edits + 1)) - start"))
        .withColumn("first", F.expr("greatest(0, start - part, start + own - size - edits + part)"))
        .withColumn("last", F.expr("least(own - chars, start + part, start + own - size + edits - part)"))
        .where("first <= last").withColumn("at", F.explode(F.expr("sequence(first, last)")))
        .select("release_date", "size", "part", F.expr("substring(name, at + 1, chars)").alias("text"), F.col("name").alias("short"))
    )


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``long`` and ``short`` of different titles of one ``release_date`` that are nearly equal.

    ``names`` holds distinct ``release_date`` and ``name``.
    """
    # Parts outgrow the titles they are cut from, by which Spark would judge whether to hold them whole in every task.
    pairs = _parts(names).hint("merge").join(_places(names), ["release_date", "size", "part", "text"])
    near = F.expr(f"levenshtein(long, short) <= size div {CHARS_PER_EDIT}")
    return pairs.where("long != short").where(near).select("release_date", "long", "short").distinct()


def same_film_groups(films: DataFrame) -> DataFrame:
    """``id``, ``group_id`` (the group's smallest id) and ``group_size`` of every id that matches another.

    ``films`` holds ``id``, ``release_date`` and ``original_title`` in any
    number of rows for each id; all of an id's titles and dates count.
    """
    dated = stored(dated_names(films), "dated-names")
    key = ["release_date", "name"]
    # One id stands for all with the same date and title.
    names = stored(dated.groupBy(*key).agg(F.min("id").alias("first_id")), "distinct-names")
    equal = dated.join(names, key).select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    near = (
        similar_names(names.select(*key))
        .join(names.select("release_date", F.col("name").alias("long"), F.col("first_id").alias("a")), ["release_date", "long"])
        .join(names.select("release_date", F.col("name").alias("short"), F.col("first_id").alias("b")), ["release_date", "short"])
        .select("a", "b")
    )
    groups = connected_groups(equal.unionByName(near))
    return groups.join(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select("id", "group_id", "group_size")
