"""Reading film documents whose schema is inferred, then conforming them.

A JSON export (or a raw message dump) carries no schema. Spark infers
one from the documents, but an inferred schema can miss fields that no
document happens to carry, order nested fields differently, and widen a
field to text when documents disagree on its type (an id sent as
``"12"`` in one document and ``12`` in another). ``conform_to_schema``
maps such a frame onto the film schema **by field name**, at every
nesting level, converting values whose text is a valid literal of the
target type and setting everything else to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelens.schemas import FILM_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"


def _conform(c: Column, src: T.DataType, dst: T.DataType) -> Column:
    if src == dst:
        return c
    if isinstance(dst, T.StructType):
        if isinstance(src, T.StructType):
            present = {f.name: f.dataType for f in src.fields}
            fields = [
                (_conform(c.getField(f.name), present[f.name], f.dataType)
                 if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in dst.fields
            ]
            return F.when(c.isNotNull(), F.struct(*fields))
        if isinstance(src, T.StringType):
            return F.from_json(c, dst)
        return F.lit(None).cast(dst)
    if isinstance(dst, T.ArrayType):
        if isinstance(src, T.ArrayType):
            return F.transform(c, lambda e: _conform(e, src.elementType, dst.elementType))
        if isinstance(src, T.StringType):
            return F.from_json(c, dst)
        return F.lit(None).cast(dst)
    if isinstance(src, (T.StructType, T.ArrayType, T.MapType)):
        if isinstance(dst, T.StringType):
            return F.to_json(c)
        return F.lit(None).cast(dst)
    if isinstance(src, T.NullType):
        return F.lit(None).cast(dst)
    return c.try_cast(dst)


def conform_to_schema(df: DataFrame, schema: T.StructType = FILM_SCHEMA) -> DataFrame:
    """Map ``df`` onto ``schema`` by exact field name, nested fields included.

    Fields missing from ``df`` become NULL, unknown fields are dropped and
    the output has exactly ``schema``'s columns, order and types.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = [
        (_conform(F.col(f"`{f.name}`"), present[f.name], f.dataType)
         if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def _known_part(inferred: T.DataType, schema: T.DataType) -> T.DataType:
    """``inferred`` without the fields that ``schema`` does not have by exactly that name."""
    if isinstance(inferred, T.StructType) and isinstance(schema, T.StructType):
        kinds = {f.name: f.dataType for f in schema}
        return T.StructType([T.StructField(f.name, _known_part(f.dataType, kinds[f.name])) for f in inferred if f.name in kinds])
    if isinstance(inferred, T.ArrayType) and isinstance(schema, T.ArrayType):
        return T.ArrayType(_known_part(inferred.elementType, schema.elementType))
    return inferred


def infer_film_schema(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> T.StructType:
    """The film fields that JSON documents hold, in the shape they have there; single values are text.

    Names differ if their case does, as in JSON itself. The session's own
    setting may say otherwise, so a session beside it reads the documents.
    """
    reader = spark.newSession()
    reader.conf.set("spark.sql.caseSensitive", "true")
    found = reader.read.options(**(options or {})).option("primitivesAsString", "true").json(path).schema
    return _known_part(found, FILM_SCHEMA)


def read_films_inferred(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read JSON-lines film documents with an inferred schema, conformed to the film schema.

    Lines that are not a JSON document (malformed or truncated text, a
    bare ``null`` or number) are dropped; blank lines give no row.
    """
    options = options or {}
    schema = infer_film_schema(spark, path, options).add(CORRUPT_COLUMN, T.StringType())
    parsed = F.from_json("value", schema, {**options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    documents = spark.read.options(**options).text(path).where(F.trim("value") != "").select(F.explode(F.array(parsed)).alias("film"))
    whole = documents.where(F.col("film").isNotNull() & F.col(f"film.{CORRUPT_COLUMN}").isNull())
    # Values keep their text until each is converted on its own.
    return conform_to_schema(whole.select("film.*").drop(CORRUPT_COLUMN), FILM_SCHEMA)
