"""Film messages: encoding documents as JSON values and decoding them back.

A message value is one film document as UTF-8 JSON with the film
field names. Decoding is strict about types and lenient about shape:

* a value decodes when it is one complete JSON object whose known
  fields have their declared types (integer literals for integer
  fields, any number for doubles, ``true``/``false`` for booleans,
  strings, objects and arrays where declared, ``null`` anywhere);
* unknown fields are ignored and missing fields are NULL, so a partial
  document decodes;
* a NULL or empty value, bytes that are not UTF-8, the literal ``null``,
  malformed or truncated JSON, text after the object, a quoted number in a
  number field or anything but a string in a text field is rejected whole.

Decoding is ``from_json`` with a corrupt-record column, run inside the
JVM, so it is one narrow pass with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelens.functions.derived import film_document
from cinelens.schemas import COORDINATES, FILM_FIELDS, FILM_SCHEMA

_CORRUPT = "_corrupt_record"
_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}
# No film has this id; it marks the end of the array that a value is parsed in.
_END_ID = -(2**63) + 1

DEFAULT_COLLECTION = "films"
OBJECT_ID, PROVIDED = "object_id", "provided"


def encode_film_value(doc: Column | None = None) -> Column:
    """A film document as a bare UTF-8 JSON value, NULL fields written as ``null``."""
    doc = film_document() if doc is None else doc
    return F.to_json(doc, {"ignoreNullFields": "false"}).cast("binary")


def encode_films(films: DataFrame) -> DataFrame:
    """``(id, value)``: each stored document as a message value; repeats stay repeated."""
    return films.select("id", encode_film_value().alias("value"))


# The JSON reader takes numbers, objects and the like as text; they look like this.
_MAY_BE_NO_STRING = (
    "({0} in ('true', 'false') or startswith({0}, '{{') or startswith({0}, '[')"
    """ or ({0} < 'J' and rlike({0}, '^"?-?([0-9.]+(E-?[0-9]+)?|Infinity)"?$')))"""
)
_IS_STRING = "(schema_of_variant({0}) in ('STRING', 'VOID'))"


def _in_texts(value: str, kind: T.DataType, test: str, every: bool) -> str | None:
    """SQL for whether ``test`` holds in every text field of ``value``, or in any; None without such fields."""
    if isinstance(kind, T.StructType):
        checks = filter(None, [_in_texts(f"{value}.{f.name}", f.dataType, test, every) for f in kind])
        return f"({(' and ' if every else ' or ').join(checks)})"
    if isinstance(kind, T.ArrayType):
        return f"coalesce({'forall' if every else 'exists'}({value}, x -> {_in_texts('x', kind.elementType, test, every)}), {every})"
    return f"coalesce({test.format(value)}, {every})" if isinstance(kind, T.StringType) else None


def _with_variants(kind: T.DataType) -> T.DataType:
    """``kind`` with text fields that keep the type they have in the JSON."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_variants(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variants(f.dataType)) for f in kind])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _from_json(text: str, schema: T.StructType) -> str:
    options = ", ".join(f"'{x}'" for option in _OPTIONS.items() for x in option)
    return f"from_json({text}, '{schema.simpleString()}', map({options}))"


def _documents(schema: T.StructType, columns: str) -> str:
    """SQL that parses ``value`` once as the only element of an array, and explodes ``columns`` of the result, ``parsed``.

    Text that goes on after its object, or closes the array itself, leaves
    anything but the object and the end mark there.
    """
    wrapped = f"""concat('{{"documents":[', cast(value as string), ',{{"id":{_END_ID}}}]}}')"""
    documents = T.StructType([T.StructField("documents", T.ArrayType(schema)), T.StructField(_CORRUPT, T.StringType())])
    # The explode keeps the optimizer from copying the parse into every later filter and projection.
    return f"explode(transform(array({_from_json(wrapped, documents)}), parsed -> struct({columns})))"


_IS_ONE_OBJECT = (
    f"is_valid_utf8(cast(value as string)) and parsed.{_CORRUPT} is null and size(parsed.documents) = 2"
    f" and parsed.documents[0] is not null and parsed.documents[1].id = {_END_ID}"
)
# The few documents whose texts may be none are parsed again, with variants.
_ONLY_STRINGS = (
    f"not {_in_texts('parsed.documents[0]', FILM_SCHEMA, _MAY_BE_NO_STRING, every=False)} or exists("
    f"array({_from_json('cast(value as string)', _with_variants(FILM_SCHEMA).add(_CORRUPT, T.StringType()))}),"
    f" film -> film.{_CORRUPT} is null and {_in_texts('film', FILM_SCHEMA, _IS_STRING, every=True)})"
)
_DECODE = _documents(
    FILM_SCHEMA, f"coalesce({_IS_ONE_OBJECT} and ({_ONLY_STRINGS}), false) as decoded, parsed.documents[0] as document")


def mark_decoded(messages: DataFrame) -> DataFrame:
    """Messages with their parsed document (``_doc``) and whether they decode (``_decoded``).

    Parsing is done once here; ``decode_films`` and ``film_rejects``
    reuse the marks when given an already marked frame.
    """
    if "_decoded" in messages.columns:
        return messages
    return messages.select("*", F.expr(_DECODE).alias("_film")).selectExpr(
        "* except (_film)", "_film.decoded as _decoded", "_film.document as _doc")


def decode_films(messages: DataFrame) -> DataFrame:
    """Typed film rows with their message coordinates, for every record that decodes.

    Repeats and redeliveries are kept; text is kept exactly as decoded.
    """
    return mark_decoded(messages).where("_decoded").select(
        *[F.col(f"_doc.{f}").alias(f) for f in FILM_FIELDS], *COORDINATES
    )


def film_rejects(messages: DataFrame) -> DataFrame:
    """Records whose value does not decode, with coordinates and the raw bytes."""
    return mark_decoded(messages).where(~F.col("_decoded")).select(
        "topic", "partition", "offset", "timestamp", "value"
    )


def split_decoded(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(decoded, rejects)`` of one message frame: the two outputs of a landing job."""
    return decode_films(messages), film_rejects(messages)


def decode_quality_by_topic(messages: DataFrame) -> DataFrame:
    """Per topic and partition: records, decoded, rejected, partial documents, NULL keys, offsets.

    A decoded record is partial when its JSON object lacks any of the 25
    film fields (a field present as ``null`` is not missing).
    """
    keys = F.json_object_keys(F.col("value").cast("string"))
    lacks_field = F.size(F.array_except(F.array(*[F.lit(f) for f in FILM_FIELDS]), keys)) > 0
    decoded = F.col("_decoded")
    return (
        mark_decoded(messages)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(decoded, F.lit(1))).alias("n_decoded"),
            F.count(F.when(~decoded, F.lit(1))).alias("n_rejected"),
            F.count(F.when(decoded & lacks_field, F.lit(1))).alias("n_partial"),
            F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("n_null_key"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .orderBy("topic", "partition")
    )


def json_objects(messages: DataFrame) -> DataFrame:
    """The values that are one complete JSON object, as text (for schema inference)."""
    only_id = T.StructType([T.StructField("id", T.StringType())])
    marked = messages.select("value", F.expr(_documents(only_id, f"{_IS_ONE_OBJECT} as whole")).alias("parsed"))
    # Outside of strings, which escape it, a line break is mere white space.
    return marked.where("parsed.whole").select(F.translate(F.col("value").cast("string"), "\r\n", "  ").alias("value"))


def _routed(decoded: DataFrame, routes: DataFrame) -> DataFrame:
    # Routes are a small configuration table; the planner broadcasts it by its measured size.
    r = routes.select("topic", "collection", "id_strategy")
    return decoded.join(r, "topic", "left")


def route_by_topic(decoded: DataFrame, routes: DataFrame, default: str = DEFAULT_COLLECTION) -> DataFrame:
    """Each decoded record's collection: its topic's route (exact match) or ``default``."""
    return _routed(decoded, routes).select(
        F.coalesce("collection", F.lit(default)).alias("collection"),
        "topic", "partition", "offset", "id",
    )


def document_id(id_strategy: Column, film_id: Column) -> Column:
    """The stored document id of a landed record.

    ``provided``: the film id as decimal text. Otherwise a surrogate built
    from the record's coordinates, ``<topic>:<partition>:<offset>``: equal
    for a redelivered or replayed record, different for any other record
    (partition and offset are integers, so the text splits back uniquely
    from the right), and never a plain decimal number.
    """
    surrogate = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                            F.col("offset").cast("string"))
    return F.when(id_strategy == PROVIDED, film_id.cast("string")).otherwise(surrogate)


def assign_document_id(decoded: DataFrame, routes: DataFrame) -> DataFrame:
    """Document id per decoded record, by its topic's id strategy (``object_id`` by default)."""
    strategy = F.coalesce(F.col("id_strategy"), F.lit(OBJECT_ID))
    return _routed(decoded, routes).select(
        "topic", "partition", "offset", "id",
        strategy.alias("id_strategy"),
        document_id(strategy, F.col("id")).alias("doc_id"),
    )


def land_routed(decoded: DataFrame, routes: DataFrame, default: str = DEFAULT_COLLECTION) -> DataFrame:
    """Decoded records with their collection, document id and id strategy: a routed landing."""
    strategy = F.coalesce(F.col("id_strategy"), F.lit(OBJECT_ID))
    return _routed(decoded, routes).select(
        F.coalesce("collection", F.lit(default)).alias("collection"),
        document_id(strategy, F.col("id")).alias("doc_id"),
        strategy.alias("id_strategy"),
        *COORDINATES,
        *FILM_FIELDS,
    )


def redelivery_by_topic(messages: DataFrame) -> DataFrame:
    """Per topic and partition: records, distinct records, and copies delivered more than once.

    Records with equal ``(topic, partition, offset)`` are copies of one
    delivery. Copies are counted per coordinate first (combined per
    partition before the shuffle), then per topic partition.
    """
    copies = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("topic", "partition")
        .agg(
            F.sum("copies").alias("n_records"),
            F.count(F.lit(1)).alias("n_distinct_records"),
            F.count(F.when(F.col("copies") > 1, F.lit(1))).alias("n_redelivered_offsets"),
            F.max("copies").alias("max_copies"),
        )
        .withColumn("n_extra_copies", F.col("n_records") - F.col("n_distinct_records"))
        .orderBy("topic", "partition")
    )


# Offsets per slice of a topic partition in the lateness scan.
LATENESS_SLICE = 10_000


def late_messages_by_topic(messages: DataFrame, slice_size: int = LATENESS_SLICE) -> DataFrame:
    """Per topic and partition: records that arrive with a timestamp earlier than one before them.

    A record is late when some record of its topic partition with a
    smaller offset carries a later timestamp; its lateness is the
    difference in seconds to the latest such timestamp. The maximum is
    the allowance a watermark on this stream would need.

    A topic partition can hold a large share of the stream (one film's
    keyed records all land in one), so the running maximum is not taken
    over a whole partition in one task: offsets are cut into slices of
    ``slice_size``, the running maximum is taken inside each slice, and
    each slice starts from the maximum of all earlier slices, computed
    over one summary row per slice.
    """
    sliced = messages.select(
        "topic", "partition", "offset", "timestamp",
        F.floor(F.col("offset") / F.lit(slice_size)).alias("slice"),
    )
    earlier_in_slice = (Window.partitionBy("topic", "partition", "slice").orderBy("offset")
                        .rangeBetween(Window.unboundedPreceding, -1))
    sliced = sliced.withColumn("before_in_slice", F.max("timestamp").over(earlier_in_slice))
    summaries = sliced.groupBy("topic", "partition", "slice").agg(F.max("timestamp").alias("slice_max"))
    earlier_slices = (Window.partitionBy("topic", "partition").orderBy("slice")
                      .rowsBetween(Window.unboundedPreceding, -1))
    summaries = summaries.select(
        "topic", "partition", "slice", F.max("slice_max").over(earlier_slices).alias("before_slice"))
    latest_before = F.greatest("before_in_slice", "before_slice")
    lateness = F.when(
        F.col("timestamp") < latest_before,
        F.unix_micros(latest_before) - F.unix_micros(F.col("timestamp")),
    ) / F.lit(1_000_000.0)
    return (
        sliced.join(summaries, ["topic", "partition", "slice"], "left")
        .select("topic", "partition", lateness.alias("lateness"))
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("lateness").alias("n_late"),
            F.max("lateness").alias("max_lateness_seconds"),
        )
        .orderBy("topic", "partition")
    )
