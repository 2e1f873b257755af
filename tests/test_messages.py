"""Message encoding and decoding, checked against a plain-Python strict decoder."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import decode, plain, present_fields
from cinelens.operators import messages as M
from cinelens.plans import ingest
from cinelens.schemas import FILM_FIELDS, FILM_SCHEMA, MESSAGE_SCHEMA
from cinelens.sources.tables import read_films, read_messages


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8"), "t", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "timestamp", F.to_timestamp(F.lit("2026-01-01 00:00:00")))


# Made-up payloads, one per decoding rule.
PAYLOADS = {
    '{"id":12,"z":1}': 12,            # unknown field dropped
    '{"id":"12"}': None,              # quoted number in a number field
    '{"id":1': None,                  # truncated
    "null": None,                     # literal null
    "": None,                         # empty value
    '{"id":12.5}': None,              # fraction in an integer field
    '{"adult":"true"}': None,         # quoted boolean
    '{"genres":{"id":1}}': None,      # object where an array is declared
    '[{"id":3}]': None,               # an array, not one object
    '{"id":7,"popularity":3}': 7,     # integer literal in a double field
    '{"id":8,"title":"caf\\u00e9 \\n"}': 8,  # escapes resolved
}


def test_decode_rejects_bytes_that_are_not_utf8(spark):
    # Made up: a valid document whose title holds a stray byte that is not UTF-8.
    raw = b'{"id":5,"title":"caf\xe9"}'
    msgs = spark.createDataFrame([(None, raw, "t", 0, 0, None)], MESSAGE_SCHEMA)
    assert M.decode_films(msgs).count() == 0 and M.film_rejects(msgs).count() == 1


def test_decode_rules(spark, ansi):
    msgs = _messages(spark, list(PAYLOADS) + [None])
    decoded = {r.offset: r for r in M.decode_films(msgs).collect()}
    rejected = {r.offset for r in M.film_rejects(msgs).collect()}
    for i, (payload, film_id) in enumerate(PAYLOADS.items()):
        if film_id is None:
            assert i in rejected and i not in decoded, payload
        else:
            assert decoded[i].id == film_id and i not in rejected, payload
    assert len(PAYLOADS) in rejected
    assert decoded[10].title == "café \n"
    assert decoded[9].popularity == 3.0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_decode_matches_strict_python(spark, tables):
    from conftest import tables as table_set

    folder = table_set(tables)
    want = {}
    for m in pq.read_table(f"{folder}/film_messages.parquet").to_pylist():
        d = decode(m["value"], FILM_SCHEMA)
        if d is not None:
            want.setdefault((m["topic"], m["partition"], m["offset"]), []).append(d)
    got = {}
    for r in ingest.decode_films(spark, folder).collect():
        got.setdefault((r.topic, r.partition, r.offset), []).append(plain(tuple(r[f] for f in FILM_FIELDS)))
    assert {k: sorted(map(repr, v)) for k, v in got.items()} == {k: sorted(map(repr, v)) for k, v in want.items()}


def test_decoded_plus_rejected_is_everything(spark, odd):
    msgs = read_messages(spark, odd)
    assert M.decode_films(msgs).count() + M.film_rejects(msgs).count() == msgs.count()
    rejects = M.film_rejects(msgs).collect()
    assert all(decode(r.value, FILM_SCHEMA) is None for r in rejects)


def test_decode_quality_counts(spark, odd):
    rows = pq.read_table(f"{odd}/film_messages.parquet").to_pylist()
    want = {}
    for m in rows:
        k = (m["topic"], m["partition"])
        w = want.setdefault(k, [0, 0, 0, 0, 0, None, None])
        d = decode(m["value"], FILM_SCHEMA)
        w[0] += 1
        if d is not None:
            w[1] += 1
            w[3] += not set(FILM_FIELDS) <= present_fields(m["value"])
        else:
            w[2] += 1
        w[4] += m["key"] is None
        w[5] = m["offset"] if w[5] is None else min(w[5], m["offset"])
        w[6] = m["offset"] if w[6] is None else max(w[6], m["offset"])
    got = {(r.topic, r.partition): [r.n_records, r.n_decoded, r.n_rejected, r.n_partial, r.n_null_key,
                                    r.first_offset, r.last_offset]
           for r in ingest.decode_quality_by_topic(spark, odd).collect()}
    assert got == want
    assert sum(v[3] for v in got.values()) > 0


def test_encode_decode_round_trip(spark, odd):
    films = read_films(spark, odd)
    encoded = M.encode_films(films)
    as_messages = encoded.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))
    back = M.decode_films(as_messages).select(*FILM_FIELDS)
    assert back.count() == films.count()
    assert back.exceptAll(films).count() == 0 and films.exceptAll(back).count() == 0
    sample = encoded.first()
    doc = json.loads(bytes(sample.value))
    assert list(doc) == FILM_FIELDS and doc["id"] == sample.id


def test_route_and_document_ids(spark, odd, scratch):
    routed = ingest.route_by_topic(spark, odd, output=scratch)
    by_topic = {r.topic: r.collection for r in routed.select("topic", "collection").distinct().collect()}
    assert by_topic["film_corrections"] == "film_corrections"
    assert by_topic["film_updates"] == "films" and by_topic["film_updates_eu"] == "films"
    assert routed.count() == ingest.decode_films(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/collection=film_corrections").count() > 0

    ids = ingest.assign_document_id(spark, odd).collect()
    for r in ids:
        if r.id_strategy == "provided":
            assert r.doc_id == (None if r.id is None else str(r.id))
        else:
            assert r.id_strategy == "object_id" and not r.doc_id.isdigit()
    surrogate = {}
    for r in ids:
        if r.id_strategy == "object_id":
            coords = (r.topic, r.partition, r.offset)
            assert surrogate.setdefault(coords, r.doc_id) == r.doc_id
    assert len(set(surrogate.values())) == len(surrogate)
    assert {r.topic for r in ids if r.id_strategy == "provided"} == {"film_corrections"}


def test_read_films_inferred_contains_every_decoded_row(spark, odd, scratch):
    inferred = ingest.read_films_inferred(spark, odd, output=scratch)
    assert inferred.schema == FILM_SCHEMA
    decoded = ingest.decode_films(spark, odd).select(*FILM_FIELDS)
    assert decoded.exceptAll(inferred).count() == 0
    objects = [m for m in pq.read_table(f"{odd}/film_messages.parquet").to_pylist()
               if m["value"] and _is_object(m["value"])]
    assert inferred.count() == len(objects)
    quoted = [json.loads(m["value"])["id"] for m in objects if isinstance(json.loads(m["value"]).get("id"), str)]
    ids = {r.id for r in inferred.select("id").collect()}
    assert all(int(q) in ids for q in quoted if q.isdigit())


def _is_object(value: bytes) -> bool:
    try:
        return isinstance(json.loads(value), dict)
    except ValueError:
        return False


def test_conform_by_name_fills_missing_nested_fields(spark):
    from cinelens.sources.inferred import conform_to_schema

    # Made up: an inferred frame with a widened id, a missing field and reordered nested fields.
    df = spark.createDataFrame(
        [("12", [{"name": "Drama"}], {"name": "Coll", "id": 5})],
        "id string, genres array<struct<name:string>>, belongs_to_collection struct<name:string,id:bigint>",
    )
    row = conform_to_schema(df, FILM_SCHEMA).first()
    assert row.id == 12 and row.title is None
    assert row.genres[0].id is None and row.genres[0].name == "Drama"
    assert row.belongs_to_collection.id == 5 and row.belongs_to_collection.name == "Coll"
