"""Payloads that must not decode, tables of several part files, and awkward collection names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute
from cinelens.operators import messages as M
from cinelens.plans import collection, ingest, reports
from cinelens.schemas import FILM_SCHEMA
from cinelens.streaming import landing, live, upserts

# Deliberately odd message values, made up for this test.
PAYLOADS = [
    '{"id":1}', ' {"id":5,\n "title":"x \\"title\\": 7"} ', '{"title":null,"extra":{"y":[1]}}',
    "{'id':1}", '{"popularity":"NaN"}', '{"popularity":NaN}', '{"title":{"a":1}}', '{"title":7}',
    '{"id":4} trailing', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":1}],"b":[2', '{"id":1}],"b":[{}', "null", "", "[]", '{"id":"3"}', '{"id":1',
    # Unknown fields may hold anything, also under the name of a text field.
    '{"id":5,"extra":{"title":7,"a":1,"a":2}}', '{"id":6,"extra":[{"name":7}],"genres":[{"id":1,"name":"7","title":[]}]}',
    '{"genres":[{"id":1,"name":5}]}', '{"genres":[null,{"name":null}],"belongs_to_collection":{"name":{}}}', '{"\\u0074itle":7}',
    '{"\\u0074itle":"\\u0037"}', '{"production_companies":[{"logo_path":true}]}', '{"title":7,"title":"x"}', '{"title":["x"]}',
    '{"id":1},{}]} x', '{"id":1}]} x', '{"id":1},{"id":2}]} x', '{"spoken_languages":[{"name":"a"},{"name":1.5}]}',
    '{"title":1e999}', '{"title":-1.5e-30}', '{"tagline":12345678901234567890123}', '{"title":true}', '{"title":"-1.5E30","tagline":"true"}', '{"title":0.10}',
]


def messages(spark, values):
    rows = [("films_007", 0, i, bytearray(v.encode())) for i, v in enumerate(values)]
    return (
        spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
        .withColumn("key", F.lit(None).cast("binary")).withColumn("timestamp", F.timestamp_seconds("offset"))
    )


def test_only_whole_typed_objects_decode(spark, ansi):
    table = messages(spark, PAYLOADS)
    expected = {i for i, v in enumerate(PAYLOADS) if brute.decode(v.encode(), FILM_SCHEMA) is not None}
    assert {0, 1, 2, 18, 19, 23, 25, 35} == expected
    assert {r.offset for r in M.decode_films(table).collect()} == expected
    assert {r.offset for r in M.film_rejects(table).collect()} == set(range(len(PAYLOADS))) - expected


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    """The message table as a folder of part files, as Spark writes it."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("film_messages", "film_snapshot", "topic_routes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_tables_of_part_files(spark, parts):
    n = ingest.decode_films(spark, parts).count()
    assert n > 0 and landing.land_films(spark, parts).count() == n
    live_rows = {(r.original_language, r.n_films) for r in live.live_language_stats(spark, parts).collect()}
    from cinelens.operators.reports import language_stats
    assert live_rows == {(r.original_language, r.n_films) for r in language_stats(ingest.decode_films(spark, parts)).collect()}
    key = ["id", "popularity", "topic", "partition", "offset"]
    streamed = upserts.stream_upsert_films(spark, parts).select(key)
    assert sorted(streamed.collect(), key=str) == sorted(collection.upsert_by_id(spark, parts).select(key).collect(), key=str)


def test_collection_names_stay_text(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([("films_007", "007", "provided")], "topic string, collection string, id_strategy string").write.parquet(f"{folder}/topic_routes.parquet")
    messages(spark, PAYLOADS).write.parquet(f"{folder}/film_messages.parquet")
    assert {r.collection for r in ingest.route_by_topic(spark, folder).collect()} == {"007"}
    assert {r.collection for r in landing.land_routed_films(spark, folder).collect()} == {"007"}
    messages(spark, ["null"]).write.mode("overwrite").parquet(f"{folder}/film_messages.parquet")
    assert ingest.route_by_topic(spark, folder).collect() == []


def test_inferred_documents_keep_their_values(spark, tmp_path):
    folder = str(tmp_path)
    messages(spark, ['{"id":9007199254740993,\n"title":"a"}', '{"id":12.5}', '{"id":"7"}']).write.parquet(f"{folder}/film_messages.parquet")
    assert {r.id for r in ingest.read_films_inferred(spark, folder).collect()} == {9007199254740993, None, 7}


def test_inferred_names_differ_by_case(spark, tmp_path, ansi):
    folder = str(tmp_path)
    values = [
        '{"id":1,"Title":"a","genres":[{"Name":"b","id":"3"}]}', '{"id":2,"title":"c","genres":[{"name":"d"}]}', '{"title":"e","TITLE":5}',
        '{"id":4} trailing', "{'id':1}", '{"id":1}{"id":2}', "3", "null", "[]", "",
    ]
    messages(spark, values).write.parquet(f"{folder}/film_messages.parquet")
    found = [(r.id, r.title, r.genres) for r in ingest.read_films_inferred(spark, folder).select("id", "title", "genres").collect()]
    assert sorted(found, key=str) == [(1, None, [(3, None)]), (2, "c", [(None, "d")]), (None, "e", None)]


def test_inferred_tables_without_objects(spark, tmp_path):
    messages(spark, ["null", "3"]).write.parquet(f"{tmp_path}/film_messages.parquet")
    assert ingest.read_films_inferred(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("report", ["language_stats", "decade_stats", "genre_counts", "genre_popularity", "budget_by_language_count",
                                    "top_countries", "popularity_by_rating", "popularity_per_film_by_rating", "payback_by_rating"])
def test_latest_reports_equal_reports_over_the_whole_upsert(spark, sf001, report):
    from cinelens.operators import reports as R
    whole = getattr(R, report)(collection.upsert_by_id(spark, sf001)).toPandas()
    found = getattr(reports, f"latest_{report}")(spark, sf001).toPandas()
    assert found.round(9).equals(whole.round(9))


def test_latest_reports_read_only_their_fields(spark, sf001):
    plan = reports.latest_language_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "overview" not in plan.split("film_snapshot")[0].split("FileScan")[-1]
