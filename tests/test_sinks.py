"""Sinks: replayed micro-batches replace themselves, half-written versions are never read."""

from __future__ import annotations

import os

from cinelens.sources.sinks import append_batch, latest_version, read_versioned, write_version


def test_replayed_batch_replaces_its_earlier_attempt(spark, scratch):
    path = f"{scratch}/table"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    append_batch(first, path, 0)
    append_batch(spark.createDataFrame([(3, "c")], "id long, v string"), path, 1)
    # Batch 1 runs again after a failure, with the same rows.
    append_batch(spark.createDataFrame([(3, "c")], "id long, v string"), path, 1)
    rows = sorted((r.id, r.v, r.batch_id) for r in spark.read.parquet(path).collect())
    assert rows == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]


def test_latest_version_skips_unfinished_versions(spark, scratch):
    path = f"{scratch}/versions"
    df = spark.createDataFrame([(1,)], "id long")
    write_version(df, path, 0)
    write_version(df.selectExpr("id + 1 AS id"), path, 1)
    # A writer that died half way leaves a version folder without its success marker.
    write_version(df.selectExpr("id + 2 AS id"), path, 2)
    os.remove(f"{path}/version=2/_SUCCESS")
    assert latest_version(spark, path) == 1
    assert latest_version(spark, path, below=1) == 0
    assert read_versioned(spark, path, df.schema).first().id == 2
    assert latest_version(spark, f"{scratch}/nothing") is None
