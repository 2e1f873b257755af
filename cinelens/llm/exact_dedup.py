"""Exact deduplication that no group of copies can overload.

Copies meet in three steps: within each input partition, then by digest and
one of several salts, then among the winners of the salts. Every step groups
on the content itself beside its digest, so equal digests alone never merge
two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.words import text_slices


def _sha256(content: bytes) -> bytes:
    return sha256(content).digest()


def exact_groups(
    docs: DataFrame, salts: int = 16, digest: Callable[[bytes], bytes] = _sha256
) -> DataFrame:
    """Find equal texts; of each group the row with the largest ``doc_id`` stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` for every row. A NULL ``doc_id`` is smaller than any other
    and is kept only in a group without ids.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                contents = [text.lower() for text in rows.column("text").cast(pa.large_binary()).to_pylist()]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "digest": pa.array([digest(c) for c in contents], pa.binary()),
                    "content": pa.array(contents, pa.binary()),
                })

    rows = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(normalise, "doc_id long, digest binary, content binary")
        # Tells apart texts that share a digest once their content is left behind.
        .withColumn("mark", F.xxhash64("content"))
    )
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("digest", "mark", "content", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    )
    groups = (
        salted.groupBy("digest", "mark", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .drop("content")
    )
    return rows.drop("content").join(groups, ["digest", "mark"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
