"""Token ids as flat binary files with 64-bit document offsets.

A dataset is a folder of parts. A part is three files: ``.ids`` holds the
token ids of its documents one after another, as unsigned 16-bit integers if
the vocabulary allows it and 32-bit ones otherwise; ``.offsets`` holds one
more 64-bit offset than there are documents; ``.docs`` holds the documents'
64-bit ids. All are little-endian. The table ``manifest`` lists the parts in
document order with the global position of their first token, which comes
from prefix sums over the parts' lengths.

Files of a lost or repeated task are never listed, because the manifest is
written from the results of the tasks that succeeded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelens.llm.encoding import piece_encoder
from cinelens.llm.storage import make_folder, mapped
from cinelens.llm.words import text_slices

_PART = "part long, name string, dtype string, n_docs long, n_without_id long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode whole texts in ascending ``doc_id`` order; returns the manifest.

    NULL texts are empty; every document ends with ``end_id``. Rows with equal
    ids follow each other in an order that depends on their texts only; NULL
    ids come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        store, root = fs.FileSystem.from_uri(folder)
        lengths, without_id, files = [0], 0, None
        for batch in batches:
            for rows in text_slices(batch):
                files = files or [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("ids", "docs")]
                encoded = encoder.encode(rows.column("text"))
                files[0].write(np.insert(encoded.ids, encoded.bounds[1:], end_id).tobytes())
                files[1].write(rows.column("doc_id").fill_null(0).to_numpy().astype("<i8").tobytes())
                without_id += rows.column("doc_id").null_count
                lengths += (np.diff(encoded.bounds) + 1).tolist()
        if files:
            for file in files:
                file.close()
            offsets = np.cumsum(lengths, dtype=np.uint64)
            with store.open_output_stream(f"{root}/{name}.offsets") as file:
                file.write(offsets.astype("<u8").tobytes())
            yield pa.record_batch({
                "part": [part], "name": [name], "dtype": [encoder.dtype.str],
                "n_docs": [len(lengths) - 1], "n_without_id": [without_id], "n_tokens": [int(offsets[-1])],
            })

    make_folder(folder)
    order = ["doc_id", "tie"]
    parts = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("doc_id", "text").mapInArrow(write, _PART)
    )
    parts.write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The parts of a dataset with the global position of their first token."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (
        spark.read.schema(_PART).parquet(f"{folder}/manifest")
        .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .withColumn("folder", F.lit(folder))
    )


def map_documents(
    manifest: DataFrame, columns: Callable[[list[np.ndarray]], dict[str, list]], schema: str
) -> DataFrame:
    """Read every document back; returns ``doc_id``, ``start``, ``n_tokens`` and ``columns``.

    ``columns`` gets the id arrays of some documents, views of the
    memory-mapped file, and returns further columns, described by ``schema``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            path = f"{part['folder']}/{part['name']}"
            ids = mapped(f"{path}.ids", part["dtype"])
            offsets = mapped(f"{path}.offsets", "<u8").astype(np.int64)
            doc_ids = mapped(f"{path}.docs", "<i8")
            for start in range(0, part["n_docs"], 1000):
                at = offsets[start : start + 1001]
                names = np.array(doc_ids[start : start + 1000])
                yield pa.record_batch({
                    # Documents without an id come first.
                    "doc_id": pa.array(names, mask=np.arange(start, start + len(names)) < part["n_without_id"]),
                    "start": at[:-1] + part["base"],
                    "n_tokens": np.diff(at),
                    **columns([ids[a:b] for a, b in zip(at[:-1], at[1:])]),
                })

    # One part to a task; a part is as large as the partition that wrote it. Spark
    # would merge these small rows into one task if their number were left to it.
    spread = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return spread.mapInArrow(read, f"doc_id long, start long, n_tokens long, {schema}")


def token_ids(manifest: DataFrame) -> DataFrame:
    """Every document's token ids as an array column ``ids``."""
    return map_documents(manifest, lambda ids: {"ids": pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64()))}, "ids array<long>")
