"""Intermediate tables that outlive executors, kept in the cluster's shared folder."""

from __future__ import annotations

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from cinelens.session import run_folder


def stored(df: DataFrame, job: str, **options: int) -> DataFrame:
    """Write ``df`` as Parquet, with the writer's ``options``, under the shared folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation, and tells the
    planner the table's true size, so that joins broadcast it only below the
    session's limit.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def make_folder(folder: str) -> None:
    """Create a folder for files that tasks write themselves."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)


def mapped(path: str, dtype: str) -> np.ndarray:
    """A binary file as an array: mapped where the storage is mounted, else read."""
    store, inner = fs.FileSystem.from_uri(path)
    if not store.get_file_info(inner).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(inner, dtype, "r")
    with store.open_input_file(inner) as file:
        return np.frombuffer(file.read(), dtype)
