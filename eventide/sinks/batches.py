"""Exactly-once output of micro-batches without deleting anything.

Each batch is written to ``<root>/batch=<id>/attempt=<uuid>``; Spark marks a
finished write with ``_SUCCESS``.  A batch that already has a finished
attempt is not written again, and readers take one finished attempt per
batch, so a replayed batch adds nothing and an interrupted attempt is
ignored rather than removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _finished(spark: SparkSession, batch_dir: str) -> list[str]:
    fs, p = _fs(spark, batch_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            out.append(child.toString())
    return sorted(out)


def write_batch(df: DataFrame, root: str, batch_id: int,
                write: Callable[[DataFrame, str], None] | None = None) -> None:
    """Write one micro-batch once; a replay of a finished batch is skipped.

    ``write(df, path)`` writes the files, as Parquet unless it is given.
    """
    batch_dir = f"{root.rstrip('/')}/batch={batch_id}"
    if _finished(df.sparkSession, batch_dir):
        return
    path = f"{batch_dir}/attempt={uuid.uuid4().hex}"
    if write is None:
        df.write.parquet(path)
    else:
        write(df, path)


def finished_paths(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """One finished attempt per batch, as ``(batch_id, path)``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            done = _finished(spark, status.getPath().toString())
            if done:
                out.append((int(name.split("=", 1)[1]), done[0]))
    return sorted(out)


def read_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What one finished batch wrote, or None if there is no such batch."""
    done = _finished(spark, f"{root.rstrip('/')}/batch={batch_id}")
    return spark.read.parquet(done[0]) if done else None


def with_batch(df: DataFrame, name: str) -> DataFrame:
    """Add the number of the batch that wrote each row, from its file's path."""
    return df.withColumn(name, F.regexp_extract(
        F.input_file_name(), r"/batch=(-?\d+)/", 1).cast("bigint"))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All finished batches as one DataFrame, in one scan over their folders."""
    paths = [path for _, path in finished_paths(spark, root)]
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], schema)
