"""Tables stored as Parquet under one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Columns are pruned and filters pushed into the Parquet scan by Catalyst,
    so callers select only what they use.
    """
    return spark.read.parquet(table_path(data_dir, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Ask the path's own file system, which need not be a local one."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a stream of new files.

    The table's own schema is used, so no inference happens at stream start.
    A folder named ``<name>.parquet`` holding many files streams them in
    name order; ``max_files_per_trigger`` bounds each micro-batch.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    # A single Parquet file: stream its folder, filtered to that file.
    return (reader.option("pathGlobFilter", os.path.basename(path))
            .option("recursiveFileLookup", "false")
            .parquet(os.path.dirname(path) or "."))
