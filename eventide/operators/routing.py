"""Routing rows to one output per label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark_known(rows: DataFrame, key: str, others: DataFrame, other_key: str,
               name: str) -> DataFrame:
    """Add ``name``: whether ``others`` has a row with the same key.

    Rows are neither lost nor repeated.  The distinct keys are dealt out anew
    before the join; only then can adaptive execution split the rows of a key
    that holds a large share of them.
    """
    keys = others.select(F.col(other_key).alias("_key")).where(
        "_key IS NOT NULL").distinct().hint("rebalance").withColumn(name, F.lit(True))
    return rows.join(keys, rows[key] == keys["_key"], "left").select(
        *rows.columns, F.coalesce(F.col(name), F.lit(False)).alias(name))


def write_routes(rows: DataFrame, label: str | Column, path: str) -> None:
    """Write each label's rows to ``path/label=<label>``, all in one pass.

    Every task writes its own share of each label, so a label may hold any
    part of the rows.  The label is not among the columns written.
    """
    label = F.col(label) if isinstance(label, str) else label
    rows.withColumn("label", label).write.partitionBy("label").parquet(path)
