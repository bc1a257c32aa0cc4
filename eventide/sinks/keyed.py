"""Keyed tables written by upsert.

``UpsertLog`` keeps a keyed table as a base snapshot plus one folder of
changed rows per micro-batch, named by the batch id (see
``sinks.batches``): a replayed batch is not written twice and nothing is
ever deleted.  Reading takes, per key, the row from the latest batch: a
partial ``max_by`` aggregation, so no key gathers in one task.  After every
``compact_every`` batches the table is written as a new base, so a read never
looks at more than that many folders of changes.

``merge_into_jdbc`` is the same upsert against a database table: the batch
is staged through Spark's JDBC writer and one ``MERGE`` statement applies it.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.batches import finished_paths, with_batch, write_batch

BATCH_COL = "_batch"
COMPACT_EVERY = 50


class UpsertLog:
    def __init__(self, path: str, keys: list[str], values: list[str],
                 compact_every: int = COMPACT_EVERY):
        self.path = path
        self.keys = keys
        self.values = values
        self.compact_every = compact_every

    @property
    def _changes(self) -> str:
        return os.path.join(self.path, "changes")

    @property
    def _base(self) -> str:
        return os.path.join(self.path, "base")

    def write_base(self, df: DataFrame) -> None:
        """Set the table's starting contents, once."""
        write_batch(df.select(*self.keys, *self.values), self._base, -1)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch; its rows must have one row per key."""
        write_batch(df.select(*self.keys, *self.values), self._changes, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            write_batch(self.read(df.sparkSession), self._base, batch_id)

    def _folders(self, spark: SparkSession) -> list[str]:
        """The latest base and the changes since."""
        bases = finished_paths(spark, self._base)[-1:]
        since = bases[0][0] if bases else -1
        return [path for _, path in bases] + [
            path for batch, path in finished_paths(spark, self._changes) if batch > since]

    def read(self, spark: SparkSession) -> DataFrame:
        """The table now: per key, the row of the latest batch that wrote it."""
        folders = self._folders(spark)
        if not folders:
            raise FileNotFoundError(self.path)
        rows = with_batch(spark.read.parquet(*folders), BATCH_COL)
        latest = F.max_by(F.struct(*self.values), F.col(BATCH_COL)).alias("_row")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "_row.*")


def merge_statement(table: str, staging: str, keys: list[str], values: list[str]) -> str:
    """``MERGE`` of ``staging`` into ``table`` on ``keys``: update, else insert."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{v} = s.{v}" for v in values)
    cols = keys + values
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
            f"VALUES ({', '.join('s.' + c for c in cols)})")


def merge_into_jdbc(df: DataFrame, url: str, table: str, keys: list[str], values: list[str],
                    properties: dict[str, str] | None = None, batch_size: int = 1000,
                    retries: int = 5, retry_delay: float = 0.2) -> None:
    """Upsert ``df`` (one row per key) into a database table.

    Rows are written to a staging table in batches of ``batch_size`` by
    Spark's JDBC writer, then one ``MERGE`` runs; both steps are retried
    ``retries`` times.  Replaying the same rows leaves the table unchanged.
    """
    props = dict(properties or {})
    staging = f"{table}_STAGE"
    spark = df.sparkSession
    for attempt in range(retries + 1):
        try:
            (df.select(*keys, *values).write.mode("overwrite")
             .option("batchsize", batch_size).jdbc(url, staging, properties=props))
            jvm = spark._jvm
            info = jvm.java.util.Properties()
            for k, v in props.items():
                info.setProperty(k, v)
            conn = jvm.java.sql.DriverManager.getConnection(url, info)
            try:
                stmt = conn.createStatement()
                stmt.executeUpdate(merge_statement(table, staging, keys, values))
                stmt.close()
            finally:
                conn.close()
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(retry_delay)
