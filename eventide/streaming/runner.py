"""Running streaming queries over bounded input, with restarts."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def drain(query: StreamingQuery | None, start: Callable[[], StreamingQuery],
          attempts: int = 3, delay: float = 0.1) -> StreamingQuery:
    """Process all available input, restarting from the checkpoint on failure.

    ``query`` may be None (not running yet).  A failed query is stopped and a
    new one is started with ``start`` on the same checkpoint, ``delay``
    seconds later, at most ``attempts`` times; batches it had committed are
    not run again, and the failed batch is run again from its start.
    """
    for attempt in range(attempts + 1):
        if query is None:
            query = start()
        try:
            query.processAllAvailable()
            return query
        except Exception:
            try:
                query.stop()
            except Exception:
                pass
            query = None
            if attempt == attempts:
                raise
            time.sleep(delay)
    raise RuntimeError("unreachable")


# Rows per piece that are looked at to place the pieces' bounds, and the fewest
# rows that are worth a file of their own.
BOUND_SAMPLE, FILE_ROWS = 1000, 10_000


def stage_in_order(df: DataFrame, order: list[str], folder: str, pieces: int,
                   partitions: int | None = None) -> list[str]:
    """Cut a bounded table into ``pieces`` contiguous runs of ``order``.

    A sample of the order columns gives the bounds between runs, and every
    task writes its rows to the runs they belong to, without a shuffle.  Each
    run has about ``partitions`` files or more (default: four for each core)
    if it is large, so that all cores read it at once.  The runs are written once under
    ``folder`` and their paths returned in order, ready to be fed to a stream
    one micro-batch at a time.
    """
    staged = os.path.join(folder, "staged")
    rows = df.count()
    files = pieces * (partitions or 4 * df.sparkSession.sparkContext.defaultParallelism)
    piece = F.lit(0)
    if pieces > 1:
        seen = df.select(F.struct(*order).alias("_at")).sample(
            min(1.0, pieces * BOUND_SAMPLE / max(rows, 1)), seed=1)
        found = seen.agg(F.sort_array(F.collect_list("_at")).alias("_seen"))
        bounds = F.array(*[F.get("_seen", F.floor(F.size("_seen") * i / pieces).cast("int"))
                           for i in range(1, pieces)])
        df = df.crossJoin(F.broadcast(found.select(bounds.alias("_bounds"))))
        here = F.struct(*order)
        piece = F.size(F.filter("_bounds", lambda bound: bound <= here))
    (df.withColumn("_piece", piece).drop("_bounds")
     .write.option("maxRecordsPerFile", max(FILE_ROWS, rows // files))
     .partitionBy("_piece").parquet(staged))
    spark = df.sparkSession
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(staged)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = sorted(int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(root)
                   if s.isDirectory() and s.getPath().getName().startswith("_piece="))
    return [os.path.join(staged, f"_piece={i}") for i in found]


class Feed:
    """A folder that a file stream reads, filled one complete piece at a time.

    Each piece is published by renaming its finished folder into the watched
    folder, one atomic step, so a listing never sees part of a piece and the
    micro-batches keep the pieces' order.
    """

    def __init__(self, spark: SparkSession, folder: str, schema):
        self.spark, self.folder, self.schema = spark, folder, schema
        self._count = 0
        self._fs, root = self._path(folder)
        self._fs.mkdirs(root)

    def _path(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(
            os.path.join(self.folder, "piece-*"))

    def add(self, piece: str | DataFrame) -> None:
        """Publish a staged piece folder, or write a DataFrame first and publish it."""
        if not isinstance(piece, str):
            written = f"{self.folder}-pending-{self._count:05d}"
            piece.select(*self.schema.fieldNames()).write.parquet(written)
            piece = written
        _, source = self._path(piece)
        _, target = self._path(os.path.join(self.folder, f"piece-{self._count:05d}"))
        if not self._fs.rename(source, target):
            raise OSError(f"could not publish {piece}")
        self._count += 1
