"""Text and JSON file outputs, and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one UTF-8 text line per row from ``column`` into a new folder."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def print_lines(df: DataFrame, column: str) -> None:
    """Print every row's text, one per line, to the output of the task that has it.

    In local mode that is the console; on a cluster, the executors' output.
    Nothing passes through the driver, so a table of any size can be printed.
    """
    def show(rows):
        for row in rows:
            # In one piece, so that the lines of tasks that print at once stay whole.
            print(f"{row[0]}\n", end="", flush=True)

    df.select(F.col(column).cast("string")).foreachPartition(show)


def write_or_print(df: DataFrame, column: str, path: str | None) -> None:
    """Write text lines to ``path``, or print them when no output folder is given."""
    if path:
        write_lines(df, column, path)
    else:
        print_lines(df, column)


def write_bucketed_lines(df: DataFrame, bucket: str, column: str, path: str,
                         max_records_per_file: int = 5_000_000) -> None:
    """Write each bucket's lines as text under a folder named by the bucket value.

    Every task writes its own share of each bucket it holds, so a busy bucket
    (an hour with a burst of lines) is written in parallel rather than by one
    task; files are capped at ``max_records_per_file`` lines.  Spark names
    partition folders ``bucket=value``; they are renamed to just ``value``
    afterwards, inside this job's own new output folder.
    """
    (df.select(F.col(bucket), F.col(column).cast("string").alias("value"))
     .write.option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(bucket).text(path))
    jvm = df.sparkSession._jvm
    conf = df.sparkSession._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    prefix = f"{bucket}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            target = jvm.org.apache.hadoop.fs.Path(root, name[len(prefix):])
            fs.rename(status.getPath(), target)


def write_json_partitioned(df: DataFrame, path: str,
                           partition_by: tuple[str, ...] = ("year", "month", "day"),
                           mode: str = "append") -> None:
    """One JSON object per line, in folders by the ``partition_by`` columns."""
    df.write.mode(mode).partitionBy(*partition_by).json(path)
