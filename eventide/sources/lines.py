"""Line-oriented inputs: text files, line tables and a socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.tables import read_table, stream_table


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table: ``line_id, file_name, line_no`` and the line's text.

    The text column is named ``value`` whatever the table calls it.
    """
    df = read_table(spark, data_dir, name)
    if "line" in df.columns and "value" not in df.columns:
        df = df.withColumnRenamed("line", "value")
    return df


def stream_line_table(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    df = stream_table(spark, data_dir, name, max_files_per_trigger)
    if "line" in df.columns and "value" not in df.columns:
        df = df.withColumnRenamed("line", "value")
    return df


def _placed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their file and the place in it where their part of the file starts."""
    place = F.col("_metadata")
    # Spark gives names as in a URI, where a plus sign is no space.
    name = F.url_decode(F.replace(place["file_name"], F.lit("+"), F.lit("%2B")))
    return lines.select(place["file_path"].alias("path"), name.alias("file_name"),
                        place["file_block_start"].alias("_part"), "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of text files: ``path, file_name, line_no, value``.

    ``lines`` has ``path, file_name, value`` and ``_part``, where in the file
    the line's part starts.  Large files are read in parts by several tasks,
    each of which sees its part's lines in a row, so a line's number is the
    count of all lines in earlier parts plus its place in its own.  Only the
    table of parts is aggregated; Spark broadcasts it if it is small.
    """
    lines = lines.withColumn("_at", F.monotonically_increasing_id())
    parts = lines.groupBy("path", "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    before = Window.partitionBy("path").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.select("path", "_part", (
        F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(parts, ["path", "_part"]).select(
        "path", "file_name", (F.col("_at") + F.col("_shift")).alias("line_no"), "value")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as numbered lines: ``path, file_name, line_no, value``.

    ``path`` names a file, a folder of files or a pattern.  Only a line feed
    ends a line; a carriage return before it stays in the text.
    """
    return number_lines(_placed_lines(spark.read.option("lineSep", "\n").text(path)))


def stream_text_files(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of lines.

    A micro-batch has whole files, so :func:`number_lines` can number its
    lines within ``foreachBatch``.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _placed_lines(reader.text(path))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, for development: the source cannot replay."""
    return (spark.readStream.format("socket")
            .option("host", host).option("port", port).load())
