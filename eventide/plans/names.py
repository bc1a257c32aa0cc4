"""Keyed counting over name lines.

``name_lines`` holds one name per line with ``file_name``, ``line_no`` and
``arrived`` (when the line was read).  A line's whole text is its key,
exactly as read: ``Ann``, ``ann`` and ``Ann `` are different keys and the
empty line is a key.  Lines are ordered by ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.keyed import (
    count_text, key_totals, milestones, pair_with_one, running_totals)
from eventide.operators.scan import CHUNK_ROWS
from eventide.operators.windows import hour_bucket, tumbling_counts
from eventide.session import ensure_utc
from eventide.sources import read_line_table
from eventide.plans.sqlparts import utc_sql, window_start_sql

NAMES = "name_lines"
LINE_ORDER = ["file_name", "line_no"]


def name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_line_table(spark, data_dir, NAMES)


def copy_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line unchanged: no trimming, case folding or normalisation."""
    return name_lines(spark, data_dir).select("file_name", "line_no", "value")


def name_lines_hourly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with ``bucket``, the UTC hour it arrived (``yyyy-MM-dd--HH``)."""
    return name_lines(spark, data_dir).select(
        hour_bucket(F.col("arrived")).alias("bucket"), "file_name", "line_no", "value")


def running_name_count(spark: SparkSession, data_dir: str,
                       chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per line: how many identical lines were seen up to it."""
    lines = pair_with_one(name_lines(spark, data_dir).select(*LINE_ORDER, "value"))
    out = running_totals(lines, ["key"], LINE_ORDER, count_name="count",
                         chunk_rows=chunk_rows)
    return out.select("file_name", "line_no", "key", "count",
                      count_text(F.col("key"), F.col("count")).alias("text"))


def name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per distinct name: the final value of the running count."""
    lines = name_lines(spark, data_dir).select(F.col("value").alias("key"))
    return key_totals(lines, ["key"])


def name_milestones(spark: SparkSession, data_dir: str, every: int = 5,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """On every fifth line of a name, the name's cumulative count.

    Each line carries the value 1 and the sum is never reset, so the total
    equals the count.  Both the value-state and the list-state forms of the
    streaming job produce these rows.
    """
    lines = pair_with_one(name_lines(spark, data_dir).select(*LINE_ORDER, "value"))
    out = milestones(lines, ["key"], LINE_ORDER, "one", every=every,
                     chunk_rows=chunk_rows)
    return out.select("key", "n", F.col("total").cast("bigint").alias("total"),
                      count_text(F.col("key"), F.col("total")).alias("text"))


def windowed_name_count(spark: SparkSession, data_dir: str,
                        length: str = "20 seconds") -> DataFrame:
    """Lines per name per 20-second tumbling window of arrival time.

    The input is bounded and every window closes at its end, so every line
    counts whatever its order.
    """
    lines = name_lines(spark, data_dir).select(F.col("value").alias("key"), "arrived")
    out = tumbling_counts(lines, ["key"], "arrived", length)
    return out.select("key", "window_start", "window_end", "count",
                      count_text(F.col("key"), F.col("count")).alias("text"))


# Reference SQL (DuckDB) over name_lines, one statement per job above.

COPY_TEXT_LINES_SQL = "SELECT file_name, line_no, value FROM name_lines"

NAME_LINES_HOURLY_FOLDERS_SQL = f"""
SELECT strftime({utc_sql('arrived')}, '%Y-%m-%d--%H') AS bucket, file_name, line_no, value
FROM name_lines"""

RUNNING_NAME_COUNT_SQL = """
SELECT file_name, line_no, value AS key, count, value || CAST(count AS VARCHAR) AS text
FROM (SELECT *, count(*) OVER (PARTITION BY value ORDER BY file_name, line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
      FROM name_lines)"""

NAME_TOTALS_SQL = "SELECT value AS key, count(*) AS count FROM name_lines GROUP BY value"

NAME_MILESTONES_SQL = """
SELECT key, n, n AS total, key || CAST(n AS VARCHAR) AS text
FROM (SELECT value AS key, count(*) OVER (PARTITION BY value ORDER BY file_name, line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
      FROM name_lines)
WHERE n % 5 = 0"""

WINDOWED_NAME_COUNT_SQL = f"""
SELECT key, window_start, window_start + INTERVAL 20 SECOND AS window_end, count,
       key || CAST(count AS VARCHAR) AS text
FROM (SELECT value AS key, {window_start_sql(utc_sql('arrived'), 20)} AS window_start,
             count(*) AS count
      FROM name_lines GROUP BY 1, 2)"""
