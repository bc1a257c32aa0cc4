"""Parsing integer lines and routing them by parity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.keyed import key_totals
from eventide.operators.tokens import parity
from eventide.sources import read_line_table
from eventide.plans.sqlparts import int_sql

NUMBERS = "number_lines"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return parity(read_line_table(spark, data_dir, NUMBERS).select("line_id", "value"))


def parity_split_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 32-bit integer lines with their value and ``even``/``odd`` label.

    Valid: an optional sign and Unicode decimal digits, nothing else, within
    the 32-bit range.
    """
    return _labelled(spark, data_dir).where(F.col("n").isNotNull()).select(
        "line_id", "n", "label")


def parity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not valid integers, with their text."""
    return _labelled(spark, data_dir).where(F.col("n").isNull()).select(
        "line_id", F.col("value").alias("text"))


def number_parity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_totals(parity_split_numbers(spark, data_dir).select("label"), ["label"])


# Reference SQL (DuckDB) over number_lines, one statement per job above.

PARITY_SPLIT_NUMBERS_SQL = f"""
SELECT line_id, n, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS label
FROM (SELECT line_id, {int_sql('value')} AS n FROM number_lines) WHERE n IS NOT NULL"""

NUMBER_PARITY_COUNTS_SQL = f"""
SELECT label, count(*) AS count FROM ({PARITY_SPLIT_NUMBERS_SQL}) GROUP BY label"""

PARITY_REJECTS_SQL = f"""
SELECT line_id, value AS text FROM number_lines WHERE {int_sql('value')} IS NULL"""
