"""Tokenising and filtering comma-separated course lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.keyed import key_totals
from eventide.operators.tokens import comma_tokens, is_word
from eventide.sources import read_line_table
from eventide.plans.sqlparts import (
    number_literal_sql, split_sql, trim_sql, utf16_length_sql)

COURSES = "course_lines"


def course_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trimmed token; inner empty tokens kept, trailing ones dropped."""
    lines = read_line_table(spark, data_dir, COURSES)
    return comma_tokens(lines, "value", keep=["line_id"])


def course_token_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words: tokens longer than three UTF-16 units that are not numbers.

    ``pos`` is the token's position before filtering.
    """
    tokens = course_tokens(spark, data_dir)
    return tokens.where(is_word(F.col("token")))


def course_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each surviving word occurs; tokens compare exactly."""
    return key_totals(course_token_filter(spark, data_dir).select("token"), ["token"])


# Reference SQL (DuckDB) over course_lines, one statement per job above.

COURSE_TOKENS_SQL = f"""
WITH split AS (SELECT line_id, {split_sql('value')} AS f FROM course_lines)
SELECT line_id, CAST(pos AS INTEGER) AS pos, {trim_sql('f[pos]')} AS token
FROM split, LATERAL (SELECT unnest(range(1, len(f) + 1)) AS pos)"""

COURSE_TOKEN_FILTER_SQL = f"""
SELECT * FROM ({COURSE_TOKENS_SQL})
WHERE {utf16_length_sql('token')} > 3 AND NOT {number_literal_sql('token')}"""

COURSE_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS count FROM ({COURSE_TOKEN_FILTER_SQL}) GROUP BY token"""
