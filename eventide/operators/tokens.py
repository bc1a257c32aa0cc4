"""Line tokenising, word filtering and routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import (
    is_number_literal, java_trim, parse_int, split_fields, utf16_length)
from eventide.operators.records import evaluate_once


def comma_tokens(df: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per comma-separated token, trimmed of characters up to U+0020.

    Trailing empty fields are dropped, inner ones kept; ``pos`` is the
    1-based position in the line.
    """
    keep = keep or []
    return (df.select(*keep, F.posexplode(split_fields(F.col(text))).alias("_p", "_t"))
            .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"),
                    java_trim(F.col("_t")).alias("token")))


def is_word(token: Column, min_length: int = 4) -> Column:
    """A token longer than ``min_length - 1`` UTF-16 units that is not a number."""
    return (utf16_length(token) >= min_length) & ~is_number_literal(token)


def prefix(text: Column, head: str = "processed:") -> Column:
    return F.concat(F.lit(head), text)


def parity(df: DataFrame, text: str = "value") -> DataFrame:
    """Parse each line as a 32-bit integer and label it ``even`` or ``odd``.

    Adds ``n`` (null for an invalid line) and ``label``.
    """
    parsed = evaluate_once(df, parse_int(F.col(text)).alias("n"))
    return parsed.withColumn(
        "label", F.when(F.col("n") % 2 == 0, F.lit("even"))
        .when(F.col("n").isNotNull(), F.lit("odd")))
