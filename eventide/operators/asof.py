"""As-of matching: each row meets the latest of its key's earlier records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import CHUNK_ROWS, keyed_scan

# Before every time a table can hold, in microseconds.
_ALWAYS = -(1 << 63)


def latest_before(rows: DataFrame, records: DataFrame, key: str, at: Column, known_at: Column,
                  order: list[str], values: list[str], first_if_none: bool = False,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add to each of ``rows`` the ``values`` of its key's latest record at that time.

    ``at`` is the time of a row and ``known_at`` that of a record, both
    timestamps; a record of the same time counts as known.  Records of equal
    time are ranked by the columns ``order``, which also tell apart the rows.
    With ``first_if_none`` a row before its key's first record gets that
    record; otherwise, and without any record, it gives no row.

    Rows and records form one sequence per key.  The latest record so far is
    a running maximum over it, so the sequence of a key that holds a large
    share of all rows is cut into chunks and scanned in parallel.
    """
    record = F.struct(F.unix_micros(known_at).alias("known_at"), *order, *values)
    known = records.select(F.col(key).alias("_key"), record.alias("_record"))
    if first_if_none:
        earliest = known.groupBy("_key").agg(F.min("_record").alias("_record"))
        known = known.select("*", F.col("_record.known_at").alias("_at")).union(
            earliest.select("*", F.lit(_ALWAYS).alias("_at")))
    else:
        known = known.select("*", F.col("_record.known_at").alias("_at"))
    row = F.struct(*rows.columns)
    events = rows.select(F.col(key).alias("_key"), F.unix_micros(at).alias("_at"), F.lit(1).alias(
        "_side"), *[F.col(c).alias(f"_{c}") for c in order], row.alias("_row")).unionByName(
        known.select("_key", "_at", F.lit(0).alias("_side"),
                     *[F.col(f"_record.{c}").alias(f"_{c}") for c in order], "_record"),
        allowMissingColumns=True)
    found = keyed_scan(events, ["_key"], ["_at", "_side", *[f"_{c}" for c in order]],
                       {"_latest": ("max", "_record")}, chunk_rows, materialize=True)
    return found.where("_side = 1 AND _latest IS NOT NULL").select(
        "_row.*", *[F.col(f"_latest.{v}").alias(v) for v in values])
