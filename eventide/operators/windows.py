"""Time windows, event-time lateness and time repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import seconds_read_as_millis
from eventide.operators.scan import CHUNK_ROWS, keyed_scan


def tumbling_counts(df: DataFrame, keys: list[str], ts: str, length: str,
                    value: str | None = None) -> DataFrame:
    """Rows (and sum of ``value``) per key and epoch-aligned tumbling window.

    Windows are ``[window_start, window_end)``.  The aggregation is partial on
    the map side, so a hot key is combined before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("count")]
    if value is not None:
        aggs.append(F.sum(value).alias("total"))
    measures = ["count"] + (["total"] if value is not None else [])
    return (df.groupBy(*keys, F.window(ts, length).alias("_w")).agg(*aggs)
            .select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), *measures))


def with_window(df: DataFrame, ts: str, length: str) -> DataFrame:
    """Add the bounds of the tumbling window holding each row's ``ts``."""
    w = F.window(ts, length)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")) \
        .withColumn("window_end", F.col("_w.end")).drop("_w")


def with_watermark_before(df: DataFrame, event_ts: str, arrival: list[str],
                          lag_seconds: float = 0.0,
                          name: str = "watermark",
                          chunk_rows: int = CHUNK_ROWS, materialize: bool = True) -> DataFrame:
    """Add the watermark each row meets: the highest earlier event time, minus a lag.

    Rows form one sequence in ``arrival`` order.  The running maximum is a
    parallel prefix scan over chunks of that sequence, so no task holds the
    whole input.
    """
    scanned = keyed_scan(
        df, [], arrival, {"_wm_micros": ("max", F.unix_micros(F.col(event_ts)))},
        chunk_rows, inclusive=False, materialize=materialize)
    lag = int(lag_seconds * 1_000_000)
    return scanned.withColumn(name, F.timestamp_micros(F.col("_wm_micros") - F.lit(lag))) \
        .drop("_wm_micros")


def sessions(df: DataFrame, key: str, ts: str, order: list[str], pause: str,
             aggs: list[Column], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Aggregates over a key's rows between pauses longer than ``pause``.

    Returns ``key, session_start, session_end`` (the first and last time) and
    ``aggs``.  Rows count by their time ``ts``, whatever their order of
    arrival; ``order`` tells apart rows of equal time.  Each row's session
    start is found by running maxima, which need no task to hold all rows of
    a key.
    """
    every = [ts, *order]
    rows = keyed_scan(df, [key], every, {"_before": ("max", ts)}, chunk_rows, inclusive=False,
                      materialize=True)
    starts = F.col("_before").isNull() | (F.col(ts) > F.col("_before") + F.expr(f"INTERVAL {pause}"))
    rows = keyed_scan(rows.withColumn("_new", F.when(starts, F.col(ts))), [key], every,
                      {"session_start": ("max", "_new")}, chunk_rows, materialize=True)
    return rows.groupBy(key, "session_start").agg(F.max(ts).alias("session_end"), *aggs)


def split_late(df: DataFrame, event_ts: str, arrival: list[str], length: str,
               lag_seconds: float = 0.0, chunk_rows: int = CHUNK_ROWS,
               reached: Column | None = None) -> DataFrame:
    """Tag rows of an event-time window stream as late or on time.

    A row is late when the watermark before it is at or past the end of its
    window, so the window had already closed and the row would be dropped.
    Adds ``window_start``, ``window_end``, ``watermark`` and ``late``.
    ``reached`` is the watermark that rows before those of ``df`` had reached.
    """
    tagged = with_watermark_before(with_window(df, event_ts, length), event_ts,
                                   arrival, lag_seconds, chunk_rows=chunk_rows)
    if reached is not None:
        tagged = tagged.withColumn("watermark", F.greatest("watermark", reached))
    return tagged.withColumn(
        "late", F.coalesce(F.col("watermark") >= F.col("window_end"), F.lit(False)))


def repair_order_times(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Fix times written from epoch milliseconds read as epoch seconds.

    A time past year 9999 is such a time: its epoch seconds are really
    milliseconds.  Adds ``corrected_ts`` and ``repaired``.
    """
    broken = F.year(F.col(ts)) > 9999
    return df.withColumn("repaired", broken).withColumn(
        "corrected_ts", F.when(broken, seconds_read_as_millis(F.col(ts))).otherwise(F.col(ts)))


def hour_bucket(ts: Column) -> Column:
    """The UTC hour of ``ts`` as ``yyyy-MM-dd--HH``, one folder per hour."""
    return F.date_format(ts, "yyyy-MM-dd--HH")
