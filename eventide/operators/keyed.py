"""Keyed counting: running values, totals, milestones and count windows.

Order-sensitive operators take explicit ``order`` columns, unique within a
key, because a DataFrame has no arrival order of its own.  Running values go
through ``keyed_scan``, which splits hot keys; totals and latest values are
plain aggregations with map-side partial aggregation, so a hot key never
gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import CHUNK_ROWS, keyed_scan


def pair_with_one(df: DataFrame, text: str = "value", key: str = "key") -> DataFrame:
    """Key each line by its whole text and give it the value 1.

    The text is not split, trimmed, case folded or normalised.
    """
    return df.withColumn(key, F.col(text)).withColumn("one", F.lit(1).cast("bigint"))


def count_text(key: Column, count: Column) -> Column:
    """Key followed directly by the count, with no separator (``Tamsin5``)."""
    return F.concat(key, count.cast("string"))


def running_totals(df: DataFrame, keys: list[str], order: list[str],
                   value: str | None = None, count_name: str = "running_count",
                   total_name: str = "running_total", chunk_rows: int = CHUNK_ROWS,
                   materialize: bool = False) -> DataFrame:
    """One output per input: the key's count (and sum of ``value``) so far."""
    aggs = {count_name: ("count", None)}
    if value is not None:
        aggs[total_name] = ("sum", value)
    return keyed_scan(df, keys, order, aggs, chunk_rows, materialize=materialize)


def key_totals(df: DataFrame, keys: list[str], value: str | None = None,
               count_name: str = "count", total_name: str = "total") -> DataFrame:
    """The final running values: rows (and sum of ``value``) per key."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if value is not None:
        aggs.append(F.sum(value).alias(total_name))
    return df.groupBy(*keys).agg(*aggs)


def milestones(df: DataFrame, keys: list[str], order: list[str],
               value: str, every: int = 5, count_name: str = "n", total_name: str = "total",
               chunk_rows: int = CHUNK_ROWS, materialize: bool = False) -> DataFrame:
    """On a key's ``every``-th, 2*``every``-th, ... row, its cumulative sum.

    The count restarts after each milestone but the sum never does, so the
    totals keep growing.  A last run shorter than ``every`` emits nothing.
    """
    scanned = running_totals(df, keys, order, value, count_name, total_name, chunk_rows,
                             materialize)
    return scanned.where(F.col(count_name) % every == 0)


def count_windows(df: DataFrame, keys: list[str], order: list[str],
                  value: str, size: int = 10, chunk_rows: int = CHUNK_ROWS,
                  materialize: bool = False) -> DataFrame:
    """Tumbling count windows: each run of ``size`` rows of a key.

    Returns ``keys, window_no, count, total, average`` for complete windows
    only; an incomplete last run never counts.  Window numbers start at 0.
    A window holds at most ``size`` rows, and consecutive rows mostly sit in
    the same task after the scan, so partial aggregation shrinks the second
    shuffle about ``size``-fold.
    """
    scanned = running_totals(df, keys, order, chunk_rows=chunk_rows, materialize=materialize)
    windows = scanned.withColumn(
        "window_no", F.floor((F.col("running_count") - 1) / size).cast("bigint"))
    agg = (windows.groupBy(*keys, "window_no")
           .agg(F.count(F.lit(1)).alias("count"), F.sum(value).alias("total")))
    return (agg.where(F.col("count") == size)
            .withColumn("average", F.col("total") / F.lit(float(size))))


def window_aggregates(df: DataFrame, keys: list[str], order: list[str], aggs: list[Column],
                      size: int = 10, chunk_rows: int = CHUNK_ROWS,
                      materialize: bool = False) -> DataFrame:
    """Any aggregates over tumbling count windows: ``keys, window_no`` and ``aggs``.

    Windows are those of :func:`count_windows`.  One holds ``size`` rows, so
    aggregates that gather their values, such as a median, stay small.
    """
    scanned = running_totals(df, keys, order, chunk_rows=chunk_rows, materialize=materialize)
    window = F.floor((F.col("running_count") - 1) / size).cast("bigint").alias("window_no")
    return scanned.groupBy(*keys, window).agg(F.count(F.lit(1)).alias("_rows"), *aggs).where(
        F.col("_rows") == size).drop("_rows")


def exact_percentiles(df: DataFrame, key: str, value: str, percents: dict[str, int],
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each key's smallest value that at least so many percent of its rows do not exceed.

    ``percents`` maps an output name to a whole percentage.  Equal values are
    counted first, and ranks come from running sums of the counts, so no task
    has to sort or hold all rows of a key.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = keyed_scan(counts, [key], [value], {"_upto": ("sum", "_n")}, chunk_rows,
                        materialize=True)
    # Dealt out anew, so that a key with many values can be split in the join.
    totals = ranked.groupBy(key).agg(F.max("_upto").alias("_all")).hint("rebalance")
    return ranked.join(totals, key).groupBy(key).agg(*[
        F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col(value))).alias(name)
        for name, percent in percents.items()])


def count_below(df: DataFrame, value: str, name: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``name``: how many of all rows have a strictly lower ``value``.

    Equal values are counted first and ranked by a running sum over chunks,
    so no task sees all rows.  No value may be null.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = keyed_scan(counts, [], [value], {"_lower": ("sum", "_n")}, chunk_rows,
                        inclusive=False, materialize=True)
    # Dealt out anew, so that the rows of a frequent value can be split in the join.
    lower = ranked.select(value, F.coalesce("_lower", F.lit(0)).alias(name)).hint("rebalance")
    return df.join(lower, value)


def latest_by(df: DataFrame, keys: list[str], order: str | Column,
              values: list[str]) -> DataFrame:
    """Each key's values from its row that is last in ``order``.

    ``max_by`` aggregates partially on the map side, so this stays parallel
    for any key distribution.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    picked = F.max_by(F.struct(*values), order_col).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, "_latest.*")
