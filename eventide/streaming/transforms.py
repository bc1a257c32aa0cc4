"""Streaming DataFrame transforms.

Each takes streaming DataFrames and returns one, to be written by a sink.
Aggregations and joins use Spark's own stateful operators, and per-row running
values use the keyed processor.

Count windows and first messages take one micro-batch (see ``foreachBatch``)
and what they returned for the one before it.  Their state is so an ordinary
table, joined and aggregated for all keys at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import joins
from eventide.operators.keyed import count_text, latest_by
from eventide.operators.scan import CHUNK_ROWS, keyed_scan
from eventide.streaming.processors import RunningCountProcessor

LINE_ORDER = ["file_name", "line_no"]
ARRIVAL = ["timestamp", "partition", "offset"]


def running_name_count(lines: DataFrame) -> DataFrame:
    """One row per arriving line with its key's running count, across batches."""
    keyed = lines.select(*LINE_ORDER, F.col("value").alias("key"))
    out = keyed.groupBy("key").transformWithStateInPandas(
        statefulProcessor=RunningCountProcessor("key", LINE_ORDER, None, LINE_ORDER),
        outputStructType="file_name string, line_no bigint, key string, count bigint, "
                         "total double",
        outputMode="Append", timeMode="None")
    return out.select(*LINE_ORDER, "key", "count",
                      count_text(F.col("key"), F.col("count")).alias("text"))


def name_milestones(lines: DataFrame, every: int = 5, keep_history: bool = False) -> DataFrame:
    """On every ``every``-th line of a name, its cumulative count.

    With ``keep_history`` each name's full value history is kept in list
    state as well; the output is the same.
    """
    keyed = lines.select(*LINE_ORDER, F.col("value").alias("key"),
                         F.lit(1.0).alias("one"))
    out = keyed.groupBy("key").transformWithStateInPandas(
        statefulProcessor=RunningCountProcessor("key", LINE_ORDER, "one", [], every=every,
                                                keep_history=keep_history),
        outputStructType="key string, count bigint, total double",
        outputMode="Append", timeMode="None")
    return out.select("key", F.col("count").alias("n"), F.col("total").cast("bigint").alias("total"),
                      count_text(F.col("key"), F.col("total").cast("bigint")).alias("text"))


def name_totals(lines: DataFrame) -> DataFrame:
    """Running totals per name; use with update output mode."""
    return lines.groupBy(F.col("value").alias("key")).agg(F.count(F.lit(1)).alias("count"))


def windowed_name_count(lines: DataFrame, length: str = "20 seconds",
                        delay: str = "0 seconds") -> DataFrame:
    """Counts per name and tumbling window of arrival time, emitted once when closed."""
    w = (lines.withWatermark("arrived", delay)
         .groupBy(F.window("arrived", length).alias("_w"), F.col("value").alias("key"))
         .agg(F.count(F.lit(1)).alias("count")))
    return w.select("key", F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "count",
                    count_text(F.col("key"), F.col("count")).alias("text"))


def wall_clock_name_windows(lines: DataFrame, length: str = "20 seconds") -> DataFrame:
    """Counts per name and tumbling window of the time each line is read."""
    stamped = lines.withColumn("read_at", F.current_timestamp())
    w = (stamped.withWatermark("read_at", "0 seconds")
         .groupBy(F.window("read_at", length).alias("_w"), F.col("value").alias("key"))
         .agg(F.count(F.lit(1)).alias("count")))
    return w.select("key", F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "count")


def count_windows(purchases: DataFrame, before: DataFrame | None, size: int = 10,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Runs of ``size`` purchases per user after a micro-batch.

    ``before`` is the result for the micro-batch before it, None at first.
    Returns ``uid, window_no, count, total, seen``: the windows that the batch
    completes, whose ``count`` is ``size``, and the open window of every user
    so far.  ``seen`` counts all purchases of the user up to the last one in
    the window.
    """
    rows = purchases.select("uid", *ARRIVAL, F.lit(1).cast("bigint").alias("_new"),
                            F.lit(1).cast("bigint").alias("count"), F.col("amount").alias("total"))
    if before is not None:
        # A user's open window goes first, as one row without a time of arrival.
        last = latest_by(before, ["uid"], "seen", ["seen", "total"])
        is_open = F.col("seen") % size > 0
        rows = rows.unionByName(last.select(
            "uid", *[F.lit(None).cast(purchases.schema[c].dataType).alias(c) for c in ARRIVAL],
            F.col("seen").alias("_new"), (F.col("seen") % size).alias("count"),
            F.when(is_open, F.col("total")).otherwise(F.lit(0.0)).alias("total")))
    counted = keyed_scan(rows, ["uid"], ARRIVAL, {"seen": ("sum", "_new")}, chunk_rows)
    # The window of the first purchase that a row stands for, or of the next one.
    first = F.col("seen") - F.col("count")
    return counted.groupBy("uid", F.floor(first / size).cast("bigint").alias("window_no")).agg(
        F.sum("count").alias("count"), F.sum("total").alias("total"), F.max("seen").alias("seen"))


def count_window_averages(windows: DataFrame, size: int = 10) -> DataFrame:
    """The averages of the complete ones of :func:`count_windows`."""
    return windows.where(F.col("count") == size).select(
        "uid", "window_no", (F.col("total") / F.lit(float(size))).alias("average"))


def orders_against_table(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Streaming purchases matched with a static users table (no state kept).

    Users are shuffled to the purchases: a broadcast would send all of them
    through the driver again for every micro-batch.
    """
    p = purchases.select("uid", "product")
    u = users.select(F.col("id").alias("_id"), "address").hint("merge")
    return (p.join(u, p["uid"] == u["_id"], "inner")
            .select("uid", "address", "product", F.current_timestamp().alias("order_time")))


def orders_between_streams(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every user/purchase pair with ``id = uid`` between two streams, no time bound.

    Both sides are kept in state for good, as the order job requires; bound
    them with watermarks and a time condition where the data allows.
    """
    u = users.select(F.col("id").alias("_id"), "address")
    p = purchases.select("uid", "product")
    return (p.join(u, p["uid"] == u["_id"], "inner")
            .select("uid", "address", "product", F.current_timestamp().alias("order_time")))


def messages_by_id(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """The messages of two streams as one: ``uid``, position, ``address`` and ``product``."""
    cols = ["topic", *ARRIVAL]
    return (users.select(F.col("id").alias("uid"), *cols, "address")
            .unionByName(purchases.select("uid", *cols, "product"), allowMissingColumns=True))


def first_messages(messages: DataFrame, before: DataFrame | None) -> DataFrame:
    """Each id's first message of either topic after a micro-batch of :func:`messages_by_id`.

    ``before`` is the result for the micro-batch before it, None at first.
    """
    rows = messages if before is None else before.unionByName(messages)
    kept = [*ARRIVAL, "address", "product"]
    first = F.min_by(F.struct(*kept), F.struct(*ARRIVAL)).alias("_first")
    return rows.groupBy("uid", "topic").agg(first).select("uid", "topic", "_first.*")


def first_match_orders(messages: DataFrame, firsts: DataFrame) -> DataFrame:
    """First-match orders of a micro-batch, from the :func:`first_messages` after it."""
    users, purchases = _sides(firsts)
    # Shuffled, not broadcast: a broadcast would go through the driver in every batch.
    starts = joins.first_per_id(users.hint("merge"), purchases).hint("merge")
    return joins.first_match_orders(*_sides(messages), starts)


def _sides(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = messages.where(F.col("topic") == "users").withColumnRenamed("uid", "id")
    return users, messages.where(F.col("topic") == "purchases")
