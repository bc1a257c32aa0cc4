"""Streaming jobs over the tables, run to completion.

Each job reads its table as a stream.  The table is cut into contiguous runs
of its order, which are fed to the stream one micro-batch at a time, so
state must carry across batches.  A run has at most about BATCH_ROWS rows,
however large the table, which bounds the rows that one key has in a batch.
Streams made of joins and aggregations alone hold no key's rows together and
take runs of up to about JOIN_BATCH_ROWS rows.  Results go to an exactly-once file sink or
a keyed upsert table in the session's checkpoint folder, and the function
returns what the sink holds once all input is processed.  Jobs that promise
to survive a stop are stopped midway and resumed from their checkpoint.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import records
from eventide.operators.joins import audit_records
from eventide.operators.keyed import latest_by
from eventide.operators.windows import split_late
from eventide.plans.matching import DEFAULT_AUDIT_TAGS
from eventide.session import checkpoint_location, checkpoint_root, ensure_utc, ship_package
from eventide.sinks.files import write_json_partitioned
from eventide.sinks.batches import finished_paths, read_batch, read_batches, write_batch
from eventide.sinks.keyed import UpsertLog
from eventide.sinks.topics import as_messages, publish, publish_stream
from eventide.sources import read_line_table, read_table, read_topic_table
from eventide.streaming import transforms as T
from eventide.streaming.runner import Feed, drain, stage_in_order

# The fewest micro-batches that a table is cut into, and the rows aimed at in each.
PIECES, BATCH_ROWS, JOIN_BATCH_ROWS = 4, 1_000_000, 8_000_000
LINE_ORDER = ["file_name", "line_no"]
ARRIVAL = ["timestamp", "partition", "offset"]
TOPIC_ORDER = ["timestamp", "topic", "partition", "offset"]


def _prepare(spark: SparkSession) -> None:
    ensure_utc(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


Build = Callable[[DataFrame, str, str, dict], object]


def run_fed_stream(spark: SparkSession, name: str, table: DataFrame, order: list[str],
                   build: Build | list[Build], pieces: int | None = None, stop: bool = False,
                   closing: DataFrame | None = None, trigger: dict | None = None,
                   state_partitions: int | None = None, batch_rows: int | None = None,
                   out: str | None = None) -> str:
    """Feed ``table`` in ordered pieces to the query that ``build`` starts.

    ``build(stream, checkpoint, out, trigger)`` returns a started query
    writing under ``out``, by default a new folder; several may be given for
    queries that read the same stream, each with a checkpoint of its own.
    There are ``pieces`` pieces, or as many as it takes for ``batch_rows``
    rows in each.  With ``stop`` the queries are stopped after half of them
    and started again on the same checkpoints.  ``closing`` rows are fed last
    (an end-of-input marker that closes open event-time windows).
    ``state_partitions`` (default: the cluster's parallelism) is the number
    of partitions of keyed state; a checkpoint keeps it for good.  Returns
    ``out``.
    """
    _prepare(spark)
    pieces = pieces or max(PIECES, math.ceil(table.count() / (batch_rows or BATCH_ROWS)))
    builds = build if isinstance(build, list) else [build]
    with _stream_settings(spark, state_partitions or spark.sparkContext.defaultParallelism):
        return _run_fed(spark, name, table, order, builds, pieces, stop, closing, trigger, out)


@contextmanager
def _stream_settings(spark: SparkSession, n: int):
    # Stateful operators take their partition count from the first setting when a
    # checkpoint is first written.  The second gives a micro-batch several reading
    # tasks per core: those that start before the decoder is compiled stay slow.
    settings = {"spark.sql.shuffle.partitions": n, "spark.sql.files.minPartitionNum": 4 * n}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run_fed(spark, name, table, order, builds, pieces, stop, closing, trigger, out) -> str:
    work = checkpoint_location(spark, name)
    out = out or os.path.join(work, "out")
    feed = Feed(spark, os.path.join(work, "feed"), table.schema)
    staged = stage_in_order(table, order, work, pieces)
    starts = [partial(lambda build, checkpoint: build(
        feed.stream(), checkpoint, out, trigger or {"processingTime": "0 seconds"}),
        build, os.path.join(work, f"checkpoint-{i}")) for i, build in enumerate(builds)]
    queries = [None] * len(starts)

    def drained():
        # Side by side, so that the queries' work and waits for a trigger overlap.
        running = [query or start() for query, start in zip(queries, starts)]
        with ThreadPoolExecutor(len(starts)) as pool:
            return list(pool.map(drain, running, starts))

    try:
        for i, piece in enumerate(staged):
            feed.add(piece)
            queries = drained()
            if stop and i + 1 == len(staged) // 2:
                for query in queries:
                    query.stop()
                queries = [None] * len(starts)
        if closing is not None:
            feed.add(closing)
            # One more trigger lets the advanced watermark close the last windows.
            for _ in range(2):
                queries = drained()
    finally:
        for query in queries:
            if query is not None:
                query.stop()
    return out


def _append_sink(transform: Callable[[DataFrame], DataFrame], folder: str = "") -> Build:
    def build(stream, checkpoint, out, trigger):
        return (transform(stream).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).option("path", os.path.join(out, folder))
                .trigger(**trigger).start())
    return build


def _batch_sink(transform: Callable[[DataFrame], DataFrame],
                write: Callable[[DataFrame, int, str], None]) -> Build:
    def build(stream, checkpoint, out, trigger):
        return (transform(stream).writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(lambda batch, batch_id: write(batch, batch_id, out))
                .trigger(**trigger).start())
    return build


def _lines(spark, data_dir, name="name_lines", cols=("line_id", "file_name", "line_no",
                                                      "value", "arrived")) -> DataFrame:
    return read_line_table(spark, data_dir, name).select(*cols)


# Name lines -----------------------------------------------------------------

def stream_running_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running name counts kept in keyed state across micro-batches.

    Stopped after half the input and resumed from the checkpoint.
    """
    out = run_fed_stream(spark, "running_name_count", _lines(spark, data_dir), LINE_ORDER,
                         _append_sink(T.running_name_count), stop=True)
    return spark.read.parquet(out)


def _milestones(spark, data_dir, name, keep_history, stop=False, trigger=None):
    out = run_fed_stream(spark, name, _lines(spark, data_dir), LINE_ORDER,
                         _append_sink(lambda s: T.name_milestones(s, 5, keep_history)),
                         stop=stop, trigger=trigger)
    return spark.read.parquet(out)


def name_milestones_list_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milestones from the stream job that keeps every value of a name in list state."""
    return _milestones(spark, data_dir, "milestones_history", keep_history=True)


def name_milestones_checkpointed(spark: SparkSession, data_dir: str,
                                 trigger: dict | None = None) -> DataFrame:
    """Milestones as a restartable job: state checkpointed every second.

    The query is stopped halfway and resumed from its checkpoint; failures
    are retried three times, 100 ms apart.  The file sink commits each batch
    exactly once, so no row is lost or repeated.
    """
    return _milestones(spark, data_dir, "milestones_checkpointed", keep_history=False,
                       stop=True, trigger=trigger or {"processingTime": "1 second"})


def stream_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name totals updated after each micro-batch into a keyed table."""
    def build(stream, checkpoint, out, trigger):
        table = UpsertLog(out, ["key"], ["count"])
        return (T.name_totals(stream).writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(lambda df, batch_id: table.write_batch(df, batch_id))
                .trigger(**trigger).start())
    out = run_fed_stream(spark, "name_totals", _lines(spark, data_dir), LINE_ORDER, build)
    return UpsertLog(out, ["key"], ["count"]).read(spark)


def _closing_line(lines: DataFrame) -> DataFrame:
    # End-of-input marker: a keyless line a day after the last, so the
    # watermark passes every window.  It is never counted.
    return lines.agg(F.max("arrived").alias("arrived")).select(
        F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("value"),
        (F.col("arrived") + F.expr("INTERVAL 1 DAY")).alias("arrived"))


def stream_windowed_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-second name counts with a zero-lag watermark on arrival time."""
    lines = _lines(spark, data_dir)
    out = run_fed_stream(spark, "windowed_name_count", lines, ["arrived", "line_id"],
                         _append_sink(T.windowed_name_count), closing=_closing_line(lines))
    return spark.read.parquet(out).where(F.col("key").isNotNull())


def wall_clock_name_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names counted per 20-second window of the time each line is read.

    Updated counts are published after every micro-batch into a table keyed
    by name and window, so windows still open when the input ends are
    counted too; the watermark on the read time lets Spark drop a window's
    state once the clock has passed it.
    """
    keys, values = ["key", "window_start", "window_end"], ["count"]

    def build(stream, checkpoint, out, trigger):
        table = UpsertLog(out, keys, values)
        return (T.wall_clock_name_windows(stream).writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(lambda df, batch_id: table.write_batch(df, batch_id))
                .trigger(**trigger).start())
    out = run_fed_stream(spark, "wall_clock_windows", _lines(spark, data_dir), LINE_ORDER, build)
    return UpsertLog(out, keys, values).read(spark)


# Topics -----------------------------------------------------------------------

def _topic(spark, data_dir, name) -> DataFrame:
    return read_topic_table(spark, data_dir, name)


WINDOWS = "uid int, window_no bigint, count bigint, total double, seen bigint"


def write_count_windows(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add a micro-batch of purchases to their users' windows of ten.

    The windows it completes are written with every user's open window, from
    which the next batch goes on.
    """
    purchases = batch.select("uid", "amount", *ARRIVAL).persist()
    try:
        before = read_batch(batch.sparkSession, out, batch_id - 1)
        write_batch(T.count_windows(purchases, before), out, batch_id)
    finally:
        purchases.unpersist()


def stream_count_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-purchase window averages, the open window carried across batches."""
    out = run_fed_stream(spark, "count_windows", _topic(spark, data_dir, "purchase_topic"),
                         ARRIVAL, _batch_sink(records.purchase_messages, write_count_windows),
                         batch_rows=JOIN_BATCH_ROWS)
    return T.count_window_averages(read_batches(spark, out, WINDOWS))


def _upsert_averages(table: UpsertLog) -> Callable[[DataFrame, int, str], None]:
    """Keep each user's latest ten-purchase average in ``table``."""
    def write(batch, batch_id, _):
        windows = os.path.join(table.path, "windows")
        write_count_windows(batch, batch_id, windows)
        closed = T.count_window_averages(read_batch(batch.sparkSession, windows, batch_id))
        # One batch can close several windows of a user: keep the latest.
        latest = latest_by(closed, ["uid"], "window_no", ["average"])
        table.write_batch(latest.select(F.col("uid").cast("bigint").alias("uid"), "average"),
                          batch_id)
    return write


def purchase_averages_upsert(spark: SparkSession, data_dir: str,
                             stop: bool = False) -> DataFrame:
    """Latest ten-purchase averages merged into the keyed averages table.

    The table starts as ``averages``; each micro-batch upserts the users
    whose window closed, keyed by uid, idempotently per batch.
    """
    table = UpsertLog(checkpoint_location(spark, "averages"), ["uid"], ["average"])
    table.write_base(read_table(spark, data_dir, "averages").select("uid", "average"))
    run_fed_stream(spark, "averages_upsert", _topic(spark, data_dir, "purchase_topic"), ARRIVAL,
                   _batch_sink(records.purchase_messages, _upsert_averages(table)), stop=stop,
                   batch_rows=JOIN_BATCH_ROWS)
    return table.read(spark)


ORDERS_TOPIC = "transportOrders"


def _publish_orders(orders: Callable[[DataFrame], DataFrame]) -> Build:
    """Publish the orders made of a stream to the orders topic under the output folder."""
    def build(stream, checkpoint, out, trigger):
        texts = orders(stream).select(records.encode_orders("order_time").alias("value"))
        return publish_stream(texts, "value", ORDERS_TOPIC, checkpoint,
                              path=os.path.join(out, ORDERS_TOPIC), trigger=trigger)
    return build


def _pairs(stream: DataFrame) -> DataFrame:
    """All orders between the users and the purchases of one stream of both topics."""
    return T.orders_between_streams(
        records.user_messages(stream.where(F.col("topic") == "users")),
        records.purchase_messages(stream.where(F.col("topic") == "purchases")))


def _rejects(stream: DataFrame) -> DataFrame:
    """The messages of a stream of both topics that do not decode."""
    users, purchases = (stream.where(F.col("topic") == t) for t in ("users", "purchases"))
    return records.user_rejects(users).withColumn("topic", F.lit("users")).unionByName(
        records.purchase_rejects(purchases).withColumn("topic", F.lit("purchases")))


def run_order_job(spark: SparkSession, data_dir: str, output_dir: str, stop: bool = False,
                  trigger: dict | None = None) -> UpsertLog:
    """Match and average as one job, whose branches resume from their checkpoints.

    Every user/purchase pair is published to the topic table
    ``transportOrders`` under ``output_dir``, messages that do not decode go
    to ``rejects``, and the averages table is kept up to date; it is returned.
    With ``stop`` the job is stopped midway and started again.
    """
    both = (_topic(spark, data_dir, "user_topic")
            .unionByName(_topic(spark, data_dir, "purchase_topic")))
    table = UpsertLog(os.path.join(output_dir, "averages"), ["uid"], ["average"])
    table.write_base(read_table(spark, data_dir, "averages").select("uid", "average"))

    averages = _batch_sink(
        lambda s: records.purchase_messages(s.where(F.col("topic") == "purchases")),
        _upsert_averages(table))
    run_fed_stream(spark, "order_job", both, TOPIC_ORDER,
                   [_publish_orders(_pairs), averages, _append_sink(_rejects, "rejects")],
                   stop=stop, trigger=trigger or {"processingTime": "6 seconds"}, out=output_dir,
                   batch_rows=JOIN_BATCH_ROWS)
    return table


def order_job_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order job, stopped midway and resumed: the final averages table."""
    out = checkpoint_location(spark, "order_job_output")
    return run_order_job(spark, data_dir, out, stop=True).read(spark)


def stream_transport_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming purchases matched against the users table, as published to the topic."""
    checkpoint_root(spark)
    # Decoded once, not in every micro-batch.
    users = records.user_messages(_topic(spark, data_dir, "user_topic")).select(
        "id", "address").checkpoint()
    build = _publish_orders(
        lambda s: T.orders_against_table(records.purchase_messages(s), users))
    out = run_fed_stream(spark, "stream_static_orders",
                         _topic(spark, data_dir, "purchase_topic"), ARRIVAL, build,
                         batch_rows=JOIN_BATCH_ROWS)
    sent = records.order_messages(spark.read.parquet(os.path.join(out, ORDERS_TOPIC)))
    return sent.select("uid", "address", "product", F.col("ts").alias("order_time"))


def stream_stream_transport_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and purchases both streamed and matched with no time bound."""
    both = (_topic(spark, data_dir, "user_topic")
            .unionByName(_topic(spark, data_dir, "purchase_topic")))
    out = run_fed_stream(spark, "stream_stream_orders", both, TOPIC_ORDER, _append_sink(_pairs),
                         batch_rows=JOIN_BATCH_ROWS)
    return spark.read.parquet(out)


FIRST_MATCHES = ("trigger_topic string, trigger_partition int, trigger_offset bigint, "
                 "uid int, address string, product string")


def write_first_matches(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the first-match orders that a micro-batch of messages triggers.

    Each id's first user and first purchase message are kept for the next batch.
    """
    firsts, orders = (os.path.join(out, name) for name in ("firsts", "orders"))
    spark = batch.sparkSession
    messages = batch.persist()
    try:
        write_batch(T.first_messages(messages, read_batch(spark, firsts, batch_id - 1)),
                    firsts, batch_id)
        write_batch(T.first_match_orders(messages, read_batch(spark, firsts, batch_id)),
                    orders, batch_id)
    finally:
        messages.unpersist()


def stream_first_match_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-user, first-purchase match on both topics as one stream."""
    both = (_topic(spark, data_dir, "user_topic")
            .unionByName(_topic(spark, data_dir, "purchase_topic")))

    def transform(stream):
        users = records.user_messages(stream.where(F.col("topic") == "users"))
        purchases = records.purchase_messages(stream.where(F.col("topic") == "purchases"))
        return T.messages_by_id(users, purchases)
    out = run_fed_stream(spark, "stream_first_match", both, TOPIC_ORDER,
                         _batch_sink(transform, write_first_matches), batch_rows=JOIN_BATCH_ROWS)
    return read_batches(spark, os.path.join(out, "orders"), FIRST_MATCHES)


def stream_purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases decoded continuously into a typed table and a rejects table.

    Each table has a streaming query of its own, whose file sink commits
    every batch exactly once.  The job is stopped halfway and resumed.
    """
    typed = _append_sink(lambda s: records.purchase_messages(s).select(
        "partition", "offset", "uid", "credit_card", "invoice_address", "price", "product", "ts",
        "amount"), "purchases")
    out = run_fed_stream(spark, "purchase_ingest", _topic(spark, data_dir, "purchase_topic"),
                         ARRIVAL, [typed, _append_sink(records.purchase_rejects, "rejects")],
                         stop=True)
    return spark.read.parquet(os.path.join(out, "purchases"))


HELD = ("partition int, offset bigint, uid int, product string, ts timestamp, "
        "window_start timestamp, window_end timestamp")


def pass_windows_on(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add a micro-batch of purchases to their windows and write the windows that close.

    A purchase is dropped when an earlier one, of this or any earlier batch,
    has a time at or past the end of its window.  The highest time so far and
    the purchases of open windows are kept for the next batch.
    """
    windows, held, highest = (os.path.join(out, name) for name in ("windows", "held", "highest"))
    spark = batch.sparkSession
    before = read_batch(spark, highest, batch_id - 1)
    reached = before.first()["micros"] if before is not None else None
    tagged = split_late(batch, "ts", ARRIVAL, "2 seconds",
                        reached=F.timestamp_micros(F.lit(reached).cast("bigint"))).persist()
    try:
        now = tagged.agg(F.greatest(F.max(F.unix_micros("ts")), F.lit(reached).cast("bigint"))
                         .alias("micros"))
        write_batch(now, highest, batch_id)
        now = F.timestamp_micros(F.lit(read_batch(spark, highest, batch_id).first()["micros"])
                                 .cast("bigint"))
        rows = tagged.where(~F.col("late")).select(
            "partition", "offset", "uid", "product", "ts", "window_start", "window_end")
        if before is not None:
            rows = rows.unionByName(read_batch(spark, held, batch_id - 1))
        closed = F.coalesce(F.col("window_end") <= now, F.lit(False))
        write_batch(rows.where(closed), windows, batch_id)
        write_batch(rows.where(~closed), held, batch_id)
    finally:
        tagged.unpersist()


def stream_purchase_windows_late_drop(spark: SparkSession, data_dir: str,
                                      pieces: int | None = None) -> DataFrame:
    """Per-user two-second event-time windows with a zero-lag watermark.

    Every purchase moves the watermark for those after it, so which ones are
    late does not depend on how the input is cut into micro-batches.  The end
    of the input closes the windows that are still open.
    """
    out = run_fed_stream(spark, "late_drop", _topic(spark, data_dir, "purchase_topic"), ARRIVAL,
                         _batch_sink(records.purchase_messages, pass_windows_on), pieces=pieces,
                         batch_rows=JOIN_BATCH_ROWS)
    closed = read_batches(spark, os.path.join(out, "windows"), HELD)
    still_open = finished_paths(spark, os.path.join(out, "held"))[-1:]
    return closed.unionByName(spark.read.parquet(still_open[0][1])) if still_open else closed


# The order job with its side outputs ------------------------------------------

def write_order_batch(batch: DataFrame, batch_id: int, output_dir: str,
                      bootstrap_servers: str | None = None,
                      tags: dict[str, object] | None = None) -> None:
    """Fan one micro-batch of the order job out to its three outputs.

    Rows with a ``reason`` are messages that did not decode and go to
    ``rejects``; the others are orders.  An output that a failed attempt had
    finished is not written again, so a retry repeats no record.  Only Kafka
    may get an order twice.
    """
    batch = batch.persist()
    try:
        orders = batch.where(F.col("reason").isNull())
        if bootstrap_servers:
            publish(orders, "value", ORDERS_TOPIC, bootstrap_servers)
        else:
            write_batch(as_messages(orders, "value", ORDERS_TOPIC),
                        os.path.join(output_dir, "transport_orders"), batch_id)
        write_batch(audit_records(orders, tags or DEFAULT_AUDIT_TAGS),
                    os.path.join(output_dir, "audit"), batch_id, write_json_partitioned)
        write_batch(batch.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "value", "reason"),
            os.path.join(output_dir, "rejects"), batch_id)
    finally:
        batch.unpersist()


def run_transport_orders_job(spark: SparkSession, data_dir: str, output_dir: str,
                             bootstrap_servers: str | None = None,
                             tags: dict[str, object] | None = None,
                             trigger: dict | None = None) -> None:
    """The order job: match both topics, publish orders and write audit records.

    Each micro-batch is persisted once and fanned out to the
    ``transportOrders`` topic (Kafka when ``bootstrap_servers`` is given,
    otherwise a topic table under ``output_dir``), to audit records as JSON
    lines in year/month/day folders of the batch, and to a table of the
    messages that did not decode.  Checkpoints every 6 seconds.
    """
    both = (_topic(spark, data_dir, "user_topic")
            .unionByName(_topic(spark, data_dir, "purchase_topic")))

    def build(stream, checkpoint, out, trig):
        orders = _pairs(stream).withColumn("value", records.encode_orders("order_time"))
        return (orders.unionByName(_rejects(stream), allowMissingColumns=True).writeStream
                .option("checkpointLocation", checkpoint)
                .foreachBatch(lambda batch, batch_id: write_order_batch(
                    batch, batch_id, output_dir, bootstrap_servers, tags))
                .trigger(**trig).start())
    run_fed_stream(spark, "transport_orders_job", both, TOPIC_ORDER, build,
                   trigger=trigger or {"processingTime": "6 seconds"})
