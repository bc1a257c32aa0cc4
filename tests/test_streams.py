"""Streaming forms agree with the batch forms; stops and restarts lose nothing."""

import os

import pytest

from eventide.plans import matching, messages, names, purchases, streams
from tests.sqlcheck import assert_same, duck


@pytest.fixture(scope="module")
def small(data_root):
    path = os.path.join(data_root, "sf0.001")
    return path, duck(path)


@pytest.mark.parametrize("stream_fn, sql", [
    (streams.stream_running_name_count, names.RUNNING_NAME_COUNT_SQL),
    (streams.name_milestones_checkpointed, names.NAME_MILESTONES_SQL),
    (streams.name_milestones_list_state, names.NAME_MILESTONES_SQL),
    (streams.stream_name_totals, names.NAME_TOTALS_SQL),
    (streams.stream_windowed_name_count, names.WINDOWED_NAME_COUNT_SQL),
    (streams.stream_count_window_averages, purchases.PURCHASE_COUNT_WINDOW_AVERAGES_SQL),
    (streams.stream_first_match_orders, matching.FIRST_MATCH_ORDERS_SQL),
    (streams.stream_purchase_ingest, messages.DECODE_PURCHASE_MESSAGES_SQL),
    (streams.purchase_averages_upsert, purchases.PURCHASE_AVERAGES_UPSERT_SQL),
    (streams.order_job_resume, purchases.PURCHASE_AVERAGES_UPSERT_SQL),
], ids=lambda f: getattr(f, "__name__", "sql"))
def test_stream_final_rows_equal_batch(spark, small, stream_fn, sql):
    path, con = small
    assert_same(stream_fn(spark, path), con, sql)


def test_stream_orders_match_batch_pairs(spark, small):
    path, _ = small
    key = ["uid", "address", "product"]
    batch = matching.transport_orders_job(spark, path).select(*key)
    for fn in (streams.stream_transport_orders, streams.stream_stream_transport_orders):
        got = fn(spark, path).select(*key)
        assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_late_drop_stream_keeps_every_window_row_once(spark, small):
    path, _ = small
    got = streams.stream_purchase_windows_late_drop(spark, path)
    assert got.count() == got.select("partition", "offset").distinct().count()
    valid = messages.decode_purchase_messages(spark, path).count()
    assert 0 < got.count() <= valid


@pytest.mark.parametrize("pieces", [1, 5])
def test_late_purchases_are_dropped_within_their_own_batch_too(spark, small, pieces):
    path, con = small
    assert_same(streams.stream_purchase_windows_late_drop(spark, path, pieces), con,
                purchases.PURCHASE_WINDOW_PASSTHROUGH_SQL)


def test_failed_batch_is_retried_from_the_checkpoint(spark, small, tmp_path):
    """A sink that fails once mid-run: the restart loses and repeats nothing."""
    from eventide.plans.streams import run_fed_stream
    from eventide.sinks.keyed import UpsertLog
    from eventide.streaming.transforms import name_totals
    path, con = small
    lines = spark.read.parquet(os.path.join(path, "name_lines.parquet")).select(
        "line_id", "file_name", "line_no", "value", "arrived")
    flag = tmp_path / "failed-once"

    def build(stream, checkpoint, out, trigger):
        table = UpsertLog(out, ["key"], ["count"])

        def write(batch, batch_id):
            table.write_batch(batch, batch_id)
            if batch_id == 2 and not flag.exists():
                flag.write_text("x")
                raise RuntimeError("injected failure after writing batch 2")
        return (name_totals(stream).writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint).foreachBatch(write)
                .trigger(**trigger).start())
    out = run_fed_stream(spark, "retry_test", lines, ["file_name", "line_no"], build)
    assert flag.exists()
    assert_same(UpsertLog(out, ["key"], ["count"]).read(spark), con, names.NAME_TOTALS_SQL)


def test_wall_clock_windows_count_every_line_once(spark, small):
    path, _ = small
    got = streams.wall_clock_name_windows(spark, path)
    lines = spark.read.parquet(os.path.join(path, "name_lines.parquet")).count()
    assert got.agg({"count": "sum"}).first()[0] == lines
    assert got.where("window_end != window_start + INTERVAL 20 SECONDS").count() == 0


def test_staged_runs_are_contiguous_and_ordered(spark, small, tmp_path):
    from eventide.streaming.runner import stage_in_order
    path, _ = small
    lines = spark.read.parquet(os.path.join(path, "name_lines.parquet"))
    runs = stage_in_order(lines, ["file_name", "line_no"], str(tmp_path), 3, partitions=12)
    assert len(runs) == 3
    bounds = [spark.read.parquet(r).selectExpr("min(struct(file_name, line_no)) as lo",
                                               "max(struct(file_name, line_no)) as hi",
                                               "count(*) as n").first() for r in runs]
    assert sum(b.n for b in bounds) == lines.count()
    for before, after in zip(bounds, bounds[1:]):
        assert tuple(before.hi) < tuple(after.lo)


def test_larger_tables_make_more_batches(spark, small, monkeypatch):
    path, con = small
    lines = spark.read.parquet(os.path.join(path, "name_lines.parquet"))
    sizes = []

    def counted(stream, checkpoint, out, trigger):
        return (stream.writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(lambda batch, _: sizes.append(batch.count()))
                .trigger(**trigger).start())
    streams.run_fed_stream(spark, "sizes", lines, ["file_name", "line_no"], counted, batch_rows=80)
    assert sum(sizes) == lines.count() == 800
    assert len([n for n in sizes if n]) == 10 and max(sizes) < 160
    monkeypatch.setattr(streams, "BATCH_ROWS", 100)
    assert_same(streams.stream_running_name_count(spark, path), con, names.RUNNING_NAME_COUNT_SQL)


def test_order_job_publishes_over_a_restart(spark, small, tmp_path):
    path, con = small
    table = streams.run_order_job(spark, path, str(tmp_path), stop=True,
                                  trigger={"processingTime": "0 seconds"})
    assert_same(table.read(spark), con, purchases.PURCHASE_AVERAGES_UPSERT_SQL)
    topic = spark.read.parquet(str(tmp_path / "transportOrders"))
    assert topic.where("key IS NOT NULL OR topic != 'transportOrders'").count() == 0
    sent = topic.selectExpr("substring_index(decode(value, 'UTF-8'), ',', 3) AS text")
    pairs = matching.transport_orders_job(spark, path).selectExpr(
        "concat_ws(',', cast(uid AS string), address, product) AS text")
    assert sent.count() == pairs.count()
    assert pairs.exceptAll(sent).count() == 0
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejects.count() == (messages.user_message_rejects(spark, path).count()
                               + messages.purchase_message_rejects(spark, path).count())


def test_keyed_tables_are_compacted_as_they_grow(spark, tmp_path):
    from eventide.sinks.keyed import UpsertLog
    table = UpsertLog(str(tmp_path), ["k"], ["v"], compact_every=3)
    table.write_base(spark.createDataFrame([(k, -1) for k in range(5)], "k int, v int"))
    expected = dict.fromkeys(range(5), -1)
    for batch in range(8):
        rows = {batch % 4: batch, 9: batch}
        for _ in range(2):  # a replay changes nothing
            table.write_batch(spark.createDataFrame(list(rows.items()), "k int, v int"), batch)
        expected |= rows
        assert {r["k"]: r["v"] for r in table.read(spark).collect()} == expected
        assert len(table._folders(spark)) <= 3
