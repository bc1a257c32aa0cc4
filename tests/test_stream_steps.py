"""The steps of the stream jobs over rows built here."""

import os
import random
import threading
from datetime import datetime, timedelta

from eventide.operators import joins
from eventide.plans import streams
from eventide.streaming import transforms as T
from eventide.streaming.runner import stage_in_order

START = datetime(2026, 3, 2)
MESSAGES = ("uid int, topic string, timestamp timestamp, partition int, offset bigint, "
            "address string, product string")


def _purchases(spark, rows):
    return spark.createDataFrame(
        [(uid, float(amount), START + timedelta(seconds=i), 0, i) for i, uid, amount in rows],
        "uid int, amount double, timestamp timestamp, partition int, offset bigint")


def test_count_windows_go_on_over_batches_and_replays(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(100)) for i in range(300)]
    for batch, start in enumerate(range(0, 300, 60)):
        for _ in range(2):  # a replay changes nothing
            streams.write_count_windows(_purchases(spark, rows[start:start + 60]), batch,
                                        str(tmp_path))
    expected = {}
    for uid in (1, 2, 3, 4):
        amounts = [a for _, u, a in rows if u == uid]
        for w in range(len(amounts) // 10):
            expected[uid, w] = sum(amounts[w * 10:w * 10 + 10]) / 10
    windows = T.count_window_averages(streams.read_batches(spark, str(tmp_path), streams.WINDOWS))
    got = windows.collect()
    assert len(got) == len(expected)
    assert {(r.uid, r.window_no): r.average for r in got} == expected


def test_a_frequent_users_windows_are_cut_into_chunks(spark):
    rows = [(i, 1 if i % 4 else 2, i % 7) for i in range(400)]
    whole = T.count_windows(_purchases(spark, rows), None)
    first = T.count_windows(_purchases(spark, rows[:133]), None, chunk_rows=16)
    then = T.count_windows(_purchases(spark, rows[133:]), first, chunk_rows=16)
    both = T.count_window_averages(first).unionByName(T.count_window_averages(then))
    assert sorted(both.collect()) == sorted(T.count_window_averages(whole).collect())


def test_first_matches_over_batches_equal_those_of_all_messages(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        topic = rng.choice(["users", "purchases", "purchases"])
        rows.append((rng.randrange(12), topic, START + timedelta(seconds=i // 2), i % 3, i,
                     f"{i} Elm St" if topic == "users" else None,
                     f"lamp {i}" if topic == "purchases" else None))
    rows.sort(key=lambda r: r[2:3] + r[1:2] + r[3:5])
    for batch, start in enumerate(range(0, 120, 30)):
        streams.write_first_matches(spark.createDataFrame(rows[start:start + 30], MESSAGES), batch,
                                    str(tmp_path))
    every = spark.createDataFrame(rows, MESSAGES)
    expected = joins.first_match_orders(
        every.where("topic = 'users'").withColumnRenamed("uid", "id"),
        every.where("topic = 'purchases'"))
    got = streams.read_batches(spark, str(tmp_path / "orders"), streams.FIRST_MATCHES)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_users_are_not_sent_through_the_driver_to_match_purchases(spark):
    purchases = spark.createDataFrame([(1, "lamp"), (2, "pen")], "uid int, product string")
    users = spark.createDataFrame([(1, "1 Elm St")], "id int, address string")
    orders = T.orders_against_table(purchases, users)
    assert [r.address for r in orders.collect()] == ["1 Elm St"]
    assert "Broadcast" not in orders._jdf.queryExecution().executedPlan().toString()


def test_a_run_of_a_sorted_table_has_files_for_all_cores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("eventide.streaming.runner.FILE_ROWS", 10)
    runs = stage_in_order(spark.range(0, 4000, 1, 2), ["id"], str(tmp_path), 4, partitions=8)
    assert len(runs) == 4
    for run in runs:
        assert len([f for f in os.listdir(run) if f.endswith(".parquet")]) >= 8


def test_queries_of_a_job_work_side_by_side(spark):
    met = threading.Barrier(2, timeout=60)

    def build(stream, checkpoint, out, trigger):
        return (stream.writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(lambda batch, batch_id: met.wait() if batch_id == 0 else None)
                .trigger(**trigger).start())
    streams.run_fed_stream(spark, "side_by_side", spark.range(40), ["id"], [build, build], pieces=2)
    assert not met.broken
