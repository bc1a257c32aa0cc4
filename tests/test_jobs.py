"""Jobs write their outputs where the job promises."""

import glob
import json
import os

import pytest

from eventide.plans import jobs, messages, names, numbers, relay


@pytest.fixture
def out(tmp_path):
    return str(tmp_path)


def read_text(path):
    rows = []
    for f in sorted(glob.glob(os.path.join(path, "**", "part-*"), recursive=True)):
        with open(f, encoding="utf-8") as fh:
            rows += fh.read().split("\n")[:-1]
    return rows


def test_copy_writes_every_line_unchanged(spark, sf001, out):
    jobs.run_copy_text_lines(spark, sf001, os.path.join(out, "copy"))
    got = sorted(read_text(os.path.join(out, "copy")))
    exp = sorted(r.value for r in names.copy_text_lines(spark, sf001).collect())
    assert got == exp


def test_hourly_folders_are_named_by_bucket(spark, sf001, out):
    target = os.path.join(out, "hourly")
    jobs.run_name_lines_hourly_folders(spark, sf001, target)
    rows = names.name_lines_hourly_folders(spark, sf001).collect()
    buckets = {r.bucket for r in rows}
    folders = {d for d in os.listdir(target) if os.path.isdir(os.path.join(target, d))}
    assert folders == buckets
    for b in buckets:
        assert sorted(read_text(os.path.join(target, b))) == sorted(
            r.value for r in rows if r.bucket == b)


def test_parity_split_writes_one_folder_per_label_and_rejects(spark, sf001, out):
    jobs.run_parity_split(spark, sf001, out)
    rows = numbers.parity_split_numbers(spark, sf001).collect()
    for label in ("even", "odd"):
        assert sorted(map(int, read_text(os.path.join(out, label)))) == sorted(
            r.n for r in rows if r.label == label)
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() + len(rows) == spark.read.parquet(
        os.path.join(sf001, "number_lines.parquet")).count()


def test_relay_publishes_to_a_topic_table(spark, sf001, out):
    jobs.run_topic_relay(spark, sf001, out, show=False)
    topic = spark.read.parquet(os.path.join(out, "test-out"))
    assert topic.where("key is not null").count() == 0
    got = sorted(r.v for r in topic.selectExpr("decode(value, 'UTF-8') as v").collect())
    assert got == sorted(r.value for r in relay.topic_relay(spark, sf001).collect())


def test_audit_records_are_json_lines_by_day(spark, sf001, out):
    jobs.run_order_audit_records(spark, sf001, out)
    files = glob.glob(os.path.join(out, "year=*", "month=*", "day=*", "*.json"))
    assert files
    with open(files[0], encoding="utf-8") as fh:
        record = json.loads(fh.readline())
    assert {"log_timestamp", "environment", "uid", "product"} <= set(record)


def test_loaders_publish_and_quarantine(spark, sf001, out):
    jobs.run_load_users(spark, sf001, out, show=False)
    users = spark.read.parquet(os.path.join(out, "users"))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert users.count() > 0 and set(rejects.columns) == {"file_name", "line_no", "line", "reason"}


def test_text_files_read_back_with_line_numbers(spark, out):
    from eventide.sources import read_text_files
    folder = os.path.join(out, "texts")
    os.makedirs(folder)
    # Made-up name files, with an empty line and a trailing space kept.
    contents = {"a.txt": ["Ann", "", "ann ", "Ann"], "b.txt": ["Bo"]}
    for name, lines in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    got = {(os.path.basename(r.file_name), r.line_no, r.value)
           for r in read_text_files(spark, folder).collect()}
    assert got == {(n, i + 1, v) for n, lines in contents.items() for i, v in enumerate(lines)}


def test_order_job_fans_out_to_topic_and_audit(spark, sf001, out):
    from eventide.plans import matching
    from eventide.plans.streams import run_transport_orders_job
    run_transport_orders_job(spark, sf001, out, trigger={"processingTime": "0 seconds"})
    topic = spark.read.parquet(os.path.join(out, "transport_orders"))
    audit = spark.read.json(os.path.join(out, "audit"))
    batch = matching.transport_orders_job(spark, sf001)
    assert topic.count() == batch.count() == audit.count()
    sent = topic.selectExpr("substring_index(decode(value, 'UTF-8'), ',', 3) as v")
    expected = batch.selectExpr("concat_ws(',', cast(uid as string), address, product) as v")
    assert sent.exceptAll(expected).count() == 0 and expected.exceptAll(sent).count() == 0
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() > 0
    key = ["partition", "offset", "value", "reason"]
    for name, find in (("users", messages.user_message_rejects),
                       ("purchases", messages.purchase_message_rejects)):
        got, all_bad = rejects.where(rejects.topic == name).select(key), find(spark, sf001)
        assert got.exceptAll(all_bad.select(key)).count() == 0
        assert all_bad.select(key).exceptAll(got).count() == 0


def test_retried_order_batch_repeats_no_record(spark, out, monkeypatch):
    """The first attempt fails after its audit records are written."""
    from eventide.plans import streams
    # Made-up orders and one bad message.
    batch = spark.createDataFrame(
        [(1, "1 Elm St", "lamp", "1,1 Elm St,lamp,t", None, None, None, None),
         (2, "2 Oak St", "pen", "2,2 Oak St,pen,t", None, None, None, None),
         (None, None, None, "x", "users", 0, 7, "too_few_fields")],
        "uid int, address string, product string, value string, topic string, "
        "partition int, offset long, reason string")
    write = streams.write_batch

    def failing(df, root, *rest):
        if root.endswith("rejects"):
            raise OSError("lost")
        write(df, root, *rest)
    monkeypatch.setattr(streams, "write_batch", failing)
    with pytest.raises(OSError):
        streams.write_order_batch(batch, 0, out)
    monkeypatch.setattr(streams, "write_batch", write)
    streams.write_order_batch(batch, 0, out)
    audit = spark.read.json(os.path.join(out, "audit"))
    assert sorted((r.uid, r["product"]) for r in audit.collect()) == [(1, "lamp"), (2, "pen")]
    assert spark.read.parquet(os.path.join(out, "transport_orders")).count() == 2
    assert [r.offset for r in spark.read.parquet(os.path.join(out, "rejects")).collect()] == [7]


def test_order_messages_that_do_not_decode(spark, out):
    # Made-up messages, one for each way to fail and one good one.
    values = [None, "1,a,b", "x1,a,b,2026-03-02T00:00:00Z", "1,a, Apt 4,b,2026-03-02T00:00:00Z",
              "1,a,b,2026-03-02T00:00:00Z", "1,a,b,+58135-07-06T07:17:50Z"]
    rows = [(i, 0, None, v and v.encode(), "transportOrders", None) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "offset long, partition int, key binary, value binary, "
                                "topic string, timestamp timestamp").write.parquet(
        os.path.join(out, "order_topic.parquet"))
    got = {r.offset: r.reason for r in messages.order_message_rejects(spark, out).collect()}
    assert got == {0: "null_value", 1: "too_few_fields", 2: "bad_uid", 3: "bad_timestamp"}


def test_text_files_split_over_many_tasks_keep_line_numbers(spark, out):
    from eventide.sources import read_text_files
    folder = os.path.join(out, "big")
    os.makedirs(folder)
    lines = [f"name{i % 37}" for i in range(60000)]  # made-up lines
    with open(os.path.join(folder, "big.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_files(spark, folder)
        assert df.rdd.getNumPartitions() > 1
        got = {r.line_no: r.value for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: v for i, v in enumerate(lines)}
