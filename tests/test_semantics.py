"""Small hand-worked cases for the traps in the record formats and matches.

All rows here are made up for the tests, including the card numbers.
"""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventide.operators import joins, records
from eventide.operators.keyed import count_windows, latest_by
from eventide.operators.tokens import comma_tokens, is_word, parity
from eventide.sinks.keyed import UpsertLog, merge_statement

BASE = datetime(2026, 3, 2)


def topic(spark, name, values):
    rows = [(None, None if v is None else v.encode("utf-8"), name, 0, i, BASE + timedelta(seconds=i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp")


def test_user_decoding_traps(spark):
    values = ["1,Ada,Stone,ada@example.com,Female,192.0.2.1,1 Elm St, Apt 2",
              "2,Bo,,bo@example.com,Male,192.0.2.2,2 Oak St",
              "3,Cy,Lee,cy@example.com,Male,192.0.2.3,",
              "4,Di,Lee,di@example.com,Female,192.0.2.4",
              "x,Ed,Lee,ed@example.com,Male,192.0.2.5,5 Elm St",
              " 1,Fa,Lee,fa@example.com,Male,192.0.2.6,6 Elm St",
              "2147483648,Gu,Lee,gu@example.com,Male,192.0.2.7,7 Elm St",
              None, ",,,,,,,"]
    parsed = {r.offset: r for r in records.parse_user_messages(topic(spark, "users", values)).collect()}
    assert parsed[0].address == "1 Elm St" and parsed[0].reason is None
    assert parsed[1].last_name == "" and parsed[1].reason is None
    assert [parsed[i].reason for i in range(2, 9)] == [
        "too_few_fields", "too_few_fields", "bad_id", "bad_id", "bad_id", "null_value",
        "too_few_fields"]


def test_purchase_decoding_traps(spark):
    ts = "2024-01-25T10:02:54Z"
    values = [f"1,4000000000000002,5 Bill Rd,$12.50,lamp,{ts}",
              f"1,null,5 Bill Rd,$12.50,lamp,{ts}",
              f"1,4000000000000002,5 Bill Rd,$1,200.00,lamp,{ts}",
              f"1,4000000000000002,5 Bill Rd,free,lamp,{ts}",
              "1,4000000000000002,5 Bill Rd,$1.00,lamp,2024-01-25",
              f"1,4000000000000002,5 Bill Rd, $$7,OAK LAMP ,{ts},extra"]
    parsed = {r.offset: r for r in
              records.parse_purchase_messages(topic(spark, "purchases", values)).collect()}
    assert parsed[0].reason is None and parsed[0].amount == 12.5
    assert [parsed[i].reason for i in range(1, 5)] == [
        "bad_card", "bad_timestamp", "bad_price", "bad_timestamp"]
    assert parsed[5].reason is None and parsed[5].amount == 7.0
    assert parsed[5].product == "OAK LAMP "


def test_display_masks_all_but_four_digits(spark):
    msgs = topic(spark, "purchases", ["1,4000000000000002,5 Bill Rd,$12.50,lamp,"
                                      "2024-01-25T10:02:54.100Z"])
    text = records.purchase_messages(msgs).select(records.display_purchase().alias("t")).first().t
    assert text == ("Order{uid=1, credit_card='************0002', invoice_address='5 Bill Rd', "
                    "price='$12.50', product='lamp', timestamp=2024-01-25T10:02:54.100Z}")


def test_tokens_and_words(spark):
    lines = spark.createDataFrame(
        [(1, "a,,b,,"), (2, ",,"), (3, ""), (4, "Algebra, 12, Maths\t"),
         (5, "abc,1234,1e10,12.5d,0x1p3,-NaN,Infinity"),
         (6, "abcd,1_000,infinity,-inf")], "line_id long, value string")
    tokens = comma_tokens(lines, keep=["line_id"])
    by_line = {}
    for r in tokens.collect():
        by_line.setdefault(r.line_id, []).append((r.pos, r.token))
    assert by_line[1] == [(1, "a"), (2, ""), (3, "b")]
    assert 2 not in by_line
    assert by_line[3] == [(1, "")]
    words = {(r.line_id, r.token) for r in tokens.where(is_word(F.col("token"))).collect()}
    assert words == {(4, "Algebra"), (4, "Maths"), (6, "abcd"), (6, "1_000"),
                     (6, "infinity"), (6, "-inf")}


def test_parity_labels(spark):
    df = spark.createDataFrame([(v,) for v in ["0", "-4", "7", "-3", "+7", "007", "٣",
                                               " 1", "1.0", "4,5", "2147483648"]], "value string")
    got = [(r.value, r.label) for r in parity(df).collect()]
    assert got == [("0", "even"), ("-4", "even"), ("7", "odd"), ("-3", "odd"), ("+7", "odd"),
                   ("007", "odd"), ("٣", "odd"), (" 1", None), ("1.0", None), ("4,5", None),
                   ("2147483648", None)]


def _match_inputs(spark):
    # seq, side, uid, payload: purchases and users of three ids interleaved.
    events = [(1, "purchases", 1, "lamp"), (2, "purchases", 1, "desk"),
              (3, "users", 1, "1 Elm St"), (4, "purchases", 1, "chair"),
              (5, "users", 2, "2 Oak St"), (6, "users", 1, "9 New St"),
              (7, "purchases", 3, "mug"), (8, "purchases", 2, "pen")]
    rows = [(side, 0, seq, BASE + timedelta(seconds=seq), uid, payload)
            for seq, side, uid, payload in events]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                     "timestamp timestamp, uid int, payload string")
    users = df.where("topic = 'users'").selectExpr("*", "uid as id", "payload as address")
    purchases = df.where("topic = 'purchases'").selectExpr("*", "payload as product")
    return users, purchases


def test_three_match_semantics(spark):
    users, purchases = _match_inputs(spark)
    assert joins.transport_orders(users, purchases).count() == 7
    first = joins.first_match_orders(users, purchases).orderBy("trigger_offset").collect()
    assert [(r.trigger_offset, r.uid, r.address, r.product) for r in first] == [
        (3, 1, "1 Elm St", "lamp"), (4, 1, "1 Elm St", "lamp"), (6, 1, "1 Elm St", "lamp"),
        (8, 2, "2 Oak St", "pen")]
    per_user = sorted(tuple(r) for r in joins.first_order_per_user(users, purchases).collect())
    assert per_user == [(1, "1 Elm St", "lamp"), (2, "2 Oak St", "pen")]


def test_count_window_upsert_and_replay(spark, tmp_path):
    rows = [(i, 1, BASE + timedelta(seconds=i), float(i)) for i in range(1, 26)]
    rows += [(100 + i, 2, BASE + timedelta(seconds=i), 1.0) for i in range(9)]
    df = spark.createDataFrame(rows, "offset long, uid long, timestamp timestamp, amount double")
    wins = count_windows(df, ["uid"], ["timestamp", "offset"], "amount")
    assert sorted((r.uid, r.window_no, r.average) for r in wins.collect()) == [
        (1, 0, 5.5), (1, 1, 15.5)]
    table = UpsertLog(str(tmp_path / "averages"), ["uid"], ["average"])
    table.write_base(spark.createDataFrame([(1, 0.5), (7, None)], "uid long, average double"))
    latest = latest_by(wins, ["uid"], "window_no", ["average"])
    table.write_batch(latest, 0)
    table.write_batch(latest, 0)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, 15.5), (7, None)]


def test_merge_statement_updates_else_inserts():
    sql = merge_statement("AVERAGES", "AVERAGES_STAGE", ["uid"], ["average"])
    assert sql == ("MERGE INTO AVERAGES t USING AVERAGES_STAGE s ON t.uid = s.uid "
                   "WHEN MATCHED THEN UPDATE SET average = s.average "
                   "WHEN NOT MATCHED THEN INSERT (uid, average) VALUES (s.uid, s.average)")
