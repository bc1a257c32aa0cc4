"""Operators whose schema, aggregates, label or records the caller chooses."""

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.asof import latest_before
from eventide.operators.codec import decode_messages, field_profile
from eventide.operators.keyed import exact_percentiles, window_aggregates
from eventide.plans import jobs, loaders, matching, messages
from eventide.plans.texts import name_keys, watch_names, word_index
from eventide.sources import csv_fields

TOPIC = ("offset long, partition int, key binary, value binary, topic string, "
         "timestamp timestamp")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path)


def test_messages_decode_by_any_schema(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType()),
                           T.StructField("s", T.StringType())])
    # Made-up messages; the last lacks its trailing fields.
    values = [b"1,2.5,a", b"1,,b,more", b"x,1e3,", None, b"", b",,,", b"99999999999,NaN,\xff"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value binary, fields int")
    got = {tuple(r["fields"]) for r in decode_messages(df.drop("fields"), schema).collect()}
    assert got == {(1, 2.5, "a"), (1, None, "b"), (None, 1000.0, None), (None, None, None),
                   (99999999999, None, "�")}
    found = [tuple(r) for r in field_profile(df, schema).collect()]
    assert found == [(1, "n", 1, 1, 1, 3), (2, "x", 2, 1, 1, 2), (3, "s", 3, 0, 0, 3)]
    assert [tuple(r)[2:] for r in field_profile(df.limit(0), schema).collect()] == [(0,) * 4] * 3
    with pytest.raises(ValueError):
        field_profile(df, T.StructType([T.StructField("b", T.BinaryType())]))


def test_windows_take_any_aggregates(spark):
    rows = [(k, i, float(i % 4)) for k, n in (("a", 10), ("b", 3), (None, 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, at int, v double")
    got = window_aggregates(df, ["k"], ["at"], [F.collect_list("at").alias("all"),
                                                F.stddev_pop("v").alias("spread")], size=3)
    found = {(r["k"], r["window_no"]): sorted(r["all"]) for r in got.collect()}
    assert found == {("a", 0): [0, 1, 2], ("a", 1): [3, 4, 5], ("a", 2): [6, 7, 8],
                     ("b", 0): [0, 1, 2], (None, 0): [0, 1, 2], (None, 1): [3, 4, 5]}


def test_percentiles_are_exact_with_ties_and_split_keys(spark):
    values = {"a": [5] * 90 + list(range(10)), "b": [-3], "c": [1, 2]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    got = exact_percentiles(df, "k", "v", {"half": 50, "most": 95, "all": 100}, chunk_rows=4)
    assert {tuple(r) for r in got.collect()} == {
        (k, *(sorted(vs)[-(-len(vs) * p // 100) - 1] for p in (50, 95, 100)))
        for k, vs in values.items()}


@pytest.mark.parametrize("first_if_none", [True, False])
def test_rows_meet_the_latest_earlier_record(spark, first_if_none):
    records = [(k, t, n, f"{k}{n}") for k in "ab" for n, t in enumerate((10, 20, 20, 30))]
    rows = [(k, t, n) for k in "abc" for n, t in enumerate((5, 10, 20, 25, 99))]
    known = spark.createDataFrame(records, "k string, t int, n int, place string")
    asked = spark.createDataFrame(rows, "k string, t int, n int")
    at = F.timestamp_seconds("t")
    got = latest_before(asked, known, "k", at, at, ["n"], ["place"], first_if_none, chunk_rows=2)
    expected = set()
    for k, t, n in rows:
        own = sorted(r[1:] for r in records if r[0] == k)
        before = [r for r in own if r[0] <= t] or (own[:1] if first_if_none else [])
        if before:
            expected.add((k, t, n, before[-1][2]))
    assert {tuple(r) for r in got.collect()} == expected


def test_purchases_are_routed_by_any_rule(spark, sf001, out):
    jobs.run_route_purchase_messages(spark, sf001, os.path.join(out, "default"))
    topic = spark.read.parquet(os.path.join(sf001, "purchase_topic.parquet"))
    written = spark.read.parquet(os.path.join(out, "default"))
    columns = ["partition", "offset", "timestamp", "value"]
    assert written.count() == topic.count()
    assert topic.select(columns).exceptAll(written.select(columns)).count() == 0
    assert {r[0] for r in written.select("label").distinct().collect()} == {
        "matched", "unmatched", "rejected"}
    rule = F.when(F.col("amount") > 100, "dear").otherwise("other")
    counts = {r[0]: r[1] for r in matching.route_purchase_messages(spark, sf001, rule).groupBy(
        "label").count().collect()}
    dear = messages.purchases(spark, sf001).where("amount > 100").count()
    parsed = sum(counts.values())
    assert parsed == topic.count() and counts["dear"] >= dear > 0


def test_orders_at_purchase_time_are_published(spark, sf001, out):
    jobs.run_address_at_purchase_orders(spark, sf001, out)
    sent = spark.read.parquet(os.path.join(out, "transportOrders"))
    orders = matching.address_at_purchase_orders(spark, sf001)
    assert sent.count() == orders.count() > 0
    assert sent.where("key IS NOT NULL OR topic != 'transportOrders'").count() == 0
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == (messages.user_message_rejects(spark, sf001).count()
                               + messages.purchase_message_rejects(spark, sf001).count())


def test_rejected_purchases_are_read_from_both_ends(spark, out):
    end = "lamp,2026-03-02T00:00:00Z"
    # Made-up purchases with invented card numbers.
    values = {
        f"1,null,1 Elm St,$5.00,{end}": (None, "1 Elm St", "$5.00", 5.0),
        f"1,22,1 Elm St, Apt 4,$5.00,{end}": (22, "1 Elm St, Apt 4", "$5.00", 5.0),
        f"1,22,1 Elm St,$1,234.56,{end}": (22, "1 Elm St", "$1,234.56", 1234.56),
        f"1,22,a,$3,b, $1,234,567 ,{end}": (22, "a,$3,b", " $1,234,567 ", 1234567.0),
        f"1,22,a,$12,34,{end}": None, f"1,22,a,$1234,567,{end}": None, f"1,22,a,5,6,{end}": None,
        f"1,,a,$5,{end}": None, f"x,null,a,$5,{end}": None, "1,null,a,$5,lamp,soon": None,
        f"1,null,a,free,{end}": None, "1,2,3": None, ",,,,,,": None, "": None, None: None}
    rows = [(i, 0, None, None if v is None else v.encode(), "purchases", None) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC).write.parquet(os.path.join(out, "purchase_topic.parquet"))
    got = {r["offset"]: (r["credit_card"], r["invoice_address"], r["price"], r["amount"])
           for r in messages.recover_rejected_purchases(spark, out).collect()}
    assert got == {i: v for i, v in enumerate(values.values()) if v}
    jobs.run_recover_rejected_purchases(spark, out, os.path.join(out, "out"))
    counts = [spark.read.parquet(os.path.join(out, "out", name)).count()
              for name in ("recovered", "unreadable")]
    assert counts == [4, len(values) - 4]


def slow_index(files):
    index = {}
    for name in sorted(files, key=lambda n: n.encode()):
        for number, line in enumerate(files[name].split("\n"), 1):
            for word in filter(None, re.split("[\x00-\x20]+", line)):
                entry = index.setdefault(word, [0, set(), set(), name, number])
                entry[0] += 1
                entry[1].add((name, number))
                entry[2].add(name)
    return {w: (n, len(lines), len(names), file, line)
            for w, (n, lines, names, file, line) in index.items()}


@pytest.mark.parametrize("part_bytes", ["64k", "128m"])
def test_words_of_text_files_are_indexed(spark, out, part_bytes):
    # Made-up texts: carriage returns, separators beyond ASCII, and names that sort by code point.
    files = {"b 1.txt": "Ann\rann  Ann\n\n\x1fBo\tAnn,\n", "B%20.txt": "ö ö a b c\nann",
             "a+é.txt": "\n".join(f"w{i % 97} w{i % 89} x{i}" for i in range(20_000)), "z": ""}
    for name, text in files.items():
        with open(os.path.join(out, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        got = {r[0]: tuple(r[1:]) for r in word_index(spark, out).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == slow_index(files)


def csv_split(line):
    """Fields by hand: quoted only if the quote that closes it also ends it."""
    fields, rest = [], "," + line
    while rest:
        quoted = re.match(r',"((?:[^"]|"")*)"(?=,|$)', rest)
        plain = re.match(r",([^,]*)", rest, re.S)
        found = quoted or plain
        fields.append(quoted[1].replace('""', '"') if quoted else plain[1])
        rest = rest[found.end():]
    return fields


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_are_loaded_rejected_or_blank(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {(r["source"], r["file_name"], r["line_no"]): r["reason"]
           for r in loaders.csv_line_rejects(spark, path).collect()}
    blanks, total = 0, 0
    for source, table in (("users", "user_file"), ("purchases", "purchase_file")):
        for row in spark.read.parquet(os.path.join(path, f"{table}.parquet")).collect():
            total += 1
            place, fields = (source, row["file_name"], row["line_no"]), csv_split(row["line"])
            if not row["line"].strip("".join(map(chr, range(33)))):
                blanks += 1
                assert place not in got
            elif len(fields) != (7 if source == "users" else 6):
                assert got[place] == "wrong_field_count"
            elif not re.fullmatch(r"[+-]?\d+", fields[0]) or not -2**31 <= int(fields[0]) < 2**31:
                assert got[place] == "bad_id"
            elif source == "users":
                assert got.get(place) == ("empty_address" if not fields[6] else "comma_in_field"
                                          if any("," in f for f in fields) else None)
            else:
                assert got.get(place) in ("bad_card", "bad_timestamp", "comma_in_field", None)
    loaded = (loaders.load_users_to_topic(spark, path).count()
              + loaders.load_purchases_to_topic(spark, path).count())
    assert loaded + len(got) + blanks == total


def test_stray_quotes_stay_in_the_text(spark):
    lines = ['"a"b"', '"a""b"', 'a"b', '"a', '"a,b"c,d', '""', '"x"y"z"']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got == [csv_split(line) for line in lines]
    assert got[0] == ['"a"b"'] and got[1] == ['a"b']


def test_arriving_names_keep_their_numbers(spark, out):
    watched, keys, checkpoint = (os.path.join(out, n) for n in ("in", "keys", "checkpoint"))
    os.makedirs(watched)
    # Made-up name files, arriving one after another; the last brings nothing new.
    files = {"a": "Bo\nAnn\n\nBo \n", "b": "Ann\ncy\r\nCy\n", "c": "", "d": "Zoë\nBo\nAl\n", "e": "Al"}
    expected, seen = {}, {}
    for name, text in files.items():
        with open(os.path.join(watched, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
        for number, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1):
            expected.setdefault(line, (len(expected) + 1, name, number))
        watch_names(spark, watched, keys, checkpoint).awaitTermination()
        got = {r[0]: tuple(r[1:]) for r in name_keys(keys).read(spark).collect()}
        assert got == expected and seen.items() <= got.items()
        seen = got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_new_and_changed_users_are_loaded(spark, data_root, out, folder):
    path = os.path.join(data_root, folder)
    got = {r["id"]: (r["change"], r["value"]) for r in loaders.load_changed_users(spark, path).collect()}
    texts = ["first_name", "last_name", "email", "gender", "ip_address", "address"]
    sent = {r["id"]: [r[t] for t in texts] for r in messages.latest_user_records(spark, path).collect()}
    expected = {}
    for r in loaders.read_user_csv(spark, path).orderBy("file_name", "line_no").collect():
        own = [r[t] for t in texts]
        if own[-1] and not any("," in t for t in own):
            expected.pop(r["id"], None)
            if sent.get(r["id"]) != own:
                expected[r["id"]] = ("changed" if r["id"] in sent else "new",
                                     ",".join([str(r["id"]), *own]))
    assert got == expected
    # Once the messages are on the topic, there is nothing left to load.
    topic = spark.read.parquet(os.path.join(path, "user_topic.parquet"))
    values = spark.createDataFrame([(v.encode(), i) for i, (_, v) in enumerate(got.values())],
                                   "value binary, offset bigint")
    topic.unionByName(values.selectExpr(
        "value", "offset", "CAST(NULL AS binary) AS key", "'users' AS topic", "99 AS partition",
        "TIMESTAMP '2030-01-01' AS timestamp").select(topic.columns)).write.parquet(
        os.path.join(out, "user_topic.parquet"))
    spark.read.parquet(os.path.join(path, "user_file.parquet")).write.parquet(
        os.path.join(out, "user_file.parquet"))
    assert loaders.load_changed_users(spark, out).count() == 0
