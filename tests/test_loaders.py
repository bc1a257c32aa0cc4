"""CSV readers and topic loaders against Python's csv module as a model."""

import csv
import io
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from eventide.plans import loaders
from eventide.operators import records

INT_RE = re.compile(r"[+-]?\d+\Z")  # Python's \d is Unicode-aware, like \p{Nd}
ISO_RE = re.compile(r"(\d{4}|[+-]\d{5,9})-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\Z")


def parse_int(text, bits):
    if text is None or not INT_RE.match(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse_ts(text):
    if ISO_RE.match(text):
        try:
            return datetime.fromisoformat(text[:-1][:26]).replace(tzinfo=None)
        except ValueError:
            return None
    if re.fullmatch(r"[+-]?[0-9]{1,12}", text):
        return datetime.fromtimestamp(int(text), tz=timezone.utc).replace(tzinfo=None)
    return None


def model_fields(line):
    return next(csv.reader(io.StringIO(line)), [""])


def lines_of(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def test_read_user_csv_matches_model(spark, path):
    expected = {}
    for row in lines_of(path, "user_file"):
        if row["line"].strip("".join(chr(c) for c in range(0x21))) == "":
            continue
        f = model_fields(row["line"])
        uid = parse_int(f[0], 32) if f else None
        if len(f) == 7 and uid is not None:
            expected[(row["file_name"], row["line_no"])] = (uid, *f[1:])
    got = {(r.file_name, r.line_no): tuple(r[2:]) for r in
           loaders.read_user_csv(spark, path).collect()}
    assert got == expected


def test_read_purchase_csv_matches_model(spark, path):
    expected = {}
    for row in lines_of(path, "purchase_file"):
        if row["line"].strip("".join(chr(c) for c in range(0x21))) == "":
            continue
        f = model_fields(row["line"])
        if len(f) != 6:
            continue
        uid = parse_int(f[0], 32)
        card = None if f[1] == "" else parse_int(f[1], 64)
        ts = parse_ts(f[5])
        if uid is None or (f[1] != "" and card is None) or ts is None:
            continue
        expected[(row["file_name"], row["line_no"])] = (uid, card, f[2], f[3], f[4], ts)
    got = {(r.file_name, r.line_no): tuple(r[2:]) for r in
           loaders.read_purchase_csv(spark, path).collect()}
    assert got == expected


def test_loaded_users_round_trip_through_the_decoder(spark, path):
    loaded = loaders.load_users_to_topic(spark, path)
    as_topic = loaded.selectExpr(
        "cast(null as binary) as key", "encode(value, 'UTF-8') as value", "'users' as topic",
        "0 as partition", "monotonically_increasing_id() as offset",
        "current_timestamp() as timestamp")
    decoded = records.user_messages(as_topic)
    assert decoded.count() == loaded.count()
    back = decoded.selectExpr("concat_ws(',', cast(id as string), first_name, last_name, "
                              "email, gender, ip_address, address) as value")
    assert back.exceptAll(loaded.select("value")).count() == 0


def test_loaded_purchases_decode_back(spark, path):
    loaded = loaders.load_purchases_to_topic(spark, path)
    as_topic = loaded.selectExpr(
        "cast(null as binary) as key", "encode(value, 'UTF-8') as value",
        "'purchases' as topic", "0 as partition",
        "monotonically_increasing_id() as offset", "current_timestamp() as timestamp")
    parsed = records.parse_purchase_messages(as_topic)
    # Every loaded message parses apart from the card and price checks,
    # which the loader leaves to the consumer.
    bad = parsed.where("reason in ('null_value', 'too_few_fields', 'bad_uid', 'bad_timestamp')")
    assert bad.count() == 0


def test_every_line_is_read_or_rejected(spark, path):
    for name, read, rejects in [
            ("user_file", loaders.read_user_csv, loaders.user_csv_rejects),
            ("purchase_file", loaders.read_purchase_csv, loaders.purchase_csv_rejects)]:
        lines = [r for r in lines_of(path, name)
                 if r["line"].strip("".join(chr(c) for c in range(0x21))) != ""]
        assert read(spark, path).count() + rejects(spark, path).count() == len(lines)
