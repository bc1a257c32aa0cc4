import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventide.operators.keyed import (
    count_windows, key_totals, latest_by, milestones, running_totals)
from eventide.operators.scan import chunk_bounds, keyed_scan, with_chunks


def model_running(rows, key, order, value):
    """Brute-force running count and sum per key in order."""
    out = {}
    seen = defaultdict(lambda: [0, 0])
    for r in sorted(rows, key=lambda r: (r[key] is None, r[key] or "")
                    + tuple(r[o] for o in order)):
        s = seen[r[key]]
        s[0] += 1
        s[1] += r[value]
        out[r["id"]] = (s[0], s[1])
    return out


def random_lines(n, seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["warm"] * 2 + [f"k{i}" for i in range(20)] + [None]
    rows = []
    for i in range(n):
        rows.append({"id": i, "file_name": f"f{rnd.randint(0, 3)}", "line_no": i,
                     "key": rnd.choice(keys), "v": rnd.randint(-5, 20)})
    return rows


@pytest.mark.parametrize("chunk_rows", [10**9, 9])
def test_line_scan_matches_model_with_and_without_splitting(spark, chunk_rows):
    rows = random_lines(400, seed=7)
    df = spark.createDataFrame(rows, "id long, file_name string, line_no long, key string, v long")
    got = keyed_scan(df, ["key"], ["file_name", "line_no"],
                     {"c": ("count", None), "s": ("sum", "v"), "m": ("max", "v")},
                     chunk_rows).collect()
    exp = model_running(rows, "key", ["file_name", "line_no"], "v")
    assert len(got) == len(rows)
    for r in got:
        assert (r.c, r.s) == exp[r.id]
    # Running max check against brute force.
    best = {}
    for r in sorted(rows, key=lambda r: (str(r["key"]), r["file_name"], r["line_no"])):
        best[r["key"]] = max(best.get(r["key"], -10**9), r["v"])
        r["m"] = best[r["key"]]
    assert {r.id: r.m for r in got} == {r["id"]: r["m"] for r in rows}


@pytest.mark.parametrize("chunk_rows", [10**9, 10])
def test_time_scan_exclusive_global_max(spark, chunk_rows):
    rnd = random.Random(3)
    base = datetime(2026, 3, 2)
    rows = [{"id": i, "ts": base + timedelta(seconds=rnd.randint(0, 500)),
             "p": rnd.randint(0, 3), "v": rnd.randint(0, 1000)} for i in range(300)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, p int, v long")
    got = keyed_scan(df, [], ["ts", "p", "id"], {"wm": ("max", "v"), "c": ("count", None)},
                     chunk_rows, inclusive=False).collect()
    order = sorted(rows, key=lambda r: (r["ts"], r["p"], r["id"]))
    exp, best = {}, None
    for i, r in enumerate(order):
        exp[r["id"]] = (best, i)
        best = r["v"] if best is None else max(best, r["v"])
    assert {r.id: (r.wm, r.c) for r in got} == exp


def test_running_counts_small_case(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "line_no long, key string") \
        .withColumn("file_name", F.lit("f")).withColumn("one", F.lit(1))
    got = running_totals(df, ["key"], ["file_name", "line_no"], "one") \
        .orderBy("line_no").collect()
    assert [(r.key, r.running_count) for r in got] == [("a", 1), ("b", 1), ("a", 2)]


@pytest.mark.parametrize("chunk_rows", [10**9, 3])
def test_milestones_never_reset_sum(spark, chunk_rows):
    df = spark.createDataFrame([(i, i) for i in range(1, 13)], "line_no long, v long") \
        .withColumn("file_name", F.lit("f")).withColumn("key", F.lit("Ann"))
    got = milestones(df, ["key"], ["file_name", "line_no"], "v",
                     chunk_rows=chunk_rows).orderBy("n").collect()
    assert [(r.n, r.total) for r in got] == [(5, 15), (10, 55)]


def test_keys_are_exact_text(spark):
    df = spark.createDataFrame([("Ann",), ("ann",), ("Ann Lee",), ("Ann",)], "key string")
    got = {r.key: r["count"] for r in key_totals(df, ["key"]).collect()}
    assert got == {"Ann": 2, "ann": 1, "Ann Lee": 1}


@pytest.mark.parametrize("chunk_rows", [10**9, 4])
def test_count_windows_and_latest(spark, chunk_rows):
    base = datetime(2026, 3, 2)
    rows = [(i, 1, base + timedelta(seconds=i), float(i)) for i in range(1, 26)]
    rows += [(100 + i, 2, base + timedelta(seconds=i), 1.0) for i in range(9)]
    df = spark.createDataFrame(rows, "offset long, uid int, ts timestamp, amount double")
    wins = count_windows(df, ["uid"], ["ts", "offset"], "amount",
                         chunk_rows=chunk_rows)
    got = sorted((r.uid, r.window_no, r.average) for r in wins.collect())
    assert got == [(1, 0, 5.5), (1, 1, 15.5)]
    latest = latest_by(wins, ["uid"], "window_no", ["average"]).collect()
    assert [(r.uid, r.average) for r in latest] == [(1, 15.5)]


def test_chunks_stay_even_with_a_stray_time_and_a_burst(spark):
    """50,000 rows within a second, as many over a day, and one from 1970."""
    day = 1_772_000_000
    seconds = F.when(F.col("id") == 0, 0.0).when(
        F.col("id") < 50_000, day + F.col("id") / 50_000).otherwise(day + 2 + F.col("id") % 86_400)
    df = spark.range(100_000).select(
        "id", F.lit(17).alias("uid"), F.timestamp_seconds(seconds).alias("ts"))
    sizes = [r["count"] for r in with_chunks(df, ["uid"], ["ts", "id"], 1000)
             .groupBy("_chunk").count().collect()]
    assert sum(sizes) == 100_000
    assert max(sizes) < 4000
    assert 60 < len(sizes) < 160


def test_bounds_follow_the_rows_for_many_interleaved_keys(spark):
    df = spark.range(40_000).select((F.col("id") % 100).alias("name"),
                                    F.floor(F.col("id") / 10_000).alias("file"), "id")
    bounds = chunk_bounds(df, ["name"], ["file", "id"], 100).selectExpr("sum(size(_bounds))")
    assert bounds.first()[0] <= 1.2 * 40_000 / 100
