from datetime import datetime

from pyspark.sql import functions as F

from eventide import functions as E


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_fields_drops_trailing_empty_fields(spark):
    rows = one_col(spark, ["a,,b,,", ",,", "", "x", None]).select(
        E.split_fields(F.col("v")).alias("f")).collect()
    assert [r.f for r in rows] == [["a", "", "b"], [], [""], ["x"], None]


def test_java_trim_keeps_other_unicode_spaces(spark):
    rows = one_col(spark, [" \tMaths\t", " x ", "\x01a b\x1f"]).select(
        E.java_trim(F.col("v")).alias("t")).collect()
    assert [r.t for r in rows] == ["Maths", " x ", "a b"]


def test_number_literals_follow_java_grammar(spark):
    numbers = ["1234", "1e10", "12.5d", "0x1p3", "-NaN", "Infinity", "1.", ".5",
               "+3F", " 7 ", "0X1.8P-2"]
    words = ["abcd", "1_000", "infinity", "-inf", "1e", "0x1", "", "nan", "1,5"]
    got = one_col(spark, numbers + words).select(
        "v", E.is_number_literal(F.col("v")).alias("n")).collect()
    assert {r.v: r.n for r in got} == {**{n: True for n in numbers},
                                       **{w: False for w in words}}


def test_utf16_length_counts_surrogate_pairs(spark):
    got = one_col(spark, ["abc", "\U0001F600a", "é"]).select(
        E.utf16_length(F.col("v")).alias("n")).collect()
    assert [r.n for r in got] == [3, 3, 1]


def test_parse_int_is_strict(spark):
    cases = {"12": 12, "+7": 7, "-0": 0, "007": 7, "٣٤": 34,
             "-2147483648": -2147483648, " 1": None, "1 ": None, "x1": None,
             "2147483648": None, "1.0": None, "": None, "+": None, "4,5": None}
    got = one_col(spark, list(cases)).select(
        "v", E.parse_int(F.col("v")).alias("n")).collect()
    assert {r.v: r.n for r in got} == cases


def test_parse_long(spark):
    got = one_col(spark, ["4000000000000002", "null", "-1", "99999999999999999999"]).select(
        E.parse_int(F.col("v"), bits=64).alias("n")).collect()
    assert [r.n for r in got] == [4000000000000002, None, -1, None]


def test_parse_money(spark):
    cases = {"$12.50": 12.5, "$$3.00": 3.0, " $4": 4.0, "5.25": 5.25,
             "$-2.5": -2.5, "$1e2": 100.0, "free": None, "$1": 1.0,
             "": None, "$": None, "$NaN": None, "$0x1p3": None, "$3d": None}
    got = one_col(spark, list(cases)).select(
        "v", E.parse_money(F.col("v")).alias("p")).collect()
    assert {r.v: r.p for r in got} == cases


def test_parse_instant_checks_shape(spark):
    got = one_col(spark, ["2026-03-04T11:52:05Z", "2026-03-04T11:52:05.282688Z",
                          "+58135-07-06T07:17:50Z", "2026-03-04",
                          "2026-03-04T11:52:05+01:00", "1772512031",
                          "2026-02-30T00:00:00Z", "2026-03-04T11:52:05.123456789Z"]
                  ).select(E.parse_instant(F.col("v")).alias("t"))
    # Years past 9999 cannot become Python datetimes; check them in Spark.
    assert got.where(F.year("t") == 58135).count() == 1
    got = got.where(F.year("t").isNull() | (F.year("t") < 10000)).collect()
    t = [r.t for r in got]
    t.insert(2, "far future")
    assert t[0] == datetime(2026, 3, 4, 11, 52, 5)
    assert t[1] == datetime(2026, 3, 4, 11, 52, 5, 282688)
    assert t[2] is not None
    assert t[3:7] == [None, None, None, None]
    assert t[7] == datetime(2026, 3, 4, 11, 52, 5, 123456)


def test_parse_instant_or_epoch(spark):
    got = one_col(spark, ["1772512031", "2026-03-03T04:27:11Z", "x"]).select(
        E.parse_instant_or_epoch(F.col("v")).alias("t")).collect()
    assert got[0].t == got[1].t and got[2].t is None


def test_format_instant_uses_fewest_exact_fraction_digits(spark):
    text = ["2026-03-04T11:52:05Z", "2026-03-04T11:52:05.758Z",
            "2026-03-04T11:52:05.282688Z", "2026-03-04T11:52:05.100Z",
            "+58135-07-06T07:17:50Z", "1969-12-31T23:59:59.500Z"]
    got = one_col(spark, text).select(
        E.format_instant(E.parse_instant(F.col("v"))).alias("s")).collect()
    assert [r.s for r in got] == text


def test_seconds_read_as_millis(spark):
    got = one_col(spark, ["+58135-07-06T07:17:50Z"]).select(
        E.format_instant(E.seconds_read_as_millis(E.parse_instant(F.col("v")))).alias("s")
    ).collect()
    assert got[0].s.startswith("2026-")


def test_join_fields_prints_null(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, b bigint, c string")
    assert df.select(E.join_fields(F.col("a"), F.col("b"), F.col("c")).alias("s")).first().s \
        == "1,null,x"


def test_mask_digits(spark):
    # Made-up card numbers.
    df = spark.createDataFrame([(4000000000000002,), (-123456,), (12,)], "c bigint")
    assert [r.s for r in df.select(E.mask_digits(F.col("c")).alias("s")).collect()] == [
        "************0002", "-**3456", "12"]


def test_utf8_text_replaces_malformed_bytes(spark):
    raw = [b"ab\xffcd\xe2\x82", b"ok", None, b"\xc3\xa9x\xed\xa0\x80y"]
    got = spark.createDataFrame([(v,) for v in raw], "v binary").select(
        E.utf8_text(F.col("v")).alias("s")).collect()
    assert [r.s for r in got] == [
        (v.decode("utf-8", "replace") if v is not None else None) for v in raw]
