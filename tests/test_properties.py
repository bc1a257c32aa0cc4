"""Property tests: codec round trips and the first-match orders against a model.

All records are generated for the tests.
"""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import joins, records

BASE = datetime(2026, 3, 2)
# Field texts the wire format can carry: no comma, and a non-empty last field.
text = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)),
               max_size=12)
last = text.filter(lambda t: t.rstrip(",") != "" and t != "")
micros = st.integers(min_value=0, max_value=7 * 86400 * 10**6)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_topic(spark, name, values):
    rows = [(None, v.encode("utf-8"), name, 0, i, BASE) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, "
                                       "partition int, offset bigint, timestamp timestamp")


@SETTINGS
@given(st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), text, text, text, text, text, last),
                min_size=1, max_size=8))
def test_users_round_trip(spark, users):
    df = spark.createDataFrame(users, "id int, first_name string, last_name string, "
                                      "email string, gender string, ip_address string, "
                                      "address string")
    values = [r.v for r in df.select(records.encode_users().alias("v")).collect()]
    back = records.user_messages(as_topic(spark, "users", values)).orderBy("offset").collect()
    assert [tuple(r[c] for c in df.columns) for r in back] == [tuple(u) for u in users]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), st.integers(-2**63, 2**63 - 1),
                          text, st.integers(0, 10**6), text, micros),
                min_size=1, max_size=8))
def test_purchases_round_trip(spark, purchases):
    rows = [(u, c, a, f"${cents // 100}.{cents % 100:02d}", p, BASE + timedelta(microseconds=m))
            for u, c, a, cents, p, m in purchases]
    df = spark.createDataFrame(rows, "uid int, credit_card bigint, invoice_address string, "
                                     "price string, product string, ts timestamp")
    values = [r.v for r in df.select(records.encode_purchases().alias("v")).collect()]
    back = records.purchase_messages(as_topic(spark, "purchases", values)) \
        .orderBy("offset").collect()
    assert [(r.uid, r.credit_card, r.invoice_address, r.price, r.product, r.ts) for r in back] \
        == rows
    assert [r.amount for r in back] == [cents / 100 for _, _, _, cents, _, _ in purchases]


def first_match_model(events):
    """Walk the merged sequence; once both sides of an id exist, every message emits."""
    first_user, first_purchase, out = {}, {}, []
    for key, side, uid, payload in sorted(events, key=lambda e: e[0]):
        if side == "users":
            first_user.setdefault(uid, payload)
        else:
            first_purchase.setdefault(uid, payload)
        if uid in first_user and uid in first_purchase:
            out.append((side, key, uid, first_user[uid], first_purchase[uid]))
    return sorted(out)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["users", "purchases"]),
                          st.integers(1, 4), st.sampled_from(["a", "b", "c"])),
                min_size=1, max_size=25))
def test_first_match_orders_follow_the_sequence(spark, events):
    # Equal times are allowed: the topic name then orders purchases first.
    rows = [(side, 0, i, BASE + timedelta(seconds=t), uid, p)
            for i, (t, side, uid, p) in enumerate(events)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                     "timestamp timestamp, uid int, payload string")
    users = df.where("topic = 'users'").selectExpr("*", "uid as id", "payload as address")
    purchases = df.where("topic = 'purchases'").selectExpr("*", "payload as product")
    got = sorted((r.trigger_topic, r.trigger_offset, r.uid, r.address, r.product)
                 for r in joins.first_match_orders(users, purchases).collect())
    # Sequence key: time, then topic name, then offset, as the merged order.
    model = first_match_model([((t, side, i), side, uid, p)
                               for i, (t, side, uid, p) in enumerate(events)])
    assert got == sorted((side, key[2], uid, a, p) for side, key, uid, a, p in model)


def count_window_model(rows, size):
    """Per key, in order, every complete run of ``size`` rows and its mean."""
    by_key = {}
    for key, t, off, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(key, []).append(v)
    out = []
    for key, vals in by_key.items():
        for w in range(len(vals) // size):
            out.append((key, w, sum(vals[w * size:(w + 1) * size]) / size))
    return sorted(out)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(0, 1000)),
                min_size=1, max_size=80),
       st.sampled_from([10**9, 3]))
def test_count_windows_match_model(spark, purchases, chunk_rows):
    from eventide.operators.keyed import count_windows
    rows = [(uid, BASE + timedelta(seconds=t), i, float(cents) / 100)
            for i, (uid, t, cents) in enumerate(purchases)]
    df = spark.createDataFrame(rows, "uid int, timestamp timestamp, offset bigint, amount double")
    got = count_windows(df, ["uid"], ["timestamp", "offset"], "amount",
                        size=4, chunk_rows=chunk_rows)
    got = sorted((r.uid, r.window_no, round(r.average, 9)) for r in got.collect())
    exp = [(k, w, round(a, 9)) for k, w, a in count_window_model(rows, 4)]
    assert got == exp
