"""Jobs over the message topics: decoding, rejects, display and repair.

Topic tables: ``user_topic``, ``purchase_topic`` and ``order_topic`` with the
broker's columns.  Every job reads its topic from its earliest offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators import records
from eventide.operators.codec import STATES, field_profile
from eventide.operators.keyed import exact_percentiles, latest_by
from eventide.operators.scan import CHUNK_ROWS, keyed_scan
from eventide.operators.windows import repair_order_times as _repair
from eventide.schemas import PURCHASE, TRANSPORT_ORDER, USER, USER_FIELDS
from eventide.session import ensure_utc
from eventide.sources import read_topic_table
from eventide.plans.sqlparts import (
    DECODED_ORDERS_SQL, DECODED_PURCHASES_SQL, DECODED_USERS_SQL, VALID_ORDERS_SQL,
    VALID_PURCHASES_SQL, VALID_USERS_SQL, instant_sql, int_sql, iso_text_sql, money_sql, split_sql,
    trim_sql, utc_sql, with_ctes)

USERS, PURCHASES, ORDERS = "user_topic", "purchase_topic", "order_topic"
# Each topic's table and the fields that its messages should have.
TOPIC_SCHEMAS = {"users": (USERS, USER), "purchases": (PURCHASES, PURCHASE),
                 "transportOrders": (ORDERS, TRANSPORT_ORDER)}


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded user messages with their position and broker time."""
    ensure_utc(spark)
    return records.user_messages(read_topic_table(spark, data_dir, USERS))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, priced purchase messages with their position and broker time."""
    ensure_utc(spark)
    return records.purchase_messages(read_topic_table(spark, data_dir, PURCHASES))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return records.order_messages(read_topic_table(spark, data_dir, ORDERS))


def decode_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that decode, one row per message, repeats included."""
    return users(spark, data_dir).select("partition", "offset", *USER_FIELDS)


def user_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """User messages that do not decode, with the first failed check."""
    ensure_utc(spark)
    return records.user_rejects(read_topic_table(spark, data_dir, USERS))


def decode_purchase_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that decode and price, one row per message, repeats included."""
    return purchases(spark, data_dir).select(
        "partition", "offset", "uid", "credit_card", "invoice_address", "price",
        "product", "ts", "amount")


def purchase_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase messages that do not decode or price, with the first failed check."""
    ensure_utc(spark)
    return records.purchase_rejects(read_topic_table(spark, data_dir, PURCHASES))


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport orders that decode, far-future years kept as written."""
    return orders(spark, data_dir).select("partition", "offset", "uid", "address",
                                          "product", "ts")


RECOVERED_COLUMNS = ["partition", "offset", "uid", "credit_card", "invoice_address", "price",
                     "product", "ts", "amount"]


def user_record_history(spark: SparkSession, data_dir: str,
                        chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every version of each user's record, with the time from and to which it held.

    A message whose texts equal those of the one before it continues its
    version; texts that return after others are a new one.
    """
    texts, arrival = USER_FIELDS[1:], ["timestamp", "partition", "offset"]
    sent = users(spark, data_dir).select("id", *arrival, F.struct(*texts).alias("texts"))
    # Messages are scanned in order of arrival, so the greatest so far is the last one.
    before = keyed_scan(sent, ["id"], arrival, {"before": ("max", F.struct(*arrival, "texts"))},
                        chunk_rows, inclusive=False, materialize=True)
    starts = before.where(~F.col("texts").eqNullSafe(F.col("before.texts"))).drop("before")
    versions = keyed_scan(starts, ["id"], arrival, {"version": ("count", None)}, chunk_rows,
                          materialize=True)
    until = versions.select("id", (F.col("version") - 1).alias("version"),
                            F.col("timestamp").alias("valid_to"))
    return versions.join(until, ["id", "version"], "left").select(
        "id", "version", "texts.*", F.col("timestamp").alias("valid_from"), "valid_to")


def recover_rejected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected purchases that can be read after all, one row per message.

    These were rejected only for commas in the address, grouped thousands in
    the price or a missing card.
    """
    found = records.recover_purchases(purchase_message_rejects(spark, data_dir))
    return found.where("recovered").select(*RECOVERED_COLUMNS)


def topic_field_profile(spark: SparkSession, data_dir: str,
                        schemas: dict[str, tuple[str, StructType]] | None = None) -> DataFrame:
    """Per topic and declared field: how many messages have it valid, empty, missing or unreadable.

    ``schemas`` maps a topic to its table and schema; the default has the
    users, purchases and transport orders.
    """
    ensure_utc(spark)
    profiles = [field_profile(read_topic_table(spark, data_dir, table), schema).select(
        F.lit(topic).alias("topic"), "pos", "field", *STATES)
        for topic, (table, schema) in (schemas or TOPIC_SCHEMAS).items()]
    return reduce(DataFrame.union, profiles)


def order_processing_times(spark: SparkSession, data_dir: str,
                           chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per hour: transport orders received, the busiest second, and how long orders took.

    An order's delay is the time from its own, repaired time to its arrival
    on the topic.  The median and the 95th percentile are exact.
    """
    arrived = _repair(orders(spark, data_dir)).select(
        F.date_trunc("hour", "timestamp").alias("hour"),
        F.date_trunc("second", "timestamp").alias("second"),
        (F.unix_micros("timestamp") - F.unix_micros("corrected_ts")).alias("delay"))
    seconds = arrived.groupBy("hour", "second").agg(
        F.count(F.lit(1)).alias("n"), F.max("delay").alias("delay"))
    hours = seconds.groupBy("hour").agg(
        F.sum("n").alias("orders"), F.max("n").alias("peak_per_second"),
        F.max("delay").alias("max_delay_us"))
    middle = exact_percentiles(arrived, "hour", "delay",
                               {"median_delay_us": 50, "p95_delay_us": 95}, chunk_rows)
    return hours.join(middle, "hour").select(
        "hour", "orders", "peak_per_second", "median_delay_us", "p95_delay_us", "max_delay_us")


def order_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport order messages that do not decode, with the first failed check."""
    ensure_utc(spark)
    return records.order_rejects(read_topic_table(spark, data_dir, ORDERS))


def display_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users(spark, data_dir).select(
        "partition", "offset", records.display_user().alias("text"))


def display_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases as display text, the card number masked to its last four digits."""
    return purchases(spark, data_dir).select(
        "partition", "offset", records.display_purchase().alias("text"))


def display_transport_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders(spark, data_dir).select(
        "partition", "offset", records.display_order().alias("text"))


def repair_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with times written from milliseconds read as seconds put right."""
    return _repair(orders(spark, data_dir)).select(
        "partition", "offset", "uid", "ts", "corrected_ts", "repaired")


def latest_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of each user: its latest valid message.

    Latest is by broker time, then partition and offset.  A partial ``max_by``
    aggregation, so a user re-sent many times never gathers in one task.
    """
    u = users(spark, data_dir)
    return latest_by(u, ["id"], F.struct("timestamp", "partition", "offset"),
                     ["partition", "offset", *USER_FIELDS[1:]])


# Reference SQL (DuckDB) over the topic tables, one statement per job above.

DECODE_USER_MESSAGES_SQL = with_ctes(DECODED_USERS_SQL, VALID_USERS_SQL) + """
SELECT "partition", "offset", id, first_name, last_name, email, gender, ip_address, address
FROM users"""

USER_MESSAGE_REJECTS_SQL = with_ctes(DECODED_USERS_SQL) + """
SELECT "partition", "offset", text AS value, reason FROM users_checked WHERE reason IS NOT NULL"""

DECODE_PURCHASE_MESSAGES_SQL = with_ctes(DECODED_PURCHASES_SQL, VALID_PURCHASES_SQL) + """
SELECT "partition", "offset", uid, credit_card, invoice_address, price, product, ts, amount
FROM purchases"""

PURCHASE_MESSAGE_REJECTS_SQL = with_ctes(DECODED_PURCHASES_SQL) + """
SELECT "partition", "offset", text AS value, reason FROM purchases_checked
WHERE reason IS NOT NULL"""

DECODE_ORDER_MESSAGES_SQL = with_ctes(DECODED_ORDERS_SQL, VALID_ORDERS_SQL) + """
SELECT "partition", "offset", uid, address, product, ts FROM orders"""

DISPLAY_USERS_SQL = with_ctes(DECODED_USERS_SQL, VALID_USERS_SQL) + """
SELECT "partition", "offset",
  'User{id=' || CAST(id AS VARCHAR) || ', first_name=''' || first_name
  || ''', last_name=''' || last_name || ''', email=''' || email || ''', gender=''' || gender
  || ''', ip_address=''' || ip_address || ''', address=''' || address || '''}' AS text
FROM users"""

_CARD = "CAST(abs(credit_card) AS VARCHAR)"
DISPLAY_PURCHASES_SQL = with_ctes(DECODED_PURCHASES_SQL, VALID_PURCHASES_SQL) + f"""
SELECT "partition", "offset",
  'Order{{uid=' || CAST(uid AS VARCHAR) || ', credit_card='''
  || (CASE WHEN credit_card < 0 THEN '-' ELSE '' END)
  || (CASE WHEN length({_CARD}) > 4 THEN repeat('*', length({_CARD}) - 4) || right({_CARD}, 4)
      ELSE {_CARD} END)
  || ''', invoice_address=''' || invoice_address || ''', price=''' || price
  || ''', product=''' || product || ''', timestamp=' || {iso_text_sql('ts')} || '}}' AS text
FROM purchases"""

DISPLAY_TRANSPORT_ORDERS_SQL = with_ctes(DECODED_ORDERS_SQL, VALID_ORDERS_SQL) + f"""
SELECT "partition", "offset",
  'transportOrder{{uid=' || CAST(uid AS VARCHAR) || ', address=''' || address
  || ''', product=''' || product || ''', timestamp=' || {iso_text_sql('ts')} || '}}' AS text
FROM orders"""

REPAIR_ORDER_TIMES_SQL = with_ctes(DECODED_ORDERS_SQL, VALID_ORDERS_SQL) + """
SELECT "partition", "offset", uid, ts,
  CASE WHEN year(ts) > 9999 THEN make_timestamp((epoch_us(ts) // 1000000) * 1000) ELSE ts END
    AS corrected_ts,
  year(ts) > 9999 AS repaired
FROM orders"""

LATEST_USER_RECORDS_SQL = with_ctes(DECODED_USERS_SQL, VALID_USERS_SQL) + """
SELECT id, "partition", "offset", first_name, last_name, email, gender, ip_address, address
FROM (SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn FROM users)
WHERE rn = 1"""


def user_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose re-sent records changed their address.

    Per id with at least two distinct addresses among its valid messages:
    message count, distinct addresses, and the first and latest address by
    broker time, partition and offset.  Orders always ship to the first
    address of the first-match form, so these users are the ones to check.
    """
    u = users(spark, data_dir).withColumn("_arrival", F.struct("timestamp", "partition", "offset"))
    agg = u.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("address").alias("addresses"),
        F.min_by("address", "_arrival").alias("first_address"),
        F.max_by("address", "_arrival").alias("latest_address"))
    return agg.where(F.col("addresses") >= 2)


USER_ADDRESS_CHANGES_SQL = with_ctes(DECODED_USERS_SQL, VALID_USERS_SQL) + """
SELECT id, count(*) AS messages, count(DISTINCT address) AS addresses,
  arg_min(address, ("timestamp", "partition", "offset")) AS first_address,
  arg_max(address, ("timestamp", "partition", "offset")) AS latest_address
FROM users GROUP BY id HAVING count(DISTINCT address) >= 2"""


def _profile_sql(topic: str, table: str, fields: list[tuple[str, str | None]]) -> str:
    """Field counts of a topic; a field comes with the SQL that reads it, if it is not text."""
    texts = f"(SELECT {split_sql('text')} AS f FROM (SELECT decode(value) AS text FROM {table})" \
            " WHERE text IS NOT NULL)"
    return " UNION ALL ".join(f"""
SELECT '{topic}' AS topic, {pos} AS pos, '{field}' AS field,
  count(*) FILTER (WHERE len(f) < {pos}) AS missing, count(*) FILTER (WHERE f[{pos}] = '') AS empty,
  count(*) FILTER (WHERE f[{pos}] != '' AND {read or 'TRUE'} IS NULL) AS invalid,
  count(*) FILTER (WHERE f[{pos}] != '' AND {read or 'TRUE'} IS NOT NULL) AS valid
FROM {texts}""" for pos, (field, read) in enumerate(fields, 1))


TOPIC_FIELD_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("users", USERS, [("id", int_sql("f[1]")), *((f, None) for f in USER_FIELDS[1:])]),
    _profile_sql("purchases", PURCHASES, [
        ("uid", int_sql("f[1]")), ("credit_card", int_sql("f[2]", 64)), ("invoice_address", None),
        ("price", None), ("product", None), ("timestamp", instant_sql("f[6]"))]),
    _profile_sql("transportOrders", ORDERS, [
        ("uid", int_sql("f[1]")), ("address", None), ("product", None),
        ("timestamp", instant_sql("f[4]"))])])

ORDER_PROCESSING_TIMES_SQL = f"""
WITH repaired AS ({REPAIR_ORDER_TIMES_SQL}),
arrived AS (
  SELECT date_trunc('second', t."timestamp") AS second,
         epoch_us(t."timestamp") - epoch_us(corrected_ts) AS delay
  FROM repaired JOIN (SELECT DISTINCT "partition", "offset", {utc_sql('"timestamp"')} AS "timestamp"
                      FROM {ORDERS}) t USING ("partition", "offset")),
peaks AS (
  SELECT date_trunc('hour', second) AS hour, max(n) AS peak_per_second
  FROM (SELECT second, count(*) AS n FROM arrived GROUP BY second) GROUP BY 1),
hours AS (
  SELECT date_trunc('hour', second) AS hour, count(*) AS orders,
    quantile_disc(delay, 0.5) AS median_delay_us, quantile_disc(delay, 0.95) AS p95_delay_us,
    max(delay) AS max_delay_us
  FROM arrived GROUP BY 1)
SELECT hour, orders, peak_per_second, median_delay_us, p95_delay_us, max_delay_us
FROM hours JOIN peaks USING (hour)"""

# Where the price starts, counted from 1, and the texts around it.
_PRICE_AT = """CASE WHEN n = 6 THEN 4 WHEN n > 6 THEN list_max(list_filter(range(4, n - 1),
  lambda i: regexp_matches(f[i], '^[\\x00-\\x20]*[$]'))) END"""
_PLAIN_PRICE = trim_sql("replace(price, '$', '')")
RECOVER_REJECTED_PURCHASES_SQL = with_ctes(DECODED_PURCHASES_SQL).rstrip() + f""",
split AS (SELECT "partition", "offset", {split_sql('text')} AS f, len({split_sql('text')}) AS n
  FROM purchases_checked WHERE reason IS NOT NULL AND text IS NOT NULL),
placed AS (SELECT *, {_PRICE_AT} AS start FROM split),
priced AS (SELECT *, array_to_string(f[start:n - 2], ',') AS price FROM placed
  WHERE start IS NOT NULL),
read AS (
  SELECT "partition", "offset", {int_sql('f[1]')} AS uid, {int_sql('f[2]', 64)} AS credit_card,
    array_to_string(f[3:start - 1], ',') AS invoice_address, price, f[n - 1] AS product,
    {instant_sql('f[n]')} AS ts, f[2] = 'null' AS no_card,
    CASE WHEN regexp_full_match({_PLAIN_PRICE}, '[+-]?\\d{{1,3}}(,\\d{{3}})+([^,\\d][^,]*)?')
      THEN {money_sql("replace(price, ',', '')")} ELSE {money_sql('price')} END AS amount
  FROM priced)
SELECT * EXCLUDE (no_card) FROM read
WHERE uid IS NOT NULL AND (credit_card IS NOT NULL OR no_card) AND ts IS NOT NULL
  AND amount IS NOT NULL"""


USER_RECORD_HISTORY_SQL = with_ctes(DECODED_USERS_SQL, VALID_USERS_SQL).rstrip() + """,
texts AS (
  SELECT *, row(first_name, last_name, email, gender, ip_address, address) AS texts FROM users),
marked AS (
  SELECT *, lag(texts) OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS before
  FROM texts)
SELECT id, row_number() OVER w AS version, first_name, last_name, email, gender, ip_address,
  address, "timestamp" AS valid_from, lead("timestamp") OVER w AS valid_to
FROM marked WHERE texts IS DISTINCT FROM before
WINDOW w AS (PARTITION BY id ORDER BY "timestamp", "partition", "offset")"""
