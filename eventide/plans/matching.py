"""Matching users and purchases into transport orders, and auditing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins, records
from eventide.operators.asof import latest_before
from eventide.operators.keyed import key_totals
from eventide.operators.records import encode_orders
from eventide.operators.routing import mark_known
from eventide.operators.scan import CHUNK_ROWS
from eventide.plans.messages import ORDERS, PURCHASES, purchases, users
from eventide.plans.purchases import deduplicated_purchases
from eventide.plans.sqlparts import (
    DECODED_ORDERS_SQL, DECODED_PURCHASES_SQL, DECODED_USERS_SQL, VALID_ORDERS_SQL,
    VALID_PURCHASES_SQL, VALID_USERS_SQL, with_ctes)
from eventide.session import ensure_utc
from eventide.sources import read_topic_table

# Tags written on every audit record when the caller gives none.
DEFAULT_AUDIT_TAGS = {
    "environment": "local",
    "application_name": "transport-orders",
    "domain_key": "orders",
    "transaction_id": "none",
    "country": "none",
    "company": 0,
    "branch": "none",
}


def transport_orders_job(spark: SparkSession, data_dir: str,
                         clock: Column | None = None) -> DataFrame:
    """Every (user message, purchase message) pair with ``id = uid`` as an order.

    ``value`` is the order's wire text: uid, home address, product and order
    time, joined by commas.
    """
    orders = joins.transport_orders(users(spark, data_dir), purchases(spark, data_dir), clock)
    return orders.withColumn("value", encode_orders("order_time"))


def user_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched user: user messages, purchase messages and orders made."""
    return joins.message_counts(users(spark, data_dir), purchases(spark, data_dir))


def first_match_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-match orders: first user with first purchase, on every later arrival."""
    return joins.first_match_orders(users(spark, data_dir), purchases(spark, data_dir))


def first_order_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order per user with both sides: first address, first product."""
    return joins.first_order_per_user(users(spark, data_dir), purchases(spark, data_dir))


def order_audit_records(spark: SparkSession, data_dir: str,
                        tags: dict[str, object] | None = None,
                        clock: Column | None = None) -> DataFrame:
    """One audit record per transport order."""
    orders = transport_orders_job(spark, data_dir, clock)
    return joins.audit_records(orders, tags or DEFAULT_AUDIT_TAGS, clock)


def address_at_purchase_orders(spark: SparkSession, data_dir: str,
                               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One order per distinct purchase, sent to where the user lived when buying.

    Users send their record again when they move, so the address is that of
    the latest user message up to the purchase time, or of the earliest one
    for purchases before it.  Repeated deliveries add no order, and neither
    do purchases of unknown users.
    """
    bought = deduplicated_purchases(spark, data_dir).select(
        "partition", "offset", "uid", "product", "ts")
    known = users(spark, data_dir).select(
        F.col("id").alias("uid"), "timestamp", "partition", "offset", "address")
    found = latest_before(bought, known, "uid", F.col("ts"), F.col("timestamp"),
                          ["partition", "offset"], ["address"], first_if_none=True,
                          chunk_rows=chunk_rows)
    return found.select("partition", "offset", "uid", "address", "product", "ts")


def purchase_route() -> Column:
    """Messages that do not decode, that have a user to send to, and the others."""
    return (F.when(F.col("reason").isNotNull(), "rejected")
            .when(F.col("has_user"), "matched").otherwise("unmatched"))


def routed_purchases(spark: SparkSession, data_dir: str, rule: Column | None = None) -> DataFrame:
    """Every purchase message with its ``value`` as received and its ``label``.

    ``rule`` may use the decoded fields, the ``reason`` why a message does
    not decode and ``has_user``, which tells whether its user ever sent a
    record.  The default is :func:`purchase_route`.
    """
    ensure_utc(spark)
    topic = read_topic_table(spark, data_dir, PURCHASES)
    parsed = records.parse_purchase_messages(topic, keep=["value"])
    known = mark_known(parsed, "uid", users(spark, data_dir), "id", "has_user")
    return known.withColumn("label", purchase_route() if rule is None else rule)


def route_purchase_messages(spark: SparkSession, data_dir: str,
                            rule: Column | None = None) -> DataFrame:
    """Where each purchase message goes, so that none is lost on the way to an order."""
    return routed_purchases(spark, data_dir, rule).select(
        "partition", "offset", F.when(F.col("reason").isNull(), F.col("uid")).alias("uid"),
        "label")


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: purchases due for an order, orders published, and what is wrong.

    ``missing`` purchases were never sent on, and ``unexplained`` orders have
    no purchase.  Repeated deliveries count once; a user who was sent several
    times has several orders for a purchase, which is still ``covered``.
    """
    keys = ["uid", "product"]
    bought = mark_known(deduplicated_purchases(spark, data_dir).select(*keys), "uid",
                        users(spark, data_dir), "id", "has_user").where("has_user")
    parsed = records.parse_order_messages(read_topic_table(spark, data_dir, ORDERS))
    sent = parsed.where(F.col("reason").isNull()).select("text", *keys).distinct()
    both = key_totals(bought, keys, count_name="purchases").join(
        key_totals(sent, keys, count_name="orders"), keys, "full")
    status = (F.when(F.col("purchases") == 0, "unexplained")
              .when(F.col("orders") < F.col("purchases"), "missing").otherwise("covered"))
    return both.na.fill(0, ["purchases", "orders"]).withColumn("status", status)


# Reference SQL (DuckDB) for the clock-free matching jobs above.

_BOTH = with_ctes(DECODED_USERS_SQL, VALID_USERS_SQL, DECODED_PURCHASES_SQL,
                  VALID_PURCHASES_SQL)

USER_ORDER_COUNTS_SQL = _BOTH + """
SELECT u.uid, u.user_messages, p.purchase_messages, u.user_messages * p.purchase_messages AS orders
FROM (SELECT id AS uid, count(*) AS user_messages FROM users GROUP BY id) u
JOIN (SELECT uid, count(*) AS purchase_messages FROM purchases GROUP BY uid) p USING (uid)"""

_FIRSTS = _BOTH.rstrip("\n") + """,
first_user AS (
  SELECT id AS uid, address FROM (SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY "timestamp", "partition", "offset") AS rn FROM users) WHERE rn = 1),
first_purchase AS (
  SELECT uid, product FROM (SELECT *, row_number() OVER (PARTITION BY uid
      ORDER BY "timestamp", "partition", "offset") AS rn FROM purchases) WHERE rn = 1)
"""

FIRST_ORDER_PER_USER_SQL = _FIRSTS + """
SELECT uid, address, product FROM first_user JOIN first_purchase USING (uid)"""

FIRST_MATCH_ORDERS_SQL = _FIRSTS.rstrip("\n") + """,
msgs AS (
  SELECT id AS uid, topic, "partition", "offset", "timestamp" FROM users
  UNION ALL SELECT uid, topic, "partition", "offset", "timestamp" FROM purchases),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid
      ORDER BY "timestamp", topic, "partition", "offset") AS rn FROM msgs),
starts AS (
  SELECT uid, greatest(min(rn) FILTER (WHERE topic = 'users'),
                       min(rn) FILTER (WHERE topic = 'purchases')) AS start
  FROM ranked GROUP BY uid)
SELECT r.topic AS trigger_topic, r."partition" AS trigger_partition,
       r."offset" AS trigger_offset, r.uid, fu.address, fp.product
FROM ranked r JOIN starts s USING (uid) JOIN first_user fu USING (uid)
JOIN first_purchase fp USING (uid)
WHERE s.start IS NOT NULL AND r.rn >= s.start"""


ADDRESS_AT_PURCHASE_ORDERS_SQL = _BOTH.rstrip("\n") + """,
bought AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY text
      ORDER BY "timestamp", "partition", "offset") AS rn FROM purchases) WHERE rn = 1),
candidates AS (
  SELECT p."partition", p."offset", p.uid, u.address, p.product, p.ts,
         CASE WHEN u."timestamp" <= p.ts THEN -1 ELSE 1 END AS side,
         epoch_us(u."timestamp") AS arrived, u."partition" AS up, u."offset" AS uo
  FROM bought p JOIN users u ON u.id = p.uid)
SELECT "partition", "offset", uid, address, product, ts
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset"
      ORDER BY side, side * arrived, side * up, side * uo) AS rn FROM candidates)
WHERE rn = 1"""

ROUTE_PURCHASE_MESSAGES_SQL = with_ctes(
    DECODED_USERS_SQL, VALID_USERS_SQL, DECODED_PURCHASES_SQL) + """
SELECT "partition", "offset", CASE WHEN reason IS NULL THEN uid END AS uid,
  CASE WHEN reason IS NOT NULL THEN 'rejected'
       WHEN uid IN (SELECT id FROM users) THEN 'matched' ELSE 'unmatched' END AS label
FROM purchases_checked"""

ORDER_RECONCILIATION_SQL = with_ctes(
    DECODED_USERS_SQL, VALID_USERS_SQL, DECODED_PURCHASES_SQL, VALID_PURCHASES_SQL,
    DECODED_ORDERS_SQL, VALID_ORDERS_SQL).rstrip() + """,
due AS (
  SELECT uid, product, count(DISTINCT text) AS purchases FROM purchases
  WHERE uid IN (SELECT id FROM users) GROUP BY uid, product),
sent AS (SELECT uid, product, count(DISTINCT text) AS orders FROM orders GROUP BY uid, product)
SELECT uid, product, coalesce(purchases, 0) AS purchases, coalesce(orders, 0) AS orders,
  CASE WHEN purchases IS NULL THEN 'unexplained' WHEN coalesce(orders, 0) < purchases THEN 'missing'
       ELSE 'covered' END AS status
FROM due FULL JOIN sent USING (uid, product)"""
