"""Matching users with purchases into transport orders.

Three semantics are offered:

* ``transport_orders``: every pair of a user message and a purchase message
  with the same id (an inner equi-join with no time bound).
* ``first_match_orders``: on every arrival of an id's message, once both
  sides of the id exist, the id's first user with its first purchase; later
  addresses and products are never used.
* ``first_order_per_user``: the distinct rows of the above, one per id.

All are joins and aggregations.  Both sides of a join over messages are
shuffled for it, so adaptive execution can split a hot id's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def transport_orders(users: DataFrame, purchases: DataFrame,
                     clock: Column | None = None) -> DataFrame:
    """One order per (user message, purchase message) with ``id = uid``.

    The address is the user's home address, not the invoice address.
    ``order_time`` is the processing clock unless ``clock`` is given.
    """
    u = users.select(F.col("id").alias("_id"), F.col("address"))
    p = purchases.select("uid", "product")
    clock = F.current_timestamp() if clock is None else clock
    return (p.join(u, p["uid"] == u["_id"], "inner")
            .select("uid", "address", "product", clock.alias("order_time")))


def message_counts(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per id with both sides: user messages, purchase messages, and their product."""
    u = users.groupBy(F.col("id").alias("uid")).agg(F.count(F.lit(1)).alias("user_messages"))
    p = purchases.groupBy("uid").agg(F.count(F.lit(1)).alias("purchase_messages"))
    return (u.join(p, "uid", "inner")
            .withColumn("orders", F.col("user_messages") * F.col("purchase_messages")))


def _arrival(df: DataFrame) -> Column:
    # Merged order of both topics: broker time, then topic name, so at equal
    # times `purchases` precedes `users`; partition and offset break ties.
    return F.struct("timestamp", "topic", "partition", "offset")


def first_per_id(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each id's first user message and first purchase message.

    ``first`` is by broker time, partition and offset within each topic.
    Both are partial aggregations; ``start`` is the arrival from which both
    sides exist.
    """
    fu = users.groupBy(F.col("id").alias("uid")).agg(
        F.min_by(F.struct("address"), _arrival(users)).alias("_u"),
        F.min(_arrival(users)).alias("_ua"))
    fp = purchases.groupBy("uid").agg(
        F.min_by(F.struct("product"), _arrival(purchases)).alias("_p"),
        F.min(_arrival(purchases)).alias("_pa"))
    return fu.join(fp, "uid", "inner").select(
        "uid", F.col("_u.address").alias("address"), F.col("_p.product").alias("product"),
        F.greatest("_ua", "_pa").alias("start"))


def first_order_per_user(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """One order per id with both sides: first address with first product."""
    return first_per_id(users, purchases).drop("start")


def first_match_orders(users: DataFrame, purchases: DataFrame,
                       firsts: DataFrame | None = None) -> DataFrame:
    """First-match orders: one row per message arriving once both sides exist.

    A message triggers when its arrival is at or after the later of the id's
    first user and first purchase; the row always carries the first address
    and the first product.  ``firsts`` is :func:`first_per_id` of all messages
    so far, where these are only the latest ones.
    """
    firsts = first_per_id(users, purchases) if firsts is None else firsts
    place = ["timestamp", "topic", "partition", "offset"]
    msgs = (users.select(F.col("id").alias("_id"), F.lit(0).alias("_side"), *place)
            .unionByName(purchases.select(F.col("uid").alias("_id"), F.lit(1).alias("_side"),
                                          *place)))
    msgs = msgs.withColumn("_arr", F.struct("timestamp", "topic", "partition", "offset"))
    # One row per id and side, so that the join shuffles both sides anew: only
    # then can adaptive execution split a hot id's messages over tasks.
    firsts = firsts.withColumn("_for", F.explode(F.array(F.lit(0), F.lit(1))))
    joined = msgs.join(firsts, (msgs["_id"] == firsts["uid"])
                       & (msgs["_side"] == firsts["_for"]), "inner")
    return joined.where(F.col("_arr") >= F.col("start")).select(
        F.col("topic").alias("trigger_topic"), F.col("partition").alias("trigger_partition"),
        F.col("offset").alias("trigger_offset"), "uid", "address", "product")


def audit_records(orders: DataFrame, tags: dict[str, object],
                  clock: Column | None = None) -> DataFrame:
    """One audit record per transport order.

    ``tags`` supplies environment, application_name, domain_key,
    transaction_id, country, company and branch; the date parts are those of
    the log time in UTC.
    """
    clock = F.current_timestamp() if clock is None else clock
    names = ["environment", "application_name", "domain_key", "transaction_id",
             "country", "company", "branch"]
    missing = [n for n in names if n not in tags]
    if missing:
        raise ValueError(f"missing audit tags: {missing}")
    consts = [F.lit(tags[n]).cast("int" if n == "company" else "string").alias(n)
              for n in names]
    with_time = orders.withColumn("log_timestamp", clock)
    return with_time.select(
        "log_timestamp", *consts,
        F.year("log_timestamp").alias("year"), F.month("log_timestamp").alias("month"),
        F.dayofmonth("log_timestamp").alias("day"), "uid", "product")
