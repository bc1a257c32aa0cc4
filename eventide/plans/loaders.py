"""Reading users and purchases CSV files and publishing them as messages.

The CSV files are held as line tables (``user_file``, ``purchase_file``) with
``file_name``, ``line_no`` and the line's text.  Records are headerless with
fixed positional columns; double-quoted fields may hold commas.  Blank lines
are skipped and other bad lines are set aside with their file name, line
number and the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import first_failure, parse_instant_or_epoch, parse_int
from eventide.operators.keyed import latest_by
from eventide.operators.records import (
    encode_purchases, encode_users, evaluate_once, has_comma)
from eventide.plans.messages import latest_user_records
from eventide.schemas import USER_FIELDS
from eventide.session import ensure_utc
from eventide.sources import csv_fields, is_blank, read_line_table

USER_FILE, PURCHASE_FILE = "user_file", "purchase_file"
PURCHASE_TEXT = ["invoice_address", "price", "product"]


def parse_user_csv(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its typed user fields and ``reason`` (null if valid)."""
    f = F.col("_f")
    split = evaluate_once(
        lines.where(~is_blank(F.col("value"))).select(
            "file_name", "line_no", F.col("value").alias("line")),
        csv_fields(F.col("line")).alias("_f"))
    parsed = evaluate_once(
        split, F.size(f).alias("_n"), parse_int(F.get(f, 0)).alias("id"),
        *[F.get(f, i).alias(n) for i, n in enumerate(USER_FIELDS) if i > 0]).drop("_f")
    reason = first_failure([(F.col("_n") != 7, "wrong_field_count"),
                             (F.col("id").isNull(), "bad_id")])
    return parsed.withColumn("reason", reason).drop("_n")


def parse_purchase_csv(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its typed purchase fields and ``reason``."""
    f = F.col("_f")
    card_text = F.get(f, 1)
    split = evaluate_once(
        lines.where(~is_blank(F.col("value"))).select(
            "file_name", "line_no", F.col("value").alias("line")),
        csv_fields(F.col("line")).alias("_f"))
    parsed = evaluate_once(
        split, F.size(f).alias("_n"), parse_int(F.get(f, 0)).alias("uid"),
        (card_text == "").alias("_no_card"),
        parse_int(card_text, bits=64).alias("credit_card"),
        *[F.get(f, i).alias(n) for i, n in zip((2, 3, 4), PURCHASE_TEXT)],
        parse_instant_or_epoch(F.get(f, 5)).alias("ts")).drop("_f")
    reason = first_failure([
        (F.col("_n") != 6, "wrong_field_count"),
        (F.col("uid").isNull(), "bad_id"),
        (~F.col("_no_card") & F.col("credit_card").isNull(), "bad_card"),
        (F.col("ts").isNull(), "bad_timestamp"),
    ])
    return parsed.withColumn("reason", reason).drop("_n", "_no_card")


def read_user_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users CSV as a typed table; empty fields stay empty strings."""
    parsed = parse_user_csv(read_line_table(spark, data_dir, USER_FILE))
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "id", *USER_FIELDS[1:])


def user_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_user_csv(read_line_table(spark, data_dir, USER_FILE))
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def read_purchase_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases CSV as a typed table; ISO-8601 or epoch-second times."""
    ensure_utc(spark)
    parsed = parse_purchase_csv(read_line_table(spark, data_dir, PURCHASE_FILE))
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "uid", "credit_card", *PURCHASE_TEXT, "ts")


def purchase_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    parsed = parse_purchase_csv(read_line_table(spark, data_dir, PURCHASE_FILE))
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def _user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_user_csv(read_line_table(spark, data_dir, USER_FILE))
    # The wire format cannot carry a comma and an empty address would vanish.
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("address") == "", F.lit("empty_address"))
              .when(has_comma(*USER_FIELDS[1:]), F.lit("comma_in_field")))
    return parsed.withColumn("reason", reason)


def load_users_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid users as wire text for the users topic: the seven fields, comma-joined."""
    msgs = _user_messages(spark, data_dir).where(F.col("reason").isNull())
    return msgs.select("id", encode_users().alias("value"))


def load_users_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_messages(spark, data_dir).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def _purchase_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    parsed = parse_purchase_csv(read_line_table(spark, data_dir, PURCHASE_FILE))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(has_comma(*PURCHASE_TEXT), F.lit("comma_in_field")))
    return parsed.withColumn("reason", reason)


def load_purchases_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchases as wire text: a missing card prints ``null``, the time as ISO-8601."""
    msgs = _purchase_messages(spark, data_dir).where(F.col("reason").isNull())
    return msgs.select("uid", encode_purchases().alias("value"))


def load_purchases_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _purchase_messages(spark, data_dir).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def csv_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of both files that no message is made of, each with its first reason.

    Blank lines are skipped, not rejected, so these, the blank lines and the
    loaded messages add up to all lines.
    """
    both = [F.lit(source).alias("source") for source in ("users", "purchases")]
    users, bought = (find(spark, data_dir).select(source, "file_name", "line_no", "line", "reason")
                     for find, source in zip((load_users_rejects, load_purchases_rejects), both))
    return users.union(bought)


def load_changed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users of the file that the topic does not have yet or has otherwise.

    Every user message makes an order with every purchase, so sending users
    again that have not changed multiplies orders.  Of a user's valid lines
    the last counts, and it is compared with the user's latest message.
    """
    texts = USER_FIELDS[1:]
    lines = _user_messages(spark, data_dir).where(F.col("reason").isNull())
    last = latest_by(lines, ["id"], F.struct("file_name", "line_no"), texts)
    sent = latest_user_records(spark, data_dir).select(
        F.col("id").alias("sent_id"), F.struct(*texts).alias("sent"))
    both = last.join(sent, last["id"] == sent["sent_id"], "left")
    change = F.when(F.col("sent_id").isNull(), "new").when(
        ~F.struct(*texts).eqNullSafe(F.col("sent")), "changed")
    return both.select("id", change.alias("change"), encode_users().alias("value")).where(
        "change IS NOT NULL")
