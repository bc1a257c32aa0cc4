"""Record codecs for comma-joined messages.

The wire format is fields joined by commas with no quoting or escaping.  A
decoder splits on every comma, drops trailing empty fields, ignores fields
past the record's width, and validates the typed fields.  Each decoder comes
in three forms:

* ``parse_*``   every message with its typed fields and ``reason``, the first
  failed check (null when the message decodes)
* ``*_messages`` the messages that decode, typed
* ``*_rejects``  the others: ``partition, offset, value, reason``

Decoding is a narrow projection, so it runs in the scan's stage; routing good
and bad rows is a filter on ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import (
    first_failure, format_instant, java_trim, join_fields, mask_digits, parse_instant, parse_int,
    parse_money, split_fields, utf8_text)
from eventide.schemas import USER_FIELDS

_POSITION = ["topic", "partition", "offset", "timestamp"]


def _field(fields: Column, i: int) -> Column:
    # get() yields null past the end, so short records never raise.
    return F.get(fields, i)


def evaluate_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Append ``cols``, each evaluated exactly once per row.

    Catalyst inlines a projected expression into every later reference and
    into filters pushed below it, so an expensive parse referenced several
    times would run several times.  A one-row generator is a barrier to
    both: its expressions run once and later operators read its output.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def _parsed(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    kept = [c for c in _POSITION if c in topic.columns] + (keep or [])
    with_text = evaluate_once(topic.select(*kept, F.col("value").alias("_value")),
                              utf8_text(F.col("_value")).alias("text")).drop("_value")
    split = evaluate_once(with_text, split_fields(F.col("text")).alias("_fields"))
    return split.withColumn("_n", F.size("_fields"))


# Users --------------------------------------------------------------------

def parse_user_messages(topic: DataFrame) -> DataFrame:
    """Users: ``id,first_name,last_name,email,gender,ip_address,address``.

    A comma in the address truncates it; an empty address leaves six fields
    and fails.  Empty middle fields are empty strings.
    """
    p = _parsed(topic)
    fields = F.col("_fields")
    out = evaluate_once(
        p, parse_int(_field(fields, 0)).alias("id"),
        *[_field(fields, i).alias(name) for i, name in enumerate(USER_FIELDS) if i > 0]
    ).drop("_fields")
    reason = first_failure([
        (F.col("text").isNull(), "null_value"),
        (F.col("_n") < 7, "too_few_fields"),
        (F.col("id").isNull(), "bad_id"),
    ])
    return out.withColumn("reason", reason).drop("_n")


def user_messages(topic: DataFrame) -> DataFrame:
    """Users that decode, with their message position."""
    return parse_user_messages(topic).where(F.col("reason").isNull()).drop("reason", "text")


def user_rejects(topic: DataFrame) -> DataFrame:
    return _rejects(parse_user_messages(topic))


# Purchases ----------------------------------------------------------------

def parse_purchase_messages(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Purchases: ``uid,credit_card,invoice_address,price,product,timestamp``.

    ``amount`` is the price with every ``$`` removed, trimmed, read as a plain
    decimal number.  ``ts`` is the purchase time, an ISO-8601 ``...Z`` instant.
    The topic's columns named in ``keep`` stay beside its position.
    """
    p = _parsed(topic, keep)
    fields = F.col("_fields")
    out = evaluate_once(
        p, parse_int(_field(fields, 0)).alias("uid"),
        parse_int(_field(fields, 1), bits=64).alias("credit_card"),
        _field(fields, 2).alias("invoice_address"),
        _field(fields, 3).alias("price"),
        _field(fields, 4).alias("product"),
        parse_instant(_field(fields, 5)).alias("ts"),
        parse_money(_field(fields, 3)).alias("amount")).drop("_fields")
    reason = first_failure([
        (F.col("text").isNull(), "null_value"),
        (F.col("_n") < 6, "too_few_fields"),
        (F.col("uid").isNull(), "bad_uid"),
        (F.col("credit_card").isNull(), "bad_card"),
        (F.col("ts").isNull(), "bad_timestamp"),
        (F.col("amount").isNull(), "bad_price"),
    ])
    return out.withColumn("reason", reason).drop("_n")


def purchase_messages(topic: DataFrame) -> DataFrame:
    """Purchases that decode and price, with their message position."""
    return parse_purchase_messages(topic).where(F.col("reason").isNull()).drop("reason", "text")


def recover_purchases(rejects: DataFrame) -> DataFrame:
    """Read rejected purchases from both ends: ``value`` with its fields, null if unreadable.

    A comma in the invoice address or in the price shifts the fields between
    the card and the product.  The first two fields and the last two are
    certain; in between, the price starts at the last field that begins with
    ``$``.  Its commas may only group thousands.  A card written ``null`` is
    a missing one.
    """
    fields, n = F.col("_fields"), F.size("_fields")
    split = evaluate_once(rejects, split_fields(F.col("value")).alias("_fields"))
    # Places are counted from 0, and the price lies before the product.
    starts = F.filter(F.sequence(F.lit(3), n - 3),
                      lambda i: java_trim(F.get(fields, i)).startswith("$"))
    split = evaluate_once(split, F.when(n == 6, F.lit(3)).when(n > 6, F.array_max(starts))
                          .alias("_at"))

    def between(first: Column, end: Column) -> Column:
        return F.when(F.col("_at").isNotNull(),
                      F.array_join(F.slice(fields, first + 1, end - first), ","))

    price = evaluate_once(split, between(F.col("_at"), n - 2).alias("price"))
    plain = java_trim(F.replace("price", F.lit("$"), F.lit("")))
    grouped = plain.rlike(r"^[+-]?\d{1,3}(,\d{3})+([^,\d][^,]*)?\z")
    read = evaluate_once(
        price, parse_int(_field(fields, 0)).alias("uid"),
        parse_int(_field(fields, 1), bits=64).alias("credit_card"),
        (_field(fields, 1) == "null").alias("_no_card"),
        between(F.lit(2), F.col("_at")).alias("invoice_address"),
        F.get(fields, n - 2).alias("product"), parse_instant(F.get(fields, n - 1)).alias("ts"),
        parse_money(F.when(grouped, F.replace("price", F.lit(","), F.lit(""))).otherwise(
            F.col("price"))).alias("amount"))
    whole = (F.col("uid").isNotNull() & (F.col("credit_card").isNotNull() | F.col("_no_card"))
             & F.col("ts").isNotNull() & F.col("amount").isNotNull())
    return read.withColumn("recovered", F.coalesce(whole, F.lit(False))).drop(
        "_fields", "_at", "_no_card")


def purchase_rejects(topic: DataFrame) -> DataFrame:
    return _rejects(parse_purchase_messages(topic))


# Transport orders ---------------------------------------------------------

def parse_order_messages(topic: DataFrame) -> DataFrame:
    """Transport orders: ``uid,address,product,timestamp``.

    Far-future years (``+58135-...``) written by an older producer are read
    as they are; see ``operators.windows.repair_order_times``.
    """
    p = _parsed(topic)
    fields = F.col("_fields")
    out = evaluate_once(
        p, parse_int(_field(fields, 0)).alias("uid"),
        _field(fields, 1).alias("address"),
        _field(fields, 2).alias("product"),
        parse_instant(_field(fields, 3)).alias("ts")).drop("_fields")
    reason = first_failure([
        (F.col("text").isNull(), "null_value"),
        (F.col("_n") < 4, "too_few_fields"),
        (F.col("uid").isNull(), "bad_uid"),
        (F.col("ts").isNull(), "bad_timestamp"),
    ])
    return out.withColumn("reason", reason).drop("_n")


def order_messages(topic: DataFrame) -> DataFrame:
    return parse_order_messages(topic).where(F.col("reason").isNull()).drop("reason", "text")


def order_rejects(topic: DataFrame) -> DataFrame:
    return _rejects(parse_order_messages(topic))


def _rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("text").alias("value"), "reason")


# Encoders -----------------------------------------------------------------

def encode_users() -> Column:
    """The wire text of a user row."""
    return join_fields(*[F.col(c) for c in USER_FIELDS])


def encode_purchases() -> Column:
    """The wire text of a purchase row; a missing card prints as ``null``."""
    return join_fields(F.col("uid"), F.col("credit_card"), F.col("invoice_address"),
                       F.col("price"), F.col("product"), format_instant(F.col("ts")))


def encode_orders(time_col: str = "ts") -> Column:
    """The wire text of a transport order: ``uid,address,product,time``."""
    return join_fields(F.col("uid"), F.col("address"), F.col("product"),
                       format_instant(F.col(time_col)))


def has_comma(*cols: str) -> Column:
    """True when any of the text columns holds a comma (the wire cannot carry it)."""
    return F.exists(F.array(*[F.col(c) for c in cols]), lambda x: F.coalesce(x.contains(","), F.lit(False)))


# Display strings ----------------------------------------------------------

def _quoted(name: str, value: Column) -> list[Column]:
    return [F.lit(f", {name}='"), F.coalesce(value, F.lit("null")), F.lit("'")]


def display_user() -> Column:
    """``User{id=1, first_name='Ada', ..., address='1 Elm St'}``."""
    parts = [F.lit("User{id="), F.col("id").cast("string")]
    for name in USER_FIELDS[1:]:
        parts += _quoted(name, F.col(name))
    return F.concat(*parts, F.lit("}"))


def display_purchase() -> Column:
    """``Order{uid=..., credit_card='************0002', ...}`` with the card masked."""
    parts = [F.lit("Order{uid="), F.col("uid").cast("string")]
    parts += _quoted("credit_card", mask_digits(F.col("credit_card")))
    for name in ("invoice_address", "price", "product"):
        parts += _quoted(name, F.col(name))
    return F.concat(*parts, F.lit(", timestamp="), format_instant(F.col("ts")), F.lit("}"))


def display_order() -> Column:
    """``transportOrder{uid=..., address='...', product='...', timestamp=...}``."""
    parts = [F.lit("transportOrder{uid="), F.col("uid").cast("string")]
    for name in ("address", "product"):
        parts += _quoted(name, F.col(name))
    return F.concat(*parts, F.lit(", timestamp="), format_instant(F.col("ts")), F.lit("}"))
