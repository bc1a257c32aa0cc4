"""Instant parsing and formatting in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant in UTC: date, 'T', time with seconds, an optional
# fraction of up to nine digits, and 'Z'.  Years past 9999 carry a sign.
ISO_INSTANT_PATTERN = (
    r"^(\d{4}|[+-]\d{5,9})-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z")

# Whole epoch seconds, as some CSV producers write the purchase time.
EPOCH_SECONDS_PATTERN = r"^[+-]?\d+\z"
# Seconds that a timestamp can hold, on either side of the epoch.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def parse_instant(c: Column) -> Column:
    """Parse an ISO-8601 ``...Z`` instant to a timestamp, else null.

    The shape is checked first because a plain cast would also accept a bare
    date or an offset other than ``Z``.  Fractions finer than a microsecond
    are truncated.
    """
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_instant_or_epoch(c: Column) -> Column:
    """An ISO-8601 ``...Z`` instant, or whole epoch seconds, as a timestamp."""
    seconds = F.when(c.rlike(EPOCH_SECONDS_PATTERN), c.try_cast("bigint"))
    return F.coalesce(parse_instant(c), F.when(
        seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)))


def format_instant(c: Column) -> Column:
    """Format a timestamp as ISO-8601 UTC text ending in ``Z``.

    The fraction has 0, 3 or 6 digits, the fewest that are exact; years past
    9999 print with a leading ``+``.
    """
    micros = F.unix_micros(c)
    frac = F.pmod(micros, F.lit(1_000_000))
    # date_format covers four-digit years; later years are built by parts.
    far = F.concat(F.lit("+"), F.format_string(
        "%d-%02d-%02dT%02d:%02d:%02d", F.year(c), F.month(c), F.dayofmonth(c),
        F.hour(c), F.minute(c), F.second(c)))
    seconds_text = F.when(F.year(c) > 9999, far).otherwise(
        F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"))
    fraction_text = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 1000 == 0, F.concat(F.lit("."), F.lpad(
            (frac / 1000).cast("int").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))))
    return F.when(c.isNotNull(), F.concat(seconds_text, fraction_text, F.lit("Z")))


def seconds_read_as_millis(c: Column) -> Column:
    """Undo a time written from epoch milliseconds read as epoch seconds."""
    return F.timestamp_millis(F.unix_seconds(c))
