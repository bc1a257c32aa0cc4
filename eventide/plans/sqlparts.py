"""SQL text, in DuckDB's dialect, for the record rules the jobs apply.

The jobs' reference SQL is built from these pieces so that each query can be
checked against an independent statement over the same tables.
"""

from __future__ import annotations

from eventide.functions import unicode_digit_map

_DIGITS_FROM, _DIGITS_TO = unicode_digit_map()

# Characters up to U+0020 at either end.
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"
# See eventide.functions.text for the same patterns in Java syntax.
_NUMBER = (r"[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
           r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+)[fFdD]?)")
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_INSTANT = r"(\d{4}|[+-]\d{5,9})-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z"


def split_sql(x: str) -> str:
    """Split on commas, dropping trailing empty fields (``,,`` gives none)."""
    return (f"(CASE WHEN regexp_full_match({x}, ',+') THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({x}, ',+$', ''), ',') END)")


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '{_TRIM}', '', 'g')"


def int_sql(x: str, bits: int = 32) -> str:
    target = "INTEGER" if bits == 32 else "BIGINT"
    return (f"(CASE WHEN regexp_full_match({x}, '[+-]?\\p{{Nd}}+') THEN "
            f"TRY_CAST(translate({x}, '{_DIGITS_FROM}', '{_DIGITS_TO}') AS {target}) END)")


def instant_sql(x: str) -> str:
    """An ISO-8601 ``...Z`` instant as a UTC TIMESTAMP; signed years built by parts."""
    y = f"CAST(regexp_extract({x}, '^([+-]?\\d+)-', 1) AS BIGINT)"
    mo = f"CAST(substr(regexp_extract({x}, '-(\\d{{2}})-(\\d{{2}})T', 0), 2, 2) AS BIGINT)"
    d = f"CAST(substr(regexp_extract({x}, '-(\\d{{2}})-(\\d{{2}})T', 0), 5, 2) AS BIGINT)"
    hh = f"CAST(regexp_extract({x}, 'T(\\d{{2}})', 1) AS BIGINT)"
    mm = f"CAST(regexp_extract({x}, 'T\\d{{2}}:(\\d{{2}})', 1) AS BIGINT)"
    ss = f"CAST(regexp_extract({x}, 'T\\d{{2}}:\\d{{2}}:(\\d{{2}}(\\.\\d+)?)', 1) AS DOUBLE)"
    signed = f"try(make_timestamp({y}, {mo}, {d}, {hh}, {mm}, {ss}))"
    plain = f"TRY_CAST(replace({x}, 'Z', '') AS TIMESTAMP)"
    return (f"(CASE WHEN regexp_full_match({x}, '{_INSTANT}') THEN "
            f"(CASE WHEN left({x}, 1) IN ('+', '-') THEN {signed} ELSE {plain} END) END)")


def money_sql(x: str) -> str:
    t = trim_sql(f"replace({x}, '$', '')")
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN CAST({t} AS DOUBLE) END)"


def number_literal_sql(x: str) -> str:
    return f"regexp_full_match({trim_sql(x)}, '{_NUMBER}')"


def utf16_length_sql(x: str) -> str:
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def window_start_sql(ts: str, seconds: int) -> str:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    us = seconds * 1_000_000
    return f"make_timestamp((epoch_us({ts}) // {us}) * {us})"


def utc_sql(ts: str) -> str:
    """A time-zone-aware column as a UTC TIMESTAMP."""
    return f"timezone('UTC', {ts})"


def iso_text_sql(ts: str) -> str:
    """ISO-8601 text with 0, 3 or 6 fraction digits and ``Z``; ``+`` past 9999."""
    us = f"(epoch_us({ts}) % 1000000 + 1000000) % 1000000"
    frac = (f"(CASE WHEN {us} = 0 THEN '' WHEN {us} % 1000 = 0 "
            f"THEN '.' || lpad(CAST({us} // 1000 AS VARCHAR), 3, '0') "
            f"ELSE '.' || lpad(CAST({us} AS VARCHAR), 6, '0') END)")
    sign = f"(CASE WHEN year({ts}) > 9999 THEN '+' ELSE '' END)"
    year = (f"(CASE WHEN year({ts}) > 9999 THEN CAST(year({ts}) AS VARCHAR) "
            f"ELSE lpad(CAST(year({ts}) AS VARCHAR), 4, '0') END)")
    body = f"{year} || strftime({ts}, '-%m-%dT%H:%M:%S')"
    return f"({sign} || {body} || {frac} || 'Z')"


def _decoded(topic: str, alias: str, fields: str, checks: list[tuple[str, str]]) -> str:
    reason = " ".join(f"WHEN {cond} THEN '{label}'" for cond, label in checks)
    return f"""{alias}_raw AS (
  SELECT "partition", "offset", {utc_sql('"timestamp"')} AS "timestamp", topic,
         decode(value) AS text FROM {topic}),
{alias}_split AS (SELECT *, {split_sql('text')} AS f FROM {alias}_raw),
{alias}_parsed AS (SELECT "partition", "offset", "timestamp", topic, text, len(f) AS n, {fields}
  FROM {alias}_split),
{alias}_checked AS (SELECT *, CASE {reason} END AS reason FROM {alias}_parsed)"""


# Decoded users: id, the six texts, and the first failed check.
DECODED_USERS_SQL = _decoded(
    "user_topic", "users",
    f"{int_sql('f[1]')} AS id, f[2] AS first_name, f[3] AS last_name, f[4] AS email, "
    "f[5] AS gender, f[6] AS ip_address, f[7] AS address",
    [("text IS NULL", "null_value"), ("n < 7", "too_few_fields"), ("id IS NULL", "bad_id")])

# Decoded purchases with the parsed amount and the first failed check.
DECODED_PURCHASES_SQL = _decoded(
    "purchase_topic", "purchases",
    f"{int_sql('f[1]')} AS uid, {int_sql('f[2]', 64)} AS credit_card, f[3] AS invoice_address, "
    f"f[4] AS price, f[5] AS product, {instant_sql('f[6]')} AS ts, {money_sql('f[4]')} AS amount",
    [("text IS NULL", "null_value"), ("n < 6", "too_few_fields"), ("uid IS NULL", "bad_uid"),
     ("credit_card IS NULL", "bad_card"), ("ts IS NULL", "bad_timestamp"),
     ("amount IS NULL", "bad_price")])

# Decoded transport orders; far-future years kept.
DECODED_ORDERS_SQL = _decoded(
    "order_topic", "orders",
    f"{int_sql('f[1]')} AS uid, f[2] AS address, f[3] AS product, {instant_sql('f[4]')} AS ts",
    [("text IS NULL", "null_value"), ("n < 4", "too_few_fields"), ("uid IS NULL", "bad_uid"),
     ("ts IS NULL", "bad_timestamp")])

VALID_USERS_SQL = "users AS (SELECT * FROM users_checked WHERE reason IS NULL)"
VALID_PURCHASES_SQL = "purchases AS (SELECT * FROM purchases_checked WHERE reason IS NULL)"
VALID_ORDERS_SQL = "orders AS (SELECT * FROM orders_checked WHERE reason IS NULL)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
