"""Text column expressions with the exact semantics the record formats need.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 at either end, the set a Java-style trim removes.
# Tabs and other control characters go; other Unicode spaces stay.
TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A number literal in the grammar of Java's Double.parseDouble, applied to
# trimmed text: optional sign, then NaN, Infinity, a decimal with optional
# point and exponent, or a hexadecimal significand with a binary exponent,
# with an optional f/F/d/D suffix.
NUMBER_LITERAL_PATTERN = (
    r"^[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+)[fFdD]?)\z"
)

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent.  No NaN, Infinity, hexadecimal or type suffix.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# An integer written as an optional sign and one or more Unicode decimal digits.
INTEGER_PATTERN = r"^[+-]?\p{Nd}+\z"
ASCII_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# The characters a Java-style trim removes, U+0000 to U+0020.
_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


@lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    Built from the Unicode database by rule, for ``translate``.
    """
    src, dst = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def java_trim(c: Column) -> Column:
    """Remove characters up to U+0020 from both ends (a plain, regex-free trim)."""
    return F.btrim(c, F.lit(_TRIM_CHARS))


def split_fields(c: Column, sep: str = ",") -> Column:
    """Split on every ``sep`` with no quoting; trailing empty fields are dropped.

    ``a,,b,,`` gives ``[a, "", b]``; a text of only separators gives ``[]``;
    the empty text gives ``[""]``.  A null text gives null.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    esc = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
    stripped = F.rtrim(c, F.lit(sep))
    # Only separators: Java's split gives no field at all.
    return (F.when((stripped == "") & (c != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units (a supplementary character counts twice)."""
    return F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)


def is_number_literal(c: Column) -> Column:
    """True when the trimmed text is a number literal (see NUMBER_LITERAL_PATTERN)."""
    return java_trim(c).rlike(NUMBER_LITERAL_PATTERN)


def _ascii_digits(c: Column) -> Column:
    src, dst = unicode_digit_map()
    return F.translate(c, src, dst)


def parse_int(c: Column, bits: int = 32) -> Column:
    """Strict integer parse: optional sign then decimal digits, nothing else.

    Any Unicode decimal digit counts.  Padded text, an empty text, a decimal
    point and out-of-range values give null.
    """
    target = "int" if bits == 32 else "bigint"
    # ASCII digits are the common case; other decimal digits are mapped first.
    return (F.when(c.rlike(ASCII_INTEGER_PATTERN), c.try_cast(target))
            .when(c.rlike(INTEGER_PATTERN), _ascii_digits(c).try_cast(target)))


def parse_decimal_text(c: Column) -> Column:
    """Parse a plain decimal number (DECIMAL_PATTERN) to double, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))


def parse_money(c: Column) -> Column:
    """Parse a price: remove every ``$``, trim, then read a plain decimal."""
    return parse_decimal_text(java_trim(F.replace(c, F.lit("$"), F.lit(""))))


def utf8_text(c: Column) -> Column:
    """Bytes as UTF-8 text, each malformed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def null_text(c: Column) -> Column:
    """A value as text, with null printed as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def join_fields(*cols: Column, sep: str = ",") -> Column:
    """Join values with ``sep``; a null prints as ``null`` rather than vanishing."""
    return F.concat_ws(sep, *[null_text(c) for c in cols])


def mask_digits(c: Column, keep: int = 4) -> Column:
    """Replace every digit except the last ``keep`` with ``*``."""
    return F.regexp_replace(c.cast("string"), rf"\d(?=\d{{{keep}}})", "*")


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first check that fails, or null when all pass.

    ``checks`` pairs a failure condition with its label, in the order the
    checks apply.
    """
    out = None
    for failed, label in checks:
        out = F.when(failed, F.lit(label)) if out is None else out.when(failed, F.lit(label))
    return out
