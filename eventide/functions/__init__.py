"""Column expressions shared by the operators."""

from eventide.functions.text import (
    DECIMAL_PATTERN, INTEGER_PATTERN, NUMBER_LITERAL_PATTERN, TRIM_PATTERN,
    first_failure, is_number_literal, java_trim, join_fields, mask_digits, null_text,
    parse_decimal_text, parse_int, parse_money, split_fields, unicode_digit_map,
    utf16_length, utf8_text)
from eventide.functions.time import (
    ISO_INSTANT_PATTERN, format_instant, parse_instant, parse_instant_or_epoch,
    seconds_read_as_millis)

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "NUMBER_LITERAL_PATTERN",
    "TRIM_PATTERN", "ISO_INSTANT_PATTERN", "first_failure", "format_instant",
    "is_number_literal", "java_trim", "join_fields", "mask_digits",
    "null_text", "parse_decimal_text", "parse_instant",
    "parse_instant_or_epoch", "parse_int", "parse_money",
    "seconds_read_as_millis", "split_fields", "unicode_digit_map",
    "utf16_length", "utf8_text",
]
