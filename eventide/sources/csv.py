"""Comma-separated records held as text lines.

Fields are split on commas outside double quotes; a quoted field loses its
quotes and a doubled quote inside it becomes one.  Parsing stays in built-in
expressions, so a line table of any size is parsed in parallel without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions import java_trim

# A field after its comma: quoted from end to end, or else up to the next comma.
# A stray quote inside an unquoted field is ordinary text.
_QUOTED = r'"(?:[^"]|"")*+"'
_FIELD = rf',({_QUOTED}(?=,|\z)|[^,]*)'


def csv_fields(line: Column) -> Column:
    """All fields of a CSV line, trailing empty fields included."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.rlike(rf"^{_QUOTED}\z"),
        F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def is_blank(line: Column) -> Column:
    """A line with nothing but characters up to U+0020."""
    return java_trim(line) == ""
