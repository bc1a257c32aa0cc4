"""Unicode normalisation, the one text rule Spark has no built-in for.

It runs as a vectorised pandas UDF: whole Arrow batches go to Python and
back, with no per-row round trip.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def nfc(c: Column) -> Column:
    """Canonical composition (NFC): composed and decomposed accents compare equal."""
    return _nfc(c)
