"""Text normalization that Spark has no built-in for.

Unicode NFC normalization runs as a vectorized pandas UDF (Arrow batches); callers
reduce rows to distinct spellings first so it runs once per spelling.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc(c: Column) -> Column:
    """Unicode NFC form of a string (composed accents)."""
    return _nfc(c)


_SPACE = re.compile(r"\s+")


@F.pandas_udf(ArrayType(StringType()))
def _title_words(values: pd.Series) -> pd.Series:
    def words(s):
        if not isinstance(s, str):
            return []
        return sorted(set(w for w in _SPACE.split(unicodedata.normalize("NFC", s).lower()) if w))

    return values.map(words)


def title_words(c: Column) -> Column:
    """Distinct words of a title after NFC and lower-casing, split on white space."""
    return _title_words(c)
