"""Unnesting arrays of records into bridge rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest_bridge(
    df: DataFrame,
    keys: dict[str, Column | str],
    array: str,
    fields: dict[str, str],
) -> DataFrame:
    """One row per element of ``array``: the key columns plus the chosen element fields.

    The unnest is inner: a null or empty array gives no row, and repeated elements give
    repeated rows.  Fields are zipped from per-field arrays (``array.field``) before the
    ``inline``, so the Parquet scan reads only the nested fields named here.
    """
    key_cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in keys.items()]
    zipped = F.arrays_zip(*[F.col(f"{array}.{src}").alias(out) for out, src in fields.items()])
    return df.select(*key_cols, F.inline(zipped))
