"""Exact distinct counts that can be merged.

The distinct values of a group are kept as bitmaps, one for each range of 32,768 values.
Bitmaps of several groups or days merge into those of all of them together, without
reading the rows again.  Values are integers; nulls don't count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_bitmaps(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, part, bitmap): the distinct values of each group."""
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(*keys, F.bitmap_bucket_number(value).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bitmap")
    )


def merged_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The bitmaps of coarser or overlapping groups, from those of their parts."""
    return bitmaps.groupBy(*keys, "part").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def distinct_counts(bitmaps: DataFrame, keys: Sequence[str], name: str = "distinct_values") -> DataFrame:
    """The number of distinct values of each group, from its merged bitmaps."""
    return bitmaps.groupBy(*keys).agg(F.sum(F.bitmap_count("bitmap")).alias(name))
