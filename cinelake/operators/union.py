"""Labelled stacking of DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(parts: dict[str, DataFrame], column: str = "list_type") -> DataFrame:
    """``UNION ALL`` of the parts, each tagged with its label; duplicates stay."""
    tagged = [df.withColumn(column, F.lit(label)) for label, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)
