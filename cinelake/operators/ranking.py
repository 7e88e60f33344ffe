"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition: Sequence[str | Column],
    order: Sequence[Column],
    name: str = "rank",
) -> DataFrame:
    """Add a gapless 1-based ``row_number`` within each partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_per_group(
    df: DataFrame,
    partition: Sequence[str | Column],
    order: Sequence[Column],
    k: int = 1,
    name: str = "rank",
    keep_rank: bool = True,
) -> DataFrame:
    """Keep the first ``k`` rows of each partition by ``order``.

    The order must be total (end it with a unique tie-breaker) for a deterministic
    result.  Spark plans a ``WindowGroupLimit`` below the shuffle, so each task keeps
    only its own top ``k`` per group before the exchange.
    """
    ranked = rank_within(df, partition, order, name).where(F.col(name) <= k)
    return ranked if keep_rank else ranked.drop(name)
