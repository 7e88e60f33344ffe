"""Joins on keys of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, total: int, count: str = "n") -> DataFrame:
    """Inner join of ``rows`` with the one row that ``facts`` has for each ``key``.

    ``facts`` tells in column ``count`` how many of the ``total`` rows hold the key.  A key
    with over a thousandth of them is dealt into pieces of about that size, so that no task
    gathers all of its rows; its facts are repeated for each piece.  There are a thousand
    such keys at most, and all tasks get their list.  ``count`` is left out.
    """
    pieces = F.ceil(F.col(count) * PIECES / F.lit(max(total, 1)))
    hot = F.broadcast(facts.where(pieces > 1).select(key, pieces.alias("pieces")))
    own = F.coalesce(F.pmod(F.xxhash64(*(rows[c] for c in rows.columns)), F.col("pieces")), F.lit(0)).alias("piece")
    dealt = rows.join(hot, key, "left").select(*(F.col(c) for c in rows.columns), own)
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(pieces, F.lit(1)) - 1)).alias("piece")
    return dealt.join(facts.select("*", every).drop(count), [key, "piece"]).drop("piece")
