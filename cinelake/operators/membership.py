"""Fewer rows for a join that keeps only some keys of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def possible_members(rows: DataFrame, keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """The ``rows`` whose ``key`` may occur in ``keys``: all that do, and few others.

    Every key sets one of a fixed number of bits (a Bloom filter with one hash), of which
    all tasks get a copy, 4 MB at most.  The more keys there are, the fewer rows it stops.
    """

    def bit(column: str):
        return F.pmod(F.xxhash64(column), F.lit(bits))

    marked = keys.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(bit(key)).alias("filter_part"))
    marked = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit(key))).alias("filter_bits"))
    place = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("filter_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(filter_byte, cast(filter_place % 8 as int)) & 1") == 1
    found = rows.join(F.broadcast(marked), F.bitmap_bucket_number(bit(key)) == F.col("filter_part"))
    return found.withColumns({"filter_byte": byte, "filter_place": place}).where(is_set).select(*(rows[c] for c in rows.columns))


def members(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in ``keys``, which has each key once; few others travel."""
    # A semi-join would be moved below the filter and send all rows.
    return possible_members(rows, keys, key).join(keys, key).select(*rows.columns)
