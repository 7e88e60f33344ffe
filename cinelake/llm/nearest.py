"""Exact nearest vectors by inner product, as tiled matrix products.

Queries are dealt into tiles and all vectors into shards of bounded size.  One task
multiplies one tile with one shard and keeps each query's best few; these short lists are
then merged in a tree of bounded fan-in.  Components are fixed-point numbers, floor(256 x),
so that scores are exact integers and ties are true ties.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 2048
SHARD_ROWS = 8192
FAN_IN = 64
_NAMES = ["tile", "shard", "dim", "id", "vector"]
_LONG = np.iinfo(np.int64)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their fixed-point vectors."""
    table = table.select(["id", "vector"]).sort_by([("id", "ascending")])
    values = table["vector"].combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table["id"].to_numpy(), np.floor(256.0 * flat).reshape(table.num_rows, -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond a 64-bit integer become its nearest value."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, _LONG.min, _LONG.max).astype(np.int64)


def _best(k: int):
    def best(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and shard.num_rows:
            (query_ids, tile), (ids, vectors) = _matrix(queries.rename_columns(_NAMES)), _matrix(shard.rename_columns(_NAMES))
            for at in range(0, len(query_ids), 256):
                scores = _products(tile[at : at + 256], vectors)
                for query, row in zip(query_ids[at : at + 256], scores, strict=True):
                    other = np.flatnonzero(ids != query)
                    row = row[other]
                    if len(row) > k:  # all that reach the k-th score, ties included
                        near = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                        other, row = other[near], row[near]
                    first = np.lexsort((ids[other], -row.astype(object) if row.min(initial=0) == _LONG.min else -row))[:k]
                    found += [(query, ids[other[i]], row[i]) for i in first]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        part = (shard if shard.num_rows else queries).column(1)[0].as_py()
        return pa.table(
            {
                "query_id": columns[0],
                "vec_id": columns[1],
                "score": columns[2],
                "part": pa.array([part] * len(found), pa.int64()),
            }
        )

    return best


def top_matches(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the highest inner product for each query row.

    ``queries`` tells which rows are queries.  Returns query_id, rank (from 1), vec_id and
    score, ties going to the smaller vec_id.  A query is never its own match, and a query
    with fewer than ``k`` others gets them all.

    Vectors that are null, or hold null, infinite or undefined components, take no part, nor
    do rows without a vec_id.  Vectors meet only those of their own length.  Repeated rows
    count once.  An empty table gives an empty result.  Further columns are ignored.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    usable = usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("dim"), queries.alias("asks"))
    rows, asking = usable.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    shards, tiles = max(1, math.ceil(rows / SHARD_ROWS)), max(1, math.ceil(asking / TILE_ROWS))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    usable = usable.dropDuplicates(["vec_id", "embedding"])
    asked = usable.where("asks").select(dealt(tiles).alias("tile"), every(shards).alias("shard"), "dim", "vec_id", "embedding")
    stored = usable.select(every(tiles).alias("tile"), dealt(shards).alias("shard"), "dim", "vec_id", "embedding")
    # Both sides come from one table; new names keep their columns apart.
    asked, stored = (side.toDF(*(f"{c}_{n}" for n in _NAMES)) for c, side in (("query", asked), ("stored", stored)))
    pairs = asked.groupBy(asked.columns[:3]).cogroup(stored.groupBy(stored.columns[:3]))
    lists = pairs.applyInArrow(_best(k), "query_id long, vec_id long, score long, part long")
    while True:
        shards = math.ceil(shards / FAN_IN)
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN))
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")
