"""Compress vectors to a few bytes: each part of a vector becomes the number of a similar entry.

Vectors are cut into equal parts, and every part position has a codebook of a few entries,
improved in rounds: parts go to their nearest entry, which moves to their mean.  All of it
is done in fixed-point numbers, so that the result doesn't depend on the order of sums.

Parts that occur often are handled once.  Distinct parts, sorted by their components, are
the leaves of a trie.  A depth-first walk adds up the distances to all entries component by
component; parts with a common beginning share its sum, and a leaf takes the nearest entry
and adds itself to that entry's total, as many times as it occurs.

Tasks store their own distinct parts once and read them again in each round.  Only the
totals of the entries reach the driver, and only the codebooks go back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.config import new_work_dir

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 1 << 25
_BATCH_ROWS = 1 << 16
_BRANCH = 64


def fixed_point(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors of ``dims`` components as integers, floor(``SCALE`` x)."""
    vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), dims)


def part_edges(dims: int, parts: int) -> list[slice]:
    """Where each part of a vector lies; sizes differ by one at most."""
    return [slice(dims * i // parts, dims * (i + 1) // parts) for i in range(parts)]


def distinct_parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows sorted by their components, how often each occurs, and which one each row is."""
    order = np.lexsort(rows.T[::-1]) if rows.shape[1] else np.arange(len(rows))
    ordered = rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    which = np.empty(len(rows), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], np.diff(np.flatnonzero(np.append(new, True))), which


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each sorted distinct part (the first of equals) and its squared distance."""
    n, dims = parts.shape
    chosen, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    walk = [(0, n, 0, np.zeros(len(entries), np.int64))] if n and dims else []
    while walk:
        low, high, depth, so_far = walk.pop()
        values = parts[low:high, depth]
        begins = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        sizes = np.diff(np.append(begins, high - low))
        distance = so_far + (values[begins, None] - entries[:, depth]) ** 2
        few = sizes < _BRANCH  # from here straight on to the leaves
        leaves, total = low + np.flatnonzero(np.repeat(few, sizes)), np.repeat(distance[few], sizes[few], axis=0)
        for rest in range(depth + 1, dims):
            total += (parts[leaves, rest, None] - entries[:, rest]) ** 2
        chosen[leaves] = total.argmin(axis=1)
        error[leaves] = total[np.arange(len(leaves)), chosen[leaves]]
        walk += [(low + begins[i], low + begins[i] + sizes[i], depth + 1, distance[i]) for i in np.flatnonzero(~few)[::-1]]
    return chosen, error


def _gathered(parts: int, dims: int):
    """The distinct parts of a task's vectors, a bounded number of vectors at a time."""

    def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0

        def packed() -> pa.RecordBatch:
            vectors = np.concatenate(waiting)
            found = [distinct_parts(vectors[:, edge])[:2] for edge in part_edges(dims, parts)]
            columns = [pa.array(range(parts), pa.int32()), *(pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1))]
            return pa.RecordBatch.from_arrays(columns, ["part", "components", "times"])

        for batch in batches:
            waiting.append(fixed_point(batch["embedding"], dims))
            rows += batch.num_rows
            if rows >= _BATCH_ROWS:
                yield packed()
                waiting, rows = [], 0
        if rows:
            yield packed()

    return gathered


def _totals(codebooks: list[np.ndarray]):
    """Per entry, the sums of the components of its parts, and after them the number of parts."""

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for batch in batches:
            for part, components, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                entries, times = codebooks[part], np.frombuffer(times, np.int64)
                rows = np.frombuffer(components, np.int64).reshape(len(times), entries.shape[1])
                chosen, _ = nearest_entries(rows, entries)
                np.add.at(sums[part], chosen, np.column_stack([rows, np.ones(len(rows), np.int64)]) * times[:, None])
        found = [(p, e, i, s) for p, by_entry in enumerate(sums) for e, row in enumerate(by_entry.tolist()) if row[-1] for i, s in enumerate(row)]
        if found:
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), pa.int32(), pa.int32(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "position", "total"])

    return totals


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has components, all of them finite."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where((F.size("embedding") > 0) & ~bad)


def trained_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Learn a codebook for each part position from all of ``vectors`` (vec_id, embedding).

    Codebooks begin as the parts of the ``entries`` smallest vec_ids; in each round an entry
    moves to the mean of its parts, rounded down, and unused ones stay.  Unusable vectors
    (see ``encoded``) take no part.  Without vectors there are no codebooks.
    """
    spark, rows = vectors.sparkSession, usable(vectors).select("vec_id", "embedding")
    ids = [r[0] for r in rows.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(entries).collect()]
    if not ids:
        return []
    first = rows.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").collect()
    dims = len(first[0]["embedding"])
    start = fixed_point(pa.array([r["embedding"] for r in first if len(r["embedding"]) == dims], pa.list_(pa.float64())), dims)
    codebooks = [start[:, edge] for edge in part_edges(dims, parts)]

    path = new_work_dir(spark, "vector-parts")
    rows = rows.where(F.size("embedding") == dims).select("embedding")
    rows.mapInArrow(_gathered(parts, dims), "part int, components binary, times binary").write.parquet(path)
    stored = spark.read.parquet(path)
    for _ in range(rounds):
        sums = stored.mapInArrow(_totals(codebooks), "part int, entry int, position int, total long")
        sums = {tuple(r)[:3]: r["total"] for r in sums.groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).collect()}
        codebooks = [c.copy() for c in codebooks]
        for (part, entry, position), total in sums.items():
            if position < codebooks[part].shape[1]:
                codebooks[part][entry, position] = total // sums[part, entry, codebooks[part].shape[1]]
    return codebooks


def encoded(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """The code of every usable row of ``vectors`` (vec_id, embedding, any further columns).

    Returns the further columns, vec_id, code (two hex digits for each part, the number of
    its nearest entry) and error (squared distance to the entries, in fixed-point units);
    columns of the last two names are replaced.

    Left out are vectors that are null or empty, have null, infinite or undefined components, or
    another length than the codebooks.  Components beyond +-8,192 count as that.  Repeated
    rows get the same code.  An empty table gives an empty result.
    """
    dims = sum(c.shape[1] for c in codebooks)
    rows = usable(vectors).where(F.size("embedding") == dims if codebooks else F.lit(False))
    kept = ["`" + c.replace("`", "``") + "`" for c in rows.columns if c not in ("embedding", "code", "error")]
    rows = rows.select(F.struct(*kept).alias("row"), "embedding")
    schema = rows.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = fixed_point(batch["embedding"], dims)
            codes, error = np.zeros((len(points), len(codebooks)), np.uint8), np.zeros(len(points), np.int64)
            for i, (edge, entries) in enumerate(zip(part_edges(dims, len(codebooks)), codebooks, strict=True)):
                distinct, _, which = distinct_parts(points[:, edge])
                chosen, distance = nearest_entries(distinct, entries)
                codes[:, i] = chosen[which]
                error += distance[which]
            digits, size = codes.tobytes().hex(), 2 * len(codebooks)
            texts = pa.array([digits[at : at + size] for at in range(0, len(digits), size)], pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], texts, pa.array(error)], ["row", "code", "error"])

    return rows.mapInArrow(encode, schema).select("row.*", "code", "error")


def restored(codes: list[str], codebooks: list[np.ndarray]) -> np.ndarray:
    """The vectors that codes stand for, one row each."""
    numbers = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(len(codes), -1)
    return np.concatenate([c[numbers[:, i]] for i, c in enumerate(codebooks)], axis=1) / SCALE
