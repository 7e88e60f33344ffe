"""Questions about 64-bit keys that all documents share, asked in packed blocks.

A corpus has about as many distinct n-grams as words, so a row for each would be mostly
overhead.  Documents are dealt into chunks of bounded size instead.  Each chunk asks about
its distinct keys once, as sorted blocks, one for each slice of the key range; a slice
gathers the blocks of all chunks, combines them and answers each chunk.  A key that a
third of all documents hold thus arrives once per chunk, never once per row.  The number
of chunks and of slices follows the size of the corpus.

No chunk sends more than ``2 ** STEP_BITS`` blocks.  Where there are more slices, the keys
travel in several steps: each step gathers a few hundred chunks for one part of the key
range, combines them, and asks on their behalf about finer parts.  The answers come back the
same way.  So the number of blocks grows in proportion to the corpus, but for one more step
each time that it has grown some hundredfold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
SLICE_BYTES = 16 << 20
STEP_BITS = 8

ASKED = "chunk long, kind int, slice int, keys binary, own binary"
ANSWERED = "chunk long, kind int, slice int, answer binary, distinct_keys long, total long"


def text_size(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def chunks(size: int, chunk_bytes: int = CHUNK_BYTES) -> int:
    """How many chunks a corpus of so many bytes is dealt into."""
    return max(1, math.ceil(size / chunk_bytes))


def slice_bits(size: int) -> list[int]:
    """How many leading bits of a key name its part of the key range, after each step."""
    bits = max(2, math.ceil(math.log2(max(1, size / SLICE_BYTES))))
    steps = math.ceil(bits / STEP_BITS)
    return [math.ceil(bits * (i + 1) / steps) for i in range(steps)]


def dealt(column: str, n: int, seed: int = 0):
    """A chunk number from 0 to n - 1 for each value of a column, nulls included."""
    return F.pmod(F.xxhash64(F.col(column), F.lit(seed)), F.lit(n))


def planes(values: np.ndarray) -> bytes:
    """Bytes by significance: the leading ones are mostly zero and compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.dtype.itemsize).T).tobytes()


def flat(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as the gaps between them."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(flat(data, np.uint64), dtype=np.uint64)


def pack_numbers(values: np.ndarray) -> bytes:
    return planes(values.astype(np.int64))


def unpack_numbers(data: bytes) -> np.ndarray:
    return flat(data, np.int64)


def cuts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2^bits slices begins in sorted keys, and the end."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int64)


def blocks(chunk: int, kinds: list[tuple[np.ndarray, np.ndarray]], bits: int) -> pa.Table:
    """What a chunk asks: for each kind its sorted distinct keys, with its own number for each."""
    rows = []
    for kind, (keys, own) in enumerate(kinds):
        at = cuts(keys, bits)
        rows += [(chunk, kind, i, pack_keys(keys[a:b]), pack_numbers(own[a:b])) for i, (a, b) in enumerate(zip(at, at[1:], strict=False)) if b > a]
    return _table(rows, [("chunk", pa.int64()), ("kind", pa.int32()), ("slice", pa.int32()), ("keys", pa.binary()), ("own", pa.binary())])


def _table(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(fields, columns, strict=True)})


def all_totals(keys: np.ndarray, own: np.ndarray, totals: np.ndarray) -> bytes:
    """An answer that gives the total of every key asked about."""
    return pack_numbers(totals)


def answered(asked: DataFrame, bits: list[int], combine: np.ufunc, tell: Callable = all_totals) -> DataFrame:
    """Combine the numbers that all chunks have for a key, and answer each block of ``asked``.

    ``asked`` holds ``blocks`` cut by the first of ``bits``.  ``combine`` (np.add, np.minimum)
    makes the total of a key; ``tell(keys, own, totals)`` packs what a block learns.  The
    first answer of each slice also carries how many keys have a total above zero, and the
    sum of the totals.
    """
    if len(bits) == 1:
        return asked.groupBy("kind", "slice").applyInArrow(_answer(combine, tell), ANSWERED)
    parts = asked.withColumn("sender", F.shiftright("chunk", STEP_BITS)).groupBy("kind", "slice", "sender")
    answers = answered(parts.applyInArrow(_ask_on(combine, bits[1]), ASKED), bits[1:], combine)
    part = F.shiftright("slice", bits[1] - bits[0]).alias("part")
    return parts.cogroup(answers.groupBy("kind", part, "chunk")).applyInArrow(_hand_down(combine, tell), ANSWERED)


def _combined(table: pa.Table, combine: np.ufunc):
    """The keys and numbers of each block, the distinct keys with their totals, and each key's place there."""
    keys = [unpack_keys(k.as_py()) for k in table["keys"]]
    own = [unpack_numbers(o.as_py()) for o in table["own"]]
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    ordered = every[order]
    first = np.ones(len(order), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(first) - 1
    totals = combine.reduceat(np.concatenate(own)[order], np.flatnonzero(first))
    return keys, own, ordered[first], totals, np.split(place, np.cumsum([len(k) for k in keys])[:-1])


def _told(table: pa.Table, answers: list[bytes], distinct_keys: int, total: int) -> pa.Table:
    rest = [0] * (len(answers) - 1)
    out = table.select(["chunk", "kind", "slice"]).append_column("answer", pa.array(answers, pa.binary()))
    out = out.append_column("distinct_keys", pa.array([distinct_keys, *rest], pa.int64()))
    return out.append_column("total", pa.array([total, *rest], pa.int64()))


def _answer(combine: np.ufunc, tell: Callable):
    def answer(table: pa.Table) -> pa.Table:
        keys, own, _, totals, place = _combined(table, combine)
        answers = [tell(k, o, totals[p]) for k, o, p in zip(keys, own, place, strict=True)]
        return _told(table, answers, int((totals > 0).sum()), int(totals.sum()))

    return answer


def _ask_on(combine: np.ufunc, bits: int):
    """Ask about finer parts of the key range on behalf of several chunks."""

    def ask_on(table: pa.Table) -> pa.Table:
        _, _, distinct, totals, _ = _combined(table, combine)
        kind, out = table["kind"][0].as_py(), blocks(table["sender"][0].as_py(), [(distinct, totals)], bits)
        return out.set_column(1, "kind", pa.array([kind] * len(out), pa.int32()))

    return ask_on


def _hand_down(combine: np.ufunc, tell: Callable):
    """Answer several chunks from what was learned on their behalf."""

    def hand_down(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, own, _, _, place = _combined(table, combine)
        answers = answers.sort_by("slice")
        totals = np.concatenate([unpack_numbers(a.as_py()) for a in answers["answer"]])
        told = [tell(k, o, totals[p]) for k, o, p in zip(keys, own, place, strict=True)]
        return _told(table, told, int(answers["distinct_keys"].to_numpy().sum()), int(answers["total"].to_numpy().sum()))

    return hand_down
