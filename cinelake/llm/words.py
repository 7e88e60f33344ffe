"""Words of whole texts as NumPy arrays, many documents at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Texts arrive as Arrow string columns and are handled as one byte array,
so that splitting, hashing and windowing cost nanoseconds a byte.  Null texts count as
empty.  Hashes have 64 bits: among n distinct items about n^2 / 2^65 pairs coincide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 14


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over their whole range (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (one more offset than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def bounded(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    """Words of a list of texts; ``first[i]`` is the index of text i's first word."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, fold: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``fold`` lower-cases A to Z first."""
        table, out = (_FOLDED if fold else _CODES), np.empty(len(self.start), np.uint64)
        size = self.stop - self.start
        powers = np.cumprod(np.full(int(size.max(initial=0)) + 1, _BASE))
        for at in range(0, len(out), _BLOCK):
            n = size[at : at + _BLOCK]
            begins = np.cumsum(n) - n
            part = self.data[self.start[at] : self.stop[at + len(n) - 1]]
            place = np.arange(int(n.sum())) - np.repeat(begins, n)
            out[at : at + len(n)] = np.add.reduceat(table[part[~_WHITE[part]]] * powers[place], begins)
        return mix(out)


def split_words(column) -> Words:
    """Find the words of every text of an Arrow string column."""
    data, offsets = text_bytes(column)
    solid = ~_WHITE[data]
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begin[inner] = solid[inner]
    end[inner - 1] = solid[inner - 1]
    start = np.flatnonzero(begin)
    return Words(data, offsets, start, np.flatnonzero(end) + 1, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of n consecutive items (runs may cross texts; see ``inside``)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    done, out, power, square = 0, None, hashes, np.array([_BASE])  # scalars would warn of overflow
    width, bits = 1, n
    while bits:
        if bits & 1:
            if out is None:
                out, done = power, width
            else:
                size = len(hashes) - done - width + 1
                out = out[:size] * square + power[done : done + size]
                done += width
        bits >>= 1
        if bits:
            power = power[:-width] * square + power[width:]
            square = square * square
            width *= 2
    return mix(out)


def lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The least value of every run of n consecutive items."""
    width = 1
    while width * 2 <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (n - width)], values[n - width :]) if n > width else values


def inside(words: Words, n: int) -> np.ndarray:
    """Which of the runs of n words lie within one text."""
    total = len(words.start) - n + 1
    if total <= 0:
        return np.zeros(0, bool)
    owner = words.owner()
    return owner[:total] == owner[n - 1 :]


def covered(words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in the runs of n words that begin at the given words."""
    edges = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + n, -1)
    return np.cumsum(edges[:-1]) > 0


def repeated(words: Words, n: int) -> np.ndarray:
    """Which words lie in a run of n words that their text holds twice or more."""
    at = np.flatnonzero(inside(words, n))
    keys = mix(windows(words.hashes(), n)[at] + mix(words.owner()[at].astype(np.uint64)))
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    return covered(words, at[count[place] > 1], n)
