"""Remove passages that already occur in an earlier document.

A passage counts from ``WINDOW`` words.  Two passes over the chunks find them:

* A count-min sketch estimates in how many documents each window occurs.  A window is
  counted under its anchor, the least hash among its runs of eight words: equal windows
  have equal anchors, so an anchor's count is never below its windows' counts, and there
  are about twenty times fewer of them.  Each chunk of documents sketches its own anchors;
  slices of the sketch are merged and tell each chunk which of its cells hold two or more.
* Only windows estimated as repeated are then grouped exactly, by their hash.  Each chunk
  learns which of its windows begin in an earlier document elsewhere.

Estimates err upwards only, so no repeated window is lost.  The sketch has a fixed number
of cells per slice and as many slices as the corpus needs, so it stays equally sharp.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cinelake.llm import exchange as ex
from cinelake.llm.columns import carried
from cinelake.llm.words import Words, covered, inside, lowest, mix, split_words, windows

WINDOW = 50
_RUN = 8
_DEPTH = 2
_CELL_BITS = 20
_SALT = np.array([0xA0761D6478BD642F], np.uint64)

_LAST = np.iinfo(np.int64).max


def _ordered(table: pa.Table) -> pa.Table:
    """A chunk's documents by id; those without one come last."""
    return table.sort_by([("doc_id", "ascending")])


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].cast(pa.int64()).fill_null(_LAST).to_numpy()


class _Windows:
    """All windows of a chunk: where each begins, whose it is, its hash and its anchor."""

    def __init__(self, table: pa.Table, n: int):
        self.words: Words = split_words(table["text"])
        self.owner = self.words.owner()
        hashes = self.words.hashes()
        self.at = np.flatnonzero(inside(self.words, n))
        self.doc = self.owner[self.at]
        self.hash = windows(hashes, n)[self.at]
        run = min(_RUN, n)
        self.anchor = lowest(windows(hashes, run), n - run + 1)[self.at] if len(self.at) else self.hash


def _cells(anchors: np.ndarray, sketch: int, bits: int) -> np.ndarray:
    """The cell of each anchor in one of the sketches, as the leading bits of a key."""
    rest = np.uint64(64 - _CELL_BITS - bits)
    return mix(anchors + _SALT * np.uint64(sketch + 1)) >> rest << rest


def _sketch(n: int, bits: list[int]):
    """The cells of a chunk's anchors, each with the number of documents that hit it (two is enough)."""

    def sketch(table: pa.Table) -> pa.Table:
        found = _Windows(table, n)
        new = np.ones(len(found.at), bool)
        new[1:] = (found.anchor[1:] != found.anchor[:-1]) | (found.doc[1:] != found.doc[:-1])
        anchor, doc = found.anchor[new], found.doc[new]
        order = np.lexsort((doc, anchor))
        anchor, doc = anchor[order], doc[order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
        sketches = []
        for depth in range(_DEPTH):
            cells, hits = np.unique(_cells(anchor[new], depth, bits[-1]), return_counts=True)
            sketches.append((cells, np.minimum(hits, 2)))
        return ex.blocks(table.column(0)[0].as_py(), sketches, bits[0])

    return sketch


def _repeated(cells: np.ndarray, own: np.ndarray, hits: np.ndarray) -> bytes:
    return ex.pack_keys(cells[hits >= 2])


def _earlier(keys: np.ndarray, own: np.ndarray, lowest_id: np.ndarray) -> bytes:
    """The windows of a chunk that begin in an earlier document of another chunk."""
    return ex.pack_keys(keys[lowest_id < own])


def _keys(answers: pa.Table) -> np.ndarray:
    """The keys of all answers, sorted."""
    keys = [ex.unpack_keys(a.as_py()) for a in answers["answer"]]
    return np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``chosen``."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def _ask(n: int, bits: list[int]):
    """The distinct windows of a chunk that the sketch estimates as repeated, with their first document."""

    def ask(table: pa.Table, cells: pa.Table) -> pa.Table:
        chunk = table.column(0)[0].as_py()
        table = _ordered(table)
        found = _Windows(table, n)
        likely = np.ones(len(found.at), bool)
        for depth in range(_DEPTH):
            repeated = _keys(cells.filter(pc.equal(cells["kind"], depth)))
            likely &= _among(_cells(found.anchor, depth, bits[-1]), repeated)
        keys, first = np.unique(found.hash[likely], return_index=True)
        lowest_id = _ids(table)[found.doc[likely][first]] if len(keys) else np.zeros(0, np.int64)
        return ex.blocks(chunk, [(keys, lowest_id)], bits[0])

    return ask


def _repeated_words(found: _Windows, ids: np.ndarray, earlier: np.ndarray, n: int) -> np.ndarray:
    """Which words a window covers that also begins in a document with a smaller id."""
    gone = _among(found.hash, earlier)
    order = np.argsort(found.hash, kind="stable")  # documents are in order, so each run begins with its first
    sorted_hash, sorted_id = found.hash[order], ids[found.doc[order]]
    first = np.ones(len(order), bool)
    first[1:] = sorted_hash[1:] != sorted_hash[:-1]
    run = np.cumsum(first) - 1
    gone[order] |= sorted_id[first][run] < sorted_id
    return covered(found.words, found.at[gone], n)


def _cut(text: str, start: np.ndarray, stop: np.ndarray, gone: np.ndarray) -> str:
    """The text without the given words; white space before a kept word stays."""
    data, parts, at = text.encode(), [], 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
    for a, b in edges.reshape(-1, 2):
        parts.append(data[at : start[a]])
        at = start[b] if b < len(start) else stop[b - 1]
    return b"".join([*parts, data[at:]]).decode()


def _remove(n: int, names: list[str]):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _ordered(table)
        found = _Windows(table, n)
        gone = _repeated_words(found, _ids(table), _keys(answers), n)
        first, offsets = found.words.first, found.words.offsets
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        texts = table["text"].to_pylist() if removed.any() else table["text"]
        for i in np.flatnonzero(removed):
            part = slice(first[i], first[i + 1])
            texts[i] = _cut(texts[i], found.words.start[part] - offsets[i], found.words.stop[part] - offsets[i], gone[part])
        changed = {
            "text": pa.array(texts, pa.string()) if removed.any() else texts,
            "n_words": pa.array(found.words.counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        }
        return pa.table({k: changed[k] if k in changed else table[k] for k in names})

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, chunk_bytes: int = ex.CHUNK_BYTES) -> DataFrame:
    """Cut from every text the words of passages that an earlier document holds too.

    ``docs`` has doc_id (a number), text and any further columns.  A word goes if it lies in
    a run of ``window`` words of its text that also begins in a text with a smaller doc_id;
    runs are judged on the texts as given.  All columns are returned, with text shortened,
    n_words (words before) and n_removed; columns of these two names are replaced.

    Null, empty and short texts are returned as they are.  Rows with the same doc_id never
    shorten each other; a null doc_id counts as the largest.  A text that repeats itself
    alone stays.  An empty table gives an empty result.
    """
    size = ex.text_size(docs) + 1
    n, bits = ex.chunks(size, chunk_bytes), ex.slice_bits(size)
    docs, fields, names = carried(docs, ("n_words", "n_removed"))
    groups = docs.select(ex.dealt("doc_id", n).alias("chunk"), *docs.columns).groupBy("chunk")
    repeated = ex.answered(groups.applyInArrow(_sketch(window, bits), ex.ASKED), bits, np.add, _repeated)
    asked = groups.cogroup(repeated.groupBy("chunk")).applyInArrow(_ask(window, bits), ex.ASKED)
    earlier = ex.answered(asked, bits, np.minimum, _earlier)
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return groups.cogroup(earlier.groupBy("chunk")).applyInArrow(_remove(window, schema.names), schema).toDF(*names, "n_words", "n_removed")
