"""Keep documents that resemble trusted ones, by plain rules and a hashed likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets.  Two multinomials over
these buckets describe the trusted documents and the whole corpus; a document's score is
its log-likelihood ratio between them, divided by its number of n-grams.  Every document
is held against the same threshold, so the verdict is the same on each run.

Both counts cover every document that they describe.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import Words, bounded, inside, repeated, split_words, windows
from cinelake.operators.membership import members, possible_members

BUCKET_BITS = 16
THRESHOLD = -0.15
PRIOR_GRAMS = 10_000
_PARTS, _BRANCHES = 16, 256
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and of every word pair within a text, and whose it is."""
    hashes, owner = words.hashes(fold=False), words.owner()
    pair = inside(words, 2)
    keys = np.concatenate([hashes, windows(hashes, 2)[pair]])
    return (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([owner, owner[: len(pair)][pair]])


def _count(first_part: int):
    """The gram counts of a task, in parts from ``first_part`` on, and the branch that merges them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in bounded(batches):
            total += np.bincount(_grams(split_words(batch["text"]))[0], minlength=1 << BUCKET_BITS)
        if total.any():
            numbers = pa.array(range(first_part, first_part + _PARTS), pa.int32())
            branch = pa.array([TaskContext.get().partitionId() % _BRANCHES] * _PARTS, pa.int32())
            counts = pa.array([p.tobytes() for p in np.split(total, _PARTS)], pa.binary())
            yield pa.RecordBatch.from_arrays([numbers, branch, counts], ["part", "branch", "counts"])

    return count


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, total = None, 0
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            total = total + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums between consecutive positions."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def text_measures(texts) -> dict[str, np.ndarray]:
    """Counts that the plain rules go by, for each text."""
    words = split_words(texts)
    solid = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(solid, words.start, 1)
    np.add.at(solid, words.stop, -1)
    points = np.cumsum(solid[:-1]) * ((words.data & 0xC0) != 0x80)
    data, lines = words.data.tobytes(), []
    for a, b in zip(words.offsets, words.offsets[1:], strict=False):
        full = [x for x in data[a:b].split(b"\n") if x.strip()]
        lines.append(len(full) - len(set(full)))
    return {
        "n_words": words.counts,
        "word_chars": _per_text(points, words.offsets),
        "n_symbols": _per_text(_SYMBOLS[words.data], words.offsets),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": _per_text(repeated(words, 8), words.first),
    }


def _judge(ratios: np.ndarray, threshold: float):
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = text_measures(batch["text"])
            buckets, owner = _grams(split_words(batch["text"]))
            total = np.bincount(owner, ratios[buckets], batch.num_rows)
            score = total / np.maximum(np.bincount(owner, minlength=batch.num_rows), 1)
            failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
            columns = {"doc_id": batch["doc_id"]} | {k: pa.array(v, pa.int64()) for k, v in found.items()}
            columns |= {"base_failed": pa.array(failed), "likelihood_ratio": pa.array(score), "kept": pa.array(~failed & (score >= threshold))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return judge


def resembling_trusted(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text) by its likeness to the documents in ``trusted`` (doc_id).

    Returns for each row doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in runs of eight that
    the text holds twice), base_failed (under 20 words, or over 30 % repeated ones),
    likelihood_ratio (per n-gram, natural logarithm) and kept (passed both).

    All trusted documents are learned from; without any, the ratio is zero everywhere and
    only the plain rules decide.  Null and empty texts have no words and
    fail.  Repeated rows are judged alike.  An empty table gives an empty result.  Further
    columns are ignored.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    docs = docs.select("doc_id", "text")
    # Texts that a filter takes for trusted are counted where they lie; the few taken by
    # mistake are counted apart and subtracted, so that only these travel.
    likely = possible_members(docs, ids, "doc_id")
    mistaken = members(docs, likely.select("doc_id").distinct().join(ids, "doc_id", "left_anti"), "doc_id")
    counted = (
        rows.select("text").mapInArrow(_count(i * _PARTS), "part int, branch int, counts binary")
        for i, rows in enumerate((docs, likely, mistaken))
    )
    merged = reduce(DataFrame.union, counted).groupBy("part", "branch").applyInArrow(_merge, "part int, counts binary")
    totals = np.zeros((3, _PARTS, (1 << BUCKET_BITS) // _PARTS))
    for part, counts in merged.groupBy("part").applyInArrow(_merge, "part int, counts binary").collect():
        totals[divmod(part, _PARTS)] = np.frombuffer(counts, np.int64)
    totals = totals.reshape(3, -1)
    totals[1] -= totals[2]
    # The trusted counts are smoothed towards the corpus, so that few of them say little.
    corpus = (totals[0] + 1e-3) / (totals[0] + 1e-3).sum()
    ratios = np.log((totals[1] + PRIOR_GRAMS * corpus) / (totals[1].sum() + PRIOR_GRAMS) / corpus)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        _judge(ratios, threshold),
        f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, likelihood_ratio double, kept boolean",
    )
