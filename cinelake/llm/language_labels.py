"""Tell the language of every word of a text, and so of texts that switch languages.

A linear-chain conditional random field labels the words.  A word's evidence comes from its
beginnings and endings of up to three bytes, all its byte trigrams and the word itself as a
lexicon entry, all hashed into one table of learned weights; learned transitions say how
readily one language follows another.  Forward-backward gives each word's probabilities,
and a text's language is the one with the highest mean.

Documents have one label each, so training sequences are spliced from snippets of several
documents, which teaches the transitions too.  Training uses a bounded sample of each language's
documents (``SAMPLE_ROWS``), chosen by the hash of their ids, and of very long ones evenly spaced
pieces (``LEARNED_CHARS`` in all); prediction covers all words of all texts, in chains of
``CHAIN`` words.  Scripts without spaces make words of whole sentences; a run of
more than ``LONGEST`` bytes counts as several words, so that it weighs as much as its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import Words, bounded, mix, split_words
from cinelake.operators.ranking import top_per_group

UNKNOWN = "und"
CHAIN = 128
LONGEST = 24
SAMPLE_ROWS = 500
LEARNED_CHARS = 1 << 14
_PIECES = 16
_PARTS = 64
_TABLE_BITS = 16
_SNIPPET = 16
_ROUNDS = 3
_LATIN = re.compile("[A-Za-z]")
_BLOCK = 1 << 15


def _cut(words: Words) -> Words:
    """The words with those longer than ``LONGEST`` bytes cut into several, between characters."""
    parts = -(-(words.stop - words.start) // LONGEST)
    first = np.concatenate([[0], np.cumsum(parts)])
    start = np.repeat(words.start, parts) + (np.arange(first[-1]) - np.repeat(first[:-1], parts)) * LONGEST
    for _ in range(3):
        start = start - ((words.data[start] & 0xC0) == 0x80)
    stop = np.append(start[1:], 0)
    stop[first[1:] - 1] = words.stop
    return Words(words.data, words.offsets, start, stop, first[words.first])


@dataclass
class _Features:
    """Table rows of words' features: affixes and the whole word, and the trigrams between.

    ``first[i]`` is the index of word i's first trigram.
    """

    fixed: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The word each trigram belongs to."""
        return np.repeat(np.arange(len(self.fixed)), np.diff(self.first))

    def of(self, index: np.ndarray) -> _Features:
        """The features of the given words."""
        size = np.diff(self.first)[index]
        first = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(first[-1]) + np.repeat(self.first[index] - first[:-1], size)
        return _Features(self.fixed[index], self.trigrams[place], first)


def _row(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)


def _features(words: Words) -> _Features:
    data = np.append(words.data, np.zeros(1, np.uint8)).astype(np.uint64)
    upper = (data >= ord("A")) & (data <= ord("Z"))
    data[upper] += np.uint64(32)
    size = words.stop - words.start
    at = [np.where(i < size, data[np.minimum(words.start + i, len(words.data))], 0) for i in range(3)]
    end = [np.where(i < size, data[np.maximum(words.stop - 1 - i, 0)], 0) for i in range(3)]
    byte = np.uint64(8)
    kinds = [at[0], at[0] | at[1] << byte, at[0] | at[1] << byte | at[2] << np.uint64(16)]
    kinds += [end[0], end[0] | end[1] << byte, end[0] | end[1] << byte | end[2] << np.uint64(16)]
    fixed = [_row(k | np.uint64((i + 1) << 32)) for i, k in enumerate(kinds)]
    fixed.append((words.hashes(fold=True) >> np.uint64(64 - _TABLE_BITS)).astype(np.int32))
    inner = np.maximum(size - 4, 0)  # the first and the last trigram are affixes
    first = np.concatenate([[0], np.cumsum(inner)])
    place = np.arange(first[-1]) + np.repeat(words.start + 1 - first[:-1], inner)
    trigrams = data[place] | data[place + 1] << byte | data[place + 2] << np.uint64(16) | np.uint64(9 << 32)
    return _Features(np.stack(fixed, 1), _row(trigrams), first)


def marginals(evidence: np.ndarray, transitions: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains (chain, place, label) at once.

    Gives the probability of each label at each place (zero beyond a chain's size) and the
    expected number of each transition.
    """
    chains, length, labels = evidence.shape
    local = np.exp(evidence - evidence.max(2, keepdims=True))
    step, live = np.exp(transitions), np.arange(length) < size[:, None]
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        x = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = x / x.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        x = (backward[:, t + 1] * local[:, t + 1]) @ step.T
        backward[:, t] = np.where(live[:, t + 1, None], x / x.sum(1, keepdims=True), 1.0)
    joint = forward * backward
    joint = joint / joint.sum(2, keepdims=True) * live[:, :, None]
    if length == 1:
        return joint, np.zeros((labels, labels))
    pairs = forward[:, :-1, :, None] * step * (local[:, 1:] * backward[:, 1:])[:, :, None, :]
    pairs = pairs / pairs.sum((2, 3), keepdims=True) * live[:, 1:, None, None]
    return joint, pairs.sum((0, 1))


class WordLabeller:
    """Weights of the features and transitions for a list of languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((1 << _TABLE_BITS, len(languages)), np.float32)
        self.transitions = np.zeros((len(languages),) * 2)

    def _evidence(self, features: _Features) -> np.ndarray:
        out = np.empty((len(features.fixed), len(self.languages)), np.float32)
        for at in range(0, len(out), _BLOCK):
            out[at : at + _BLOCK] = self.weights[features.fixed[at : at + _BLOCK]].sum(1)
        owner = features.owner()
        for k in range(len(self.languages)):
            out[:, k] += np.bincount(owner, self.weights[:, k][features.trigrams], len(out))
        return out

    def fit(self, texts: list[str], labels: list[str]) -> WordLabeller:
        """Learn from texts of one language each, by gradient steps on spliced chains."""
        words = _cut(split_words(pa.array(texts, pa.string())))
        features = _features(words)
        truth = np.repeat([self.languages.index(x) for x in labels], words.counts)
        whole = len(truth) // _SNIPPET
        draw, n = np.random.default_rng(7), len(self.languages)
        squares, moved = np.full(self.weights.shape, 1e-4), np.full((n, n), 1e-4)
        for _ in range(_ROUNDS):
            # Snippets often go on in the same document, and sometimes switch to another.
            order = np.arange(whole).reshape(-1, 1) if whole < 8 else draw.permutation(whole // 4)[:, None] * 4 + np.arange(4)
            order = order.ravel()
            for at in range(0, len(order), 1024):
                part = order[at : at + 1024]
                part = part[: len(part) - len(part) % 8] if len(part) >= 8 else part
                chains = 1 if len(part) < 8 else len(part) // 8
                place = (part[:, None] * _SNIPPET + np.arange(_SNIPPET)).reshape(chains, -1)
                rows, gold = features.of(place.ravel()), truth[place]
                owner = rows.owner()
                evidence = self._evidence(rows).reshape(*place.shape, n).astype(float)
                guess, switches = marginals(evidence, self.transitions, np.full(chains, place.shape[1]))
                error = (guess - np.eye(n)[gold]).reshape(-1, n)
                for k in range(n):
                    slope = np.bincount(rows.fixed.ravel(), np.repeat(error[:, k], rows.fixed.shape[1]), len(self.weights))
                    slope += np.bincount(rows.trigrams, error[owner, k], len(self.weights))
                    squares[:, k] += slope**2
                    self.weights[:, k] -= 0.1 * slope / np.sqrt(squares[:, k])
                seen = np.zeros((n, n))
                np.add.at(seen, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), 1)
                moved += (switches - seen) ** 2
                self.transitions -= 0.1 * (switches - seen) / np.sqrt(moved)
        return self

    def shares(self, texts) -> np.ndarray:
        """The mean probability of each language over the words of each text."""
        words, n = _cut(split_words(texts)), len(self.languages)
        total = np.zeros((len(words.counts), n))
        if not len(words.start):
            return total
        evidence = self._evidence(_features(words))
        chains = -(-words.counts // CHAIN)
        owner = np.repeat(np.arange(len(chains)), chains)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
        begin = words.first[owner] + place * CHAIN
        size = np.minimum(words.first[owner + 1] - begin, CHAIN)
        for at in range(0, len(owner), 1024):
            b, s = begin[at : at + 1024], size[at : at + 1024]
            index = np.minimum(b[:, None] + np.arange(s.max()), len(evidence) - 1)
            found = marginals(evidence[index].astype(float), self.transitions, s)[0].sum(1)
            np.add.at(total, owner[at : at + 1024], found)
        return total / np.maximum(words.counts, 1)[:, None]


def _has_letter(text: str | None) -> bool:
    return bool(text) and (_LATIN.search(text) is not None or any(map(str.isalpha, text)))


def _excerpt(text: Column, most: int) -> Column:
    """The text, or of a longer one evenly spaced pieces with ``most`` characters in all."""
    size = F.length(text)
    pieces = [F.substring(text, (size * i / _PIECES).cast("int") + 1, F.lit(most // _PIECES)) for i in range(_PIECES)]
    return F.when(size <= most, text).otherwise(F.concat_ws(" ", *pieces))


def text_languages(docs: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id, text, lang).

    ``learn`` tells which rows may be learned from; of those with text and lang, at most
    ``sample_rows`` of each language are, so that rare languages are learned too.  Returns for each row doc_id, lang_pred (one of the learned values),
    score (mean probability of that language over the words) and shares (that of every
    learned language, by name), which shows texts that mix languages.

    A text that is null or has no letter is ``UNKNOWN`` with score 0, as is every text if
    nothing was learned.  Repeated rows get the same result; equal scores go to the first
    language by name.  An empty table gives an empty result.  Further columns are ignored.
    """
    usable = docs.where(learn & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # First within parts of each language: one may hold most documents.
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(_PARTS))
    first = top_per_group(usable.select("doc_id", "lang").distinct(), ["lang", part], order, sample_rows, keep_rank=False)
    chosen = top_per_group(first, ["lang"], order, sample_rows, keep_rank=False)
    sample = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).select("doc_id", "lang", _excerpt(F.col("text"), LEARNED_CHARS).alias("text"))
    sample = sorted(sample.groupBy("doc_id", "lang").agg(F.min("text").alias("text")).collect(), key=lambda r: (r["text"], r["lang"]))
    model = WordLabeller(sorted({r["lang"] for r in sample}))
    if sample:
        model.fit([r["text"] for r in sample], [r["lang"] for r in sample])
    names = [*model.languages, UNKNOWN]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, most=4 << 20):
            known = np.array([_has_letter(t) for t in batch["text"].to_pylist()], bool) & bool(model.languages)
            shares = model.shares(batch["text"]) if model.languages else np.zeros((batch.num_rows, 0))
            best = shares.argmax(1) if model.languages else np.zeros(batch.num_rows, int)
            score = np.where(known, shares.max(1, initial=0), 0.0)
            columns = {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([names[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], pa.string()),
                "score": pa.array(np.clip(score, 0, 1)),
                "shares": pa.array([dict(zip(model.languages, s, strict=True)) for s in shares.tolist()], pa.map_(pa.string(), pa.float64())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, shares map<string, double>")
