"""Classify whole documents by quality, from labels that do not say which passage is at fault.

Attention-based multiple-instance learning: a document is a bag of passages.  Each passage
is encoded from its characters and words; gated attention decides how much it counts, and
the weighted sum of the encodings gives the document's score.  Encoder, attention and
classifier are trained together from document labels by gradient descent.

Training uses a bounded sample of labelled documents (``SAMPLE_ROWS``), chosen by the hash of
their ids, and of very long ones evenly spaced passages (``LEARNED_PASSAGES``); every document
is scored on all of its passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.columns import carried
from cinelake.llm.words import bounded, repeated, split_words

PASSAGE_WORDS = 64
SAMPLE_ROWS = 5_000
LEARNED_PASSAGES = 128
HIDDEN = 16
STEPS = 250
_CLASSES = np.full(256, 9)  # one class of characters for each kind of byte; the rest is other punctuation
_CLASSES[128:] = 0
_CLASSES[ord("a") : ord("z") + 1] = 1
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("0") : ord("9") + 1] = 3
_CLASSES[list(b" \t\r\v\f")] = 4
_CLASSES[ord("\n")] = 5
_CLASSES[list(b".,;:'\"()-")] = 6
_CLASSES[list(b"!?")] = 7
_CLASSES[list(b"#*$%&|<>")] = 8
_BINS = 24
_SIZE = 10 + 4 + _BINS


def passages(texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (one at least)."""
    words = split_words(texts)
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    total, ends = int(counts.sum()), np.cumsum(counts)
    owner, place = words.owner(), np.arange(len(words.start))
    passage = (ends - counts)[owner] + (place - words.first[:-1][owner]) // PASSAGE_WORDS
    out = np.zeros((total, _SIZE), np.float32)
    if len(passage):
        new = np.flatnonzero(np.diff(passage, prepend=-1))
        # A passage's bytes run from its first word to the next passage's.
        spans = np.diff(np.append(words.start[new], len(words.data)))
        byte_passage = np.repeat(passage[new], spans)
        classes = np.bincount(byte_passage * 10 + _CLASSES[words.data[words.start[0] :]], minlength=total * 10).reshape(total, 10)
        out[:, :10] = classes / np.maximum(classes.sum(1, keepdims=True), 1)
        size, hashes = words.stop - words.start, words.hashes(fold=True)
        n = np.maximum(np.bincount(passage, minlength=total), 1)
        out[:, 10] = np.bincount(passage, np.minimum(size, 40), total) / n / 10
        out[:, 11] = np.bincount(passage, repeated(words, 8), total) / n
        same = np.append(False, (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
        out[:, 12] = np.bincount(passage, same, total) / n
        out[:, 13] = n / PASSAGE_WORDS
        bins = np.bincount(passage * _BINS + (hashes % np.uint64(_BINS)).astype(np.int64), minlength=total * _BINS)
        out[:, 14:] = bins.reshape(total, _BINS) / n[:, None]
    return out, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and classifier over bags of passages."""

    def __init__(self, features: int = _SIZE):
        draw = np.random.default_rng(5)
        shapes = {"encode": (features, HIDDEN), "shift": (HIDDEN,), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN)}
        self.w = {k: draw.normal(0, 0.3, s) for k, s in shapes.items()} | {k: draw.normal(0, 0.3, HIDDEN) for k in ("attend", "judge")}
        self.w |= {"base": np.zeros(1), "mean": np.zeros(features), "scale": np.ones(features)}

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.w, np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        raw = np.exp(np.clip((value * gate) @ w["attend"], -30, 30))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), counts)
        bag = np.add.reduceat(h * attention[:, None], starts)
        return {"h": h, "value": value, "gate": gate, "attention": attention, "bag": bag, "p": _sigmoid(bag @ w["judge"] + w["base"])}

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability that each bag is good."""
        return self._forward((x - self.w["mean"]) / self.w["scale"], counts)["p"] if len(counts) else np.zeros(0)

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Train on labelled bags, by Adam on the mean log loss over all of them."""
        w = self.w
        w["mean"], w["scale"] = x.mean(0), x.std(0) + 1e-3
        x, owner = (x - w["mean"]) / w["scale"], np.repeat(np.arange(len(counts)), counts)
        learned = [k for k in w if k not in ("mean", "scale")]
        first, second = ({k: np.zeros_like(w[k]) for k in learned} for _ in range(2))
        for step in range(1, STEPS + 1):
            f = self._forward(x, counts)
            error = (f["p"] - labels) / len(labels)
            to_bag = error[:, None] * w["judge"]
            near = (f["h"] * to_bag[owner]).sum(1)
            mean = np.bincount(owner, f["attention"] * near, len(counts))
            to_attention = f["attention"] * (near - mean[owner])
            gated = to_attention[:, None] * w["attend"]
            to_value, to_gate = gated * f["gate"] * (1 - f["value"] ** 2), gated * f["value"] * f["gate"] * (1 - f["gate"])
            to_h = f["attention"][:, None] * to_bag[owner] + to_value @ w["value"].T + to_gate @ w["gate"].T
            to_h *= 1 - f["h"] ** 2
            slopes = {
                "encode": x.T @ to_h,
                "shift": to_h.sum(0),
                "value": f["h"].T @ to_value,
                "gate": f["h"].T @ to_gate,
                "attend": (f["value"] * f["gate"]).T @ to_attention,
                "judge": f["bag"].T @ error,
                "base": error.sum(keepdims=True),
            }
            for k in learned:
                slope = slopes[k] + 1e-5 * w[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                w[k] = w[k] - 0.03 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self


def _spread(x: np.ndarray) -> np.ndarray:
    """All passages of a text to learn from, or ``LEARNED_PASSAGES`` of them, evenly spaced."""
    return x if len(x) <= LEARNED_PASSAGES else x[np.arange(LEARNED_PASSAGES) * len(x) // LEARNED_PASSAGES]


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        x, counts = passages(batch["text"])
        parts = [_spread(p).tobytes() for p in np.split(x, np.cumsum(counts)[:-1])]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(parts, pa.binary())], ["label", "bag"])


def trained_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AttentionModel:
    """A model of ``labels`` (doc_id, label 0 or 1), learned from at most ``sample_rows`` of them.

    Null labels and ids are not learned from.  Without any label the model gives 0.5 to every
    text; with one kind of label it tends to that.
    """
    known = labels.select("doc_id", F.col("label").cast("int")).where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    sample = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    bags = docs.join(F.broadcast(sample), "doc_id").select("label", "text").mapInArrow(_bags, "label int, bag binary").collect()
    model = AttentionModel()
    if not bags:
        model.w["judge"] = np.zeros(HIDDEN)
        return model
    parts = [np.frombuffer(b["bag"], np.float32).reshape(-1, _SIZE) for b in bags]
    sizes, good = np.array([len(p) for p in parts]), np.array([b["label"] for b in bags], float)
    return model.fit(np.concatenate(parts).astype(float), sizes, good)


def quality_scores(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """The rows of ``docs`` (text and any further columns) with score, the probability of label 1.

    A column named score is replaced.  A null or empty text is scored as one passage without
    words.  Repeated rows get the same score.  An empty table gives an empty result.
    """
    docs, fields, names = carried(docs, ("score",))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            scores = pa.array(model.score(*passages(batch["text"])))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    schema = T.StructType([*fields, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, schema).toDF(*names, "score")
