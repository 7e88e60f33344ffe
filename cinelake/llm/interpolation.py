"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a token after its predecessor mixes three estimates: the maximum
likelihood of the pair, that of the token alone, and an even share for every known token
and one unknown.  How much each counts depends on how often the predecessor was seen:
contexts fall into buckets by the logarithm of their frequency, and each bucket has its
own weights.  Expectation-maximisation fits the weights on held-out counts: every
document of a tuning part (one learning document in ``TUNING_SHARE``, all of its tokens)
is deleted from the corpus counts in turn and predicted from the rest.

Counts cover all learning documents.  They are gathered and looked up by packed key
exchange (see ``exchange``), so neither the vocabulary nor the pairs are ever broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.config import new_work_dir
from cinelake.llm import exchange as ex
from cinelake.llm.words import mix, split_words

TUNING_SHARE = 16
BUCKETS = 24
_END = mix(np.array([7], np.uint64))
_PAIR = np.uint64(0xD1342543DE82EF95)
_TOKENS, _PAIRS = 0, 1

_CELLS = "bucket int, pair_bin int, token_bin int, tokens long"
_SCORED = "doc_id {}, learned boolean, n_tokens long, n_known long, base_score double, score double"


def _tokens(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens and of all (predecessor, token) pairs, and the tokens of each text.

    Every text ends in one end token, which also serves as the context of a text's first
    token: as many texts begin as end.
    """
    words = split_words(texts)
    sizes = words.counts + 1
    tokens = np.full(int(sizes.sum()), _END[0])
    tokens[np.arange(len(words.start)) + words.owner()] = words.hashes(fold=True)
    return tokens, mix(np.roll(tokens, 1) * _PAIR + tokens), sizes


def _ask(bits: int):
    def ask(table: pa.Table) -> pa.Table:
        tokens, pairs, sizes = _tokens(table["text"])
        learned = np.repeat(table["learned"].to_numpy(), sizes)
        kinds = []
        for keys in (tokens, pairs):
            distinct, place = np.unique(keys, return_inverse=True)
            kinds.append((distinct, np.bincount(place, learned, len(distinct)).astype(np.int64)))
        return ex.blocks(table["chunk"][0].as_py(), kinds, bits)

    return ask


def _looked_up(docs: pa.Table, answers: pa.Table):
    """For every token of a chunk: how often it, its pair and its context were learned."""
    tokens, pairs, sizes = _tokens(docs["text"])
    answers = answers.sort_by([("kind", "ascending"), ("slice", "ascending")])
    kinds, totals = answers["kind"].to_numpy(), [ex.unpack_numbers(t.as_py()) for t in answers["answer"]]
    found = []
    for kind, keys in ((_TOKENS, tokens), (_PAIRS, pairs)):
        place = np.unique(keys, return_inverse=True)[1]
        found.append(np.concatenate([t for k, t in zip(kinds, totals, strict=True) if k == kind])[place])
    starts = np.cumsum(sizes) - sizes
    context = np.roll(found[0], 1)
    context[0] = found[0][starts[-1] + sizes[-1] - 1]
    return tokens, pairs, sizes, found[0], found[1], context


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(context + 1.0)), BUCKETS - 1).astype(np.int64)


def _held_out_cells(n_tokens: int, n_distinct: int):
    """Tokens of the tuning documents by context bucket and by how the estimates compare.

    The two likelihoods are taken relative to the even share and binned by quarters of a
    power of two, which bounds the table whatever the size of the corpus.
    """

    def cells(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows or not answers.num_rows:
            return pa.table({f: pa.array([], t) for f, t in _CELL_TYPES})
        tokens, pairs, sizes, token, pair, context = _looked_up(docs, answers)
        owner = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)

        def own(keys):
            _, place, count = np.unique(mix(owner * _PAIR + keys), return_inverse=True, return_counts=True)
            return count[place]

        own_token = own(tokens)
        own_context = np.roll(own_token, 1)
        own_context[np.cumsum(sizes) - sizes] = 1
        token, pair, context = token - own_token, pair - own(pairs), context - own_context
        rest = np.maximum(n_tokens - np.repeat(sizes, sizes), 1)
        even = 1.0 / (n_distinct + 1)
        with np.errstate(divide="ignore"):
            bins = [
                np.where(top > 0, np.round(4 * np.log2(top / np.maximum(below, 1) / even)), -999).astype(np.int64)
                for top, below in ((pair, context), (token, rest))
            ]
        rows, count = np.unique(np.stack([_bucket(context), *bins]), axis=1, return_counts=True)
        return pa.table({f: pa.array(v, t) for (f, t), v in zip(_CELL_TYPES, [*rows, count], strict=True)})

    return cells


_CELL_TYPES = [("bucket", pa.int32()), ("pair_bin", pa.int32()), ("token_bin", pa.int32()), ("tokens", pa.int64())]


def fit_weights(cells: list[tuple[int, int, int, int]], rounds: int = 100) -> np.ndarray:
    """Mixture weights (pair, token, even share) of each context bucket by expectation-maximisation.

    ``cells`` holds (bucket, pair bin, token bin, tokens).  A tenth of a token of prior for
    each estimate keeps every weight above zero, so that no text is impossible; buckets
    without held-out tokens share the weights of all together.
    """
    data = np.array(cells, float).reshape(-1, 4)
    likely = np.stack([*(np.where(b > -999, 2.0 ** (b / 4), 0) for b in data[:, 1:3].T), np.ones(len(data))], 1)

    def fit(rows):
        weights, count = np.full(3, 1 / 3), data[rows, 3:]
        for _ in range(rounds):
            share = likely[rows] * weights
            share = (count * share / share.sum(1, keepdims=True)).sum(0) + 0.1
            weights = share / share.sum()
        return weights

    shared = fit(np.ones(len(data), bool))
    return np.stack([fit(data[:, 0] == b) if (data[:, 0] == b).any() else shared for b in range(BUCKETS)])


def _score(weights: np.ndarray, n_tokens: int, n_distinct: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, sizes, token, pair, context = _looked_up(docs, answers)
        w = weights[_bucket(context)]
        chance = (
            w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * token / max(n_tokens, 1) + w[:, 2] / (n_distinct + 1)
        )
        base = np.log10((token + 0.5) / (n_tokens + 0.5 * (n_distinct + 1)))
        starts = np.cumsum(sizes) - sizes
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "learned": docs["learned"],
                "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(np.add.reduceat((token > 0).astype(np.int64), starts), pa.int64()),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )

    return score


def interpolated_scores(docs: DataFrame, learn: Column, chunk_bytes: int = ex.CHUNK_BYTES) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of the rows where ``learn`` holds.

    Tokens are words with A to Z lower-cased, then one end token per text.  Returns for each
    row doc_id, learned, n_tokens, n_known (tokens that occur in learned texts),
    train_tokens, base_score (log10 probability by add-half unigrams) and score (log10
    probability by the interpolated model).

    A null or empty text is its end token alone.  A null ``learn`` counts as false.  Repeated
    rows are separate texts.  Without a learned text all tokens are unknown and equally
    likely.  An empty table gives an empty result.  Further columns are ignored.
    """
    size = ex.text_size(docs) + 1
    n, bits = ex.chunks(size, chunk_bytes), ex.slice_bits(size)
    n_tuning = max(1, n // TUNING_SHARE)
    learned = F.coalesce(learn, F.lit(False))
    tuning = learned & (ex.dealt("doc_id", TUNING_SHARE, seed=1) == 0)
    dealt = docs.select(
        "doc_id",
        "text",
        learned.alias("learned"),
        F.when(tuning, F.lit(n) + ex.dealt("doc_id", n_tuning)).otherwise(ex.dealt("doc_id", n)).alias("chunk"),
    )
    answers = ex.answered(dealt.groupBy("chunk").applyInArrow(_ask(bits[0]), ex.ASKED), bits, np.add)
    path = new_work_dir(docs.sparkSession, "ngram-counts")
    answers.write.parquet(path)
    answers = docs.sparkSession.read.parquet(path)
    known = answers.where(F.col("kind") == _TOKENS).agg(F.sum("total"), F.sum("distinct_keys")).first()
    n_tokens, n_distinct = known[0] or 0, known[1] or 0

    held_out = dealt.where(tuning).groupBy("chunk").cogroup(answers.where(F.col("chunk") >= n).groupBy("chunk"))
    cells = held_out.applyInArrow(_held_out_cells(n_tokens, n_distinct), _CELLS)
    cells = cells.groupBy("bucket", "pair_bin", "token_bin").agg(F.sum("tokens")).collect()
    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    score = _score(fit_weights([tuple(c) for c in cells]), n_tokens, n_distinct)
    return scored.applyInArrow(score, _SCORED.format(docs.schema["doc_id"].dataType.simpleString())).select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
