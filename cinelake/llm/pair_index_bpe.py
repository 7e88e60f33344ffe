"""Byte-pair encoding of all words of a partition at once, through an index of pairs.

A word-at-a-time encoder looks for its best pair again after every merge.  Here the
distinct words of a batch lie end to end as symbols, and an index maps each mergeable pair
to all of its positions.  Ranks are applied in ascending order, each at all its positions
in one step, and the lists of the pairs that a merge creates are extended.  One ascending
sweep is enough because a pair's parts always have lower ranks than the pair itself, which
is checked when the vocabulary is read.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cinelake.llm.words import bounded

_CACHED_WORDS = 250_000
_BATCH_BYTES = 4 << 20
_JOINED_WORDS = 100
_GONE, _EDGE = -2, -1


class PairIndex:
    """The merges of a vocabulary, applied to many symbol sequences together."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.left, self.right, self.merged = pairs.T
        made = np.full(max(vocab.values(), default=0) + 1, -1)
        made[self.merged] = np.arange(len(pairs))
        if (np.maximum(made[self.left], made[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("merges must come after the merges of their parts")
        keys = (self.left << 32) | self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        keys = (left << 32) | right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[place] == keys) & (left >= 0) & (right >= 0), self.order[place], -1)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge sequences that lie end to end; gives the symbols left and their number in each."""
        n, ends = len(symbols), np.cumsum(sizes)
        symbol = np.append(symbols, _EDGE)
        after, before = np.append(np.arange(1, n + 1), n), np.append(np.arange(-1, n - 1), n)
        after[ends - 1], before[ends - sizes] = n, n
        first = self.ranks(symbol[:n], symbol[after[:n]]) if len(self.keys) else np.full(n, -1)
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0) :]
        active, starts = np.unique(first[order], return_index=True)
        lists = dict(zip(active.tolist(), np.split(order, starts[1:]), strict=True)) if len(active) else {}
        later: dict[int, array] = {}
        heap = active.tolist()
        while heap:
            rank = heapq.heappop(heap)
            at = lists.pop(rank, None)
            if rank in later:
                new = np.frombuffer(later.pop(rank), np.int64)
                at = np.unique(new if at is None else np.concatenate([at, new]))
            if at is None:
                continue
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of equal symbols every other pair merges
                begins = np.append(True, after[at[:-1]] != at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], _GONE
            follows = after[gone]
            after[at] = follows
            before[follows] = at
            symbol[n] = _EDGE
            near = np.concatenate([before[at], at])
            found = self.ranks(symbol[near], symbol[after[near]])
            for r, position in zip(found[found >= 0].tolist(), near[found >= 0].tolist(), strict=True):
                if r not in later:
                    later[r] = array("q")
                    heapq.heappush(heap, r)
                later[r].append(position)
        left_over = symbol[:n] != _GONE
        return symbol[:n][left_over], np.diff(np.concatenate([[0], np.cumsum(left_over)])[np.append(0, ends)])


class Encoder:
    """Ids and token strings of words under a tokenizer file whose tokens never span white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        # The library only normalizes and splits text here, so it gets no vocabulary.
        plain = {"truncation": None, "padding": None, "added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.rules = Tokenizer.from_str(json.dumps(rules | plain))
        model = rules["model"]
        self.vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.index = PairIndex(self.vocab, merges)
        # The symbol of each character within a word and at its end; the last entry stands for all others.
        letters = {ord(c): c for c in self.vocab if len(c) == 1}
        self.inner = np.full(max(letters, default=0) + 2, -1, np.int64)
        self.final = self.inner.copy()
        for code, c in letters.items():
            self.inner[code], self.final[code] = self.vocab[c], self.vocab.get(c + self.suffix, -1)
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else re.compile("(?!)()")
        names = self.vocab | self.special
        self.names = np.full(max(names.values()) + 1, b"", object)
        for name, i in names.items():
            self.names[i] = name.encode()
        self.words: dict[bytes, tuple[bytes, bytes]] = {}

    def _pieces(self, word: str) -> list[str | int]:
        """What the vocabulary sees of a word: strings to merge, and ids of special tokens."""
        out: list[str | int] = []
        for part in self.split.split(word) if "<" in word else (word,):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [p for p, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]
        return out

    def _all_pieces(self, words: list[str]) -> list[list[str | int]]:
        """The pieces of each word; plain words are split many at a time, as one text."""
        out: list[list[str | int]] = [[] for _ in words]
        plain = []
        for i, word in enumerate(words):
            if "<" in word or word.split() != [word]:  # special tokens, or white space beyond ASCII
                out[i] = self._pieces(word)
            else:
                plain.append(i)
        for at in range(0, len(plain), _JOINED_WORDS):
            part = plain[at : at + _JOINED_WORDS]
            text = self.rules.normalizer.normalize_str(" ".join([words[i] for i in part]))
            found = self.rules.pre_tokenizer.pre_tokenize_str(text)
            ends = np.cumsum([len(w) + 1 for w in text.split(" ")])
            places = np.searchsorted(ends, [a for _, (a, _) in found], side="right")
            for place, (piece, _) in zip(places.tolist(), found, strict=True):
                out[part[place]].append(piece)
        return out

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are not known yet, all together."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > _CACHED_WORDS:
            self.words = {w: self.words[w] for w in words if w in self.words}
        pieces = self._all_pieces([w.decode() for w in new])
        strings = list({p for ps in pieces for p in ps if isinstance(p, str)})
        characters = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(s) for s in strings], dtype=np.int64)
        known = np.minimum(characters, self.inner.size - 1)
        symbols = self.inner[known]
        symbols[ends - 1] = self.final[known[ends - 1]]
        there = symbols >= 0  # the tokenizer drops what its vocabulary lacks
        sizes = np.diff(np.concatenate([[0], np.cumsum(there)])[np.append(0, ends)])
        full = sizes > 0
        ids, counts = self.index.merge(symbols[there], sizes[full])
        sizes[full] = counts
        ends = np.cumsum(sizes)
        spans = dict(zip(strings, zip((ends - sizes).tolist(), ends.tolist(), strict=True), strict=True))
        data, names = ids.astype("<u4").tobytes(), self.names[ids].tolist()
        for word, parts in zip(new, pieces, strict=True):
            code, text = b"", []
            for p in parts:
                if isinstance(p, int):
                    code += p.to_bytes(4, "little")
                    text.append(self.names[p])
                else:
                    a, b = spans[p]
                    code += data[4 * a : 4 * b]
                    text += names[a:b]
            self.words[word] = (code, b" ".join(text))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Ids (32-bit, little-endian) and decoded text of each text."""
        split = [(t or "").encode().split() for t in texts]
        self.learn(set().union(*split))
        for words in split:
            found = [self.words[w] for w in words]
            yield b"".join([c for c, _ in found]), b" ".join([t for _, t in found if t])


def encoded(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode it again.

    ``tokenizer_path`` is a tokenizer file that every executor can read, of the BPE kind with
    word ends.  Returns for each row doc_id, ids (array of int) and decoded (the tokens'
    strings joined by spaces, special ones included).  Strings of special tokens in a text
    become these tokens.  With ``packed``, ids is one binary value of little-endian 32-bit
    integers, which Spark can store or hash as it is.

    Null and empty texts have no ids and decode to an empty text.  Repeated rows are encoded
    alike.  An empty table gives an empty result.  Further columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in bounded(batches, most=_BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_path)
            codes, decoded = zip(*encoder.encode(batch["text"].to_pylist()), strict=True)
            if packed:
                ids = pa.array(codes, pa.binary())
            else:
                ends = np.concatenate([[0], np.cumsum([len(c) // 4 for c in codes])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(codes), "<u4").astype(np.int32)))
            columns = [batch["doc_id"], ids, pa.array(decoded, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids {'binary' if packed else 'array<int>'}, decoded string")
