"""Pack tokenised documents into training sequences of equal attention cost.

A piece of n tokens costs n + n^2 / ``QUADRATIC``: the linear layers and the attention
within the piece.  Documents are placed by falling length, each into the sequence of the
lowest cost so far that has room.  As many sequences are opened as the tokens need, so
that padding stays under one sequence per batch; only a document that fits into none of
them is cut.  Each task packs the batches of its own partition, and nothing is
shuffled.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cinelake.llm.words import bounded

SEQUENCE_TOKENS = 2048
QUADRATIC = 4096
BATCH_BYTES = 16 << 20
END_ID = 1
# How byte-level BPE splits a text, as published with its vocabulary.
_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class _Tokens:
    """Token ids by a tokenizer file of the byte-level BPE kind.

    tiktoken gives the same ids as tokenizers in a third of the time, but gives up on runs
    of about a million white-space characters; tokenizers encodes those texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.rules = json.dumps(rules | {"truncation": None, "padding": None})
        vocab, special = rules["model"]["vocab"], {t["content"]: t["id"] for t in rules["added_tokens"]}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in rules["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must ascend in the order of the merges")
        # Vocabularies write bytes that do not print as the characters from U+0100 on.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = sorted({*range(0x100)} - {*printed})
        byte = {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(other)}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        try:
            ids = self.fast.encode(text or "", allowed_special="all")
        except ValueError:
            ids = Tokenizer.from_str(self.rules).encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


def pack(sizes: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given sizes: (document, start, length, sequence, offset) of each piece."""
    pieces, rest, sequence = [], [], 0
    for doc, size in enumerate(sizes):
        whole = size - size % capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if size > whole:
            rest.append((size - whole, doc, whole))
    opened = -(-sum(r[0] for r in rest) // capacity)
    cost, room = np.zeros(opened), np.full(opened, capacity)
    for size, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while size:
            s = int(np.where(room >= size, cost, np.inf).argmin())
            if room[s] < size:  # none has room for all of it
                s = int(np.where(room > 0, cost, np.inf).argmin())
            length = min(size, int(room[s]))
            pieces.append((doc, start, length, sequence + s, capacity - int(room[s])))
            room[s] -= length
            cost[s] += length + length * length / QUADRATIC
            size, start = size - length, start + length
    return pieces


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``tokenizer_path`` is a byte-level BPE tokenizer file that every executor can read.  Each
    document ends in token ``END_ID``.  Returns one row per piece: doc_id, start (its
    document's tokens before it), length, ids_crc32 (checksum of its ids as little-endian
    32-bit integers), doc_tokens, sequence_id, offset (its place in the sequence) and, unless
    switched off, ids.  Reading a sequence's pieces by offset gives its tokens without gaps.

    A null or empty text is its end token alone.  Repeated rows are packed separately.
    Strings of special tokens in a text become these tokens.  An empty table gives an empty
    result.  Further columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = None, np.array([END_ID], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        for batch in bounded(batches, most=BATCH_BYTES):
            tokens = tokens or _Tokens(tokenizer_path)
            codes = [tokens.encode(t) + end for t in batch["text"].to_pylist()]
            sizes = [len(c) // 4 for c in codes]
            doc, start, length, sequence, offset = np.array(pack(sizes, capacity), np.int64).T
            parts = [codes[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(doc)),
                "start": start,
                "length": length,
                "ids_crc32": np.array([zlib.crc32(p) for p in parts], np.int64),
                "doc_tokens": np.array(sizes, np.int64)[doc],
                "sequence_id": sequence + next_id,
                "offset": offset,
            }
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                ids = np.frombuffer(b"".join(parts), "<u4").astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
            next_id += int(sequence.max()) + 1
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))

    return docs.select("doc_id", "text").mapInArrow(fill, schema + ", ids array<int>" * with_ids)
