"""Group documents whose SimHash fingerprints differ in a few bits at most.

Each bit of a fingerprint is the majority vote of the hashes of a text's word shingles, so
that a small change of the text turns few bits.  Fingerprints are cut into blocks, twice as
many as bits may differ: two that are close agree in half of the blocks at least.  Those
that agree in some half share a bucket, and no close pair is missed.

Within the buckets, fingerprints are compared bit-sliced: a plane holds one bit of all of
them, 64 to a word.  The planes are laid over themselves, shifted by one place, two places
and so on; carry-save counters add up the differing bits of all pairs at once, and a block
of pairs is abandoned as soon as every one exceeds the radius.

Equal fingerprints are one throughout, and a bucket gives only the links that join its
members, never all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.config import new_work_dir
from cinelake.llm.words import bounded, inside, split_words
from cinelake.operators.graph import connected_components
from cinelake.operators.skew import join_facts

SHINGLE = 3
RADIUS = 3
SEED = 42
TILE_ROWS = 1 << 14
_GROUP_ROWS = 1 << 16
_HASHES = 1 << 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _shingle_bytes(texts, n: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All shingles of some texts as places in one run of bytes, and how many each text has.

    Letters A to Z are small, and single spaces stand between words.
    """
    words = split_words(texts)
    counts = words.counts
    kept = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(kept, words.start, 1)
    np.add.at(kept, words.stop, -1)
    solid = np.cumsum(kept[:-1], dtype=np.int8).astype(bool)
    after = np.zeros(len(solid), bool)
    after[1:] = solid[:-1] & ~solid[1:]
    place = np.cumsum(solid | after, dtype=np.int64) - 1
    data = np.where(solid, _LOWER[words.data], np.uint8(32))[solid | after].tobytes()
    start, stop = place[words.start], place[words.stop - 1] + 1
    first = np.flatnonzero(inside(words, n))
    short = np.flatnonzero((counts > 0) & (counts < n))
    begins, ends = np.concatenate([first, words.first[short]]), np.concatenate([first + n - 1, words.first[short + 1] - 1])
    order = np.argsort(begins)
    return data, start[begins[order]], stop[ends[order]], np.where(counts < n, counts > 0, counts - n + 1).astype(np.int64)


def fingerprints(texts, n: int = SHINGLE) -> np.ndarray:
    """The 64-bit fingerprint of each text; one without words has no bit set."""
    data, begins, ends, counts = _shingle_bytes(texts, n)
    votes, owner = np.zeros((len(counts), 64), np.int64), np.repeat(np.arange(len(counts)), counts)
    for at in range(0, len(begins), _HASHES):
        part = slice(at, at + _HASHES)
        hashes = [xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(begins[part].tolist(), ends[part].tolist(), strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whose, first = np.unique(owner[part], return_index=True)
        votes[whose] += np.add.reduceat(bits, first, dtype=np.int64)
    return np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _signed(n: int):
    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            prints = fingerprints(batch["text"], n).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    return signed


def bucket_masks(radius: int) -> list[int]:
    """Bits that two fingerprints within the radius share in at least one case."""
    if not radius:
        return [(1 << 64) - 1]
    edges = [round(64 * i / (2 * radius)) for i in range(2 * radius + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(half) for half in itertools.combinations(blocks, radius)]


class Planes:
    """Fingerprints as 64 bit planes, compared with those some places further on."""

    def __init__(self, prints: np.ndarray, radius: int):
        bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        self.words = -(-len(prints) // 64)
        self.planes = np.zeros((64, self.words + 1), np.uint64)
        self.planes.view(np.uint8)[:, : packed.shape[1]] = packed
        self.radius, self.levels = radius, radius.bit_length()

    def near(self, shift: int, wanted: np.ndarray) -> np.ndarray:
        """Which of the wanted places (a bit set each) are within the radius of the one ``shift`` further on."""
        size, (skip, turn) = len(wanted), divmod(shift, 64)
        size = min(size, self.words - skip)
        if size <= 0:
            return np.zeros(0, np.int64)
        wanted = wanted[:size]
        # Counters start so that they run over just beyond the radius.
        start = (1 << self.levels) - 1 - self.radius
        counters = [np.full(size, np.uint64(0xFFFFFFFFFFFFFFFF if start >> i & 1 else 0)) for i in range(self.levels)]
        over, step = ~wanted, 1 << self.levels
        for at in range(0, 64, step):
            here, there = self.planes[at : at + step, :size], self.planes[at : at + step, skip : skip + size]
            if turn:
                beyond = self.planes[at : at + step, skip + 1 : skip + size + 1]
                there = (there >> np.uint64(turn)) | (beyond << np.uint64(64 - turn))
            carries = list(here ^ there)
            for i, counter in enumerate(counters):
                sums = []
                for a, b in zip(carries[::2], carries[1::2], strict=True):
                    odd = a ^ b
                    sums.append((a & b) | (counter & odd))
                    counter = counter ^ odd
                counters[i], carries = counter, sums
            for carry in carries:
                over = over | carry
            if (over == np.uint64(0xFFFFFFFFFFFFFFFF)).all():
                return np.zeros(0, np.int64)
        return np.flatnonzero(np.unpackbits((~over).view(np.uint8), bitorder="little"))


def _joining(a: np.ndarray, b: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which of the pairs join two sets of places that were apart; ``group`` keeps the sets."""
    out = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        while group[x] != x:
            group[x] = x = group[group[x]]
        while group[y] != y:
            group[y] = y = group[group[y]]
        if x != y:
            group[max(x, y)] = min(x, y)
            out.append(i)
    return np.array(out, np.int64)


def bucket_links(prints: np.ndarray, bucket: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within the radius and in one bucket, as few as connect all such pairs."""
    _, bucket, size = np.unique(bucket, return_inverse=True, return_counts=True)
    order = np.lexsort((bucket, -size[bucket]))  # large buckets first: far shifts need only the beginning
    prints, size = prints[order], size[bucket[order]]
    place = np.arange(len(prints)) - np.flatnonzero(np.diff(bucket[order], prepend=-1) != 0)[np.cumsum(np.diff(bucket[order], prepend=-1) != 0) - 1]
    left, planes, group, found = size - place, Planes(prints, radius), np.arange(len(prints)), []
    for shift in range(1, int(size.max(initial=1))):
        reach = int(np.searchsorted(-size, -shift))  # buckets with more members than the shift
        wanted = np.zeros(-(-reach // 64) * 64, bool)
        wanted[:reach] = left[:reach] > shift
        at = planes.near(shift, np.packbits(wanted, bitorder="little").view(np.uint64))
        at = at[_joining(at, at + shift, group)]
        found.append(np.stack([at, at + shift]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return prints[a], prints[b]


def _links(radius: int):
    def links(table: pa.Table) -> pa.Table:
        columns = [table[c].to_numpy() for c in ("key", "low", "high")]
        bucket = np.unique(np.stack(columns), axis=1, return_inverse=True)[1].ravel()
        a, b = bucket_links(table["fingerprint"].to_numpy().view(np.uint64), bucket, radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return links


def fingerprint_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) by fingerprints that differ in ``radius`` bits at most.

    A bit of a fingerprint is set if it is in over half of the XXH64 hashes of the text's runs
    of ``shingle`` words, A to Z lower-cased and repeats included; a shorter text is one run.
    Groups are the components of all close pairs.  Returns for each row doc_id, fingerprint
    (16 hex digits) and component_id (smallest doc_id of the group).

    Null and empty texts have fingerprint zero and are grouped like any other.  Repeated rows
    belong to one group; rows without a doc_id join theirs but never name it.  An empty table
    gives an empty result.  Further columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "fingerprints")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored("signed", docs.select("doc_id", "text").mapInArrow(_signed(shingle), f"doc_id {id_type}, fingerprint long"))
    distinct = stored("distinct", signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    rows, prints = distinct.agg(F.sum("n"), F.count(F.lit(1))).first()

    masks = [int(np.uint64(m).view(np.int64)) for m in bucket_masks(radius)]
    keys = F.array(*(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(m)), F.lit(i)) for i, m in enumerate(masks)))
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key"))
    buckets = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored("buckets", buckets.select("key", "n", F.ceil(F.col("n") / tile_rows).alias("tiles")))
    shared = buckets.agg(F.sum("n")).first()[0] or 0
    members = join_facts(keyed, buckets, "key", len(masks) * prints)
    # Large buckets are compared in pairs of tiles, small ones many at a time.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("own")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")
    tiled = members.select("fingerprint", "key", "tiles", own, other)
    tiled = tiled.select("fingerprint", "key", "tiles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    together = F.when(F.col("tiles") == 1, F.pmod("key", F.lit(1 + shared // _GROUP_ROWS))).otherwise(F.xxhash64("key", "low", "high"))
    links = stored("links", tiled.groupBy(together.alias("together")).applyInArrow(_links(radius), "a long, b long"))

    groups = connected_components(links, "a", "b").toDF("fingerprint", "group")
    grouped = stored("grouped", distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint")))
    named = grouped.groupBy("group").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members"))
    named = join_facts(grouped.select("fingerprint", "n", "group"), named, "group", prints, "members").select("fingerprint", "n", "component_id")
    found = join_facts(signed, stored("named", named), "fingerprint", rows or 0)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
