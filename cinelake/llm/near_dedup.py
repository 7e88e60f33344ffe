"""Group documents whose word shingles are nearly the same.

Circulant MinHash: one permutation scatters a document's shingles over a fixed universe,
and a second one ranks them.  All coordinates of the signature use that second permutation,
shifted by one place each, so that a coordinate costs one more column of a table.  Bands of
coordinates find candidates; exact Jaccard similarity on whole shingle sets decides.

Exact copies are merged first.  The members of a bucket are then compared with its leader,
the smallest id, and linked ones merged.  A leader's family, all documents that share a
bucket with it, is compared in full only if it still spans several groups: in tiles of
bounded size, as products of incidence matrices, of which only one link for each pair of
groups comes out.  So no two similar documents of a bucket stay apart, and no list of all
pairs is ever written.

Two documents with similarity s share no band with probability (1 - s^rows)^bands.  The
rows of a band follow from the threshold, so that this is under ``MISSED`` at the threshold
and less above it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.config import new_work_dir
from cinelake.llm.words import bounded, inside, mix, split_words, windows
from cinelake.operators.graph import connected_components
from cinelake.operators.membership import members
from cinelake.operators.skew import join_facts

SHINGLE = 3
SIMILARITY_PERCENT = 85
COORDINATES = 192
MISSED = 1e-6
TILE_ROWS, TILE_SHINGLES = 1024, 1 << 21
LED_ROWS = 512
_UNIVERSE = 1 << 20
_BLOCK = 1 << 13


def _shingles(texts, n: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes."""
    words = split_words(texts)
    hashes, counts = words.hashes(fold=True), words.counts
    whole = inside(words, n)
    runs = windows(hashes, n)[whole]
    ends = np.cumsum(np.maximum(counts - n + 1, 0))
    out = [np.unique(runs[a:b]) for a, b in zip(ends - np.maximum(counts - n + 1, 0), ends, strict=True)]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        out[i] = windows(hashes[words.first[i] : words.first[i + 1]], int(counts[i])) ^ np.uint64(counts[i])
    return out


class _Signer:
    """Signatures of sets of hashes, by two permutations of the universe."""

    def __init__(self, size: int):
        draw = np.random.default_rng(20)
        self.scatter = draw.permutation(_UNIVERSE)
        ranks = draw.permutation(_UNIVERSE).astype(np.uint32)
        self.ranks = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: size - 1]]), size)

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of coordinates for each set; sets must not be empty."""
        out, at = np.empty((len(sets), self.ranks.shape[1]), np.uint32), 0
        for i, items in enumerate(sets):
            places = self.scatter[(items % np.uint64(_UNIVERSE)).astype(np.int64)]
            out[i] = self.ranks[places[:_BLOCK]].min(axis=0)
            for at in range(_BLOCK, len(places), _BLOCK):
                np.minimum(out[i], self.ranks[places[at : at + _BLOCK]].min(axis=0), out=out[i])
        return out


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands of how many coordinates find the pairs of at least this similarity."""
    rows = next((r for r in range(8, 1, -1) if (1 - (percent / 100) ** r) ** (COORDINATES // r) < MISSED), 1)
    return COORDINATES // rows, rows


def _signatures(n: int, bands: int, rows: int):
    def signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = _Signer(bands * rows)
        powers = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        band = mix(np.arange(bands, dtype=np.uint64))
        for batch in bounded(batches):
            sets = _shingles(batch["text"], n)
            full = np.array([len(s) > 0 for s in sets], bool)
            signed = signer.sign([s for s in sets if len(s)]).reshape(-1, bands, rows).astype(np.uint64)
            keys = mix((signed * powers).sum(axis=2) + band).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
            marks = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (mix, np.square)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(marks[0]),
                    pa.array(marks[1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                ],
                ["doc_id", "n_shingles", "mark", "other_mark", "bands"],
            )

    return signatures


def _sets(n: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, most=4 << 20):
            found = [s.view(np.int64) for s in _shingles(batch["text"], n)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return sets


def _compare(percent: int):
    """Links between the different groups of a tile, one for each pair of groups."""

    def compare(table: pa.Table) -> pa.Table:
        sets = table["shingles"].combine_chunks()
        sets = pa.concat_arrays(sets.chunks) if isinstance(sets, pa.ChunkedArray) else sets
        size = sets.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(size)), size)
        _, column, found = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        several = found > 1  # a shingle of one document alone is in no intersection
        column, row = (np.cumsum(several) - 1)[column[several[column]]], row[several[column]]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        common = np.zeros((len(size), len(size)), np.float32)
        for at in range(0, int(several.sum()), 2048):
            part = slice(*np.searchsorted(column, [at, at + 2048]))
            holds = np.zeros((len(size), 2048), np.float32)
            holds[row[part], column[part] - at] = 1
            common += holds @ holds.T
        group = np.unique(table["group"].to_numpy(), return_inverse=True)[1]
        near = common * 100 >= (size[:, None] + size - common) * percent
        a, b = np.nonzero(near & (group[:, None] < group))
        first = np.unique(group[a] * len(size) + group[b], return_index=True)[1]
        ids = table["id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array(a[first])), "b": ids.take(pa.array(b[first]))})

    return compare


def _sum(counted: DataFrame) -> int:
    return counted.agg(F.sum("n")).first()[0] or 0


def _every(tiles: str) -> Column:
    """One row for each tile."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(tiles) - 1))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) that are linked by near-equal shingle sets.

    A text's set holds its distinct runs of ``shingle`` words, with A to Z lower-cased; a
    shorter text is one shingle.  Two texts are linked if their sets overlap by at least
    ``percent`` hundredths of their union, and groups are the components of these links.
    Returns for each row doc_id, n_shingles, component_id (smallest doc_id of the group) and
    kept (whether the row is that smallest one).

    Null and empty texts, and rows without a doc_id, are groups of their own and kept.  Rows
    that share a doc_id count as one document.  An empty table gives an empty result.
    Further columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(
        "signatures",
        docs.mapInArrow(
            _signatures(shingle, *band_shape(percent)),
            f"doc_id {id_type}, n_shingles long, mark long, other_mark long, bands array<long>",
        ),
    ).withColumn("copy", F.struct("n_shingles", "mark", "other_mark"))
    is_usable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    usable = signed.where(is_usable)
    firsts = stored("firsts", usable.groupBy("copy").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    different = usable.join(firsts.select("copy", F.col("first").alias("doc_id")), ["copy", "doc_id"], "left_semi")
    banded = different.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.explode("bands").alias("band")).distinct()
    leaders = banded.groupBy("band").agg(F.min(F.struct("id", "size")).alias("leader"), F.count(F.lit(1)).alias("n"))
    leaders = stored("leaders", leaders.where("n > 1"))
    led = join_facts(banded, leaders, "band", _sum(leaders)).where(F.col("id") != F.col("leader.id"))
    families = stored("families", led.select("leader.id", "leader.size", "id", "size").distinct().toDF("a", "a_size", "b", "b_size"))
    n_members = families.count()
    texts = members(docs, families.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id")
    sets = stored("sets", texts.mapInArrow(_sets(shingle), f"id {id_type}, shingles array<long>")).dropDuplicates(["id"])

    # A leader's set goes out once for every tile of its members.
    similar = families.where(F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent)
    tiles = similar.groupBy("a").agg(F.count(F.lit(1)).alias("n")).withColumn("tiles", F.ceil(F.col("n") / LED_ROWS))
    tiled = join_facts(similar, tiles, "a", n_members).withColumn("tile", F.pmod(F.xxhash64("b"), F.col("tiles"))).drop("tiles")
    leading = tiles.join(sets.toDF("a", "a_set"), "a").select("a", "a_set", _every("tiles").alias("tile"))
    both = tiled.join(sets.toDF("b", "b_set"), "b").join(leading, ["a", "tile"])
    common = F.size(F.array_intersect("a_set", "b_set"))
    links = stored("links", both.where(common * 100 >= (F.col("a_size") + F.col("b_size") - common) * percent).select("a", "b"))
    groups = connected_components(links, "a", "b").toDF("id", "group")

    rest = families.select("a", F.col("b").alias("id"), F.col("b_size").alias("size")).join(groups, "id", "left")
    rest = stored("grouped", rest.select("a", "id", "size", F.coalesce("group", "id").alias("group")))
    tiles = F.ceil(F.greatest(F.count(F.lit(1)) / TILE_ROWS, F.sum("size") / TILE_SHINGLES)).alias("tiles")
    several = rest.groupBy("a").agg(tiles, F.count(F.lit(1)).alias("n"), F.min("group").alias("x"), F.max("group").alias("y")).where("x != y")
    rest = join_facts(rest, several.select("a", "tiles", "n"), "a", n_members)
    rest = rest.withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles"))).withColumn("other", _every("tiles"))
    rest = rest.select("a", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "group")
    tiled = rest.join(sets, "id").groupBy("a", "low", "high")
    more = stored("more-links", tiled.applyInArrow(_compare(percent), f"a {id_type}, b {id_type}"))
    groups = connected_components(links.union(more), "a", "b").toDF("first", "group")

    named = firsts.join(groups, "first", "left").select("copy", "n", F.coalesce("group", "first").alias("component_id"))
    found = join_facts(usable.select("doc_id", "n_shingles", "copy"), named, "copy", _sum(firsts))
    kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
    alone = signed.where(~is_usable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return found.select("doc_id", "n_shingles", "component_id", kept).union(alone)
