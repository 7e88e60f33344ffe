"""Vector codes, hash trees and fingerprints on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cinelake.llm import merkle, simhash, vector_codes


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """Root and every leaf's siblings on the way up."""
    beside, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(at, min(at + arity, len(nodes))) for at in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    beside[leaf] += [nodes[j] for j in run if j != i]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_hash_tree(spark, arity):
    sizes = {None: 1, "": 3, "a": arity + 1, "b": 75, "é": arity}
    rows = [(i, kind, f"text {i}", "x") for i, kind in enumerate(k for k, n in sizes.items() for _ in range(n))]
    rows += [rows[-1], (None, "a", None, "x")]  # the same row twice, and one without any value
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string, path string").repartition(5)
    frame = frame.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    proved = merkle.with_proofs(frame, "leaf", "lang", "doc_id", arity)
    changed = merkle.folded(F.sha2("leaf", 256), F.col("path"))
    proved = proved.select("doc_id", "lang", "text", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")), merkle.folded(F.col("leaf"), F.col("path")), changed)

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    kinds = {}
    for i, kind, text, _ in rows:
        kinds.setdefault(kind, []).append((i is not None, i or 0, _hash(value(i), value(text)), text))
    trees = {k: _tree([leaf[2] for leaf in sorted(v, key=lambda x: x[:3])], arity) for k, v in kinds.items()}
    names = sorted(kinds, key=lambda k: (k is not None, (k or "").encode()))
    root, beside = _tree([trees[k][0] for k in names], arity)
    want = [
        (leaf[1] if leaf[0] else None, kind, leaf[3], leaf[2], trees[kind][0], root, _hash(*own, *above), root)
        for kind, above in zip(names, beside, strict=True)
        for leaf, own in zip(sorted(kinds[kind], key=lambda x: x[:3]), trees[kind][1], strict=True)
    ]
    got = [tuple(r) for r in proved.collect()]
    assert sorted(map(repr, want)) == sorted(repr(r[:-1]) for r in got)
    assert all(r[-1] != root for r in got)


def test_hash_tree_without_rows(spark):
    empty = spark.createDataFrame([], "id int, kind int, digest string")
    assert merkle.with_proofs(empty, "digest", "kind", "id").columns == ["id", "kind", "digest", "subroot", "root", "path"]
    assert merkle.with_proofs(empty, "digest", "kind", "id").count() == 0


def _fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_fingerprint_groups(spark):
    draw = random.Random(5)
    base = [f"w{draw.randrange(200)}" for _ in range(400)]
    texts = {1: None, 2: "", 3: " \t\n", 4: "One", 5: "one", 6: "one two", 7: "é́ ß 日本語 x\x0by", 8: "a b c a b c a b c"}
    texts |= {10 + i: " ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 60, 3)}
    texts |= {100 + i: " ".join(f"v{draw.randrange(50)}" for _ in range(draw.randrange(1, 30))) for i in range(80)}
    texts[300] = "Long " * 200_000
    rows = [(i, t, 1) for i, t in texts.items()] + [(4, "One", 1), (None, "one", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(4)
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    want = {(i, f"{p:016x}", g) for (i, p), g in zip(prints.items(), (_components(prints, 3)[i] for i in prints), strict=True)}
    for tile_rows in (1 << 14, 4):
        got = [tuple(r) for r in simhash.fingerprint_groups(frame, tile_rows=tile_rows).collect()]
        assert len(got) == len(rows) and set(got) == want | {(None, f"{prints[5]:016x}", 4)}
    assert simhash.fingerprint_groups(frame.where("false")).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_planes_find_all_close_pairs(radius):
    draw = np.random.default_rng(radius)
    prints = draw.integers(0, 1 << 64, 6, dtype=np.uint64)[draw.integers(0, 6, 300)]
    for _ in range(radius + 1):
        prints = prints ^ (np.uint64(1) << draw.integers(0, 64, 300, dtype=np.uint64))
    planes = simhash.Planes(prints, radius)
    for shift in (1, 5, 63, 64, 65, 128, 299):
        wanted = np.zeros(320, bool)
        wanted[: 300 - shift] = True
        near = planes.near(shift, np.packbits(wanted, bitorder="little").view(np.uint64))
        assert near.tolist() == np.flatnonzero(np.bitwise_count(prints[:-shift] ^ prints[shift:]) <= radius).tolist()
    close = [(a, b) for a, b in itertools.combinations(prints.tolist(), 2) if (a ^ b).bit_count() <= radius]
    masks = simhash.bucket_masks(radius)
    assert all(any(a & m == b & m for m in masks) for a, b in close)


def test_vector_codes(spark):
    draw = random.Random(4)
    vectors = {i: [draw.randrange(-6, 7) / 4096 + 0.1 * (i % 3) for _ in range(10)] for i in range(400)}
    odd = {500: None, 501: [None] * 10, 502: [math.nan] * 10, 503: [math.inf] * 10, 504: [], 505: [1.0] * 9}
    rows = [(i, v, "x") for i, v in (vectors | odd).items()] + [(7, vectors[7], "x"), (None, vectors[9], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(3)
    got = vector_codes.trained_codebooks(frame, parts=4)
    points = np.array([[math.floor(4096 * x) for x in v] for _, v, _ in rows if v and len(v) == 10 and v[0] is not None and math.isfinite(v[0])])
    codes, error = [], np.zeros(len(points), np.int64)
    for edge, found in zip(vector_codes.part_edges(10, 4), got, strict=True):
        parts = points[:, edge]
        entries = parts[:16].copy()
        for turn in range(7):
            distance = ((parts[:, None] - entries) ** 2).sum(2)
            nearest = distance.argmin(1)
            if turn < 6:
                means = [parts[nearest == e].sum(0) // max(1, (nearest == e).sum()) for e in range(16)]
                entries = np.array([m if (nearest == e).any() else entries[e] for e, m in enumerate(means)])
        assert np.array_equal(entries, found)
        codes.append(nearest)
        error += distance.min(1)
    want = sorted(("".join(f"{c[i]:02x}" for c in codes), int(error[i])) for i in range(len(points)))
    encoded = vector_codes.encoded(frame, got).collect()
    assert sorted((r["code"], r["error"]) for r in encoded) == want
    back = vector_codes.restored([r["code"] for r in encoded], got)
    for row, vector in zip(encoded, back, strict=True):
        exact = np.floor(4096 * np.array(vectors[9 if row["vec_id"] is None else row["vec_id"]]))
        assert ((exact - 4096 * vector) ** 2).sum() == row["error"]
    assert vector_codes.trained_codebooks(frame.where("vec_id between 500 and 504")) == [] and vector_codes.encoded(frame, []).count() == 0
