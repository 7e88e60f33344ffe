"""Approximate and candidate-generation operators built from Spark built-ins.

``minhash_lsh_pairs`` finds pairs of word sets with high Jaccard similarity without
comparing every pair: each set gets a MinHash signature (computed with higher-order
array functions, so it stays in the JVM), signatures are cut into bands, and only
sets sharing a band bucket become candidates, whose exact Jaccard is then checked.
Identical word sets share one signature, so repeated titles never flood a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signature(words, num_hashes: int):
    """Array of ``num_hashes`` minima of seeded 64-bit hashes over the words."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.array_min(F.transform(words, lambda w: F.xxhash64(i, w))),
    )


def jaccard(a, b):
    """Exact Jaccard similarity of two arrays of distinct values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def minhash_lsh_pairs(
    items: DataFrame,
    key: str,
    words: str,
    threshold: float = 0.8,
    bands: int = 12,
    rows_per_band: int = 5,
) -> DataFrame:
    """Pairs ``(key_a < key_b)`` of items whose word sets have Jaccard at least ``threshold``.

    With ``bands`` bands of ``rows_per_band`` hashes a pair of similarity ``s`` becomes a
    candidate with probability ``1 - (1 - s**r)**b``: about 0.99 at 0.8 and 0.12 at 0.4
    for the defaults.  Every reported pair has its exact Jaccard.
    """
    nonempty = items.where(F.size(words) > 0).select(
        F.col(key).alias("item"), F.array_sort(F.array_distinct(words)).alias("words")
    )
    # Items with identical word sets form one group (mutual Jaccard 1); only one
    # signature per distinct set is computed and banded.
    members = nonempty.select("item", F.xxhash64("words").alias("group_id"), "words")
    sets = members.select("group_id", "words").dropDuplicates(["group_id"])
    sig = sets.withColumn("sig", minhash_signature(F.col("words"), bands * rows_per_band))
    banded = sig.select(
        "group_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "bucket"),
    )
    a = banded.select(F.col("group_id").alias("ga"), "band", "bucket")
    b = banded.select(F.col("group_id").alias("gb"), "band", "bucket")
    candidates = a.join(b, ["band", "bucket"]).where(F.col("ga") < F.col("gb")).select("ga", "gb").distinct()
    similar = (
        candidates.join(sets.select(F.col("group_id").alias("ga"), F.col("words").alias("wa")), "ga")
        .join(sets.select(F.col("group_id").alias("gb"), F.col("words").alias("wb")), "gb")
        .withColumn("jaccard", jaccard(F.col("wa"), F.col("wb")))
        .where(F.col("jaccard") >= threshold)
        .select("ga", "gb", "jaccard")
    )
    # Expand group pairs to item pairs with joins (a large group is split by adaptive
    # skew handling rather than gathered into one row).
    across = (
        similar.join(members.select(F.col("group_id").alias("ga"), F.col("item").alias("x")), "ga")
        .join(members.select(F.col("group_id").alias("gb"), F.col("item").alias("y")), "gb")
        .select("x", "y", "jaccard")
    )
    left = members.select("group_id", F.col("item").alias("x"), F.col("words").alias("w1"))
    right = members.select("group_id", F.col("item").alias("y"), F.col("words").alias("w2"))
    within = (
        left.join(right, "group_id")
        .where((F.col("x") < F.col("y")) & (F.col("w1") == F.col("w2")))
        .select("x", "y", F.lit(1.0).alias("jaccard"))
    )
    pairs = across.unionByName(within)
    return pairs.where(F.col("x") != F.col("y")).select(
        F.least("x", "y").alias(f"{key}_a"), F.greatest("x", "y").alias(f"{key}_b"), "jaccard"
    ).distinct()
