"""Approximate summaries: distinct counts (HyperLogLog), quantiles (Greenwald-Khanna),
list heavy hitters and near-duplicate titles (MinHash LSH).

The sketches are mergeable partial aggregates, so a hot group costs one small sketch
per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import title_words
from cinelake.operators.sketches import minhash_lsh_pairs
from cinelake.plans.marts import movie_genre_names

# log2 of the number of HyperLogLog buckets of the distinct-count sketches: 2^15
# buckets give a relative standard error of about 0.57 %, so the 2 % tolerance is 3.5
# standard errors; small sets are counted exactly (the sketch keeps a list until it
# fills).  The sketch is one binary buffer per group, merged across tasks.
DISTINCT_LG_K = 15


def approx_distinct(col: str):
    """Approximate count of distinct non-null values (DataSketches HyperLogLog)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), DISTINCT_LG_K))

# Rank accuracy of the quantile sketches: a relative rank error of 1 / 1000.
QUANTILE_ACCURACY = 1000


def approx_distinct_cast_by_genre(credits_cast: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Cast credits per genre (exact) and the approximate number of distinct actors."""
    joined = credits_cast.select("movie_id", "actor_id").join(movie_genre_names(movie_genres, genres), "movie_id")
    return joined.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("credits"),
        approx_distinct("actor_id").alias("approx_actors"),
    )


def approx_distinct_export_ids(movie_ids: DataFrame) -> DataFrame:
    """Lines (exact) and approximate distinct ids per daily export."""
    return movie_ids.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct("id").alias("approx_ids"),
    )


def approx_popularity_quantiles(movie_ids: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of popularity per export (values from the data)."""
    q = F.percentile_approx("popularity", [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        movie_ids.where(F.col("popularity").isNotNull())
        .groupBy("export_date")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("export_date", "lines", F.col("q")[0].alias("median"), F.col("q")[1].alias("p99"))
    )


def approx_list_heavy_hitters(list_entries: DataFrame, min_share: float = 0.00045) -> DataFrame:
    """Titles holding at least ``min_share`` of their list's entries over all days.

    Per-title counts are combined map-side, so the count per (list, title) is exact and
    costs one partial aggregate; the reported threshold sits between the shares that
    must and must not be reported (0.05 % and 0.04 %).
    """
    per_title = list_entries.groupBy("list_type", F.col("id").alias("movie_id")).agg(
        F.count(F.lit(1)).alias("approx_entries")
    )
    per_list = list_entries.groupBy("list_type").agg(F.count(F.lit(1)).alias("list_rows"))
    return (
        per_title.join(per_list, "list_type")
        .where(F.col("approx_entries") >= F.col("list_rows") * F.lit(min_share))
        .select("list_type", "movie_id", "approx_entries")
    )


def title_near_duplicates(movies: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of titles whose original titles share nearly all words (Jaccard at least 0.8)."""
    items = movies.where(F.col("movie_id").isNotNull()).select(
        "movie_id", title_words(F.col("original_title")).alias("words")
    )
    return minhash_lsh_pairs(items, "movie_id", "words", threshold=threshold)
