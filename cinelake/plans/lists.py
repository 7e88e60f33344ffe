"""Analytics of the three daily ranked lists (trending, popular, now playing).

A list holds at most 50 pages of 20 entries per fetch, so every per-(list, day) group
is bounded by the page cap; per-title groups span at most one row per loaded day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import safe_ratio
from cinelake.operators.distinct import distinct_bitmaps, distinct_counts, merged_bitmaps
from cinelake.operators.ranking import rank_within, top_per_group
from cinelake.plans.marts import genre_dimension, mart_trending_now

LIST_DAY = ["list_type", "ingest_date"]


def best_entry_per_title(list_entries: DataFrame) -> DataFrame:
    """Per (list, day, title): the greatest non-null popularity and the lowest title carrying it.

    Titles whose entries all lack a popularity drop.  One partial aggregate: the minimum
    of (-popularity, title) picks the highest popularity, then the lowest title.
    """
    best = (
        list_entries.where(F.col("popularity").isNotNull())
        .groupBy("list_type", "ingest_date", F.col("id").alias("movie_id"))
        .agg(F.min(F.struct((-F.col("popularity")).alias("neg"), F.col("title").alias("title"))).alias("b"))
    )
    return best.select(
        "list_type", "ingest_date", "movie_id", (-F.col("b.neg")).alias("popularity"), F.col("b.title").alias("title")
    )


def list_daily_top(list_entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular distinct titles of each list and day."""
    best = best_entry_per_title(list_entries)
    top = top_per_group(best, LIST_DAY, [F.col("popularity").desc(), F.col("movie_id").asc()], k=k)
    return top.select("list_type", "ingest_date", "rank", "movie_id", "title", "popularity")


def list_rank_changes(list_entries: DataFrame) -> DataFrame:
    """Daily rank of each title per list and its change since the title's previous listed day."""
    best = best_entry_per_title(list_entries)
    ranks = rank_within(best, LIST_DAY, [F.col("popularity").desc(), F.col("movie_id").asc()])
    prev = F.lag("rank").over(Window.partitionBy("list_type", "movie_id").orderBy("ingest_date"))
    return ranks.select(
        "list_type", "ingest_date", "movie_id", "popularity", "rank",
        prev.alias("prev_rank"),
    ).withColumn("change", F.col("prev_rank") - F.col("rank"))


def list_genre_mix_daily(list_entries: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre mix of each list and day from the genre ids the entries carry."""
    days = list_entries.groupBy(*LIST_DAY).agg(F.count(F.lit(1)).alias("day_rows"))
    tagged = list_entries.select(*LIST_DAY, F.explode("genre_ids").alias("genre_id")).join(
        genre_dimension(genres), "genre_id"
    )
    counts = tagged.groupBy(*LIST_DAY, "genre_name").agg(F.count(F.lit(1)).alias("entries"))
    return counts.join(days, LIST_DAY).select(
        *LIST_DAY, "genre_name", "entries", safe_ratio("entries", "day_rows").alias("share")
    )


def list_catalogue_coverage(list_entries: DataFrame, movies: DataFrame) -> DataFrame:
    """Per list and day: entries and titles, and how many the catalogue snapshot knows."""
    known_ids = movies.where(F.col("movie_id").isNotNull()).select(
        F.col("movie_id").alias("id"), F.lit(True).alias("known")
    ).distinct()
    per_title = (
        list_entries.groupBy(*LIST_DAY, "id").agg(F.count(F.lit(1)).alias("n"))
        .join(known_ids, "id", "left")
    )
    return per_title.groupBy(*LIST_DAY).agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.count("id").alias("distinct_titles"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).cast("bigint").alias("known_entries"),
        F.count(F.when(F.col("known").isNull() & F.col("id").isNotNull(), F.lit(1))).alias("unknown_titles"),
    )


def list_duplicate_report(list_entries: DataFrame) -> DataFrame:
    """Per list and day: repeated titles, identical rows, number of fetches and lateness."""
    whole = list_entries.groupBy(*list_entries.columns).agg(F.count(F.lit(1)).alias("n"))
    per_title = whole.groupBy(*LIST_DAY, "id").agg(F.sum("n").alias("n"))
    repeated = per_title.groupBy(*LIST_DAY).agg(
        F.count("id").alias("distinct_titles"),
        F.count(F.when(F.col("n") > 1, F.lit(1))).alias("repeated_titles"),
    )
    per_day = whole.groupBy(*LIST_DAY).agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.date_trunc("hour", F.col("fetched_at"))).alias("fetches"),
        F.min("fetched_at").alias("first_fetch"),
    )
    return per_day.join(repeated, LIST_DAY).select(
        *LIST_DAY,
        "entries",
        "distinct_titles",
        "repeated_titles",
        (F.col("entries") - F.col("distinct_rows")).alias("identical_rows"),
        "fetches",
        (F.to_date("first_fetch") > F.col("ingest_date")).alias("late"),
    )


def list_overlap_daily(list_entries: DataFrame) -> DataFrame:
    """Per day: distinct titles on each list, on both trending and popular, and on all three."""
    flags = list_entries.groupBy("ingest_date", "id").agg(
        F.max(F.when(F.col("list_type") == "trending", 1).otherwise(0)).alias("t"),
        F.max(F.when(F.col("list_type") == "popular", 1).otherwise(0)).alias("p"),
        F.max(F.when(F.col("list_type") == "now_playing", 1).otherwise(0)).alias("n"),
    )
    return flags.groupBy("ingest_date").agg(
        F.sum("t").cast("bigint").alias("trending_titles"),
        F.sum("p").cast("bigint").alias("popular_titles"),
        F.sum("n").cast("bigint").alias("now_playing_titles"),
        F.sum(F.col("t") * F.col("p")).cast("bigint").alias("trending_and_popular"),
        F.sum(F.col("t") * F.col("p") * F.col("n")).cast("bigint").alias("on_all_three"),
    )


def list_reach(list_entries: DataFrame, work: str, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per list and loaded day: how many different titles it showed in the last days.

    The entries are read once, into a bitmap of titles for each day, stored in the new
    folder ``work``; every window then merges the bitmaps of its days.
    """
    distinct_bitmaps(list_entries, LIST_DAY, "id").write.parquet(work)
    daily = list_entries.sparkSession.read.parquet(work)
    days = daily.select(*LIST_DAY).distinct()
    result = distinct_counts(daily, LIST_DAY, "titles_1d")
    for length in windows:
        later = F.explode(F.sequence("ingest_date", F.date_add("ingest_date", length - 1))).alias("ingest_date")
        spread = daily.select("list_type", later, "part", "bitmap").join(days, LIST_DAY, "left_semi")
        result = result.join(distinct_counts(merged_bitmaps(spread, LIST_DAY), LIST_DAY, f"titles_{length}d"), LIST_DAY)
    return result


def trending_streaks(list_entries: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days each title stayed on each list (gaps and islands)."""
    days = list_entries.select("list_type", F.col("id").alias("movie_id"), "ingest_date").distinct()
    seq = F.row_number().over(Window.partitionBy("list_type", "movie_id").orderBy("ingest_date"))
    islands = days.withColumn("island", F.date_sub(F.col("ingest_date"), seq))
    return islands.groupBy("list_type", "movie_id", "island").agg(
        F.min("ingest_date").alias("start_date"),
        F.max("ingest_date").alias("end_date"),
    ).select(
        "list_type", "movie_id", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("bigint").alias("days"),
    )


def latest_day_only(list_view: DataFrame) -> DataFrame:
    """Rows of a list view from its own most recent loaded day."""
    latest = list_view.agg(F.max("ingest_date").alias("latest"))
    return list_view.join(F.broadcast(latest), F.col("ingest_date") == F.col("latest")).drop("latest")


def trending_latest(trending: DataFrame, popular: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """The trending-now mart restricted to each list's most recent loaded day."""
    return mart_trending_now(latest_day_only(trending), latest_day_only(popular), movie_genres, genres)
