"""Keeping the merged catalogue true between enrichment runs.

Popularity and votes come from the daily lists, and withdrawn titles leave.  Both jobs write
a new catalogue under ``root`` and never touch the tables they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_documents(movie_details: DataFrame, *facts: str) -> DataFrame:
    """``movie_id``, ``ingest_date`` and ``facts`` of every title's newest document."""
    newest = movie_details.groupBy(F.col("id").cast("bigint").alias("movie_id")).agg(
        F.max(F.struct("ingest_date", *facts)).alias("document")
    )
    return newest.select("movie_id", "document.*")


def hot_fields_refresh(movie_details: DataFrame, list_entries: DataFrame, root: str) -> DataFrame:
    """The catalogue with popularity and votes from each title's latest list entry.

    An entry counts if it was fetched on or after the day of the title's document; without
    one the document's own values stay.  ``refreshed_at`` tells when the values were fetched.
    Each title's entries are reduced to the latest before the join, so a hit that leads every
    list is one row in it.
    """
    hot = ["popularity", "vote_count", "vote_average"]
    latest = (
        list_entries.where(F.col("popularity").isNotNull())
        .groupBy(F.col("id").alias("movie_id"))
        .agg(F.max(F.struct("fetched_at", *hot)).alias("entry"))
    )
    fresh = F.col("entry.fetched_at") >= F.col("ingest_date").cast("timestamp_ntz")
    catalogue = newest_documents(movie_details, "title", "budget", "revenue", *hot).join(latest, "movie_id", "left")
    catalogue.select(
        "movie_id",
        "title",
        "budget",
        "revenue",
        *[F.when(fresh, F.col(f"entry.{c}")).otherwise(F.col(c)).alias(c) for c in ("popularity", "vote_average", "vote_count")],
        F.when(fresh, F.col("entry.fetched_at")).alias("refreshed_at"),
    ).write.parquet(f"{root}/catalogue")
    return movie_details.sparkSession.read.parquet(f"{root}/catalogue")


def withdrawn_titles_removal(movie_details: DataFrame, movie_ids: DataFrame, root: str, exports: int = 2) -> DataFrame:
    """Which titles the source has withdrawn; the catalogue without them is stored.

    A title is withdrawn when none of the newest ``exports`` exports lists it, so one export
    that was cut short removes nothing.  With fewer exports than that nothing is withdrawn.
    Returns every title; ``root``/catalogue holds those that stay.
    """
    spark = movie_details.sparkSession
    newest = movie_ids.select("export_date").distinct().orderBy(F.desc("export_date")).limit(exports).collect()
    unlisted = F.lit(False)
    if len(newest) == exports:
        unlisted = F.coalesce(F.col("last_listed") < F.lit(newest[-1][0]), F.lit(True))
    listed = movie_ids.groupBy(F.col("id").alias("movie_id")).agg(F.max("export_date").alias("last_listed"))
    titles = newest_documents(movie_details, "title").join(listed, "movie_id", "left")
    titles.select("movie_id", "title", "last_listed", unlisted.alias("withdrawn")).write.parquet(f"{root}/titles")
    checked = spark.read.parquet(f"{root}/titles")
    documents = newest_documents(movie_details, *[c for c in movie_details.columns if c not in ("id", "ingest_date")])
    documents.join(checked.where("withdrawn"), "movie_id", "left_anti").write.parquet(f"{root}/catalogue")
    return checked
