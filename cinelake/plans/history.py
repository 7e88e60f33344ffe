"""Keeping the newest document per title, and the versioned history of a title's facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import parse_iso_date
from cinelake.sources.releases import Store

CATALOGUE_COLUMNS = [
    "movie_id", "ingest_date", "title", "release_date", "budget", "revenue", "vote_count", "popularity", "status",
]
CATALOGUE_SCHEMA = (
    "movie_id bigint, ingest_date date, title string, release_date date, budget bigint, revenue bigint, "
    "vote_count bigint, popularity double, status string"
)
CATALOGUE_BUCKETS = 16


def catalogue_rows(movie_details: DataFrame) -> DataFrame:
    """Details documents reduced to the catalogue's columns, dates parsed."""
    return movie_details.select(
        F.col("id").cast("bigint").alias("movie_id"),
        F.col("ingest_date").cast("date").alias("ingest_date"),
        F.col("title"),
        parse_iso_date("release_date", "release_date").alias("release_date"),
        F.col("budget").cast("bigint").alias("budget"),
        F.col("revenue").cast("bigint").alias("revenue"),
        F.col("vote_count").cast("bigint").alias("vote_count"),
        F.col("popularity").cast("double").alias("popularity"),
        F.col("status"),
    )


def newest_per_title(rows: DataFrame) -> DataFrame:
    """One row per ``movie_id``: the one with the greatest ``ingest_date``.

    A single partial aggregate (maximum of a struct led by the date) instead of a
    window, so a title with many documents is reduced map-side.
    """
    others = [c for c in CATALOGUE_COLUMNS if c != "movie_id"]
    best = rows.groupBy("movie_id").agg(F.max(F.struct(*others)).alias("r"))
    return best.select("movie_id", *[F.col(f"r.{c}").alias(c) for c in others])


TRACKED_FACTS = ["title", "release_date", "budget", "revenue", "runtime", "status"]


def details_history_versions(movie_details: DataFrame) -> DataFrame:
    """Slowly changing history: one row per run of unchanged facts, with its validity span.

    Runs in which a title is absent do not end a version; nulls equal nulls.
    """
    rows = movie_details.select(
        F.col("id").cast("bigint").alias("movie_id"),
        "ingest_date",
        F.col("title"),
        F.col("release_date").cast("string").alias("release_date"),
        F.col("budget").cast("bigint").alias("budget"),
        F.col("revenue").cast("bigint").alias("revenue"),
        F.col("runtime").cast("bigint").alias("runtime"),
        F.col("status"),
    ).withColumn("facts", F.struct(*TRACKED_FACTS))
    by_title = Window.partitionBy("movie_id").orderBy("ingest_date")
    changed = ~F.coalesce(F.col("facts").eqNullSafe(F.lag("facts").over(by_title)), F.lit(False))
    versions = rows.withColumn("starts", F.when(changed, 1).otherwise(0)).withColumn(
        "version", F.sum("starts").over(by_title.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    spans = versions.groupBy("movie_id", "version").agg(
        F.min("ingest_date").alias("valid_from"),
        F.min_by("facts", "ingest_date").alias("facts"),
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("movie_id").orderBy("valid_from"))
    return spans.select(
        "movie_id",
        *[F.col(f"facts.{c}").alias(c) for c in TRACKED_FACTS],
        "valid_from",
        next_start.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_into_catalogue(store: Store, rows: DataFrame, load: str, buckets: int = CATALOGUE_BUCKETS) -> None:
    """Merge one load into the stored catalogue, unless that was done before.

    Newer documents replace older ones, titles absent from the load keep their row, and
    only buckets with a title of the load are rewritten.  Loads may come in any order.
    """
    if load in store.newest().notes:
        return
    parts = store.merge("catalogue", rows.select(*CATALOGUE_COLUMNS), ["movie_id"], newest_per_title, buckets)
    store.publish({"catalogue": parts}, {load: "merged"})


def stored_catalogue(store: Store) -> DataFrame:
    """The catalogue as last published."""
    return store.read(store.newest().tables.get("catalogue", {}), CATALOGUE_SCHEMA)


def changed_key_upsert(movie_details: DataFrame, root: str, buckets: int = CATALOGUE_BUCKETS) -> DataFrame:
    """Apply every enrichment run in date order, each upserting the catalogue by title id.

    Runs that the catalogue under ``root`` already holds are skipped; one that lands late is
    merged like any other.  Each merge is published when it is whole, so a rerun after a
    crash starts from the last one.
    """
    store = Store(movie_details.sparkSession, root)
    run_dates = [r[0] for r in movie_details.select("ingest_date").distinct().orderBy("ingest_date").collect()]
    if not run_dates and not store.newest().number:
        raise ValueError("no enrichment runs to merge")
    for run_date in run_dates:
        rows = catalogue_rows(movie_details.where(F.col("ingest_date") == F.lit(run_date)))
        merge_into_catalogue(store, rows, f"run {run_date}", buckets)
    return stored_catalogue(store)
