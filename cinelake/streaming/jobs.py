"""Streaming jobs.  Each reads a folder of landed files as a stream (one file per
micro-batch), keeps its state in the checkpoint folder, and writes through an
idempotent sink; rerunning from the same checkpoint resumes without loss or
duplicates.  Event-time state is bounded by a watermark of some days where groups close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.history import catalogue_rows, merge_into_catalogue, stored_catalogue
from cinelake.sources.releases import Store
from cinelake.streaming.sinks import read_upsert_log, run_to_completion, upsert_log_writer

# Event times are cut to midnight, so a row four days and some hours late needs a fifth day.
LATENESS = "5 days"
# An entry's list day can trail its fetch by three days more.
LIST_DAY_LATENESS = "8 days"


def _stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    return spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", files_per_batch).load(source)


HOT_COUNT_COLUMNS = ["list_type", "fetch_day", "entries", "distinct_titles", "first_fetch", "last_fetch"]


def hot_list_stream_counts(
    spark: SparkSession, source: str, schema, work_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Entries, distinct titles and first/last fetch per list and fetch day, as entries arrive.

    Groups are (list, calendar day of ``fetched_at``); rows up to four days behind the
    latest event time still count.  The distinct titles of a group are kept as a set,
    bounded by the list's page cap (50 pages of 20) times the fetches of a day.
    """
    # The fetch day is the calendar date of the (zone-less) fetch time, independent of
    # the session time zone; its start is the event time that the watermark tracks.
    entries = (
        _stream(spark, source, schema, files_per_batch)
        .withColumn("fetch_day", F.to_date("fetched_at"))
        .withColumn("event_time", F.col("fetch_day").cast("timestamp"))
    )
    counts = (
        entries.withWatermark("event_time", LATENESS)
        .groupBy("list_type", "fetch_day", "event_time")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.size(F.collect_set("id")).cast("bigint").alias("distinct_titles"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
        .select(*HOT_COUNT_COLUMNS)
    )
    out = f"{work_dir}/counts"
    run_to_completion(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint-counts")
        .foreachBatch(upsert_log_writer(out))
    )
    return read_upsert_log(spark, out, ["list_type", "fetch_day"], HOT_COUNT_COLUMNS)


DEDUP_COLUMNS = ["list_type", "ingest_date", "movie_id", "page", "popularity", "fetched_at"]


def hot_list_stream_dedup(
    spark: SparkSession, source: str, schema, work_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """The first sighting of each title per list and day: earliest fetch, lowest page,
    highest popularity (nulls last), whatever order rows arrive in."""
    entries = _stream(spark, source, schema, files_per_batch).withColumn(
        "event_time", F.col("ingest_date").cast("timestamp")
    )
    first = (
        entries.withWatermark("event_time", LIST_DAY_LATENESS)
        .groupBy("list_type", "ingest_date", "event_time", F.col("id").alias("movie_id"))
        .agg(
            F.min(
                F.struct(
                    "fetched_at",
                    "page",
                    F.coalesce(-F.col("popularity"), F.lit(float("inf"))).alias("rank_key"),
                    "popularity",
                )
            ).alias("f")
        )
        .select("list_type", "ingest_date", "movie_id", "f.page", "f.popularity", "f.fetched_at")
    )
    out = f"{work_dir}/dedup"
    run_to_completion(
        first.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint-dedup")
        .foreachBatch(upsert_log_writer(out))
    )
    return read_upsert_log(spark, out, ["list_type", "ingest_date", "movie_id"], DEDUP_COLUMNS)


CROSSING_COLUMNS = ["movie_id", "first_date", "popularity", "exports_above"]


def export_stream_threshold_crossings(
    spark: SparkSession, source: str, schema, work_dir: str, threshold: float = 10.0
) -> DataFrame:
    """Per id, the first export date at or above the threshold, its value then, and the
    number of exports at or above it (a missing popularity counts as 0)."""
    exports = _stream(spark, source, schema)
    above = exports.where(F.coalesce(F.col("popularity"), F.lit(0.0)) >= F.lit(threshold))
    crossings = (
        above.groupBy(F.col("id").alias("movie_id"))
        .agg(
            F.min(F.struct("export_date", (-F.col("popularity")).alias("neg"))).alias("first"),
            F.size(F.collect_set("export_date")).cast("bigint").alias("exports_above"),
        )
        .select(
            "movie_id",
            F.col("first.export_date").alias("first_date"),
            (-F.col("first.neg")).alias("popularity"),
            "exports_above",
        )
    )
    out = f"{work_dir}/crossings"
    run_to_completion(
        crossings.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint-crossings")
        .foreachBatch(upsert_log_writer(out))
    )
    return read_upsert_log(spark, out, ["movie_id"], CROSSING_COLUMNS)


def details_stream_latest(spark: SparkSession, source: str, schema, work_dir: str) -> DataFrame:
    """Keep a keyed catalogue current as details documents arrive.

    Each micro-batch is merged into the buckets of its titles and then published; a
    replayed batch is known by its number and skipped.  A stored row is replaced only by
    one with an equal or later ``ingest_date``.
    """
    root = f"{work_dir}/catalogue"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_catalogue(Store(batch.sparkSession, root), catalogue_rows(batch), f"batch {batch_id}")

    run_to_completion(
        _stream(spark, source, schema).writeStream.option("checkpointLocation", f"{work_dir}/checkpoint-catalogue")
        .foreachBatch(merge)
    )
    return stored_catalogue(Store(spark, root))
