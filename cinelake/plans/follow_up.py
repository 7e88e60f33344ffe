"""Reports that tell people what to do next: what to fetch again, what is in theaters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrichment_failure_report(requests: DataFrame, details: DataFrame, credits: DataFrame) -> DataFrame:
    """Titles of each enrichment run whose details or credits never landed, with the last error.

    ``requests`` logs one line per attempt.  A title is selected if its details were requested;
    whether a document landed is read from the landed tables, not from the log.  Details are
    reported before credits, which are only asked for once details arrived.
    """
    run = ["ingest_date", "id"]
    lines = requests.select(*run, "kind", "attempt", "requested_at", "status", "error").distinct()
    error = F.when(F.col("error").isNotNull(), F.struct("requested_at", "error"))
    by_kind = lines.groupBy(*run).agg(
        *(F.count_if(F.col("kind") == k).alias(f"{k}_requests") for k in ("details", "credits")),
        *(F.max(F.when(F.col("kind") == k, error)).alias(f"{k}_last") for k in ("details", "credits")),
    )
    landed = [t.select(*run).distinct().withColumn(f"has_{k}", F.lit(True)) for k, t in (("details", details), ("credits", credits))]
    selected = by_kind.where("details_requests > 0").join(landed[0], run, "left").join(landed[1], run, "left")
    of_details = F.col("has_details").isNull()

    def either(name: str):
        return F.when(of_details, F.col(f"details_{name}")).otherwise(F.col(f"credits_{name}"))

    return selected.where(of_details | F.col("has_credits").isNull()).select(
        "ingest_date",
        F.col("id").alias("movie_id"),
        F.when(of_details, "details").otherwise("credits").alias("missing"),
        either("requests").alias("requests"),
        either("last")["error"].alias("last_error"),
        either("last")["requested_at"].alias("last_error_at"),
    )


def in_theaters_now(entries: DataFrame, movies: DataFrame) -> DataFrame:
    """The newest now-playing list, with each title's days on it and its catalogue facts.

    Titles that the catalogue snapshot lacks stay, without budget and revenue.
    """
    playing = entries.where(F.col("list_type") == "now_playing")
    newest = playing.agg(F.max("ingest_date")).first()[0]
    today = F.col("ingest_date") == F.lit(newest)
    titles = playing.groupBy(F.col("id").alias("movie_id")).agg(
        F.min(F.when(today, F.col("title"))).alias("title"),
        F.max(F.when(today, F.col("popularity"))).alias("popularity"),
        F.min("ingest_date").alias("first_listed"),
        F.count_distinct("ingest_date").alias("days_listed"),
        F.max("ingest_date").alias("last_listed"),
    )
    facts = movies.select("movie_id", "budget", "revenue")
    return titles.where(F.col("last_listed") == F.lit(newest)).drop("last_listed").join(facts, "movie_id", "left")
