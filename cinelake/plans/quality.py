"""Key and range checks on the staging views, and validation before staging.

Checks return small DataFrames of findings.  The not-null checks of the four details
bridges and the two credits views are answered from array sizes in one pass over each
raw snapshot, instead of unnesting every array once per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.scalars import is_valid_iso_date_or_empty
from cinelake.plans.staging import Staging

NOT_NULL_CHECKS = [
    ("stg_genres", "genre_id"),
    ("stg_movies", "movie_id"),
    ("stg_movie_genres", "movie_id"),
    ("stg_movie_companies", "movie_id"),
    ("stg_movie_countries", "movie_id"),
    ("stg_credits_cast", "movie_id"),
    ("stg_credits_crew", "movie_id"),
    ("stg_trending", "movie_id"),
    ("stg_popular", "movie_id"),
]

UNIQUE_CHECKS = [("stg_movies", "movie_id"), ("stg_genres", "genre_id")]


def _elements(array: Column) -> Column:
    """Number of elements (a null array has none)."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))


def _rows_of(model: str, column: str, null_rows: Column, rows: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.coalesce(null_rows.cast("bigint"), F.lit(0)).alias("null_rows"),  # a view without rows has no nulls
        F.coalesce(rows.cast("bigint"), F.lit(0)).alias("rows"),
    )


def _unpivot(one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.select(F.inline(F.array(*[F.col(n) for n in names])))


def check_not_null(staging: Staging) -> DataFrame:
    """Null keys of the nine staging views: model, column_name, null_rows, rows."""
    null_id = F.col("id").isNull()

    def per_array(model: str, size: Column) -> Column:
        return _rows_of(model, "movie_id", F.sum(F.when(null_id, size).otherwise(0)), F.sum(size))

    details = staging.details_snapshot.agg(
        _rows_of("stg_movies", "movie_id", F.count_if(null_id), F.count(F.lit(1))).alias("a"),
        per_array("stg_movie_genres", _elements(F.col("genres"))).alias("b"),
        per_array("stg_movie_companies", _elements(F.col("production_companies"))).alias("c"),
        per_array("stg_movie_countries", _elements(F.col("production_countries"))).alias("d"),
    )
    directors = F.filter(F.col("crew"), lambda x: x["job"] == F.lit("Director"))
    credits = staging.credits_snapshot.agg(
        per_array("stg_credits_cast", _elements(F.col("cast"))).alias("a"),
        per_array("stg_credits_crew", _elements(directors)).alias("b"),
    )
    is_trending = F.col("list_type") == F.lit("trending")
    is_popular = F.col("list_type") == F.lit("popular")
    lists = staging.tables.list_entries.agg(
        _rows_of("stg_trending", "movie_id", F.count_if(is_trending & null_id), F.count_if(is_trending)).alias("a"),
        _rows_of("stg_popular", "movie_id", F.count_if(is_popular & null_id), F.count_if(is_popular)).alias("b"),
    )
    genres = staging.tables.genre_list.agg(
        _rows_of("stg_genres", "genre_id", F.count_if(null_id), F.count(F.lit(1))).alias("a")
    )
    parts = [
        _unpivot(genres, ["a"]),
        _unpivot(details, ["a", "b", "c", "d"]),
        _unpivot(credits, ["a", "b"]),
        _unpivot(lists, ["a", "b"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in two or more rows, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("bigint").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_unique(details: DataFrame, genre_list: DataFrame, ingest_dates=None) -> DataFrame:
    """Repeated movie ids of stg_movies (built from ``ingest_dates``) and genre ids of stg_genres.

    ``ingest_dates`` is a list of run dates to read; ``None`` reads all of them (the
    caller passes ``[run_date]`` for the usual single-run check).
    """
    rows = details if ingest_dates is None else details.where(F.col("ingest_date").isin(list(ingest_dates)))
    movies = rows.select(F.col("id").cast("bigint").alias("movie_id"))
    genres = genre_list.select(F.col("id").cast("bigint").alias("genre_id"))
    return repeated_values(movies, "stg_movies", "movie_id").unionByName(
        repeated_values(genres, "stg_genres", "genre_id")
    )


# Allowed ranges of stg_movies: each check names the condition of a failing row.
RANGE_CHECKS = [
    ("vote_average_0_10", lambda: ~F.col("vote_average").between(0, 10)),
    ("budget_non_negative", lambda: F.col("budget") < 0),
    ("revenue_non_negative", lambda: F.col("revenue") < 0),
]


def check_range(movies: DataFrame) -> DataFrame:
    """Rows of stg_movies outside each allowed range (null values never fail)."""
    one = movies.agg(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                F.count_if(F.coalesce(failing(), F.lit(False))).alias("failures"),
                F.count(F.lit(1)).alias("rows"),
            ).alias(f"c{i}")
            for i, (name, failing) in enumerate(RANGE_CHECKS)
        ]
    )
    return _unpivot(one, [f"c{i}" for i in range(len(RANGE_CHECKS))])


def quarantine_reason(df: DataFrame) -> Column:
    """First failing reason of a raw details row, or null when it passes."""
    def fails(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(~is_valid_iso_date_or_empty(F.col("release_date")), F.lit("bad_date"))
        .when(fails(~F.col("vote_average").between(0, 10)), F.lit("rating_range"))
        .when(fails((F.col("budget") < 0) | (F.col("revenue") < 0)), F.lit("negative_money"))
        .when(fails((F.col("vote_count") < 0) | (F.col("runtime") < 0)), F.lit("negative_count"))
    )


def quarantine_details(details_snapshot: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Validate a snapshot before staging.

    Writes the passing rows to ``{out_dir}/staging_input`` and the quarantined ones with
    their reason to ``{out_dir}/quarantine``; the validation runs once, over a tagged
    copy written first, so both outputs come from the same pass.  Returns the stored
    quarantine table and the counts of passed and quarantined rows.
    """
    spark = details_snapshot.sparkSession
    tagged = details_snapshot.withColumn("_reason", quarantine_reason(details_snapshot))
    tagged.write.mode("overwrite").parquet(f"{out_dir}/validated")
    stored = spark.read.parquet(f"{out_dir}/validated")
    stored.where(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(
        f"{out_dir}/staging_input"
    )
    stored.where(F.col("_reason").isNotNull()).select(
        F.col("id").cast("bigint").alias("movie_id"),
        F.col("_reason").alias("reason"),
        F.col("release_date").cast("string").alias("release_date"),
    ).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts_row = stored.agg(
        F.count_if(F.col("_reason").isNull()).alias("passed"),
        F.count_if(F.col("_reason").isNotNull()).alias("quarantined"),
    ).first()
    counts = {"passed": int(counts_row["passed"]), "quarantined": int(counts_row["quarantined"])}
    return spark.read.parquet(f"{out_dir}/quarantine"), counts
