"""Staging views: typed, flat projections of the raw tables.

The cold tables (details, credits) are read as a snapshot: the documents of one
enrichment run, ``run_date`` (by default the newest run present).  Filtering on a
literal date lets Spark prune partitions and push the predicate into the Parquet scan.
The list views keep every day ever loaded.  None of the views deduplicates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.catalog import RawTables
from cinelake.functions import cast_gender_label, crew_gender_label, english_genre_name, parse_iso_date
from cinelake.operators.bridge import unnest_bridge


def latest_date(df: DataFrame, column: str = "ingest_date") -> dt.date:
    """Greatest value of a date column; fails when the table is empty.

    Only this one scalar reaches the driver; the scan reads a single column.
    """
    value = df.agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError(f"no rows with a {column}: nothing has been landed")
    return value


def resolve_run_date(details: DataFrame, run_date: dt.date | str | None = None) -> dt.date:
    """The run date R: given explicitly, or the newest ``ingest_date`` of the details."""
    if run_date is None:
        return latest_date(details, "ingest_date")
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date


def snapshot(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """The documents landed by one enrichment run."""
    return raw.where(F.col("ingest_date") == F.lit(run_date))


def stg_movies(details_snapshot: DataFrame) -> DataFrame:
    """One typed row per details document of the snapshot; nothing filtered or merged."""
    return details_snapshot.select(
        F.col("id").cast("bigint").alias("movie_id"),
        F.col("title").cast("string").alias("title"),
        F.col("original_title").cast("string").alias("original_title"),
        F.col("original_language").cast("string").alias("original_language"),
        parse_iso_date("release_date", "release_date").alias("release_date"),
        F.col("budget").cast("bigint").alias("budget"),
        F.col("revenue").cast("bigint").alias("revenue"),
        F.col("runtime").cast("bigint").alias("runtime"),
        F.col("vote_average").cast("double").alias("vote_average"),
        F.col("vote_count").cast("bigint").alias("vote_count"),
        F.col("popularity").cast("double").alias("popularity"),
        F.col("status").cast("string").alias("status"),
    )


def stg_genres(genre_list: DataFrame) -> DataFrame:
    """Genre dimension with Portuguese names translated into English."""
    return genre_list.select(
        F.col("id").cast("bigint").alias("genre_id"),
        english_genre_name(F.col("name")).alias("genre_name"),
    )


def stg_movie_genres(details_snapshot: DataFrame) -> DataFrame:
    """Bridge: one row per (title, listed genre id); unknown ids are kept."""
    return unnest_bridge(details_snapshot, {"movie_id": "id"}, "genres", {"genre_id": "id"})


def stg_movie_companies(details_snapshot: DataFrame) -> DataFrame:
    """Bridge: one row per (title, production company element)."""
    return unnest_bridge(
        details_snapshot,
        {"movie_id": "id"},
        "production_companies",
        {"company_id": "id", "company_name": "name", "origin_country": "origin_country"},
    )


def stg_movie_countries(details_snapshot: DataFrame) -> DataFrame:
    """Bridge: one row per (title, production country element)."""
    return unnest_bridge(
        details_snapshot,
        {"movie_id": "id"},
        "production_countries",
        {"country_iso": "iso_3166_1", "country_name": "name"},
    )


def stg_credits_cast(credits_snapshot: DataFrame) -> DataFrame:
    """One row per cast credit with an English gender label; names kept byte for byte."""
    bridge = unnest_bridge(
        credits_snapshot,
        {"movie_id": "id"},
        "cast",
        {"actor_id": "id", "actor_name": "name", "gender_code": "gender", "character": "character"},
    )
    return bridge.select(
        "movie_id", "actor_id", "actor_name", cast_gender_label("gender_code").alias("gender"), "character"
    )


def stg_credits_crew(credits_snapshot: DataFrame) -> DataFrame:
    """One row per directing credit (job exactly ``Director``) with a Portuguese gender label."""
    bridge = unnest_bridge(
        credits_snapshot,
        {"movie_id": "id"},
        "crew",
        {"crew_id": "id", "crew_name": "name", "gender_code": "gender", "job": "job"},
    )
    return bridge.where(F.col("job") == F.lit("Director")).select(
        "movie_id", "crew_id", "crew_name", crew_gender_label("gender_code").alias("gender"), "job"
    )


def stg_list(list_entries: DataFrame, list_type: str) -> DataFrame:
    """Typed rows of one ranked list over every day loaded; repeats and reloads stay."""
    return list_entries.where(F.col("list_type") == F.lit(list_type)).select(
        F.col("id").cast("bigint").alias("movie_id"),
        F.col("title").cast("string").alias("title"),
        F.col("popularity").cast("double").alias("popularity"),
        F.col("vote_average").cast("double").alias("vote_average"),
        F.col("vote_count").cast("bigint").alias("vote_count"),
        parse_iso_date("release_date", "release_date").alias("release_date"),
        F.col("ingest_date").cast("date").alias("ingest_date"),
    )


def stg_trending(list_entries: DataFrame) -> DataFrame:
    return stg_list(list_entries, "trending")


def stg_popular(list_entries: DataFrame) -> DataFrame:
    return stg_list(list_entries, "popular")


@dataclass
class Staging:
    """The nine staging views of one run date, built lazily from the raw tables."""

    tables: RawTables
    run_date: dt.date

    @classmethod
    def of(cls, tables: RawTables, run_date: dt.date | str | None = None) -> "Staging":
        return cls(tables, resolve_run_date(tables.movie_details, run_date))

    @cached_property
    def details_snapshot(self) -> DataFrame:
        return snapshot(self.tables.movie_details, self.run_date)

    @cached_property
    def credits_snapshot(self) -> DataFrame:
        return snapshot(self.tables.movie_credits, self.run_date)

    @cached_property
    def movies(self) -> DataFrame:
        return stg_movies(self.details_snapshot)

    @cached_property
    def genres(self) -> DataFrame:
        return stg_genres(self.tables.genre_list)

    @cached_property
    def movie_genres(self) -> DataFrame:
        return stg_movie_genres(self.details_snapshot)

    @cached_property
    def movie_companies(self) -> DataFrame:
        return stg_movie_companies(self.details_snapshot)

    @cached_property
    def movie_countries(self) -> DataFrame:
        return stg_movie_countries(self.details_snapshot)

    @cached_property
    def credits_cast(self) -> DataFrame:
        return stg_credits_cast(self.credits_snapshot)

    @cached_property
    def credits_crew(self) -> DataFrame:
        return stg_credits_crew(self.credits_snapshot)

    @cached_property
    def trending(self) -> DataFrame:
        return stg_trending(self.tables.list_entries)

    @cached_property
    def popular(self) -> DataFrame:
        return stg_popular(self.tables.list_entries)

    def register_views(self) -> None:
        """Expose the nine views by model name (not stored; later SQL scans them by name)."""
        for name, df in self.views().items():
            df.createOrReplaceTempView(name)

    def views(self) -> dict[str, DataFrame]:
        """All nine views by model name."""
        return {
            "stg_movies": self.movies,
            "stg_genres": self.genres,
            "stg_movie_genres": self.movie_genres,
            "stg_movie_companies": self.movie_companies,
            "stg_movie_countries": self.movie_countries,
            "stg_credits_cast": self.credits_cast,
            "stg_credits_crew": self.credits_crew,
            "stg_trending": self.trending,
            "stg_popular": self.popular,
        }
