"""Catalogue analytics beyond the marts: shares, percentiles, people and co-occurrence.

All of them read the staging views of one run date.  Wherever a result is a count per
group, rows are reduced (deduplicated or pre-aggregated) before the wide joins, and
aggregations are partial, so a hot group (one title, one person, one year) is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import decade_of, safe_ratio, year_of
from cinelake.functions.text import nfc
from cinelake.operators.ranking import rank_within, top_per_group
from cinelake.plans.marts import (
    DEFAULT_AS_OF,
    actor_counts,
    movie_genre_names,
    well_voted_credits,
)


def genre_cooccurrence(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Titles listing both genres of each unordered pair of genre names.

    Titles are first reduced to their set of genre names and counted per distinct set;
    pairs are then expanded once per distinct set (bounded by the genre vocabulary),
    not once per title, and weighted by the set's title count.
    """
    names = movie_genre_names(movie_genres, genres).distinct()
    sets = names.groupBy("movie_id").agg(F.array_sort(F.collect_list("genre_name")).alias("names"))
    combos = sets.groupBy("names").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(
        F.transform(
            "names",
            lambda a, i: F.transform(
                F.slice("names", i + 2, F.greatest(F.size("names") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    pair_counts = (
        combos.select("n", F.inline(pairs))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("n").cast("bigint").alias("titles"))
    )
    per_genre = names.groupBy("genre_name").agg(F.count(F.lit(1)).alias("genre_titles"))
    return pair_counts.join(per_genre, pair_counts.genre_a == per_genre.genre_name).select(
        "genre_a", "genre_b", "titles", safe_ratio("titles", "genre_titles").alias("share")
    )


def person_filmography(movies: DataFrame, credits_cast: DataFrame, credits_crew: DataFrame) -> DataFrame:
    """Per person id: titles acted in and directed, lowest credited name, first and last year."""
    credits = credits_cast.select(
        F.col("actor_id").alias("person_id"), "movie_id", F.col("actor_name").alias("name"),
        F.lit(1).alias("acts"), F.lit(0).alias("directs"),
    ).unionByName(
        credits_crew.select(
            F.col("crew_id").alias("person_id"), "movie_id", F.col("crew_name").alias("name"),
            F.lit(0).alias("acts"), F.lit(1).alias("directs"),
        )
    ).where(F.col("person_id").isNotNull())
    # One row per (person, title): repeated credits on one title count once.
    per_title = credits.groupBy("person_id", "movie_id").agg(
        F.max("acts").alias("acts"), F.max("directs").alias("directs"), F.min("name").alias("name")
    )
    years = movies.select("movie_id", year_of("release_date").alias("year"))
    with_year = per_title.join(years, "movie_id", "left")
    return with_year.groupBy("person_id").agg(
        F.min("name").alias("name"),
        F.sum(F.when(F.col("movie_id").isNotNull(), F.col("acts")).otherwise(0)).cast("bigint").alias("acted"),
        F.sum(F.when(F.col("movie_id").isNotNull(), F.col("directs")).otherwise(0)).cast("bigint").alias("directed"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def namesake_people(movie_credits: DataFrame) -> DataFrame:
    """Names (NFC-normalized) carried by two or more person ids, over all credits ever landed.

    Credits are first counted per distinct (raw name, person id), so the Unicode
    normalization runs once per distinct spelling rather than once per credit.
    """
    people = movie_credits.select(F.inline(F.arrays_zip(F.col("cast.id").alias("person_id"), F.col("cast.name").alias("name")))).unionByName(
        movie_credits.select(F.inline(F.arrays_zip(F.col("crew.id").alias("person_id"), F.col("crew.name").alias("name"))))
    )
    per_spelling = (
        people.where(F.col("name").isNotNull())
        .groupBy("name", "person_id")
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    normalized = per_spelling.select(nfc(F.col("name")).alias("name"), "person_id", "credits")
    return (
        normalized.groupBy("name")
        .agg(
            F.count_distinct("person_id").alias("person_ids"),
            F.sum("credits").cast("bigint").alias("credits"),
        )
        .where(F.col("person_ids") >= 2)
    )


def director_actor_pairs(credits_crew: DataFrame, credits_cast: DataFrame, min_titles: int = 3) -> DataFrame:
    """Director and actor ids sharing at least ``min_titles`` distinct titles.

    People with fewer than ``min_titles`` titles in their role cannot reach the
    threshold, so both sides are pruned before the join on the title.
    """
    directed = credits_crew.where(F.col("crew_id").isNotNull()).select(
        F.col("crew_id").alias("director_id"), "movie_id"
    ).distinct()
    acted = credits_cast.where(F.col("actor_id").isNotNull()).select("actor_id", "movie_id").distinct()

    def prolific(df: DataFrame, key: str) -> DataFrame:
        keep = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_titles).select(key)
        return df.join(keep, key, "left_semi")

    pairs = prolific(directed, "director_id").join(prolific(acted, "actor_id"), "movie_id")
    return (
        pairs.groupBy("director_id", "actor_id")
        .agg(F.count(F.lit(1)).alias("shared_titles"))
        .where(F.col("shared_titles") >= min_titles)
    )


def cast_gender_share_by_year(movies: DataFrame, credits_cast: DataFrame) -> DataFrame:
    """Share of cast credits per gender label within each release year."""
    dated = movies.where(F.col("release_date").isNotNull()).select(
        "movie_id", year_of("release_date").alias("release_year")
    )
    # Count credits per title and gender before the join: one row per (title, label).
    per_title = credits_cast.groupBy("movie_id", "gender").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        dated.join(per_title, "movie_id")
        .groupBy("release_year", "gender")
        .agg(F.sum("n").cast("bigint").alias("credits"))
    )
    year_total = F.sum("credits").over(Window.partitionBy("release_year"))
    return counts.select("release_year", "gender", "credits", safe_ratio(F.col("credits"), year_total).alias("share"))


def language_share_by_decade(movies: DataFrame) -> DataFrame:
    """Share of dated titles per original language within each decade."""
    counts = (
        movies.where(F.col("release_date").isNotNull())
        .groupBy(decade_of("release_date").alias("decade"), "original_language")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    total = F.sum("titles").over(Window.partitionBy("decade"))
    return counts.select("decade", "original_language", "titles", safe_ratio(F.col("titles"), total).alias("share"))


def roi_percentiles_by_genre(financials: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Exact median and 90th percentile ROI per genre (linear interpolation)."""
    joined = financials.join(movie_genre_names(movie_genres, genres), "movie_id")
    return joined.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("titles"),
        F.percentile("roi", 0.5).alias("median_roi"),
        F.percentile("roi", 0.9).alias("p90_roi"),
    )


BUDGET_BANDS = [
    ("micro", 1_000_000),
    ("low", 10_000_000),
    ("mid", 50_000_000),
    ("high", 150_000_000),
]


def budget_band(budget: F.Column) -> F.Column:
    """Budget size band: micro, low, mid, high, and tentpole from 150 million up."""
    expr = None
    for name, upper in BUDGET_BANDS:
        expr = F.when(budget < upper, F.lit(name)) if expr is None else expr.when(budget < upper, F.lit(name))
    return expr.otherwise(F.lit("tentpole"))


def roi_by_budget_band(financials: DataFrame) -> DataFrame:
    """Titles, median and mean ROI and the share of hits (ROI at least 1) per budget band."""
    return financials.groupBy(budget_band(F.col("budget")).alias("band")).agg(
        F.count(F.lit(1)).alias("titles"),
        F.percentile("roi", 0.5).alias("median_roi"),
        F.avg("roi").alias("avg_roi"),
        F.avg(F.when(F.col("roi") >= 1, F.lit(1.0)).otherwise(F.lit(0.0))).alias("hit_share"),
    )


def studio_revenue_share_by_year(financials: DataFrame, movie_companies: DataFrame) -> DataFrame:
    """Each company's share of its year's box office over financed, dated titles.

    A year's box office includes titles that list no company.  Repeated company elements on
    one title count once; each co-producer gets the title's whole revenue, so a year's
    shares may sum above 1.  A company has one name in all years.
    """
    dated = financials.where(F.col("release_date").isNotNull()).select(
        "movie_id", year_of("release_date").alias("release_year"), "revenue"
    )
    credited = movie_companies.groupBy("company_id", "movie_id").agg(F.min("company_name").alias("company_name"))
    year_revenue = dated.groupBy("release_year").agg(F.sum("revenue").alias("year_revenue"))
    per_company = dated.join(credited, "movie_id").groupBy("release_year", "company_id").agg(
        F.min("company_name").alias("company_name"), F.sum("revenue").alias("revenue")
    )
    name = F.min("company_name").over(Window.partitionBy("company_id"))
    return per_company.withColumn("company_name", name).join(year_revenue, "release_year").select(
        "release_year", "company_id", "company_name", "revenue",
        safe_ratio("revenue", "year_revenue").alias("share"),
    )


def upcoming_release_calendar(movies: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unreleased titles dated after ``as_of``, per release month, with a count per status.

    Titles without a status count in the month's total only.
    """
    over = F.coalesce(F.col("status").isin("Released", "Canceled"), F.lit(False))
    per_status = (
        movies.where((F.col("release_date") > F.lit(as_of)) & ~over)
        .groupBy(F.trunc("release_date", "month").alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = F.when(F.col("status").isNotNull(), F.struct("status", "n"))
    return per_status.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("titles"), F.map_from_entries(F.collect_list(named)).alias("by_status")
    )


def export_rows(movie_ids: DataFrame, export_date: dt.date) -> DataFrame:
    return movie_ids.where(F.col("export_date") == F.lit(export_date))


def popularity_drift(details_snapshot: DataFrame, movie_ids: DataFrame, run_date: dt.date) -> DataFrame:
    """Fetched popularity of run ``run_date`` against the export of the day before."""
    export = (
        export_rows(movie_ids, run_date - dt.timedelta(days=1))
        .where(F.col("popularity").isNotNull())
        .groupBy("id")
        .agg(F.max("popularity").alias("export_popularity"))
    )
    return details_snapshot.join(export, "id").select(
        F.col("id").alias("movie_id"),
        "export_popularity",
        F.col("popularity").alias("fetched_popularity"),
        safe_ratio("popularity", "export_popularity").alias("ratio"),
    )


def actor_performance_by_id(
    movies: DataFrame, credits_cast: DataFrame, as_of: dt.date = DEFAULT_AS_OF, min_movies: int = 3
) -> DataFrame:
    """The actor mart grouped by person id, so namesakes stay apart."""
    joined = well_voted_credits(movies, credits_cast).where(F.col("actor_id").isNotNull())
    return (
        joined.groupBy("actor_id")
        .agg(F.min("actor_name").alias("actor_name"), F.min("gender").alias("gender"), *actor_counts(as_of))
        .where(F.col("total_movies") >= min_movies)
    )


def genre_trend_by_year(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct titles per (release year, genre) and their share of the year's genred titles."""
    dated = movies.where(F.col("release_date").isNotNull()).select(
        "movie_id", year_of("release_date").alias("release_year")
    )
    joined = dated.join(movie_genre_names(movie_genres, genres), "movie_id").distinct()
    per_genre = joined.groupBy("release_year", "genre_name").agg(F.count(F.lit(1)).alias("titles"))
    per_year = (
        joined.select("release_year", "movie_id").distinct()
        .groupBy("release_year").agg(F.count(F.lit(1)).alias("year_titles"))
    )
    return per_genre.join(per_year, "release_year").select(
        "release_year", "genre_name", "titles", safe_ratio("titles", "year_titles").alias("share")
    )


def country_growth(country_performance: DataFrame) -> DataFrame:
    """Year-over-year change of non-English, non-Portuguese titles per country."""
    cur = country_performance.select("release_year", "country_name", "non_us_pt_movies")
    prev = cur.select(
        (F.col("release_year") + 1).alias("p_year"),
        F.col("country_name").alias("p_country"),
        F.col("non_us_pt_movies").alias("prev_non_us_pt_movies"),
    )
    joined = cur.join(
        prev,
        (cur.release_year == prev.p_year) & cur.country_name.eqNullSafe(prev.p_country),
        "left",
    )
    return joined.select(
        "release_year",
        "country_name",
        "non_us_pt_movies",
        "prev_non_us_pt_movies",
        F.try_divide(
            (F.col("non_us_pt_movies") - F.col("prev_non_us_pt_movies")).cast("double"),
            F.col("prev_non_us_pt_movies").cast("double"),
        ).alias("growth"),
    )


def top_profit_per_year(financials: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable titles per release year (ties by id)."""
    dated = financials.where(F.col("release_date").isNotNull()).withColumn(
        "release_year", year_of("release_date")
    )
    top = top_per_group(dated, ["release_year"], [F.col("profit").desc(), F.col("movie_id").asc()], k=k)
    return top.select("release_year", "rank", "movie_id", "title", "profit", "roi")


def details_without_credits(movie_details: DataFrame, movie_credits: DataFrame) -> DataFrame:
    """Per run, titles whose details landed but whose credits did not land that run."""
    return (
        movie_details.select("ingest_date", F.col("id").alias("movie_id"), "title")
        .join(
            movie_credits.select("ingest_date", F.col("id").alias("movie_id")),
            ["ingest_date", "movie_id"],
            "left_anti",
        )
        .dropDuplicates(["ingest_date", "movie_id"])
    )


def unknown_genre_ids(movie_genres: DataFrame, list_entries: DataFrame, genre_list: DataFrame) -> DataFrame:
    """Genre ids used by the catalogue or the lists that the genre list does not define."""
    known = F.broadcast(genre_list.select(F.col("id").alias("genre_id")))
    catalogue = movie_genres.select(F.lit("catalogue").alias("source"), "genre_id", "movie_id")
    lists = list_entries.select(
        F.lit("lists").alias("source"), F.explode("genre_ids").alias("genre_id"), F.col("id").alias("movie_id")
    )
    unknown = catalogue.unionByName(lists).join(known, "genre_id", "left_anti")
    return unknown.groupBy("source", "genre_id").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("movie_id").alias("titles")
    )


def enrichment_candidates(movie_ids: DataFrame, export_date: dt.date, minimum: float = 10.0) -> DataFrame:
    """Distinct ids of one export whose (largest) popularity reaches ``minimum``.

    A missing popularity counts as 0, so an id without any value never qualifies.
    """
    return (
        export_rows(movie_ids, export_date)
        .groupBy(F.col("id").alias("movie_id"))
        .agg(F.max("popularity").alias("popularity"))
        .where(F.coalesce(F.col("popularity"), F.lit(0.0)) >= F.lit(minimum))
    )


def ranked(rows: DataFrame, partition: list[str], name: str = "rank") -> DataFrame:
    """Rank ids by popularity descending, ties by id ascending, without gaps."""
    return rank_within(rows, partition, [F.col("popularity").desc(), F.col("movie_id").asc()], name)
