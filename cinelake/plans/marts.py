"""The twelve analytic marts.

All joins are inner equi-joins on one key.  Counts named ``total_movies`` count joined
rows, not distinct titles, and companies, directors and actors are grouped by name, so
namesakes merge; these are the semantics the dashboards were built on.  The genre
dimension is the genre endpoint's own list (a couple of dozen rows that only grow when
the service adds a genre), so it is the one side joined by broadcast; every other join
is left to the optimizer, which broadcasts or sort-merges from runtime statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import decade_of, month_name_en, recent_cutoff, safe_ratio, year_of
from cinelake.operators.ranking import top_per_group
from cinelake.operators.union import tagged_union

DEFAULT_AS_OF = dt.date(2026, 7, 4)


def _ordered(df: DataFrame, ordered: bool, *order) -> DataFrame:
    """Sort a returned mart; stored marts keep no order, so builds skip the sort."""
    return df.orderBy(*order) if ordered else df


def genre_dimension(genres: DataFrame) -> DataFrame:
    """The genre list for a broadcast join: bounded by the genre service's vocabulary."""
    return F.broadcast(genres.select("genre_id", "genre_name"))


def movie_genre_names(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """(movie_id, genre_name) per listed genre; ids missing from the genre list drop."""
    return movie_genres.join(genre_dimension(genres), "genre_id").select("movie_id", "genre_name")


def financed_movies(movies: DataFrame) -> DataFrame:
    """Titles with budget and revenue above zero, with profit and ROI and the rating facts."""
    return movies.where((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "movie_id",
        "title",
        "release_date",
        "budget",
        "revenue",
        (F.col("revenue") - F.col("budget")).alias("profit"),
        safe_ratio(F.col("revenue") - F.col("budget"), "budget").alias("roi"),
        "vote_average",
        "vote_count",
        "popularity",
        "original_language",
        "runtime",
    )


FINANCIAL_COLUMNS = ["movie_id", "title", "release_date", "budget", "revenue", "profit", "roi"]
FINANCIAL_SCHEMA = "movie_id bigint, title string, release_date date, budget bigint, revenue bigint, profit bigint, roi double"


def mart_movie_financials(movies: DataFrame) -> DataFrame:
    """Profit and ROI (a ratio: 300 revenue on 100 budget gives 2) per financed title."""
    return financed_movies(movies).select(*FINANCIAL_COLUMNS)


def mart_genre_performance(
    financials: DataFrame, movie_genres: DataFrame, genres: DataFrame, ordered: bool = True
) -> DataFrame:
    """Average budget, revenue, profit and ROI per genre name (mean of per-title ratios)."""
    joined = financials.join(movie_genre_names(movie_genres, genres), "movie_id")
    result = joined.groupBy("genre_name").agg(
        F.count("movie_id").alias("total_movies"),
        F.avg("budget").alias("avg_budget"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("profit").alias("avg_profit"),
        F.avg("roi").alias("avg_roi"),
    )
    return _ordered(result, ordered, F.col("avg_roi").desc())


def mart_company_performance(
    financials: DataFrame, movie_companies: DataFrame, min_movies: int = 5, ordered: bool = True
) -> DataFrame:
    """Revenue and mean ROI per company name with at least ``min_movies`` joined rows."""
    joined = financials.join(movie_companies.select("movie_id", "company_name"), "movie_id")
    result = (
        joined.groupBy("company_name")
        .agg(
            F.count("movie_id").alias("total_movies"),
            F.sum("revenue").alias("total_revenue"),
            F.avg("roi").alias("avg_roi"),
        )
        .where(F.col("total_movies") >= min_movies)
    )
    return _ordered(result, ordered, F.col("avg_roi").desc())


def mart_director_performance(
    credits_crew: DataFrame,
    movies: DataFrame,
    financials: DataFrame | None = None,
    min_movies: int = 3,
    min_votes: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Rating, box office and mean ROI per director name over financed titles.

    ``min_votes`` optionally keeps only titles with strictly more votes, so that the
    rating average means something.  Without a stored ``financials`` table the financed
    rows are derived from ``movies`` and already carry the rating, so one join replaces
    the separate lookups of the financial and the staging row of each title.
    """
    if financials is None:
        rated = financed_movies(movies)
    else:
        rated = financials.join(movies.select("movie_id", "vote_average", "vote_count"), "movie_id")
    if min_votes is not None:
        rated = rated.where(F.col("vote_count") > min_votes)
    joined = credits_crew.select("movie_id", "crew_name").join(
        rated.select("movie_id", "vote_average", "revenue", "roi"), "movie_id"
    )
    result = (
        joined.groupBy(F.col("crew_name").alias("director_name"))
        .agg(
            F.count("movie_id").alias("total_movies"),
            F.avg("vote_average").alias("avg_rating"),
            F.sum("revenue").alias("total_box_office"),
            F.avg("roi").alias("avg_roi"),
        )
        .where(F.col("total_movies") >= min_movies)
    )
    return _ordered(result, ordered, F.col("avg_roi").desc())


def actor_counts(as_of: dt.date) -> list:
    """The three counts of the actor marts, over (title, cast credit) rows."""
    recent = (F.col("popularity") >= 50) & (F.col("release_date") >= recent_cutoff(as_of, 5))
    return [
        F.count("movie_id").alias("total_movies"),
        F.count(F.when(F.col("vote_average") >= 7.5, F.lit(1))).alias("highly_rated_movies"),
        F.count(F.when(recent, F.lit(1))).alias("popular_recent_movies"),
    ]


def well_voted_credits(movies: DataFrame, credits_cast: DataFrame, min_votes: int = 100) -> DataFrame:
    """Cast credits of titles with more than ``min_votes`` votes, with the title's facts."""
    voted = movies.where(F.col("vote_count") > min_votes).select(
        "movie_id", "vote_average", "popularity", "release_date"
    )
    return voted.join(credits_cast.select("movie_id", "actor_id", "actor_name", "gender"), "movie_id")


def mart_actor_performance(
    movies: DataFrame,
    credits_cast: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    min_movies: int = 3,
    ordered: bool = True,
) -> DataFrame:
    """Well-voted, highly rated and popular recent titles per actor name and gender label."""
    joined = well_voted_credits(movies, credits_cast)
    result = (
        joined.groupBy("actor_name", "gender")
        .agg(*actor_counts(as_of))
        .where(F.col("total_movies") >= min_movies)
    )
    return _ordered(result, ordered, F.col("popular_recent_movies").desc(), F.col("highly_rated_movies").desc())


def mart_demographics_by_genre(
    credits_cast: DataFrame, movie_genres: DataFrame, genres: DataFrame, ordered: bool = True
) -> DataFrame:
    """Cast credits per genre name and gender label.

    Both sides repeat ``movie_id``; credits are first counted per (title, gender), so the
    many-to-many join multiplies a few counts instead of every credit row.
    """
    per_title = credits_cast.groupBy("movie_id", "gender").agg(F.count("actor_id").alias("credits"))
    joined = per_title.join(movie_genre_names(movie_genres, genres), "movie_id")
    result = joined.groupBy("genre_name", "gender").agg(F.sum("credits").cast("bigint").alias("total_actors"))
    return _ordered(result, ordered, F.col("genre_name").asc(), F.col("total_actors").desc())


def mart_country_performance(movies: DataFrame, movie_countries: DataFrame, ordered: bool = True) -> DataFrame:
    """Titles per release year and production country, and those not in English or Portuguese."""
    dated = movies.where(F.col("release_date").isNotNull()).select(
        "movie_id", "release_date", "original_language"
    )
    joined = dated.join(movie_countries.select("movie_id", "country_name"), "movie_id")
    other_language = ~F.col("original_language").isin("en", "pt")
    result = joined.groupBy(year_of("release_date").alias("release_year"), "country_name").agg(
        F.count("movie_id").alias("total_movies"),
        F.sum(F.when(other_language, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("non_us_pt_movies"),
    )
    return _ordered(result, ordered, F.col("release_year").desc(), F.col("total_movies").desc())


def mart_release_seasonality(movies: DataFrame, min_votes: int | None = None, ordered: bool = True) -> DataFrame:
    """Titles and average revenue, popularity and rating per calendar month of release."""
    dated = movies.where(F.col("release_date").isNotNull())
    if min_votes is not None:
        dated = dated.where(F.col("vote_count") > min_votes)
    result = (
        dated.groupBy(F.month("release_date").cast("bigint").alias("release_month"))
        .agg(
            F.count(F.lit(1)).alias("total_movies"),
            F.avg("revenue").alias("avg_revenue"),
            F.avg("popularity").alias("avg_popularity"),
            F.avg("vote_average").alias("avg_rating"),
        )
        .select(
            "release_month",
            month_name_en("release_month").alias("month_name_en"),
            "total_movies",
            "avg_revenue",
            "avg_popularity",
            "avg_rating",
        )
    )
    return _ordered(result, ordered, "release_month")


def mart_runtime_evolution(movies: DataFrame, ordered: bool = True) -> DataFrame:
    """Average runtime per decade of release; zero and null runtimes drop."""
    result = (
        movies.where(F.col("release_date").isNotNull() & (F.col("runtime") > 0))
        .groupBy(decade_of("release_date").alias("decade"))
        .agg(F.avg("runtime").alias("avg_runtime_minutes"), F.count(F.lit(1)).alias("total_movies"))
    )
    return _ordered(result, ordered, F.col("decade").desc())


def mart_budget_over_time(movies: DataFrame, ordered: bool = True) -> DataFrame:
    """Average budget and revenue (zeros included) per decade, over titles with a budget."""
    result = (
        movies.where(F.col("release_date").isNotNull() & (F.col("budget") > 0))
        .groupBy(decade_of("release_date").alias("decade"))
        .agg(
            F.count(F.lit(1)).alias("total_movies"),
            F.avg("budget").alias("avg_budget"),
            F.avg("revenue").alias("avg_revenue"),
        )
    )
    return _ordered(result, ordered, F.col("decade").desc())


def mart_genre_by_decade(
    movies: DataFrame,
    movie_genres: DataFrame,
    genres: DataFrame,
    min_votes: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """The genre with the most distinct titles per decade; ties go to the lowest name."""
    dated = movies.where(F.col("release_date").isNotNull())
    if min_votes is not None:
        dated = dated.where(F.col("vote_count") > min_votes)
    joined = dated.select(
        "movie_id", decade_of("release_date").alias("decade"), "popularity", "vote_average"
    ).join(movie_genre_names(movie_genres, genres), "movie_id")
    per_genre = joined.groupBy("decade", "genre_name").agg(
        F.count_distinct("movie_id").alias("total_movies"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg("vote_average").alias("avg_rating"),
    )
    best = top_per_group(
        per_genre,
        ["decade"],
        [F.col("total_movies").desc(), F.col("genre_name").asc_nulls_last()],
        k=1,
        keep_rank=False,
    )
    result = best.select(
        "decade",
        F.col("genre_name").alias("top_genre"),
        "total_movies",
        "avg_popularity",
        "avg_rating",
    )
    return _ordered(result, ordered, F.col("decade").desc())


def mart_trending_now(
    trending: DataFrame,
    popular: DataFrame,
    movie_genres: DataFrame,
    genres: DataFrame,
    ordered: bool = True,
) -> DataFrame:
    """Every trending and popular entry, once per catalogue genre of its title.

    The two lists are stacked first and joined to the genre names once, instead of
    joining each list separately.  Titles not in the catalogue snapshot vanish.
    """
    cols = ["movie_id", "title", "popularity"]
    stacked = tagged_union({"Trending": trending.select(*cols), "Popular": popular.select(*cols)})
    joined = stacked.join(movie_genre_names(movie_genres, genres), "movie_id")
    result = joined.select("movie_id", "title", "popularity", "genre_name", "list_type")
    return _ordered(result, ordered, F.col("popularity").desc_nulls_last())
