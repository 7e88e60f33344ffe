"""Marts that follow new loads without being rebuilt.

A mart is stored as sums and counts of its groups, and read through a projection that turns
them into averages and drops small groups.  A load changes the groups by differences: what
a changed title added before is taken out, what it adds now is put in.  Sums are decimals,
so that taking out leaves exactly what was there without the title.

Marts of single rows are stored the same way, as distinct rows with their number.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from cinelake.functions import decade_of, month_name_en, recent_cutoff, year_of
from cinelake.operators.ranking import top_per_group
from cinelake.plans import marts
from cinelake.plans.mart_checks import MART_KEYS
from cinelake.plans.staging import Staging, resolve_run_date, snapshot
from cinelake.sources.releases import Store

EXACT = "decimal(38,18)"
ROW_BUCKETS = 16
DETAIL_FACTS = (
    "title", "release_date", "budget", "revenue", "runtime", "vote_average", "vote_count", "popularity",
    "original_language", "genres", "production_companies", "production_countries",
)
TITLES_SCHEMA = "movie_id bigint, mark bigint"
GENRES_SCHEMA = "id bigint, name string"


@dataclass(frozen=True)
class Tables:
    """Raw tables, or the part of them that a load concerns."""

    spark: SparkSession
    movie_details: DataFrame
    movie_credits: DataFrame
    genre_list: DataFrame
    list_entries: DataFrame


@dataclass(frozen=True)
class Mart:
    """How a mart follows from the staging views: rows, their group, what is summed, and the columns read."""

    rows: Callable[[Staging], DataFrame]
    keys: list[str]
    finish: Callable[[DataFrame, dt.date], DataFrame]
    sums: list[str] = field(default_factory=list)
    buckets: int = 1


def _average(column: str) -> Column:
    return F.try_divide(F.col(f"{column}_sum").cast("double"), F.col(f"{column}_n"))


def _total(column: str) -> Column:
    return F.when(F.col(f"{column}_n") > 0, F.col(f"{column}_sum").cast("bigint"))


def _columns(*columns: str | Column, least: int = 1) -> Callable[[DataFrame, dt.date], DataFrame]:
    return lambda stored, as_of: stored.withColumn("total_movies", F.col("n")).where(F.col("n") >= least).select(*columns)


def _each_row(*columns: str) -> Callable[[DataFrame, dt.date], DataFrame]:
    return lambda stored, as_of: stored.withColumn("n", F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))).select(*columns)


def _dated(s: Staging) -> DataFrame:
    return s.movies.where(F.col("release_date").isNotNull())


def _actor_rows(s: Staging) -> DataFrame:
    popular = F.when(F.col("popularity") >= 50, F.col("release_date"))  # counts while it is recent
    rated = F.when(F.col("vote_average") >= 7.5, 1).otherwise(0)
    return marts.well_voted_credits(s.movies, s.credits_cast).withColumns({"popular_release": popular, "highly_rated": rated})


def _actors(stored: DataFrame, as_of: dt.date) -> DataFrame:
    recent = F.when(F.col("popular_release") >= recent_cutoff(as_of, 5), F.col("n")).otherwise(0)
    by_name = stored.groupBy("actor_name", "gender").agg(
        F.sum("n").alias("total_movies"),
        F.sum("highly_rated_sum").cast("bigint").alias("highly_rated_movies"),
        F.sum(recent).alias("popular_recent_movies"),
    )
    return by_name.where("total_movies >= 3")


def _genre_credits(s: Staging) -> DataFrame:
    per_title = s.credits_cast.groupBy("movie_id", "gender").agg(F.count("actor_id").alias("credits"))
    return per_title.join(marts.movie_genre_names(s.movie_genres, s.genres), "movie_id")


def _genre_decades(s: Staging) -> DataFrame:
    """Titles by decade and genre; of a genre listed twice on a title, one row counts as the title."""
    rows = _dated(s).withColumn("decade", decade_of("release_date")).join(marts.movie_genre_names(s.movie_genres, s.genres), "movie_id")
    again = F.row_number().over(Window.partitionBy("movie_id", "decade", "genre_name").orderBy("movie_id"))
    return rows.withColumn("titles", F.when(again == 1, 1).otherwise(0))


def _top_genres(stored: DataFrame, as_of: dt.date) -> DataFrame:
    order = [F.col("titles_sum").desc(), F.col("genre_name").asc_nulls_last()]
    best = top_per_group(stored, ["decade"], order, k=1, keep_rank=False)
    return best.select(
        "decade", F.col("genre_name").alias("top_genre"), _total("titles").alias("total_movies"),
        _average("popularity").alias("avg_popularity"), _average("vote_average").alias("avg_rating"),
    )


def _financed(s: Staging, *others: DataFrame) -> DataFrame:
    return reduce(lambda rows, other: rows.join(other, "movie_id"), others, marts.financed_movies(s.movies))


def definitions() -> dict[str, Mart]:
    """The twelve marts by name."""

    def averages(**columns: str) -> list[Column]:
        return [_average(column).alias(name) for name, column in columns.items()]

    money = ["budget", "revenue"]
    listed = ["movie_id", "title", "popularity", "genre_name", "list_type"]
    other_language = F.when(~F.col("original_language").isin("en", "pt"), 1).otherwise(0)
    return {
        "mart_movie_financials": Mart(_financed, marts.FINANCIAL_COLUMNS, _each_row(*marts.FINANCIAL_COLUMNS), buckets=ROW_BUCKETS),
        "mart_genre_performance": Mart(
            lambda s: _financed(s, marts.movie_genre_names(s.movie_genres, s.genres)),
            ["genre_name"],
            _columns("genre_name", "total_movies", *averages(avg_budget="budget", avg_revenue="revenue", avg_profit="profit", avg_roi="roi")),
            [*money, "profit", "roi"],
        ),
        "mart_company_performance": Mart(
            lambda s: _financed(s, s.movie_companies.select("movie_id", "company_name")),
            ["company_name"],
            _columns("company_name", "total_movies", _total("revenue").alias("total_revenue"), *averages(avg_roi="roi"), least=5),
            ["revenue", "roi"],
        ),
        "mart_director_performance": Mart(
            lambda s: _financed(s, s.credits_crew.select("movie_id", F.col("crew_name").alias("director_name"))),
            ["director_name"],
            _columns(
                "director_name", "total_movies", *averages(avg_rating="vote_average"),
                _total("revenue").alias("total_box_office"), *averages(avg_roi="roi"), least=3,
            ),
            ["vote_average", "revenue", "roi"],
        ),
        "mart_actor_performance": Mart(_actor_rows, ["actor_name", "gender", "popular_release"], _actors, ["highly_rated"]),
        "mart_demographics_by_genre": Mart(
            _genre_credits, ["genre_name", "gender"], _columns("genre_name", "gender", _total("credits").alias("total_actors")), ["credits"]
        ),
        "mart_country_performance": Mart(
            lambda s: _dated(s).join(s.movie_countries.select("movie_id", "country_name"), "movie_id").withColumns(
                {"release_year": year_of("release_date"), "other_language": other_language}
            ),
            ["release_year", "country_name"],
            _columns("release_year", "country_name", "total_movies", _total("other_language").alias("non_us_pt_movies")),
            ["other_language"],
        ),
        "mart_release_seasonality": Mart(
            lambda s: _dated(s).withColumn("release_month", F.month("release_date").cast("bigint")),
            ["release_month"],
            _columns(
                "release_month", month_name_en("release_month").alias("month_name_en"), "total_movies",
                *averages(avg_revenue="revenue", avg_popularity="popularity", avg_rating="vote_average"),
            ),
            ["revenue", "popularity", "vote_average"],
        ),
        "mart_runtime_evolution": Mart(
            lambda s: _dated(s).where("runtime > 0").withColumn("decade", decade_of("release_date")),
            ["decade"],
            _columns("decade", *averages(avg_runtime_minutes="runtime"), "total_movies"),
            ["runtime"],
        ),
        "mart_budget_over_time": Mart(
            lambda s: _dated(s).where("budget > 0").withColumn("decade", decade_of("release_date")),
            ["decade"],
            _columns("decade", "total_movies", *averages(avg_budget="budget", avg_revenue="revenue")),
            money,
        ),
        "mart_genre_by_decade": Mart(_genre_decades, ["decade", "genre_name"], _top_genres, ["titles", "popularity", "vote_average"]),
        "mart_trending_now": Mart(
            lambda s: marts.mart_trending_now(s.trending, s.popular, s.movie_genres, s.genres, ordered=False),
            listed,
            _each_row(*listed),
            buckets=ROW_BUCKETS,
        ),
    }


def _grouped(rows: DataFrame, mart: Mart, sign: int) -> DataFrame:
    """What rows add to the groups of a mart, or take out of them."""
    measures = [F.count(F.lit(1)).alias("n")]
    for c in mart.sums:
        measures += [F.coalesce(F.sum(F.col(c).cast(EXACT)), F.lit(0).cast(EXACT)).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n")]
    grouped = rows.groupBy(*mart.keys).agg(*measures)
    return grouped if sign > 0 else grouped.select(*mart.keys, *((-F.col(c)).alias(c) for c in grouped.columns[len(mart.keys) :]))


def _added_up(mart: Mart) -> Callable[[DataFrame], DataFrame]:
    def added_up(groups: DataFrame) -> DataFrame:
        sums = [F.sum(c).cast(groups.schema[c].dataType).alias(c) for c in groups.columns[len(mart.keys) :]]
        return groups.groupBy(*mart.keys).agg(*sums).where("n != 0")

    return added_up


def title_marks(tables: Tables, run_date: dt.date) -> DataFrame:
    """A hash of all that the marts read of each title of a run."""
    details = snapshot(tables.movie_details, run_date).select("id", F.xxhash64(*DETAIL_FACTS).alias("mark"))
    credits = snapshot(tables.movie_credits, run_date).select("id", F.xxhash64("cast", "crew", F.lit("credits")).alias("mark"))
    marks = details.union(credits).groupBy(F.col("id").cast("bigint").alias("movie_id"))
    return marks.agg(F.sum(F.col("mark") % (1 << 40)).alias("mark"))


def _part(tables: Tables, run_date: dt.date, genres: DataFrame, ids: DataFrame, entries: DataFrame) -> Staging:
    """The staging views of some titles only."""

    def only(rows: DataFrame) -> DataFrame:
        return rows.join(ids, rows["id"].eqNullSafe(ids["movie_id"]), "left_semi")

    details, credits = (only(snapshot(t, run_date)) for t in (tables.movie_details, tables.movie_credits))
    return Staging(Tables(tables.spark, details, credits, genres, only(entries)), run_date)


def update_marts(tables: Tables, root: str, run_date: dt.date | None = None, parallel: int = 4) -> Store:
    """Bring the marts under ``root`` up to date with the run ``run_date`` and all list days.

    Titles count if their facts differ between the run that the marts show and the new one,
    or if only one of them has the title; entries of new list days count for all titles.  A
    changed genre list concerns every title.  The first call builds the marts from nothing,
    and a repeated one changes nothing.  All marts are published together.
    """
    store = Store(tables.spark, root)
    last, run_date = store.newest(), resolve_run_date(tables.movie_details, run_date)
    shown = dt.date.fromisoformat(last.notes["run"]) if "run" in last.notes else None
    days = [r[0] for r in tables.list_entries.select("ingest_date").distinct().collect()]
    new_days = [day for day in days if f"lists {day}" not in last.notes]
    old_genres = store.read(last.tables.get("genres", {}), GENRES_SCHEMA)
    genres = tables.genre_list.select(F.col("id").cast("bigint"), "name")
    renamed = bool(old_genres.exceptAll(genres).take(1) or genres.exceptAll(old_genres).take(1))
    if shown == run_date and not new_days and not renamed:
        return store

    parts, notes = {"genres": store.write("genres", genres)}, {"run": str(run_date)} | {f"lists {day}": "loaded" for day in new_days}
    parts["titles"] = last.tables["titles"] if shown == run_date else store.write("titles", title_marks(tables, run_date))
    old = store.read(last.tables.get("titles", {}), TITLES_SCHEMA).toDF("old_id", "old_mark")
    both = old.join(store.read(parts["titles"], TITLES_SCHEMA), F.col("old_id").eqNullSafe(F.col("movie_id")), "full_outer")
    differs = ~F.col("old_mark").eqNullSafe(F.col("mark")) | F.lit(renamed)
    ids = both.where(differs).select(F.coalesce("movie_id", "old_id").alias("movie_id"))
    ids = store.read(store.write("changed", ids), "movie_id bigint")

    entries = tables.list_entries
    is_new = F.col("ingest_date").isin(new_days)
    turned = []  # (staging views, whether their rows come or go)
    if ids.take(1):
        turned.append((_part(tables, run_date, genres, ids, entries), 1))
        if shown:
            turned.append((_part(tables, shown, old_genres, ids, entries.where(~is_new)), -1))
    others = entries.where(is_new).join(ids, entries["id"].eqNullSafe(ids["movie_id"]), "left_anti")
    fresh = Staging(Tables(tables.spark, tables.movie_details, tables.movie_credits, genres, others), run_date)

    def update(name: str, mart: Mart) -> None:
        views = [*turned, (fresh, 1)] if name == "mart_trending_now" else turned
        if views:
            changes = reduce(DataFrame.unionByName, (_grouped(mart.rows(s), mart, sign) for s, sign in views))
            parts[name] = store.merge(name, changes, mart.keys[:1], _added_up(mart), mart.buckets)
            notes[f"columns of {name}"] = changes.schema.json()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for done in [pool.submit(update, name, mart) for name, mart in definitions().items()]:
            done.result()
    store.publish(parts, notes)
    return store


def read_marts(store: Store, as_of: dt.date = marts.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All marts as last published, with the columns that a full build gives them."""
    last, found = store.newest(), {}
    for name, mart in definitions().items():
        schema = StructType.fromJson(json.loads(last.notes[f"columns of {name}"]))
        found[name] = mart.finish(store.read(last.tables.get(name, {}), schema), as_of)
    return found


def long_form(name: str, mart: DataFrame) -> DataFrame:
    """A mart as one row per row and column: mart, key_1, key_2, column_name, number, text."""
    keys = MART_KEYS[name] or ["movie_id", "genre_name"]
    values = []
    for f in mart.schema.fields:
        if f.name not in keys:
            number = isinstance(f.dataType, NumericType)
            empty = F.lit(None)
            value = F.col(f.name)
            columns = (value if number else empty).cast("double").alias("number"), (empty if number else value).cast("string").alias("text")
            values.append(F.struct(F.lit(f.name).alias("column_name"), *columns))
    key = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
    return mart.select(F.lit(name).alias("mart"), key[0].alias("key_1"), key[1].alias("key_2"), F.inline(F.array(*values)))
