"""Ready-to-run jobs: each function takes a session and a catalogue folder.

Each reads the raw tables of ``base_dir`` (see :mod:`cinelake.catalog`) with the default
parameters (run date = newest enrichment run) and returns the job's DataFrame.  They
are thin: the logic lives in :mod:`cinelake.plans` and takes DataFrames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.catalog import RawTables
from cinelake.config import new_work_dir
from cinelake.plans import analytics, approx, build, exports, follow_up, graphs, history, incremental, learning, lists, marts, popularity, profile, quality, similar, upkeep
from cinelake.plans.mart_checks import stored_checks
from cinelake.plans.staging import Staging, latest_date
from cinelake.sources import loads
from cinelake.sources.releases import Store


def _staging(spark: SparkSession, base_dir: str) -> Staging:
    return Staging.of(RawTables(spark, base_dir))


# Staging views


def stg_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staging(spark, base_dir).movies


def stg_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return Staging(RawTables(spark, base_dir), None).genres


def stg_movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staging(spark, base_dir).movie_genres


def stg_movie_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staging(spark, base_dir).movie_companies


def stg_movie_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staging(spark, base_dir).movie_countries


def stg_credits_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staging(spark, base_dir).credits_cast


def stg_credits_crew(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staging(spark, base_dir).credits_crew


def stg_trending(spark: SparkSession, base_dir: str) -> DataFrame:
    return Staging(RawTables(spark, base_dir), None).trending


def stg_popular(spark: SparkSession, base_dir: str) -> DataFrame:
    return Staging(RawTables(spark, base_dir), None).popular


# Marts


def mart_movie_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_movie_financials(_staging(spark, base_dir).movies)


def mart_genre_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_genre_performance(marts.mart_movie_financials(s.movies), s.movie_genres, s.genres)


def mart_company_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_company_performance(marts.mart_movie_financials(s.movies), s.movie_companies)


def mart_director_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_director_performance(s.credits_crew, s.movies)


def mart_actor_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_actor_performance(s.movies, s.credits_cast)


def mart_demographics_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_demographics_by_genre(s.credits_cast, s.movie_genres, s.genres)


def mart_country_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_country_performance(s.movies, s.movie_countries)


def mart_release_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_release_seasonality(_staging(spark, base_dir).movies)


def mart_runtime_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_runtime_evolution(_staging(spark, base_dir).movies)


def mart_budget_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_budget_over_time(_staging(spark, base_dir).movies)


def mart_genre_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_genre_by_decade(s.movies, s.movie_genres, s.genres)


def mart_trending_now(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_trending_now(s.trending, s.popular, s.movie_genres, s.genres)


# Checks and the daily build


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_not_null(_staging(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return quality.check_unique(s.tables.movie_details, s.tables.genre_list, [s.run_date])


def check_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_range(_staging(spark, base_dir).movies)


def details_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    stored, _ = quality.quarantine_details(s.details_snapshot, new_work_dir(spark, "quarantine"))
    return stored


def transform_build(spark: SparkSession, base_dir: str) -> DataFrame:
    checks, _ = build.transform_build(_staging(spark, base_dir), new_work_dir(spark, "build"))
    return checks


def mart_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the twelve marts and report their defects as they are stored."""
    store = Store(spark, new_work_dir(spark, "marts"))
    build.write_marts(_staging(spark, base_dir), store)
    return stored_checks(store)


def incremental_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marts as of the last run but one, brought up to date with the newest run and list days."""
    raw, root = RawTables(spark, base_dir), new_work_dir(spark, "incremental")
    run_date = latest_date(raw.movie_details)
    before = F.col("ingest_date") < F.lit(run_date)
    earlier = [t.where(before) for t in (raw.movie_details, raw.movie_credits)]
    if earlier[0].take(1):
        incremental.update_marts(incremental.Tables(spark, *earlier, raw.genre_list, raw.list_entries.where(before)), root)
    store = incremental.update_marts(raw, root)
    return reduce(DataFrame.unionByName, (incremental.long_form(n, m) for n, m in incremental.read_marts(store).items()))


# Catalogue analytics


def genre_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.genre_cooccurrence(s.movie_genres, s.genres)


def person_filmography(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.person_filmography(s.movies, s.credits_cast, s.credits_crew)


def namesake_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.namesake_people(RawTables(spark, base_dir).movie_credits)


def director_actor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.director_actor_pairs(s.credits_crew, s.credits_cast)


def cast_gender_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.cast_gender_share_by_year(s.movies, s.credits_cast)


def language_share_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.language_share_by_decade(_staging(spark, base_dir).movies)


def roi_percentiles_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.roi_percentiles_by_genre(marts.mart_movie_financials(s.movies), s.movie_genres, s.genres)


def roi_by_budget_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.roi_by_budget_band(marts.mart_movie_financials(_staging(spark, base_dir).movies))


def studio_revenue_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.studio_revenue_share_by_year(marts.mart_movie_financials(s.movies), s.movie_companies)


def upcoming_release_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.upcoming_release_calendar(_staging(spark, base_dir).movies)


def popularity_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.popularity_drift(s.details_snapshot, s.tables.movie_ids, s.run_date)


def actor_performance_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.actor_performance_by_id(s.movies, s.credits_cast)


def genre_trend_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.genre_trend_by_year(s.movies, s.movie_genres, s.genres)


def director_performance_min_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_director_performance(s.credits_crew, s.movies, min_votes=100)


def seasonality_min_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_release_seasonality(_staging(spark, base_dir).movies, min_votes=100)


def genre_by_decade_min_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return marts.mart_genre_by_decade(s.movies, s.movie_genres, s.genres, min_votes=100)


def country_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.country_growth(marts.mart_country_performance(s.movies, s.movie_countries, ordered=False))


def top_profit_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_profit_per_year(marts.mart_movie_financials(_staging(spark, base_dir).movies))


def details_without_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RawTables(spark, base_dir)
    return analytics.details_without_credits(t.movie_details, t.movie_credits)


def unknown_genre_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return analytics.unknown_genre_ids(s.movie_genres, s.tables.list_entries, s.tables.genre_list)


def enrichment_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RawTables(spark, base_dir)
    return analytics.enrichment_candidates(t.movie_ids, t.newest_export())


# List analytics


def list_daily_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return lists.list_daily_top(RawTables(spark, base_dir).list_entries)


def list_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return lists.list_rank_changes(RawTables(spark, base_dir).list_entries)


def list_genre_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RawTables(spark, base_dir)
    return lists.list_genre_mix_daily(t.list_entries, Staging(t, None).genres)


def list_catalogue_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return lists.list_catalogue_coverage(s.tables.list_entries, s.movies)


def list_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return lists.list_duplicate_report(RawTables(spark, base_dir).list_entries)


def list_overlap_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return lists.list_overlap_daily(RawTables(spark, base_dir).list_entries)


def list_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return lists.list_reach(RawTables(spark, base_dir).list_entries, new_work_dir(spark, "reach"))


def trending_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return lists.trending_streaks(RawTables(spark, base_dir).list_entries)


def trending_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return lists.trending_latest(s.trending, s.popular, s.movie_genres, s.genres)


# Exports and history


def export_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.export_completeness(RawTables(spark, base_dir).movie_ids)


def details_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.details_history_versions(RawTables(spark, base_dir).movie_details)


def changed_key_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    details = RawTables(spark, base_dir).movie_details
    return history.changed_key_upsert(details, new_work_dir(spark, "catalogue"))


# Approximate summaries


def approx_distinct_cast_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return approx.approx_distinct_cast_by_genre(s.credits_cast, s.movie_genres, s.genres)


def approx_distinct_export_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_export_ids(RawTables(spark, base_dir).movie_ids)


def approx_popularity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_popularity_quantiles(RawTables(spark, base_dir).movie_ids)


def approx_list_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_list_heavy_hitters(RawTables(spark, base_dir).list_entries)


def title_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.title_near_duplicates(_staging(spark, base_dir).movies)


# Networks


def actor_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graphs.actor_components(_staging(spark, base_dir).credits_cast)


def company_coproduction_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graphs.company_coproduction_components(_staging(spark, base_dir).movie_companies)


def person_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return graphs.person_pagerank(s.credits_cast, s.credits_crew)


# Learned models


def revenue_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return learning.revenue_regression(s.movies, s.details_snapshot)


def hit_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return learning.hit_classifier(s.movies, s.details_snapshot)


def list_popularity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.list_popularity_forecast(RawTables(spark, base_dir).list_entries)


def idempotent_daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every list day twice into a reloadable table; the second load changes nothing."""
    entries = RawTables(spark, base_dir).list_entries
    table = f"{new_work_dir(spark, 'reloadable')}/raw_lists"
    loads.idempotent_daily_load(entries, table)
    loaded = loads.idempotent_daily_load(entries, table)
    return loaded.select("list_type", "ingest_date", "page", F.col("id").alias("movie_id"), "popularity", "fetched_at")


# Follow-up reports


def enrichment_failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RawTables(spark, base_dir)
    return follow_up.enrichment_failure_report(t.enrichment_requests, t.movie_details, t.movie_credits)


def in_theaters_now(spark: SparkSession, base_dir: str) -> DataFrame:
    return follow_up.in_theaters_now(RawTables(spark, base_dir).list_entries, _staging(spark, base_dir).movies)


# Catalogue upkeep


def hot_fields_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RawTables(spark, base_dir)
    return upkeep.hot_fields_refresh(t.movie_details, t.list_entries, new_work_dir(spark, "refreshed"))


def withdrawn_titles_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RawTables(spark, base_dir)
    return upkeep.withdrawn_titles_removal(t.movie_details, t.movie_ids, new_work_dir(spark, "withdrawn"))


def staging_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.staging_profile(_staging(spark, base_dir))


def popularity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every export, enrichment run and list day into a new store, and read the series."""
    t, store = RawTables(spark, base_dir), Store(spark, new_work_dir(spark, "popularity"))
    popularity.load_sightings(store, "export", t.movie_ids, "export_date")
    popularity.load_sightings(store, "details", t.movie_details, "ingest_date")
    popularity.load_sightings(store, "list", t.list_entries, "ingest_date", F.col("fetched_at"))
    return popularity.popularity_history(store)


def similar_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return similar.similar_titles(s.details_snapshot, s.credits_snapshot, new_work_dir(spark, "similar"))
