"""Daily transform: staging views, eleven key checks, then the gated rebuild of the marts.

Staging views are never stored.  The checks run first and are written with the build;
a mart is rebuilt only when none of the models it reads (directly or through
``mart_movie_financials``) failed a check, otherwise it keeps its previous contents.
``mart_movie_financials`` is written before the marts that read it, and they read the
stored copy back rather than recomputing it.

All marts of a build are published in one release, with their checks, so dashboards never
see half a build and a crash leaves the old marts as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.plans import marts
from cinelake.plans.mart_checks import MART_CHECK_SCHEMA, observed_write
from cinelake.plans.quality import check_not_null, repeated_values
from cinelake.plans.staging import Staging
from cinelake.sources.releases import Store

# Models each mart reads; "mart_movie_financials" stands for its own inputs too.
MART_INPUTS = {
    "mart_movie_financials": ["stg_movies"],
    "mart_genre_performance": ["mart_movie_financials", "stg_movie_genres", "stg_genres"],
    "mart_company_performance": ["mart_movie_financials", "stg_movie_companies"],
    "mart_director_performance": ["stg_credits_crew", "mart_movie_financials", "stg_movies"],
    "mart_actor_performance": ["stg_movies", "stg_credits_cast"],
    "mart_demographics_by_genre": ["stg_credits_cast", "stg_movie_genres", "stg_genres"],
    "mart_country_performance": ["stg_movies", "stg_movie_countries"],
    "mart_release_seasonality": ["stg_movies"],
    "mart_runtime_evolution": ["stg_movies"],
    "mart_budget_over_time": ["stg_movies"],
    "mart_genre_by_decade": ["stg_movies", "stg_movie_genres", "stg_genres"],
    "mart_trending_now": ["stg_trending", "stg_popular", "stg_movie_genres", "stg_genres"],
}


def key_checks(staging: Staging) -> DataFrame:
    """The eleven checks: model, column_name, check, failures, passed.

    For ``unique`` the failures are the distinct values occurring more than once; for
    ``not_null`` they are the null rows.
    """
    def unique(df: DataFrame, model: str, column: str) -> DataFrame:
        # A global aggregate yields its one row also when nothing repeats.
        return repeated_values(df, model, column).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit("unique").alias("check"),
            F.col("failures").cast("bigint").alias("failures"),
        )

    uniques = unique(staging.movies, "stg_movies", "movie_id").unionByName(
        unique(staging.genres, "stg_genres", "genre_id")
    )
    not_null = check_not_null(staging).select(
        "model", "column_name", F.lit("not_null").alias("check"), F.col("null_rows").alias("failures")
    )
    return uniques.unionByName(not_null).withColumn("passed", F.col("failures") == 0)


def _depends_on_failed(mart: str, failed: set[str]) -> bool:
    for model in MART_INPUTS[mart]:
        if model in failed:
            return True
        if model == "mart_movie_financials" and _depends_on_failed(model, failed):
            return True
    return False


def transform_build(
    staging: Staging, out_dir: str, as_of: dt.date = marts.DEFAULT_AS_OF, parallel_writes: int = 4
) -> tuple[DataFrame, dict[str, bool]]:
    """Check the staging views, then write every mart whose inputs pass.

    ``out_dir`` is a store of releases; the checks are published with the marts, as
    ``checks``.  Returns the stored check table and, per mart, whether it was rebuilt.
    """
    spark, store = staging.tables.spark, Store(staging.tables.spark, out_dir)
    parts = {"checks": store.write("checks", key_checks(staging))}
    checks = spark.read.parquet(f"{store.root}/{parts['checks'][0]}")
    failed = {r["model"] for r in checks.where(~F.coalesce("passed", F.lit(False))).select("model").distinct().collect()}
    return checks, write_marts(staging, store, as_of, failed, parts, parallel_writes)


def write_marts(
    staging: Staging,
    store: Store,
    as_of: dt.date = marts.DEFAULT_AS_OF,
    failed: Collection[str] = (),
    parts: Mapping[str, Mapping[int, str]] | None = None,
    parallel_writes: int = 4,
) -> dict[str, bool]:
    """Write the marts that no failed model feeds, and publish them together with ``parts``.

    Every mart is checked as it is written: ``mart_checks`` tells its rows, null and repeated
    keys and impossible values.  A mart that isn't rebuilt keeps its contents and its check.
    Returns whether each mart was rebuilt.
    """
    spark, parts = staging.tables.spark, dict(parts or {})
    built: dict[str, bool] = {}
    found: list[tuple] = []

    def write(name: str, df: DataFrame) -> None:
        parts[name], result = observed_write(store, name, df)
        found.append(result)
        built[name] = True

    s = staging
    financials = None
    if not _depends_on_failed("mart_movie_financials", failed):
        write("mart_movie_financials", marts.mart_movie_financials(s.movies))
        financials = store.read(parts["mart_movie_financials"], marts.FINANCIAL_SCHEMA)

    plans = {
        "mart_genre_performance": lambda: marts.mart_genre_performance(
            financials, s.movie_genres, s.genres, ordered=False
        ),
        "mart_company_performance": lambda: marts.mart_company_performance(
            financials, s.movie_companies, ordered=False
        ),
        "mart_director_performance": lambda: marts.mart_director_performance(
            s.credits_crew, s.movies, financials=financials, ordered=False
        ),
        "mart_actor_performance": lambda: marts.mart_actor_performance(
            s.movies, s.credits_cast, as_of=as_of, ordered=False
        ),
        "mart_demographics_by_genre": lambda: marts.mart_demographics_by_genre(
            s.credits_cast, s.movie_genres, s.genres, ordered=False
        ),
        "mart_country_performance": lambda: marts.mart_country_performance(
            s.movies, s.movie_countries, ordered=False
        ),
        "mart_release_seasonality": lambda: marts.mart_release_seasonality(s.movies, ordered=False),
        "mart_runtime_evolution": lambda: marts.mart_runtime_evolution(s.movies, ordered=False),
        "mart_budget_over_time": lambda: marts.mart_budget_over_time(s.movies, ordered=False),
        "mart_genre_by_decade": lambda: marts.mart_genre_by_decade(
            s.movies, s.movie_genres, s.genres, ordered=False
        ),
        "mart_trending_now": lambda: marts.mart_trending_now(
            s.trending, s.popular, s.movie_genres, s.genres, ordered=False
        ),
    }
    built.setdefault("mart_movie_financials", False)
    todo = {}
    for name, plan in plans.items():
        if _depends_on_failed(name, failed):
            built[name] = False
        else:
            todo[name] = plan
    # The marts are independent of each other: submit them as concurrent Spark jobs so
    # small marts do not wait behind large ones.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        for future in [pool.submit(lambda n=name, p=plan: write(n, p())) for name, plan in todo.items()]:
            future.result()
    before = store.read(store.newest().tables.get("mart_checks", {}), MART_CHECK_SCHEMA)
    kept = before.where(~F.col("mart").isin([name for name, done in built.items() if done]))
    parts["mart_checks"] = store.write("mart_checks", kept.union(spark.createDataFrame(found, MART_CHECK_SCHEMA)).coalesce(1))
    store.publish(parts)
    return built
