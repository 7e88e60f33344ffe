"""Checks of the marts as they are stored: null keys, repeated keys, impossible values.

Rows, null keys and impossible values are counted while a mart is written, so they need no
scan of their own; repeated keys take one over the key columns alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cinelake.sources.releases import Store

MART_KEYS = {
    "mart_movie_financials": ["movie_id"],
    "mart_genre_performance": ["genre_name"],
    "mart_company_performance": ["company_name"],
    "mart_director_performance": ["director_name"],
    "mart_actor_performance": ["actor_name", "gender"],
    "mart_demographics_by_genre": ["genre_name", "gender"],
    "mart_country_performance": ["release_year", "country_name"],
    "mart_release_seasonality": ["release_month"],
    "mart_runtime_evolution": ["decade"],
    "mart_budget_over_time": ["decade"],
    "mart_genre_by_decade": ["decade"],
    "mart_trending_now": [],  # one row per list entry and genre: nothing is unique
}
FILLED = {"mart_trending_now": ["movie_id"]}
RATINGS = ("avg_rating",)
AMOUNTS = ("budget", "revenue", "avg_budget", "avg_revenue", "total_revenue", "total_box_office")

MART_CHECK_SCHEMA = "mart string, rows bigint, null_keys bigint, repeated_keys bigint, out_of_range bigint, passed boolean"


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def impossible(columns: list[str]) -> Column:
    """Whether a rating lies outside 0 to 10 or an amount below zero; nulls are possible."""
    wrong = [~F.col(c).between(0, 10) for c in RATINGS if c in columns] + [F.col(c) < 0 for c in AMOUNTS if c in columns]
    return _any([F.coalesce(w, F.lit(False)) for w in wrong])


def repeated_keys(mart: DataFrame, keys: list[str]) -> int:
    """Distinct keys without nulls that stand on more than one row."""
    if not keys:
        return 0
    return mart.dropna(subset=keys).groupBy(*keys).count().where("count > 1").count()


def observed_write(store: Store, name: str, mart: DataFrame) -> tuple[dict[int, str], tuple]:
    """Write a mart aside and check it on the way: where it lies, and its row of the report."""
    keys, seen = MART_KEYS[name], Observation(name)
    counts = {
        "rows": F.count(F.lit(1)),
        "null_keys": F.count_if(_any([F.col(k).isNull() for k in keys or FILLED[name]])),
        "out_of_range": F.count_if(impossible(mart.columns)),
    }
    parts = store.write(name, mart.observe(seen, *(c.alias(n) for n, c in counts.items())))
    rows, null_keys, out_of_range = (seen.get.get(n, 0) for n in counts)  # an empty plan observes nothing
    repeated = repeated_keys(store.read(parts, mart.schema), keys)
    return parts, (name, rows, null_keys, repeated, out_of_range, not (null_keys or repeated or out_of_range))


def stored_checks(store: Store) -> DataFrame:
    """The report on the marts last published: one row per mart."""
    return store.read(store.newest().tables.get("mart_checks", {}), MART_CHECK_SCHEMA)
