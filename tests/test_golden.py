"""A hand-worked catalogue of seven titles and the marts' expected rows.

All names and numbers are made up for the test.  The expected rows were worked out by
hand from the mart definitions (as_of 2026-07-04).
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cinelake.functions import parse_iso_date
from cinelake.plans import analytics, lists, marts
from cinelake.plans.staging import (
    stg_credits_cast,
    stg_credits_crew,
    stg_genres,
    stg_movie_countries,
    stg_movie_genres,
    stg_movies,
    stg_popular,
    stg_trending,
)

DETAILS_DDL = (
    "id bigint, title string, original_title string, original_language string, release_date string, "
    "budget bigint, revenue bigint, runtime bigint, vote_average double, vote_count bigint, popularity double, "
    "status string, genres array<struct<id: bigint, name: string>>, "
    "production_companies array<struct<id: bigint, name: string, origin_country: string>>, "
    "production_countries array<struct<iso_3166_1: string, name: string>>, ingest_date date"
)
CREDITS_DDL = (
    "id bigint, cast array<struct<id: bigint, name: string, gender: bigint, character: string, order: bigint>>, "
    "crew array<struct<id: bigint, name: string, gender: bigint, job: string, department: string>>, ingest_date date"
)
LIST_DDL = (
    "list_type string, ingest_date date, page bigint, id bigint, title string, popularity double, "
    "vote_average double, vote_count bigint, release_date string"
)
RUN = dt.date(2026, 7, 1)


def _g(*ids):
    return [(i, None) for i in ids]


def _c(*names):
    return [(i, n, "XX") for i, n in enumerate(names)]


def _k(*codes):
    return [(c, c) for c in codes]


@pytest.fixture(scope="module")
def golden(spark):
    acme, tiny = (1, "Acme", "US"), (2, "Tiny", "US")
    details = spark.createDataFrame(
        [
            (1, "A", "A", "en", "1994-07-01", 100, 300, 120, 7.5, 101, 50.0, "Released", _g(28, 18), [acme], _k("US"), RUN),
            (2, "B", "B", "pt", "1999-07-15", 300, 100, 90, 6.0, 200, 20.0, "Released", _g(18), [acme], _k("BR", "US"), RUN),
            (3, "C", "C", "fr", "2021-07-04", 50, 200, 100, 8.0, 500, 50.0, "Released", _g(28), [acme], _k("FR"), RUN),
            (4, "D", "D", None, "2021-07-03", 200, 400, 0, 7.0, 100, 90.0, "Released", _g(18), [acme], _k("FR"), RUN),
            (5, "E", "E", "ja", "", 10, 20, 80, 5.0, 300, 60.0, "Released", [], [acme, tiny], [], RUN),
            (6, "F", "F", "en", "2000-01-31", 0, 500, 110, 9.0, 1000, 10.0, "Released", _g(28, 99), [tiny], _k("US"), RUN),
            (7, "G", "G", "en", "2009-12-31", 40, 0, None, 4.0, 5, 11.0, "Released", _g(35), None, _k("US"), RUN),
        ],
        DETAILS_DDL,
    )

    def cast(*people):
        return [(i, n, g, "Role", o) for o, (i, n, g) in enumerate(people)]

    def crew(*people):
        return [(i, n, g, j, "Dept") for i, n, g, j in people]

    credits = spark.createDataFrame(
        [
            (1, cast((1, "Ana", 1), (2, "Bo", 2)), crew((7, "Dee", 1, "Director"), (8, "Eli", 2, "Producer")), RUN),
            (2, cast((1, "Ana", 1), (2, "Bo", 2)), crew((7, "Dee", 1, "Director")), RUN),
            (3, cast((1, "Ana", 1), (9, "Ana", 1), (3, "Cy", 3)), crew((7, "Dee", 1, "Director")), RUN),
            (4, cast((1, "Ana", 1), (2, "Bo", 2)), crew((8, "Eli", 2, "Director")), RUN),
            (6, cast((4, "Di", 0)), crew((7, "Dee", 1, "Director")), RUN),
        ],
        CREDITS_DDL,
    )
    genre_list = spark.createDataFrame([(28, "Ação"), (18, "Drama"), (35, "Comedy")], "id bigint, name string")
    d1, d2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    lists = spark.createDataFrame(
        [
            ("trending", d1, 1, 1, "A", 70.0, 7.0, 10, ""),
            ("trending", d1, 1, 42, "Z", 99.0, 7.0, 10, ""),
            ("trending", d2, 1, 1, "A", 80.0, 7.0, 10, ""),
            ("popular", d1, 1, 2, "B", 30.0, 6.0, 10, ""),
        ],
        LIST_DDL,
    )
    movies = stg_movies(details)
    return {
        "movies": movies,
        "financials": marts.mart_movie_financials(movies),
        "genres": stg_genres(genre_list),
        "movie_genres": stg_movie_genres(details),
        "countries": stg_movie_countries(details),
        "companies": details.select(F.col("id").alias("movie_id"), F.inline("production_companies")).select(
            "movie_id", F.col("name").alias("company_name")
        ),
        "cast": stg_credits_cast(credits),
        "crew": stg_credits_crew(credits),
        "trending": stg_trending(lists),
        "popular": stg_popular(lists),
    }


def _rows(df, cols=None):
    out = []
    for r in df.collect():
        vals = tuple(r[c] for c in (cols or df.columns))
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in vals))
    return sorted(out, key=str)


def _same(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(sorted(got, key=str), sorted(expected, key=str)):
        for a, b in zip(g, e):
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-8), (g, e)
            else:
                assert a == b, (g, e)


def test_financials(golden):
    got = _rows(golden["financials"], ["movie_id", "profit", "roi"])
    _same(got, [(1, 200, 2.0), (2, -200, -0.666666667), (3, 150, 3.0), (4, 200, 1.0), (5, 10, 1.0)])


def test_genre_performance(golden):
    g = golden
    got = _rows(marts.mart_genre_performance(g["financials"], g["movie_genres"], g["genres"]))
    _same(got, [("Action", 2, 75.0, 250.0, 175.0, 2.5), ("Drama", 3, 200.0, 266.666666667, 66.666666667, 0.777777778)])


def test_company_performance(golden):
    got = _rows(marts.mart_company_performance(golden["financials"], golden["companies"]))
    _same(got, [("Acme", 5, 1020, 1.266666667)])


def test_director_performance(golden):
    got = _rows(marts.mart_director_performance(golden["crew"], golden["movies"]))
    _same(got, [("Dee", 3, 7.166666667, 600, 1.444444444)])
    stored = _rows(marts.mart_director_performance(golden["crew"], golden["movies"], financials=golden["financials"]))
    assert stored == got


def test_actor_performance(golden):
    got = _rows(marts.mart_actor_performance(golden["movies"], golden["cast"]))
    _same(got, [("Ana", "Female", 4, 3, 2)])


def test_demographics(golden):
    g = golden
    got = _rows(marts.mart_demographics_by_genre(g["cast"], g["movie_genres"], g["genres"]))
    _same(got, [("Action", "Female", 3), ("Action", "Male", 1), ("Action", "Non-Binary", 1), ("Action", "Unknown", 1),
                ("Drama", "Female", 3), ("Drama", "Male", 3)])


def test_country_performance(golden):
    got = _rows(marts.mart_country_performance(golden["movies"], golden["countries"]))
    _same(got, [(2021, "FR", 2, 1), (2009, "US", 1, 0), (2000, "US", 1, 0), (1999, "BR", 1, 0), (1999, "US", 1, 0),
                (1994, "US", 1, 0)])


def test_seasonality(golden):
    got = _rows(marts.mart_release_seasonality(golden["movies"]))
    _same(got, [(1, "January", 1, 500.0, 10.0, 9.0), (7, "July", 4, 250.0, 52.5, 7.125), (12, "December", 1, 0.0, 11.0, 4.0)])


def test_runtime_and_budget(golden):
    _same(_rows(marts.mart_runtime_evolution(golden["movies"])), [(2020, 100.0, 1), (2000, 110.0, 1), (1990, 105.0, 2)])
    _same(_rows(marts.mart_budget_over_time(golden["movies"])), [(2020, 2, 125.0, 300.0), (2000, 1, 40.0, 0.0), (1990, 2, 200.0, 200.0)])


def test_genre_by_decade(golden):
    g = golden
    got = _rows(marts.mart_genre_by_decade(g["movies"], g["movie_genres"], g["genres"]))
    _same(got, [(2020, "Action", 1, 50.0, 8.0), (2000, "Action", 1, 10.0, 9.0), (1990, "Drama", 2, 35.0, 6.75)])


def test_trending_now(golden):
    g = golden
    got = _rows(marts.mart_trending_now(g["trending"], g["popular"], g["movie_genres"], g["genres"]))
    _same(got, [(1, "A", 80.0, "Action", "Trending"), (1, "A", 80.0, "Drama", "Trending"), (1, "A", 70.0, "Action", "Trending"),
                (1, "A", 70.0, "Drama", "Trending"), (2, "B", 30.0, "Drama", "Popular")])


def test_bad_release_date_fails(spark):
    # Made-up row with a year-only date, which must stop the job.
    bad = spark.createDataFrame([(1, "1999")], "id bigint, release_date string")
    with pytest.raises(Exception):
        bad.select(parse_iso_date("release_date")).collect()


@pytest.mark.parametrize("name", ["mart_genre_performance", "mart_trending_now", "mart_demographics_by_genre", "stg_credits_cast"])
def test_plans_have_no_cartesian_product_or_python(spark, sf001, name):
    from cinelake import runs

    plan = getattr(runs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_trending_latest_keeps_each_list_to_its_newest_day(golden):
    rows = lists.trending_latest(golden["trending"], golden["popular"], golden["movie_genres"], golden["genres"]).collect()
    assert {tuple(r) for r in rows} == {
        (1, "A", 80.0, "Action", "Trending"), (1, "A", 80.0, "Drama", "Trending"), (2, "B", 30.0, "Drama", "Popular"),
    }


def test_directors_of_titles_with_enough_votes(golden):
    (row,) = marts.mart_director_performance(golden["crew"], golden["movies"], min_movies=2, min_votes=150).collect()
    assert tuple(row)[:4] == ("Dee", 2, 7.0, 300) and math.isclose(row["avg_roi"], (-2 / 3 + 3) / 2)


def test_country_growth_compares_with_the_year_before(spark):
    years = [(2020, "FR", 9, 2), (2021, "FR", 9, 3), (2023, "FR", 9, 5), (2021, "BR", 9, 0), (2022, "BR", 9, 4)]
    frame = spark.createDataFrame(years, "release_year bigint, country_name string, total_movies bigint, non_us_pt_movies bigint")
    assert {tuple(r) for r in analytics.country_growth(frame).collect()} == {
        (2020, "FR", 2, None, None), (2021, "FR", 3, 2, 0.5), (2023, "FR", 5, None, None),
        (2021, "BR", 0, None, None), (2022, "BR", 4, 0, None),
    }
