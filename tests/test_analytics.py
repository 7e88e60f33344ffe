"""Catalogue analytics on small hand-worked tables."""

from __future__ import annotations

import datetime as dt

from cinelake.plans import analytics


def test_titles_without_a_company_count_in_the_box_office(spark):
    day = dt.date(2020, 5, 1)
    titles = [(1, day, 60), (2, day, 40), (3, dt.date(2021, 5, 1), 10), (4, None, 99)]
    films = spark.createDataFrame(titles, "movie_id bigint, release_date date, revenue bigint")
    # Title 2 lists no company; company 7 is spelled differently in its second year.
    credited = [(1, 7, "Zed"), (1, 7, "Zed"), (1, 8, "Other"), (3, 7, "Abc"), (4, 8, "Aaa")]
    companies = spark.createDataFrame(credited, "movie_id bigint, company_id bigint, company_name string")
    got = analytics.studio_revenue_share_by_year(films, companies).orderBy("release_year", "company_id").collect()
    assert [tuple(r) for r in got] == [
        (2020, 7, "Abc", 60, 0.6), (2020, 8, "Other", 60, 0.6), (2021, 7, "Abc", 10, 1.0),
    ]


def test_titles_without_a_status_count_in_the_month_only(spark):
    august, may = dt.date(2026, 8, 9), dt.date(2027, 5, 1)
    titles = [(august, "Planned"), (august, None), (august, "Canceled"), (may, None), (dt.date(2026, 7, 4), "Planned")]
    movies = spark.createDataFrame(titles, "release_date date, status string")
    got = analytics.upcoming_release_calendar(movies, dt.date(2026, 7, 4)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 8, 1), 2, {"Planned": 1}), (dt.date(2027, 5, 1), 1, {})]
