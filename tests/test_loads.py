"""Load jobs on small made-up list pages: paging limits, append versus reload, restart."""

from __future__ import annotations

import datetime as dt
import os

KEYS = ["list_type", "ingest_date", "fetch"]
RESULT = "struct<id: bigint, title: string, popularity: double, fetched_at: timestamp_ntz>"


def _pages(spark, total_pages, served_pages, day=dt.date(2026, 7, 1), list_type="trending"):
    # Made-up endpoint: every page holds two entries; ``total_pages`` is what it reports.
    rows = []
    for p in range(1, served_pages + 1):
        results = [(p * 100 + i, f"T{p}-{i}", float(1000 - p * 10 - i), dt.datetime(2026, 7, 1, 6, 0)) for i in range(2)]
        rows.append((list_type, day, "f1", p, results, total_pages))
    return spark.createDataFrame(
        rows, f"list_type string, ingest_date date, fetch string, page bigint, results array<{RESULT}>, total_pages bigint"
    )


def _server(pages, asked):
    def fetch_pages(requests):
        asked.append(requests)
        return requests.join(pages, KEYS + ["page"]).select(*KEYS, "page", "results", "total_pages")

    return fetch_pages


def _list_rows(spark, hour):
    # Made-up list day fetched at ``hour``, with one row appended twice.
    t = dt.datetime(2026, 7, 1, hour, 0)
    base = [("trending", dt.date(2026, 7, 1), 1, 1, "A", 9.0, t), ("trending", dt.date(2026, 7, 1), 1, 2, "B", 8.0, t)]
    return spark.createDataFrame(base + base[:1], "list_type string, ingest_date date, page bigint, id bigint, title string, popularity double, fetched_at timestamp_ntz")


def test_staging_views_register_by_name(spark, sf0001):
    from cinelake.catalog import RawTables
    from cinelake.plans.staging import Staging

    Staging.of(RawTables(spark, sf0001)).register_views()
    assert spark.sql("select count(*) from stg_movie_genres").first()[0] > 0
