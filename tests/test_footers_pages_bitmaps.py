"""Dates from file footers, list pages as a data source, and distinct counts that merge."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from cinelake import runs
from cinelake.catalog import RawTables, newest_in_footers
from cinelake.functions import decade_of
from cinelake.operators.distinct import distinct_bitmaps, distinct_counts, merged_bitmaps
from cinelake.plans.marts import movie_genre_names
from cinelake.plans.staging import Staging
from cinelake.sources.list_pages import ListPages


def test_the_newest_export_comes_from_the_footers(spark, sf001):
    newest = newest_in_footers(spark, sf001, "movie_ids", "export_date")
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [MAX(export_date)]" in plan
    assert newest.first()[0] == RawTables(spark, sf001).movie_ids.agg(F.max("export_date")).first()[0]
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")
    with pytest.raises(ValueError, match="nested"):
        newest_in_footers(spark, sf001, "movie_details", "ingest_date")


def test_each_page_is_requested_once(spark, scratch_dir):
    # Made-up endpoint: a file for each page, and a line in a log for each request.
    for page in range(1, 8):
        entries = [{"id": page * 10 + i, "title": f"T{i}", "popularity": page} for i in range(2)]
        with open(os.path.join(scratch_dir, f"{page}.json"), "w") as file:
            json.dump({"results": entries, "total_pages": 5}, file)

    class Logged(ListPages):
        def answer(self, page):
            with open(self.options["log"], "a") as log:
                log.write(f"{page}\n")
            return super().answer(page)

    spark.dataSource.register(Logged)
    log = os.path.join(scratch_dir, "log")
    pages = spark.read.format("list_pages").option("url", f"file://{scratch_dir}/{{page}}.json").option("log", log)
    rows = pages.load().collect()
    assert sorted(tuple(r) for r in rows) == [(p, i, p * 10 + i, f"T{i}", float(p)) for p in range(1, 6) for i in range(2)]
    with open(log) as file:
        assert sorted(map(int, file)) == [1, 2, 3, 4, 5]
    assert pages.option("maxPages", 2).schema("id bigint, overview string").load().collect() == [(10, None), (11, None), (20, None), (21, None)]


def test_bitmaps_count_the_titles_of_genres_and_decades(spark, sf001):
    s = Staging.of(RawTables(spark, sf001))
    rows = s.movies.where("release_date is not null").select("movie_id", decade_of("release_date").alias("decade"))
    rows = rows.join(movie_genre_names(s.movie_genres, s.genres), "movie_id")
    bitmaps = distinct_bitmaps(rows, ["decade", "genre_name"], "movie_id")
    best = distinct_counts(bitmaps, ["decade", "genre_name"], "n").groupBy("decade").agg(F.max("n")).collect()
    assert {tuple(r) for r in best} == {(r["decade"], r["total_movies"]) for r in runs.mart_genre_by_decade(spark, sf001).collect()}
    merged = distinct_counts(merged_bitmaps(bitmaps, ["decade"]), ["decade"]).collect()
    assert {tuple(r) for r in merged} == {tuple(r) for r in rows.groupBy("decade").agg(F.count_distinct("movie_id")).collect()}


def test_bitmaps_of_negative_and_repeated_and_missing_values(spark):
    rows = spark.createDataFrame([("a", -5), ("a", -5), ("a", 0), ("a", 1 << 40), ("a", None), ("b", None)], "k string, v bigint")
    assert [tuple(r) for r in distinct_counts(distinct_bitmaps(rows, ["k"], "v"), ["k"]).collect()] == [("a", 3)]
