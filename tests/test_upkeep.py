"""Catalogue upkeep and column profiles on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cinelake.catalog import RawTables
from cinelake.plans import history
from cinelake.plans.profile import staging_profile
from cinelake.plans.staging import Staging
from cinelake.plans.upkeep import hot_fields_refresh, withdrawn_titles_removal
from cinelake.sources.releases import Store

DETAILS = (
    "id bigint, ingest_date date, title string, budget bigint, revenue bigint, "
    "popularity double, vote_average double, vote_count bigint"
)
ENTRIES = "id bigint, title string, fetched_at timestamp_ntz, popularity double, vote_average double, vote_count bigint"
JUNE, JULY = dt.date(2026, 6, 1), dt.date(2026, 7, 1)


def _details(spark):
    rows = [
        (1, JUNE, "Old", 1, 1, 1.0, 1.0, 1),
        (1, JULY, "One", 10, 20, 2.0, 5.0, 50),
        (2, JUNE, "Two", 0, 0, 3.0, 6.0, 60),
        (3, JULY, "Three", 5, 5, 4.0, 7.0, 70),
    ]
    return spark.createDataFrame(rows, DETAILS)


def test_refresh_takes_the_latest_entry_since_the_document(spark, scratch_dir):
    entries = [
        (1, "Other title", dt.datetime(2026, 7, 1, 0, 0), 9.0, 5.5, 55),
        (1, "One", dt.datetime(2026, 7, 2, 6, 0), None, 9.9, 999),
        (2, "Two", dt.datetime(2026, 7, 1, 6, 0), 7.0, 6.1, 61),
        (2, "Two", dt.datetime(2026, 7, 1, 6, 0), 8.0, 6.0, 60),
        (3, "Three", dt.datetime(2026, 6, 30, 23, 59), 99.0, 1.0, 1),
        (4, "Unknown", dt.datetime(2026, 7, 1, 6, 0), 50.0, 1.0, 1),
    ]
    listed = spark.createDataFrame(entries, ENTRIES)
    got = hot_fields_refresh(_details(spark), listed.union(listed), scratch_dir).orderBy("movie_id").collect()
    assert [tuple(r) for r in got] == [
        (1, "One", 10, 20, 9.0, 5.5, 55, dt.datetime(2026, 7, 1, 0, 0)),
        (2, "Two", 0, 0, 8.0, 6.0, 60, dt.datetime(2026, 7, 1, 6, 0)),
        (3, "Three", 5, 5, 4.0, 7.0, 70, None),
    ]


def test_withdrawn_titles_leave_the_stored_catalogue(spark, scratch_dir):
    # Title 1 is missing from the newest export only, title 2 from the two newest, title 3 from all.
    exports = [(1, dt.date(2026, 7, 3)), (2, dt.date(2026, 7, 2)), (9, dt.date(2026, 7, 4))]
    ids = spark.createDataFrame(exports, "id bigint, export_date date")
    got = withdrawn_titles_removal(_details(spark), ids, f"{scratch_dir}/a").orderBy("movie_id").collect()
    assert [(r["movie_id"], r["last_listed"], r["withdrawn"]) for r in got] == [
        (1, dt.date(2026, 7, 3), False), (2, dt.date(2026, 7, 2), True), (3, None, True),
    ]
    kept = spark.read.parquet(f"{scratch_dir}/a/catalogue").collect()
    assert [(r["movie_id"], r["title"], r["budget"]) for r in kept] == [(1, "One", 10)]
    few = withdrawn_titles_removal(_details(spark), ids, f"{scratch_dir}/b", exports=4)
    assert few.where("withdrawn").count() == 0


def test_profile_counts_every_column_of_every_view(spark, sf0001):
    staging = Staging.of(RawTables(spark, sf0001))
    got = {(r["view"], r["column_name"]): tuple(r)[2:] for r in staging_profile(staging).collect()}
    assert len(got) == sum(len(v.columns) for v in staging.views().values())
    for view, rows in staging.views().items():
        for column, data_type in rows.dtypes:
            value = F.col(column)
            empty = F.count_if(value == "") if data_type == "string" else F.lit(0)
            one = rows.agg(F.count(F.lit(1)), F.count_if(value.isNull()), empty, F.count_distinct(value)).first()
            assert got[view, column] == tuple(one), (view, column)


def _catalogue_details(spark):
    return _details(spark).withColumns({"release_date": F.lit("2020-01-01"), "status": F.lit("Released")})


def test_merge_goes_on_from_the_last_whole_release(spark, scratch_dir):
    details = _catalogue_details(spark)
    history.changed_key_upsert(details.where(F.col("ingest_date") == JUNE), scratch_dir)
    os.mkdir(f"{scratch_dir}/releases/release=0000000002")  # a merge that broke off left a folder without its mark
    merged = history.changed_key_upsert(details, scratch_dir)
    assert sorted((r["movie_id"], r["title"]) for r in merged.collect()) == [(1, "One"), (2, "Two"), (3, "Three")]


def test_a_run_that_lands_late_reaches_the_catalogue(spark, scratch_dir):
    details = _catalogue_details(spark)
    history.changed_key_upsert(details.where(F.col("ingest_date") == JULY), scratch_dir)
    merged = history.changed_key_upsert(details, scratch_dir)
    assert sorted((r["movie_id"], r["title"]) for r in merged.collect()) == [(1, "One"), (2, "Two"), (3, "Three")]


def test_a_merge_rewrites_only_the_buckets_of_its_titles(spark, scratch_dir):
    rows = history.catalogue_rows(_catalogue_details(spark).where("id = 2"))
    many = rows.drop("movie_id").crossJoin(spark.range(1000).toDF("movie_id"))
    store = Store(spark, scratch_dir)
    history.merge_into_catalogue(store, many, "first", buckets=64)
    before = store.newest().tables["catalogue"]
    history.merge_into_catalogue(store, rows.withColumn("title", F.lit("Two!")), "second", buckets=64)
    after = store.newest().tables["catalogue"]
    assert len(before) == 64 and sum(before[b] != after[b] for b in before) == 1
    assert history.stored_catalogue(store).count() == 1000
    history.merge_into_catalogue(store, many, "second", buckets=64)  # known by its name
    assert store.newest().tables["catalogue"] == after
