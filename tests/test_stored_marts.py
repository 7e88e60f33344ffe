"""Stored marts: checks while writing, publication in one piece, and updates without a rebuild."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cinelake import runs
from cinelake.catalog import RawTables
from cinelake.plans import build, incremental, mart_checks
from cinelake.plans.staging import Staging, latest_date
from cinelake.sources.releases import Store
from tests.conftest import data_root


def test_a_planted_defect_of_each_mart_is_reported(spark, sf0001, scratch_dir):
    store = Store(spark, scratch_dir)
    for name, keys in mart_checks.MART_KEYS.items():
        mart = getattr(runs, name)(spark, sf0001)
        first = mart.limit(1)
        parts, clean = mart_checks.observed_write(store, name, mart)
        assert clean == (name, mart.count(), 0, 0, 0, True) and store.read(parts, mart.schema).count() == clean[1]
        # Made-up defects: a null key, a repeated key and, where a column allows it, an impossible value.
        key = (keys or ["movie_id"])[0]
        wrong = [c for c in mart.columns if c in mart_checks.RATINGS + mart_checks.AMOUNTS]
        nulled = first.withColumn(key, F.lit(None).cast(first.schema[key].dataType))
        impossible = first.withColumns({c: F.lit(-1).cast(first.schema[c].dataType) for c in wrong})
        _, found = mart_checks.observed_write(store, name, mart.union(nulled).union(impossible))
        assert found == (name, clean[1] + 2, 1, int(bool(keys)), int(bool(wrong)), False)


def test_an_empty_mart_has_a_row_in_the_report(spark, sf0001, scratch_dir):
    mart = runs.mart_budget_over_time(spark, sf0001).where("false")
    assert mart_checks.observed_write(Store(spark, scratch_dir), "mart_budget_over_time", mart)[1][1:] == (0, 0, 0, 0, True)


def test_a_crash_leaves_the_last_build_whole(spark, sf0001, scratch_dir, monkeypatch):
    staging, store = Staging.of(RawTables(spark, sf0001)), Store(spark, scratch_dir)
    build.transform_build(staging, scratch_dir)
    before = store.newest()
    counts = {name: spark.read.parquet(f"{scratch_dir}/{before.tables[name][0]}").count() for name in mart_checks.MART_KEYS}

    def broken(*_, **__):
        raise RuntimeError("out of disk")  # made up: the build dies at one of its last marts

    monkeypatch.setattr(build.marts, "mart_trending_now", broken)
    with pytest.raises(RuntimeError, match="out of disk"):
        build.transform_build(staging, scratch_dir)
    assert store.newest() == before
    for name, rows in counts.items():
        assert spark.read.parquet(f"{scratch_dir}/{before.tables[name][0]}").count() == rows
    assert mart_checks.stored_checks(store).count() == 12


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, "" if v is None else v) for v in r[:5]) + (str(r[5]),))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_updated_marts_equal_a_full_build(spark, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    got = runs.incremental_marts(spark, folder)
    for name in incremental.definitions():
        want = _sorted(incremental.long_form(name, getattr(runs, name)(spark, folder)))
        rows = _sorted(got.where(F.col("mart") == name))
        assert len(rows) == len(want) > 0
        for a, b in zip(rows, want, strict=True):
            same = a["number"] == b["number"] or math.isclose(a["number"], b["number"], rel_tol=1e-9)
            assert same and (*a[:4], a["text"]) == (*b[:4], b["text"])


def test_an_update_reads_only_what_changed(spark, sf0001, scratch_dir):
    raw = RawTables(spark, sf0001)
    run_date = latest_date(raw.movie_details)
    run = F.col("ingest_date") == F.lit(run_date)
    details, credits = raw.movie_details.where(run), raw.movie_credits.where(run)
    tables = incremental.Tables(spark, details, credits, raw.genre_list, raw.list_entries)
    store = incremental.update_marts(tables, scratch_dir)
    first = store.newest()
    assert incremental.update_marts(tables, scratch_dir).newest() == first  # the same load again

    # A made-up next run in which one title earned more and one is gone.
    financed = [r[0] for r in details.where("budget > 0 and revenue > 0").orderBy("id").select("id").limit(2).collect()]
    next_date = F.date_add("ingest_date", 30)
    later = details.where(F.col("id") != financed[1]).withColumns(
        {"ingest_date": next_date, "revenue": F.col("revenue") + F.when(F.col("id") == financed[0], 1000).otherwise(0)}
    )
    tables = incremental.Tables(
        spark, details.union(later), credits.union(credits.withColumn("ingest_date", next_date)), raw.genre_list, raw.list_entries
    )
    second = incremental.update_marts(tables, scratch_dir).newest()
    changed = [p for b, p in second.tables["mart_movie_financials"].items() if first.tables["mart_movie_financials"].get(b) != p]
    assert 0 < len(changed) <= 2
    marts = incremental.read_marts(store)
    full = runs.marts.mart_movie_financials(Staging(tables, latest_date(later)).movies)
    assert sorted(map(tuple, marts["mart_movie_financials"].collect())) == sorted(map(tuple, full.collect()))
