"""Jobs without reference SQL, checked against brute force or their quality bounds."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinelake import runs
from cinelake.catalog import RawTables
from cinelake.operators.graph import _inflow, bipartite_components, bipartite_pagerank, connected_components
from cinelake.operators.membership import members, possible_members
from cinelake.operators.skew import join_facts
from cinelake.plans import build, marts
from cinelake.plans.learning import list_popularity_forecast
from cinelake.plans.lists import best_entry_per_title
from cinelake.plans.staging import Staging
from tests.conftest import data_root
from tests.support import duckdb_result


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(list)
    for node, link in edges:
        by_link[link].append(node)
        find(node)
    for nodes in by_link.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    # Made-up incidence list: two chains, a singleton and a repeated edge.
    edges = [(1, 10), (2, 10), (2, 11), (3, 11), (7, 20), (8, 20), (9, 30), (1, 10), (5, 40)]
    df = spark.createDataFrame(edges, "node bigint, link bigint")
    got = {r["node"]: r["component_id"] for r in bipartite_components(df, "node", "link").collect()}
    assert got == _components(edges)


def test_actor_components_on_sample(spark, sf001):
    s = Staging.of(RawTables(spark, sf001))
    edges = [
        (r["actor_id"], r["movie_id"])
        for r in s.credits_cast.where(F.col("actor_id").isNotNull() & F.col("movie_id").isNotNull()).collect()
    ]
    expected = _components(edges)
    got = runs.actor_components(spark, sf001).collect()
    assert {r["actor_id"]: r["component_id"] for r in got} == expected
    sizes = defaultdict(int)
    for c in expected.values():
        sizes[c] += 1
    assert all(r["component_size"] == sizes[r["component_id"]] for r in got)


def _pagerank(edges, damping=0.85, rounds=300):
    titles = defaultdict(set)
    for p, t in edges:
        titles[t].add(p)
    nodes = sorted({p for p, _ in edges})
    w = defaultdict(lambda: defaultdict(int))
    for members in titles.values():
        for a, b in itertools.permutations(members, 2):
            w[a][b] += 1
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if not w[v])
        new = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for u in nodes:
            total = sum(w[u].values())
            for v, x in w[u].items():
                new[v] += damping * rank[u] * x / total
        rank = new
    return rank


def test_pagerank_matches_power_iteration(spark):
    # Made-up credits: a shared title of three, a pair, a loner and a repeated credit.
    edges = [(1, 100), (2, 100), (3, 100), (3, 101), (4, 101), (5, 102), (1, 100), (6, 103), (7, 103), (6, 104), (1, 104)]
    df = spark.createDataFrame(edges, "person bigint, title bigint")
    got = {r["person"]: r["rank"] for r in bipartite_pagerank(df, "person", "title").collect()}
    expected = _pagerank(sorted(set(edges)))
    assert set(got) == set(expected)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-4)


def test_a_round_of_ranks_copies_no_table_to_every_task(spark, capsys):
    credits = spark.range(100).select(F.col("id").alias("node"), (F.col("id") % 7).alias("link"))
    flow = _inflow(credits, spark.range(100).select(F.col("id").alias("node"), F.lit(1.0).alias("x")))
    assert {r["node"]: r["s"] for r in flow.collect()} == {i: 15.0 if i % 7 < 2 else 14.0 for i in range(100)}
    flow.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _title_words(t):
    if t is None:
        return frozenset()
    return frozenset(w for w in re.split(r"\s+", unicodedata.normalize("NFC", t).lower()) if w)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_near_duplicate_titles_recall_and_exactness(spark, scale):
    base = os.path.join(data_root(), scale)
    movies = Staging.of(RawTables(spark, base)).movies.select("movie_id", "original_title").collect()
    words = {r["movie_id"]: _title_words(r["original_title"]) for r in movies if _title_words(r["original_title"])}
    truth = {}
    for (a, wa), (b, wb) in itertools.combinations(sorted(words.items()), 2):
        j = len(wa & wb) / len(wa | wb)
        if j >= 0.8:
            truth[(a, b)] = j
    got = {(r["movie_id_a"], r["movie_id_b"]): r["jaccard"] for r in runs.title_near_duplicates(spark, base).collect()}
    for pair, j in got.items():
        assert pair in truth and math.isclose(j, truth[pair])
    if truth:
        assert len(set(got) & set(truth)) >= 0.95 * len(truth)


def test_approx_distinct_within_two_percent(spark, sf001):
    got = {r["export_date"]: r for r in runs.approx_distinct_export_ids(spark, sf001).collect()}
    exact = duckdb_result(sf001, "select export_date, count(*) n, count(distinct id) d from movie_ids group by 1")
    for row in exact.itertuples():
        g = got[row.export_date.date() if hasattr(row.export_date, "date") else row.export_date]
        assert g["lines"] == row.n
        assert abs(g["approx_ids"] - row.d) <= 0.02 * row.d
    cast = {r["genre_name"]: r["approx_actors"] for r in runs.approx_distinct_cast_by_genre(spark, sf001).collect()}
    s = Staging.of(RawTables(spark, sf001))
    exact_cast = (
        s.credits_cast.join(marts.movie_genre_names(s.movie_genres, s.genres), "movie_id")
        .groupBy("genre_name").agg(F.count_distinct("actor_id").alias("d")).collect()
    )
    for r in exact_cast:
        assert abs(cast[r["genre_name"]] - r["d"]) <= 0.02 * r["d"]


def test_approx_quantiles_rank_error(spark, sf001):
    values = defaultdict(list)
    for r in RawTables(spark, sf001).movie_ids.where(F.col("popularity").isNotNull()).select("export_date", "popularity").collect():
        values[r["export_date"]].append(r["popularity"])
    for r in runs.approx_popularity_quantiles(spark, sf001).collect():
        xs = sorted(values[r["export_date"]])
        n = len(xs)
        assert r["lines"] == n
        for p, v in ((0.5, r["median"]), (0.99, r["p99"])):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    entries = RawTables(spark, sf001).list_entries
    exact = {(r["list_type"], r["id"]): r["n"] for r in entries.groupBy("list_type", "id").agg(F.count("*").alias("n")).collect()}
    totals = defaultdict(int)
    for (lt, _), n in exact.items():
        totals[lt] += n
    got = {(r["list_type"], r["movie_id"]): r["approx_entries"] for r in runs.approx_list_heavy_hitters(spark, sf001).collect()}
    for key, n in exact.items():
        share = n / totals[key[0]]
        if share >= 0.0005:
            assert key in got
        if share < 0.0004:
            assert key not in got
    for key, v in got.items():
        assert exact[key] - 0.0001 * totals[key[0]] <= v <= exact[key]


def test_models_beat_their_baselines(spark):
    base = os.path.join(data_root(), "sf0.1")
    s = Staging.of(RawTables(spark, base))
    fin = marts.mart_movie_financials(s.movies)
    pred = runs.revenue_regression(spark, base).join(fin, "movie_id")
    train_mean = fin.where(F.col("movie_id") % 5 != 0).agg(F.avg(F.log("revenue"))).first()[0]
    rmse, base_rmse = pred.agg(
        F.sqrt(F.avg((F.log("predicted_revenue") - F.log("revenue")) ** 2)),
        F.sqrt(F.avg((F.lit(train_mean) - F.log("revenue")) ** 2)),
    ).first()
    assert rmse <= 0.8 * base_rmse
    scored = runs.hit_classifier(spark, base).collect()
    pos = [r["score"] for r in scored if r["actual_hit"]]
    neg = [r["score"] for r in scored if not r["actual_hit"]]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.6
    assert all(0.0 <= r["score"] <= 1.0 and r["predicted_hit"] == (r["score"] >= 0.5) for r in scored)


def test_forecast_is_for_the_day_after_the_newest_load(spark, sf001):
    forecast, entries = runs.list_popularity_forecast(spark, sf001), RawTables(spark, sf001).list_entries
    newest = entries.agg(F.max("ingest_date")).first()[0]
    listed = entries.where((F.col("ingest_date") == F.lit(newest)) & F.col("popularity").isNotNull()).select("list_type", "id").distinct()
    assert forecast.count() == listed.count() > 0
    assert {r[0] for r in forecast.select("forecast_date").distinct().collect()} == {newest + dt.timedelta(days=1)}
    assert forecast.where(F.col("predicted_popularity") < 0).count() == 0


def test_forecasts_of_held_out_days_are_no_worse_than_the_last_value(spark):
    entries = RawTables(spark, os.path.join(data_root(), "sf0.1")).list_entries
    newest = entries.agg(F.max("ingest_date")).first()[0]
    titles = error = naive = 0
    for back in range(3):
        day = F.lit(newest - dt.timedelta(days=back))
        forecast = list_popularity_forecast(entries.where(F.col("ingest_date") < day))
        actual = best_entry_per_title(entries.where(F.col("ingest_date") == day)).select("list_type", "movie_id", "popularity")
        squares = [F.sum((F.log1p(c) - F.log1p("popularity")) ** 2) for c in ("predicted_popularity", "last_popularity")]
        found = forecast.join(actual, ["list_type", "movie_id"]).agg(F.count("*"), *squares).first()
        titles, error, naive = titles + found[0], error + found[1], naive + found[2]
    assert titles > 100
    assert error <= naive


def test_failed_check_skips_dependent_marts(spark, sf0001, scratch_dir):
    tables = RawTables(spark, sf0001)
    details = tables.movie_details
    run_date = details.agg(F.max("ingest_date")).first()[0]
    # Made-up defect: one title of the run landed twice.
    duplicated = details.unionByName(details.where(F.col("ingest_date") == F.lit(run_date)).limit(1))
    folder = os.path.join(scratch_dir, "catalogue")
    for name in ("movie_ids", "movie_credits", "genre_list", "list_entries"):
        getattr(tables, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    duplicated.write.parquet(os.path.join(folder, "movie_details.parquet"))
    checks, built = build.transform_build(Staging.of(RawTables(spark, folder)), os.path.join(scratch_dir, "marts"))
    failed = {(r["model"], r["check"]) for r in checks.where(~F.col("passed")).collect()}
    assert failed == {("stg_movies", "unique")}
    assert built["mart_demographics_by_genre"] and built["mart_trending_now"]
    for mart in ("mart_movie_financials", "mart_genre_performance", "mart_director_performance", "mart_actor_performance"):
        assert not built[mart]


def test_upcoming_calendar_counts(spark, sf001):
    rows = runs.upcoming_release_calendar(spark, sf001).collect()
    assert all(r["titles"] == sum(r["by_status"].values()) for r in rows)
    assert all(r["month"] > dt.date(2026, 6, 1) for r in rows)


def test_a_chain_of_a_thousand_links_is_one_component(spark):
    chain = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    found = connected_components(chain, "a", "b").collect()
    assert len(found) == 1001 and {r["component_id"] for r in found} == {0}


def test_a_filter_keeps_all_members(spark):
    rows = spark.range(5000).selectExpr("id as k", "'x' as text").union(spark.createDataFrame([(None, "x"), (7, "again")], "k long, text string"))
    keys = spark.range(0, 5000, 7).toDF("k")
    for bits in (1 << 10, 1 << 25):
        found = possible_members(rows, keys, "k", bits)
        assert found.join(keys, "k").count() == keys.count() + 1 and found.columns == rows.columns
    assert sorted(map(tuple, members(rows, keys, "k").collect())) == sorted(map(tuple, rows.join(keys, "k").collect()))


def test_facts_of_hot_keys_reach_every_row(spark):
    rows = spark.range(6000).selectExpr("if(id < 4000, 1, id % 50) as k", "id")
    facts = rows.groupBy("k").count().selectExpr("k", "count as n", "k * 10 as fact")
    found = join_facts(rows, facts, "k", 6000).select("k", "id", "fact").collect()
    assert len(found) == 6000 and all(r["fact"] == 10 * r["k"] for r in found)
