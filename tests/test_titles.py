"""Similar titles against brute force, and popularity series that loads repeat and mix up."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from cinelake.plans.popularity import load_sightings, popularity_history
from cinelake.sources.releases import Store


def _most_similar(details, credits, k):
    """The true lists, comparing every two titles."""
    features = defaultdict(set)
    for r in details:
        features[r["id"]] |= {("genre", g["id"]) for g in r["genres"] or []} | {("company", c["id"]) for c in r["production_companies"] or []}
    for r in credits:
        if r["id"] in features:
            people = [p["id"] for p in r["cast"] or []] + [p["id"] for p in r["crew"] or [] if p["job"] == "Director"]
            features[r["id"]] |= {("person", p) for p in people}
    features = {t: {f for f in fs if f[1] is not None} for t, fs in features.items()}
    spread = Counter(f for fs in features.values() for f in fs)
    weight = {f: math.log(len(features) / n) for f, n in spread.items()}
    total = {t: sum(weight[f] for f in fs) for t, fs in features.items()}
    best = {}
    for a, fa in features.items():
        found = []
        for b, fb in features.items():
            shared = sum(weight[f] for f in fa & fb) if a != b else 0
            if shared > 0:
                found.append((-round(shared / (total[a] + total[b] - shared), 6), b))
        for s, b in sorted(found)[:k]:
            if s < 0:
                best[a, b] = -s
    return best


def test_a_day_loaded_again_replaces_what_it_brought(spark, scratch_dir):
    # Made-up values of two titles.
    day, store = dt.date(2026, 7, 1), Store(spark, scratch_dir)
    exports = spark.createDataFrame([(1, day, 5.0), (2, day, 0.0), (1, dt.date(2026, 6, 29), 4.0)], "id bigint, export_date date, popularity double")
    entries = spark.createDataFrame(
        [(1, day, 7.0, dt.datetime(2026, 7, 1, 6)), (1, day, 9.0, dt.datetime(2026, 7, 2, 1)), (1, day, 8.0, dt.datetime(2026, 7, 1, 5))],
        "id bigint, ingest_date date, popularity double, fetched_at timestamp_ntz",
    )
    load_sightings(store, "list", entries, "ingest_date", F.col("fetched_at"))
    for _ in range(2):
        load_sightings(store, "export", exports, "export_date")
    rows = {(r["movie_id"], r["day"].day): tuple(r)[2:] for r in popularity_history(store).collect()}
    assert rows == {(1, 29): (4.0, "export", None), (1, 1): (7.0, "list", 3.0), (1, 2): (9.0, "list", 2.0), (2, 1): (0.0, "export", None)}
    load_sightings(store, "list", entries.withColumn("popularity", F.lit(None).cast("double")).limit(1), "ingest_date", F.col("fetched_at"))
    rows = {(r["movie_id"], r["day"].day): tuple(r)[2:] for r in popularity_history(store).collect()}
    assert rows == {(1, 29): (4.0, "export", None), (1, 1): (5.0, "export", 1.0), (2, 1): (0.0, "export", None)}
