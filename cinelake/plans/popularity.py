"""One daily popularity series per title, from all that the loads have seen of it.

Each day that a load brings is a part of its own in the store: loading the day again
replaces what it brought before, and the order of the loads doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.sources.releases import Store

SIGHTINGS = "movie_id bigint, day date, popularity double, seen_at timestamp_ntz"
# Of several values for a day, the last of these sources that has one counts.
SOURCES = ("export", "details", "list")


def load_sightings(store: Store, source: str, rows: DataFrame, loaded: str, seen_at: Column | None = None) -> None:
    """Store the popularity values that ``rows`` hold, by the day ``loaded`` that brought them.

    A value belongs to the calendar day of ``seen_at``, or to the loaded day without it.
    Rows without a popularity are stored too, so that a day whose values were withdrawn
    replaces the old one.
    """
    moment = (F.col(loaded) if seen_at is None else seen_at).cast("timestamp_ntz")
    sightings = rows.select(
        F.col("id").alias("movie_id"), F.to_date(moment).alias("day"), "popularity", moment.alias("seen_at"),
        F.unix_date(loaded).alias("part"),
    )
    name = f"popularity_{source}"
    store.publish({name: store.replace_parts(name, sightings, "part")})


def popularity_history(store: Store) -> DataFrame:
    """Per title and day with a sighting: its popularity, where it comes from, and its change.

    The daily lists count before the enrichment runs and those before the exports; among
    list entries the last one fetched counts, then the greatest value.  The change is that
    from the title's previous day in the series.
    """
    tables, found = store.newest().tables, None
    for rank, source in enumerate(SOURCES):
        rows = store.read(tables.get(f"popularity_{source}", {}), SIGHTINGS).withColumn("rank", F.lit(rank))
        found = rows if found is None else found.unionByName(rows)
    # Dealt by title, both the days' values and the changes need no further shuffle.
    days = (
        found.where(F.col("popularity").isNotNull()).repartition("movie_id")
        .groupBy("movie_id", "day").agg(F.max(F.struct("rank", "seen_at", "popularity")).alias("best"))
    )
    value = F.col("best.popularity")
    return days.select(
        "movie_id", "day", value.alias("popularity"),
        F.element_at(F.array(*map(F.lit, SOURCES)), F.col("best.rank") + 1).alias("source"),
        (value - F.lag(value).over(Window.partitionBy("movie_id").orderBy("day"))).alias("change"),
    )
