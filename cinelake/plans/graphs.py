"""Networks of people and companies in the catalogue snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.graph import bipartite_components, bipartite_pagerank


def actor_components(credits_cast: DataFrame) -> DataFrame:
    """Communities of actors linked by appearing in the same title."""
    comp = bipartite_components(credits_cast, "actor_id", "movie_id")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("actor_id", "component_id", "component_size")


def company_coproduction_components(movie_companies: DataFrame) -> DataFrame:
    """Clusters of companies linked by co-producing titles, with the titles they cover."""
    comp = bipartite_components(movie_companies, "company_id", "movie_id")
    titles = (
        movie_companies.where(F.col("company_id").isNotNull() & F.col("movie_id").isNotNull())
        .select("company_id", "movie_id")
        .join(comp, "company_id")
        .groupBy("component_id")
        .agg(F.count_distinct("movie_id").alias("titles"))
    )
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").join(titles, "component_id").select(
        "company_id", "component_id", "component_size", "titles"
    )


def person_pagerank(credits_cast: DataFrame, credits_crew: DataFrame) -> DataFrame:
    """Centrality of people in the co-credit network (cast and directors), damping 0.85."""
    credits = credits_cast.select(F.col("actor_id").alias("person_id"), "movie_id").unionByName(
        credits_crew.select(F.col("crew_id").alias("person_id"), "movie_id")
    )
    return bipartite_pagerank(credits, "person_id", "movie_id")
