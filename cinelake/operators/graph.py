"""Graph algorithms as iterated DataFrame joins.

A co-credit graph (two people are linked when they share a title) is never
materialized as person pairs: a title with n credits would emit n^2 pairs.  Both
algorithms work on the incidence list instead, whose size is the number of credits.
Each round is written as a table in a fresh folder under the cluster's shared folder and
read back, which cuts the lineage (a lost executor recomputes one round, not the loop)
and keeps every round's plan the same small size.  A round's files go once two later
rounds exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.config import new_work_dir
from cinelake.operators.skew import join_facts


class _Rounds:
    """Writes each round's table to its own folder and reads it back."""

    def __init__(self, spark, label: str):
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self.n = 0

    def store(self, df: DataFrame) -> DataFrame:
        """A table that stays."""
        self.n += 1
        return self._written(df, f"{self.root}/round={self.n}")

    def replace(self, df: DataFrame) -> DataFrame:
        """A table that replaces the last but one stored by this method."""
        self.n += 1
        step = self._written(df, f"{self.root}/step={self.n}")
        self._remove(f"{self.root}/step={self.n - 2}")
        return step

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _remove(self, path: str) -> None:
        old = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Components of an undirected graph: (node, component_id) for every node of an edge.

    component_id is the smallest node of the component.  Alternates two steps until the
    edges no longer change: each node hands its larger neighbours to its smallest one, then
    hands over its smaller neighbours likewise.  The edges never outnumber the input's, and
    the number of rounds grows with the logarithm of the graph, however long its chains.
    Edges with a null end are ignored; a node linked only to itself is its own component.
    A node with many neighbours, such as the smallest of a giant component, is handled where
    its edges lie.
    """
    rounds = _Rounds(edges.sparkSession, "components")
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = rounds.store(ends.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    alone = links.where(F.col("high") == F.col("low")).select("low")
    links = links.where(F.col("high") > F.col("low"))
    state, n = None, links.count()
    while True:
        both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"), F.count(F.lit(1)).alias("n"))
        large = join_facts(both, least, "node", 2 * n).where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = large.distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("n"))
        small = join_facts(large, least, "high", n).select(
            F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("e")
        )
        links = rounds.replace(small.select(F.col("e.high").alias("high"), F.col("e.least").alias("low")).where("high > low").distinct())
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low") % (1 << 40))).first()
        if new == state:
            break
        state, n = new, new[0]
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component_id"))
    roots = links.select("low").union(alone).distinct()
    own = roots.join(nodes.select("node"), F.col("low") == F.col("node"), "left_anti")
    return nodes.union(own.select("low", "low"))


def incidence(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Distinct (node, link) pairs with both ends present."""
    return (
        edges.where(F.col(node).isNotNull() & F.col(link).isNotNull())
        .select(F.col(node).alias("node"), F.col(link).alias("link"))
        .distinct()
    )


def bipartite_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Connected components of the nodes, two nodes being adjacent when they share a link.

    Returns (node, component_id) with component_id the smallest node id of the component.
    The nodes of a link are tied to the smallest of them, which joins them all.
    """
    inc = incidence(edges, node, link)
    least = inc.groupBy("link").agg(F.min("node").alias("least"))
    return connected_components(inc.join(least, "link"), "node", "least").withColumnRenamed("node", node)


def _inflow(inc: DataFrame, x: DataFrame) -> DataFrame:
    """(node, s): the sum, over the links of each node, of ``x`` of all nodes of the link.

    Both joins are merge joins: well-packed files look small enough to copy to every task
    when their rows are not.
    """
    link_sum = inc.join(x.hint("merge"), "node").groupBy("link").agg(F.sum("x").alias("s"))
    return inc.join(link_sum.hint("merge"), "link").groupBy("node").agg(F.sum("s").alias("s"))


def bipartite_pagerank(
    edges: DataFrame,
    node: str,
    link: str,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_rounds: int = 200,
) -> DataFrame:
    """PageRank of the nodes over the weighted co-link graph.

    The weight w(a, b) of two distinct nodes is the number of links they share.  With
    x(u) = rank(u) / W(u), W(u) = sum of u's weights = sum over its links of (size - 1),
    the flow into v is  sum over links t of v of S(t) - deg(v) x(v),  S(t) being the sum
    of x over the nodes of t; nodes without weight spread their rank evenly.  Iterates
    until no rank changes by more than ``tolerance`` of its value in a round; the error
    left is then below tolerance x damping / (1 - damping) of each rank.
    """
    spark = edges.sparkSession
    rounds = _Rounds(spark, "pagerank")
    inc = incidence(edges, node, link)
    sizes = inc.groupBy("link").agg(F.count(F.lit(1)).alias("size"))
    inc = rounds.store(inc.join(sizes.hint("merge"), "link"))
    nodes = rounds.store(
        inc.groupBy("node").agg(F.count(F.lit(1)).alias("deg"), F.sum(F.col("size") - 1).alias("weight"))
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], f"{node} bigint, rank double")
    ranks = nodes.select("node", "deg", "weight", F.lit(1.0 / n).alias("rank"))
    teleport = (1.0 - damping) / n
    dangling = ranks.where(F.col("weight") == 0).agg(F.sum("rank")).first()[0] or 0.0
    x = F.when(F.col("weight") > 0, F.col("rank") / F.col("weight")).otherwise(0.0)
    for _ in range(max_rounds):
        inflow = _inflow(inc, ranks.select("node", x.alias("x")))
        updated = rounds.replace(
            ranks.join(inflow.hint("merge"), "node", "left")
            .select(
                "node",
                "deg",
                "weight",
                (
                    F.lit(teleport)
                    + F.lit(damping)
                    * (F.coalesce(F.col("s"), F.lit(0.0)) - F.col("deg") * x + F.lit(dangling / n))
                ).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        # One small job per round: the largest relative change and the next dangling mass.
        stats = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("weight") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = updated.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still moved by {stats['change']:.2g} after {max_rounds} rounds")
    return ranks.select(F.col("node").alias(node), "rank")
