"""Sign a table with a hash tree, so that any row can be proved to belong to it.

Rows are leaves, one tree for each group of rows; runs of ``arity`` neighbours are hashed
into a parent until one node, the group's subroot, is left.  The subroots are the leaves of
a last tree, whose root stands for the whole table.  Whoever knows the root can check a row
with the digests beside its way up, without the other rows.

A level is one join of its nodes with themselves: every node computes the places of its
siblings (the neighbouring place for pairs, the other slots of its run otherwise) and
fetches their digests, and the first node of each run emits the parent.  On the way down,
each node adds its siblings to the proof that it gets from its parent.  No key of a join
stands for more than one run, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.config import new_work_dir

ARITY = 8
_NODE = ["tree", "place"]
Stored = Callable[[str, DataFrame], DataFrame]


def row_digest(*columns: Column) -> Column:
    """SHA-256 in hex of some values: each as its length in bytes, a colon and its text; a null as a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its proof; equal to the true one if nothing changed."""
    return F.aggregate(path, digest, lambda at, step: F.sha2(F.concat(_hex(step["left"]), at, _hex(step["right"])), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: _hex(F.concat(step["left"], step["right"]))), ""), 256)


def _placed(rows: DataFrame, order: list[str], stored: Stored) -> DataFrame:
    """Rows (``kind``, ``order``, ...) with their tree, their place in it and its size.

    Rows are sorted by ranges, each numbers its own, and the counts of the ranges before it
    are added.  Trees are numbered in the order of ``kind``.
    """
    ranges = rows.repartitionByRange("kind", *order).sortWithinPartitions("kind", *order)
    numbered = stored("numbered", ranges.select("*", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("part")))
    runs = numbered.groupBy("kind", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("kind")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        F.col("kind").alias("run_kind"),
        F.col("part").alias("run_part"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
        F.min("first").over(whole).alias("tree"),
    )
    placed = numbered.join(runs, F.col("kind").eqNullSafe(F.col("run_kind")) & (F.col("part") == F.col("run_part")))
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift", "run_kind", "run_part")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Every node with the digests to its left and right in its run."""
    place = F.col("place")
    if arity == 2:
        beside = F.array(place.bitwiseXOR(F.lit(1)))
    else:
        slot = place % arity
        beside = F.array(*(place - slot + (slot + shift) % arity for shift in range(1, arity)))
    asking = nodes.select(*_NODE, "size", F.explode(beside).alias("sibling")).where("sibling < size").drop("size")
    digests = nodes.select("tree", F.col("place").alias("sibling"), "digest")
    found = asking.join(digests, ["tree", "sibling"]).groupBy(_NODE).agg(F.array_sort(F.collect_list(F.struct("sibling", "digest"))).alias("run"))
    nodes = nodes.join(found, _NODE, "left")

    def joined(chosen: Callable[[Column], Column]) -> Column:
        digests = F.filter("run", lambda s: chosen(s["sibling"]))
        none = F.lit("").cast("binary")
        return F.coalesce(F.aggregate(digests, none, lambda all_, s: F.concat(all_, s["digest"])), none)

    return nodes.withColumns({"left": joined(lambda s: s < place), "right": joined(lambda s: s > place)}).drop("run")


def _grown(nodes: DataFrame, arity: int, stored: Stored) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees below their roots, and the roots (tree, level, digest)."""
    levels, roots = [], []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        roots.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        if largest <= 1:
            break
        levels.append(stored(f"level-{len(levels)}", _with_siblings(nodes.where("size > 1"), arity)))
        parent = F.unhex(F.sha2(_hex(F.concat("digest", "right")), 256))
        nodes = levels[-1].where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"), parent.alias("digest")
        )
        largest = -(-largest // arity)
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return levels, found


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Every leaf's ``row`` with its proof; ``tops`` (tree, level, top, path) has those of the roots.

    ``top`` is whatever all leaves of a tree are to be told about its root.
    """

    def ended(level: int) -> DataFrame:
        return tops.where(F.col("level") == level).select(F.col("tree").alias("t"), F.lit(0).cast("long").alias("p"), "top", "path")

    above = None
    for level in range(len(levels) - 1, -1, -1):
        above = ended(level + 1) if above is None else above.union(ended(level + 1))
        nodes = levels[level].join(above, (F.col("tree") == F.col("t")) & (F.floor(F.col("place") / arity) == F.col("p")))
        path = F.concat(F.array(F.struct("left", "right")), "path").alias("path")
        if level:
            above = nodes.select(F.col("tree").alias("t"), F.col("place").alias("p"), "top", path)
        else:
            above = nodes.select("row", "top", path)
    alone = leaves.where("size = 1").join(ended(0), F.col("tree") == F.col("t")).select("row", "top", "path")
    return alone if above is None else above.union(alone)


def with_proofs(rows: DataFrame, digest: str, group: str, order: str, arity: int = ARITY) -> DataFrame:
    """Build the hash tree of ``rows`` and give each row its proof.

    ``digest`` names the column with a row's own digest in hex (see ``row_digest``), ``group``
    that of its tree and ``order`` that of its place in the tree.  Returns all columns with
    subroot (of the group), root (of the table) and path, the digests beside the row's way
    up; columns of these names are replaced.  ``folded`` checks a row against the root.

    Nulls come first: rows without a group form one of their own.  Rows with the same
    ``order`` stand by digest, so that repeated rows give the same tree in any order; each
    is a leaf.  A null digest counts as that of no bytes.  An empty table gives an empty
    result.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "hash-tree")

    def under(part: str) -> Stored:
        def stored(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{folder}/{part}/{name}")
            return spark.read.schema(df.schema).parquet(f"{folder}/{part}/{name}")

        return stored

    kept = ["`" + c.replace("`", "``") + "`" for c in rows.columns if c not in ("subroot", "root", "path")]
    own = F.unhex(F.coalesce(F.col(digest), F.sha2(F.lit(""), 256)))
    leaves = rows.select(F.col(group).alias("kind"), F.col(order).alias("key"), own.alias("digest"), F.struct(*kept).alias("row"))
    leaves = _placed(under("rows")("leaves", leaves), ["key", "digest"], under("rows")).drop("kind", "key")
    levels, subroots = _grown(leaves, arity, under("rows"))

    crown = subroots.select(F.lit(0).alias("kind"), F.col("tree").alias("key"), "digest", F.struct("tree", "level", "digest").alias("row"))
    crown = _placed(crown, ["key"], under("groups")).drop("kind", "key")
    upper, root = _grown(crown, arity, under("groups"))
    no_steps = F.expr("cast(array() as array<struct<left: binary, right: binary>>)").alias("path")
    tops = _with_paths(crown, upper, root.select("tree", "level", F.col("digest").alias("top"), no_steps), arity)
    top = F.struct(_hex(F.col("row.digest")).alias("subroot"), _hex(F.col("top")).alias("root")).alias("top")
    tops = tops.select("row.tree", "row.level", top, "path")
    proved = _with_paths(leaves, levels, under("groups")("tops", tops), arity)
    return proved.select("row.*", "top.*", "path")
