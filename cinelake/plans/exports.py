"""Analytics of the daily ID exports (the largest raw table: the whole catalogue per day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import safe_ratio


def export_completeness(movie_ids: DataFrame) -> DataFrame:
    """Each export against the previous one present: size, repeats, gaps and churn.

    Lines are reduced to distinct rows, and these to one row per export and id, which
    knows the exports before and after that hold the id.  All else is computed from
    counts of these steps, a few rows per export.  A null id is never the same as another.
    """
    per_id = (
        movie_ids.where(F.col("export_date").isNotNull())
        .groupBy(*movie_ids.columns).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("export_date", "id").agg(
            F.sum("n").alias("lines"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col("popularity").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        )
    )
    by_id, known, day = Window.partitionBy("id").orderBy("export_date"), F.col("id").isNotNull(), F.unix_date("export_date")
    steps = (
        per_id.withColumn("day", day)
        .withColumn("seen", F.when(known, F.lag("day").over(by_id)))
        .withColumn("seen_next", F.when(known, F.lead("day").over(by_id)))
        .groupBy("export_date", "day", "seen", "seen_next").agg(
            F.count(F.lit(1)).alias("keys"),
            F.count("id").alias("ids"),
            *(F.sum(c).alias(c) for c in ("lines", "distinct_rows", "missing")),
        )
    )
    in_order = Window.orderBy("day")
    previous = F.max("day").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    following = F.min("day").over(in_order.rangeBetween(1, Window.unboundedFollowing))
    exports = (
        steps.withColumn("previous", previous).withColumn("following", following)
        .groupBy("export_date", "day").agg(
            F.sum("lines").alias("lines"),
            F.sum("ids").alias("distinct_ids"),
            (F.sum("lines") - F.sum("distinct_rows")).alias("repeated_lines"),
            F.sum("missing").alias("missing_popularity"),
            F.sum(F.when(F.col("seen").eqNullSafe(F.col("previous")), 0).otherwise(F.col("keys"))).alias("new"),
            F.sum(F.when(F.col("seen_next").eqNullSafe(F.col("following")), 0).otherwise(F.col("keys"))).alias("lost"),
            F.max("previous").alias("previous"),
        )
    )
    return exports.select(
        "export_date",
        "lines",
        "distinct_ids",
        "repeated_lines",
        "missing_popularity",
        F.when(F.col("previous").isNotNull(), F.col("new")).alias("new_ids"),
        F.lag("lost").over(in_order).alias("dropped_ids"),
        safe_ratio(F.col("distinct_ids"), F.lag("distinct_ids").over(in_order)).alias("ratio_to_previous"),
    ).orderBy("export_date")
