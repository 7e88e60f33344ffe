"""A profile of every column of the published staging views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.plans.staging import Staging


def _as_text(name: str, data_type: str) -> Column:
    """A column's values as text, equal where the values are; 0.0 and -0.0 are one value."""
    value = F.col(f"`{name}`")
    return (value + F.lit(0.0) if data_type == "double" else value).cast("string")


def staging_profile(staging: Staging) -> DataFrame:
    """Publish the nine staging views by name and count rows, nulls and values of each column.

    All columns are counted in one shuffle: first each distinct value, then the values of a
    column.  Repeated values are summed before the shuffle, so a frequent one is no hot key.
    """
    staging.register_views()
    spark = staging.tables.spark
    names, counted = [], []
    for view in staging.views():
        rows = spark.table(view)
        names += [(view, column) for column in rows.columns]
        cells = [F.struct(F.lit(c).alias("column_name"), _as_text(c, t).alias("value")) for c, t in rows.dtypes]
        counted.append(rows.select(F.lit(view).alias("view"), F.inline(F.array(*cells))))
    values = reduce(DataFrame.union, counted).groupBy("view", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = values.groupBy("view", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_rows"),
        F.count("value").alias("distinct_values"),
    )
    columns = spark.createDataFrame(names, "view string, column_name string")
    return columns.join(profile, ["view", "column_name"], "left").na.fill(0)
