"""Raw tables of a catalogue folder.

A folder holds one Parquet dataset per raw table: ``movie_ids`` (daily ID exports),
``movie_details`` and ``movie_credits`` (documents landed by each enrichment run),
``genre_list`` (the genre endpoint's list) and ``list_entries`` (the three daily ranked
lists).  Reading is lazy; Spark prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

TABLE_NAMES = ("movie_ids", "movie_details", "movie_credits", "genre_list", "list_entries", "enrichment_requests")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def newest_in_footers(spark: SparkSession, base_dir: str, name: str, column: str) -> DataFrame:
    """One row with the greatest value of a column, from the files' footers instead of their rows.

    Only Spark's newer Parquet reader can do so; a session of its own turns it on, and the
    caller's settings stay as they are.  That reader takes the wrong column's footer where a
    nested column comes first, so tables with nested columns are refused.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    table = read_table(session, base_dir, name)
    if any(isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in table.schema):
        raise ValueError(f"{name} has nested columns: read {column} from its rows")
    return table.agg(F.max(column).alias("newest"))


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the six raw tables of one folder."""

    spark: SparkSession
    base_dir: str

    def newest_export(self) -> dt.date:
        """The date of the newest ID export."""
        newest = newest_in_footers(self.spark, self.base_dir, "movie_ids", "export_date").first()[0]
        if newest is None:
            raise ValueError("no export has landed")
        return newest

    @property
    def movie_ids(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "movie_ids")

    @property
    def movie_details(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "movie_details")

    @property
    def movie_credits(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "movie_credits")

    @property
    def genre_list(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "genre_list")

    @property
    def enrichment_requests(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "enrichment_requests")

    @property
    def list_entries(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "list_entries")
