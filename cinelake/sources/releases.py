"""A store whose tables change all at once, and only where something changed.

Files are written to folders of their own and never touched again.  A release names the
folders that make up each table and is written last, as one small table: readers see all
changes of a load or none, and after a crash the last release is still whole.

A table can be split into buckets by the hash of its key.  A merge then reads and writes
only the buckets that its rows fall into.  Folders that no release in use names any more
may be deleted at any time; the store doesn't do it, since readers may still have them open.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELEASE_SCHEMA = "name string, bucket int, value string"


@dataclass(frozen=True)
class Release:
    """The folder of each bucket of each table, and notes on what has been loaded."""

    number: int = 0
    tables: Mapping[str, Mapping[int, str]] = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)


class Store:
    """The tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _found(self, pattern: str) -> list[str]:
        """Names of the files and folders that match."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().toString() for f in found or []]

    def newest(self) -> Release:
        """The last complete release; an empty one before the first."""
        complete = [int(p.split("/release=")[1].split("/")[0]) for p in self._found("releases/release=*/_SUCCESS")]
        if not complete:
            return Release()
        number, tables, notes = max(complete), {}, {}
        for name, bucket, value in self.spark.read.schema(RELEASE_SCHEMA).parquet(self._release(number)).collect():
            if bucket is None:
                notes[name] = value
            else:
                tables.setdefault(name, {})[bucket] = value
        return Release(number, tables, notes)

    def _release(self, number: int) -> str:
        return f"{self.root}/releases/release={number:010d}"

    def _folder(self, name: str) -> str:
        return f"tables/{name}/{uuid.uuid4().hex[:12]}"

    def read(self, parts: Mapping[int, str], schema) -> DataFrame:
        """The table that some folders make up."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{p}" for p in parts.values()))

    def write(self, name: str, df: DataFrame) -> dict[int, str]:
        """Write a whole table aside; it counts once it is published."""
        folder = self._folder(name)
        df.write.parquet(f"{self.root}/{folder}")
        return {0: folder}

    def replace_parts(self, name: str, df: DataFrame, part: str) -> dict[int, str]:
        """Write the parts that ``df`` has rows of aside, each as a whole; other parts stay.

        ``part`` is an integer column, such as the number of a day.
        """
        folder = self._folder(name)
        df.hint("rebalance", part).write.partitionBy(part).parquet(f"{self.root}/{folder}")
        written = {int(p.rsplit("=", 1)[1]): f"{folder}/{part}={p.rsplit('=', 1)[1]}" for p in self._found(f"{folder}/{part}=*")}
        return {**self.newest().tables.get(name, {}), **written}

    def merge(
        self, name: str, changes: DataFrame, key: list[str], combine: Callable[[DataFrame], DataFrame], buckets: int
    ) -> dict[int, str]:
        """Combine ``changes`` with the stored rows of their buckets, and write those buckets aside.

        ``combine`` gets stored and new rows together and must keep the columns.  A table
        keeps its number of buckets for good.
        """
        parts, folder = dict(self.newest().tables.get(name, {})), self._folder(name)
        bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
        changes.write.parquet(f"{self.root}/{folder}/changes")
        changes = self.spark.read.schema(changes.schema).parquet(f"{self.root}/{folder}/changes")
        touched = [r[0] for r in changes.select(bucket.alias("bucket")).distinct().collect()]
        stored = self.read({b: parts[b] for b in touched if b in parts}, changes.schema)
        merged = combine(stored.unionByName(changes)).withColumn("bucket", bucket)
        merged.repartition(F.col("bucket")).write.partitionBy("bucket").parquet(f"{self.root}/{folder}/merged")
        written = {int(p.rsplit("=", 1)[1]) for p in self._found(f"{folder}/merged/bucket=*")}
        kept = {b: p for b, p in parts.items() if b not in touched}
        return kept | {b: f"{folder}/merged/bucket={b}" for b in written}

    def publish(self, tables: Mapping[str, Mapping[int, str]], notes: Mapping[str, str] | None = None) -> Release:
        """Put tables in place of their last state, all at once; others stay as they are.

        A store has one writer at a time.  A release that broke off keeps its number and is
        passed over.
        """
        last = self.newest()
        begun = [int(p.rsplit("=", 1)[1]) for p in self._found("releases/release=*")]
        new = Release(max(begun, default=0) + 1, {**last.tables, **tables}, {**last.notes, **(notes or {})})
        rows = [(name, bucket, path) for name, parts in new.tables.items() for bucket, path in parts.items()]
        rows += [(name, None, value) for name, value in new.notes.items()]
        self.spark.createDataFrame(rows, RELEASE_SCHEMA).coalesce(1).write.mode("error").parquet(self._release(new.number))
        return new
