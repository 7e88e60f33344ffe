"""Idempotent sinks for streaming results.

Aggregations run in update mode: each micro-batch emits the groups it changed.  The
upsert log writes every micro-batch to its own ``batch_id=N`` folder, replacing that
folder if the batch is replayed after a failure, so a restart from the checkpoint
never duplicates rows.  The current result is each key's row from its latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert_log_writer(out_dir: str):
    """A ``foreachBatch`` function appending each micro-batch as its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def read_upsert_log(spark: SparkSession, out_dir: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that emitted it."""
    log = spark.read.parquet(out_dir)
    others = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *others)).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others]).select(*columns)


def run_to_completion(stream_writer) -> None:
    """Start a query that processes everything available, and wait for it."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
