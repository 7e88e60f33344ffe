"""Session settings and the shared work folder.

Jobs that land files, checkpoint lineage or keep streaming state write under the
folder the cluster names in ``spark.checkpoint.dir``.  The library only reads that
setting; deployments (and tests) set it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment of these jobs should use.  Adaptive execution coalesces the
# small shuffles of the marts and splits skewed join partitions (a handful of hit
# titles appear in every list every day).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.speculation": "false",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; raises when the session has none, because a
    machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cinelake-{label}-{uuid.uuid4().hex[:12]}"

