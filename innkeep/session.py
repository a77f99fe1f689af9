"""Session helpers shared by every job.

Jobs that write tables need a folder every executor can reach. The cluster names one in
``spark.checkpoint.dir``; jobs create their own fresh sub-folders below it and never write to
a machine-local temporary folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


# Settings the jobs are designed for on a large cluster; pass them to the session builder or
# spark-submit. Adaptive execution re-plans joins and partition counts from measured sizes,
# splits skewed join partitions, and coalesces small shuffle partitions.
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def use_utc(spark: SparkSession) -> None:
    """Evaluate timestamps in UTC; every date or hour bucket in these jobs is a UTC one."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, else the context's one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job below the shared folder."""
    return posixpath.join(shared_dir(spark), f"innkeep-{uuid.uuid4().hex[:12]}", name)


def table_path(data_dir: str, table: str) -> str:
    """Location of a raw input table inside a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{table}.parquet")
