"""Range-partitioned datasets: a parent dataset plus one copy per axis split into buckets.

Layout below the target folder, written in ONE Spark job per load:

    dataset=<parent>/bucket=all/part=.../            every row
    dataset=<axis column>/bucket=<label>/part=.../   rows whose value on that axis falls in the range

``part`` is a range of the axis's ``within`` column, where it has one.

Each input row is expanded to at most ``1 + axes`` copies with ``explode`` and the copies are
written with ``partitionBy("dataset", "bucket", "part")``: one scan of the input, no cache, and a read
of one bucket prunes to that folder (``PartitionFilters``). Rows whose axis value is NULL or
NaN go to the parent only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.bands import Band, BandSpec
from innkeep.session import shared_dir
from innkeep.sources.store import replace_table

PARENT_BUCKET = "all"
LAYOUT = ("dataset", "bucket", "part")


def routed_copies(df: DataFrame, axes: Sequence[BandSpec], parent: str) -> DataFrame:
    """The parent copy and one copy per axis with its bucket label; unlabelled copies dropped."""
    none = F.lit(None).cast("string")
    copies = [F.struct(F.lit(parent).alias("dataset"), F.lit(PARENT_BUCKET).alias("bucket"), none.alias("part"))]
    copies += [F.struct(F.lit(a.column).alias("dataset"), a.label().alias("bucket"),
                        (a.within.label() if a.within else none).alias("part")) for a in axes]
    return (df.withColumn("_copy", F.explode(F.array(*copies)))
            .where(F.col("_copy.bucket").isNotNull())
            .select(*df.columns, *[F.col(f"_copy.{c}").alias(c) for c in LAYOUT]))


def write_partitioned(df: DataFrame, axes: Sequence[BandSpec], target: str, parent: str,
                      mode: str = "overwrite") -> None:
    """Replace (``overwrite``: no stale bucket survives) or extend (``append``) the datasets."""
    copies = routed_copies(df, axes, parent)
    if mode == "overwrite":
        replace_table(copies, target, LAYOUT)
    elif mode == "append":
        copies.write.mode("append").partitionBy(*LAYOUT).parquet(target)
    else:
        raise ValueError("mode must be 'overwrite' or 'append'")


def read_partitioned(spark: SparkSession, target: str, schema: T.StructType,
                     dataset: str | None = None) -> DataFrame:
    """All copies with their ``dataset``, ``bucket`` and ``part``, or one dataset's (e.g. the parent alone).

    An empty or missing bucket reads as empty.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(c, T.StringType()) for c in LAYOUT])
    df = spark.read.schema(full).parquet(target)
    return df if dataset is None else df.where(F.col("dataset") == dataset)


def bucket_sizes(spark: SparkSession, copies: DataFrame, axes: Sequence[BandSpec], parent: str) -> DataFrame:
    """Rows per (dataset, bucket), listing every label of every axis (0 when empty)."""
    labels = [(parent, PARENT_BUCKET)] + [(a.column, lbl) for a in axes for lbl in a.labels]
    all_buckets = spark.createDataFrame(labels, "dataset string, bucket string")
    counts = copies.groupBy("dataset", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    return (F.broadcast(all_buckets).join(counts, ["dataset", "bucket"], "left")
            .select("dataset", "bucket", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def read_value_range(spark: SparkSession, target: str, schema: T.StructType, axis: BandSpec,
                     low: float, high: float, low_closed: bool = True, high_closed: bool = False) -> DataFrame:
    """Rows whose ``axis`` value lies in ``low .. high``, read from the overlapping buckets only.

    The bucket labels come from the range spec, so the scan is pruned to those folders
    (``PartitionFilters``); the exact interval is then applied to the raw values, which Parquet
    filters further (``PushedFilters``).
    """
    labels = axis.overlapping(low, high, low_closed, high_closed)
    rows = read_partitioned(spark, target, schema, dataset=axis.column).where(F.col("bucket").isin(labels))
    interval = Band("query", low, high, low_closed, high_closed).condition(F.col(axis.column))
    return rows.where(interval & ~F.isnan(F.col(axis.column).cast("double")))


def rebuild_from_parent(spark: SparkSession, target: str, schema: T.StructType, axes: Sequence[BandSpec],
                        parent: str) -> None:
    """Rewrite every axis dataset from the parent, the source of truth after a partial failure.

    The parent rows are first checkpointed in the shared folder (the job then no longer reads
    the folder it replaces), and the whole layout is written again in one job.
    """
    shared_dir(spark)
    rows = read_partitioned(spark, target, schema, dataset=parent).select(*schema.fieldNames())
    write_partitioned(rows.checkpoint(eager=True), axes, target, parent, "overwrite")
