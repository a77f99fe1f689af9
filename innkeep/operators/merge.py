"""Keyed Parquet tables: "the newest version of each key wins".

A merge appends the newest row per key of its batch, so it costs what the batch costs: nothing
already stored is read or rewritten. Reading reduces the stored versions to the newest per key.
"Newest wins" is associative, so applying a batch again, or a feed in any split into batches,
reads as the same table. Superseded versions stay until ``compact`` writes the table anew, which
a schedule should do when they outweigh the current rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from innkeep.operators.dedup import latest_per_key
from innkeep.sources.store import replace_table


def merge_latest(target: str, batch: DataFrame, keys: Sequence[str], order: Sequence[str] | str) -> None:
    """Upsert ``batch`` into ``target``: per key the row greatest in ``order`` survives."""
    latest_per_key(batch, keys, order).write.mode("append").parquet(target)


def read_merged(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str],
                order: Sequence[str] | str) -> DataFrame:
    """The newest row per key; an absent table reads as empty."""
    try:
        versions = spark.read.schema(schema).parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return latest_per_key(versions, keys, order)


def compact(spark: SparkSession, target: str, compacted: str, schema: T.StructType, keys: Sequence[str],
            order: Sequence[str] | str) -> None:
    """Write the newest rows alone to the folder ``compacted``, which later merges then use."""
    if compacted.rstrip("/") == target.rstrip("/"):
        raise ValueError("a table is compacted into another folder, so that a failure leaves it whole")
    replace_table(read_merged(spark, target, schema, keys, order), compacted)
