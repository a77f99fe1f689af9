"""Replacing Parquet tables safely.

Jobs replace their output tables with Spark's overwrite save mode, which removes the old
content of the target folder. Before that, ``replace_table`` checks that the folder is either
absent, empty, a committed Spark output (it holds a ``_SUCCESS`` marker) or a Parquet table
(every visible file is a ``.parquet`` file); any other folder is refused, so a mistyped target
can never wipe unrelated files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from innkeep.session import fresh_dir


class NotATable(RuntimeError):
    pass


def check_replaceable(spark: SparkSession, target: str) -> None:
    try:
        spark.read.format("binaryFile").load(posixpath.join(target, "_SUCCESS"))  # fails when absent
        return
    except AnalysisException:
        pass
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(target).select("path")
        foreign = files.where(~F.col("path").endswith(".parquet")).limit(1).collect()
    except AnalysisException:
        return  # the folder does not exist yet
    if foreign:
        raise NotATable(f"refusing to replace {target}: it is not a table written by Spark")


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written to a new shared folder and read back, for results that several steps read."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, target: str, partition_by: Sequence[str] = (), dynamic: bool = False) -> None:
    """Write ``df`` as the new content of the table at ``target``.

    ``dynamic=True`` replaces only the partitions present in ``df`` (dynamic partition
    overwrite); the others stay as they are. That mode removes nothing but the partition
    folders it rewrites, so the folder check is needed only for full replacement.
    """
    if not dynamic:
        check_replaceable(df.sparkSession, target)
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
