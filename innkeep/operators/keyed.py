"""Keyed tables that are kept up to date by small deliveries.

Rows lie in buckets by their key. A delivery is compared with the keys and versions of the buckets
that it touches, and only rows newer than the stored ones are added; so a repeated delivery adds
nothing. Superseded versions stay until they outweigh a bucket's current rows, which are then written anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from innkeep.operators.dedup import latest_per_key
from innkeep.sources.store import replace_table, written

BUCKET = "key_bucket"
COMPRESSION = "zstd"


class KeyedTable:
    """Parquet table with one current row per key: the one greatest in ``order``, or the first to come if that is empty.

    ``buckets`` never changes for a table; choose it so that one holds about a gigabyte. Rows are dealt
    into them by the columns ``dealt_by``, part of the key. Rows with equal key and order are taken for copies.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str],
                 buckets: int = 16, dealt_by: Sequence[str] | None = None):
        self.spark, self.path, self.schema, self.buckets = spark, path, schema, buckets
        self.keys, self.order, self.dealt_by = list(keys), list(order), list(dealt_by or keys)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.dealt_by), F.lit(self.buckets)).cast("int")

    def _touched(self, keys: DataFrame) -> list[int]:
        """Buckets of some keys; at most ``buckets`` numbers reach Spark's driver."""
        return [r[0] for r in keys.select(self._bucket()).distinct().collect()]

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order) if self.order else rows.dropDuplicates(self.keys)

    def _stored(self, buckets: list[int] | None = None) -> DataFrame:
        try:
            rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(self.path)
        except AnalysisException:  # nothing stored yet
            return self.spark.createDataFrame([], self.schema).where("false")  # Spark leaves out joins with it
        return (rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets))).select(*self.schema.names)

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Stored rows, superseded ones included; with ``near`` only from the buckets of its keys."""
        return self._stored(None if near is None else self._touched(near))

    def current(self) -> DataFrame:
        """The current row of every key. Only keys with superseded rows are compared; the others' rows aren't shuffled."""
        rows = self.versions()
        again = written(rows.groupBy(*self.keys).count().where("count > 1").select(*self.keys), "several_versions")
        if again.isEmpty():
            return rows
        return rows.join(again, self.keys, "left_anti").select(*rows.columns).union(
            self._latest(rows.join(again, self.keys, "left_semi").select(*rows.columns)))

    def matching(self, keys: DataFrame, news: DataFrame | None = None) -> DataFrame:
        """Current rows of the given keys, as they will be once ``news`` are added.

        ``keys`` may have only some of the key's columns, but all by which rows are dealt into buckets.
        """
        rows, on = self.versions(keys), [k for k in self.keys if k in keys.columns]
        rows = rows if news is None else rows.unionByName(news.select(*self.schema.names))
        return self._latest(rows.join(keys.select(*on).distinct(), on, "left_semi"))

    def news(self, batch: DataFrame) -> DataFrame:
        """The batch's latest row per key, where it is newer than the stored one. Rows without a key are left out."""
        newest = self._latest(batch.select(*self.schema.names).na.drop(subset=self.keys))
        if not self.order:
            return written(newest.join(self.versions(batch), self.keys, "left_anti"), "news", COMPRESSION)
        seen = self.versions(batch).groupBy(*self.keys).agg(F.max(F.struct(*self.order)).alias("_seen"))
        return written(newest.join(seen, self.keys, "left").where(F.col("_seen").isNull() | (F.struct(*self.order) > F.col("_seen")))
                       .select(*self.schema.names), "news", COMPRESSION)

    def merge(self, batch: DataFrame) -> None:
        """Take in a batch: per key the greatest row in order survives, so a repeated batch changes nothing."""
        self.add(self.news(batch))

    def add(self, news: DataFrame) -> None:
        """Store rows that ``news`` returned; buckets in which superseded rows now outweigh are written anew.

        Every task that reads them adds a file to each bucket, so rows should come from a few large files, as those of ``news`` do.
        """
        touched = self._touched(news)
        if not touched:
            return
        bucket = self._bucket()
        news.withColumn(BUCKET, bucket).write.mode("append").partitionBy(BUCKET).parquet(self.path, compression=COMPRESSION)
        if not self.order:  # no row is ever superseded
            return
        sizes = self._stored(touched).groupBy(bucket.alias(BUCKET)).agg(
            F.count("*").alias("rows"), F.approx_count_distinct(F.xxhash64(*self.keys)).alias("keys"))
        crowded = [r[BUCKET] for r in sizes.where("rows > 2 * keys").collect()]
        if crowded:
            rows = written(self._latest(self._stored(crowded)), "compacted")
            replace_table(rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET), self.path, [BUCKET], dynamic=True)
