"""Streaming jobs over the ticket status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.operators.keyed import KeyedTable
from innkeep.operators.merge import merge_latest, read_merged
from innkeep.plans.tickets import KEY, ORDER, status_history
from innkeep.session import use_utc
from innkeep.sources.store import replace_table
from innkeep.sources.tables import SCHEMAS
from innkeep.streaming.common import read_landing, run_until_caught_up

BUCKET = "key_bucket"
HISTORY_SCHEMA = T.StructType([T.StructField("ticket_id", T.LongType()), T.StructField("status_list", T.StringType()),
                               T.StructField("batch_id", T.LongType())])


def ticket_current_status_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Keep each ticket's current status; a late-logged older change never overwrites a newer one.

    Each micro-batch is reduced to its last row per ticket in event order and merged into the
    current-status table with "greatest in event order wins" - an associative, idempotent
    merge, so arrival order, replays and restarts do not change the table.
    """
    use_utc(spark)
    log = read_landing(spark, source, SCHEMAS["ticket_log"], files_per_batch).where(F.col("status_time").isNotNull())

    table = KeyedTable(spark, target, SCHEMAS["ticket_log"], KEY, ORDER)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    run_until_caught_up(log.writeStream.foreachBatch(upsert), checkpoint)
    return table.current().select("ticket_id", F.timestamp_seconds("status_time").alias("status_at"), "status", "team", "assignee")


def ticket_history_incremental(spark: SparkSession, source: str, log_store: str, target: str, checkpoint: str,
                               buckets: int = 16, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-ticket history strings current, rebuilding only the tickets a micro-batch touched.

    Each micro-batch is first stored in the log store under its batch id (a replay overwrites
    the same slice). The store is partitioned by ticket bucket, and only the buckets of the changed
    tickets are read again; choose ``buckets`` well above the tickets that change in a batch. The
    strings are rebuilt and merged into the history table by ticket_id, the later batch winning.
    """
    use_utc(spark)
    log = read_landing(spark, source, SCHEMAS["ticket_log"], files_per_batch)
    store_schema = T.StructType(list(SCHEMAS["ticket_log"].fields) + [
        T.StructField("batch_id", T.LongType()), T.StructField(BUCKET, T.IntegerType())])

    bucket = F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        replace_table(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                      .withColumn(BUCKET, bucket), log_store, [BUCKET, "batch_id"], dynamic=True)
        changed = batch.select(*KEY).distinct().withColumn(BUCKET, bucket)
        stored = spark.read.schema(store_schema).parquet(log_store)
        numbers = [r[0] for r in changed.select(BUCKET).distinct().collect()]  # at most ``buckets``
        touched = stored.where(F.col(BUCKET).isin(numbers)).join(changed, [*KEY, BUCKET], "left_semi")
        fresh = status_history(touched.select(*SCHEMAS["ticket_log"].fieldNames()))
        merge_latest(target, fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint")), KEY, "batch_id")
        batch.unpersist()

    run_until_caught_up(log.writeStream.foreachBatch(rebuild), checkpoint)
    return read_merged(spark, target, HISTORY_SCHEMA, KEY, "batch_id").drop("batch_id")
