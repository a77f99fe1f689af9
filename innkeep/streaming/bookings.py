"""Streaming jobs over the booking feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.dates import parse_stay_date, utc_date
from innkeep.operators.merge import merge_latest, read_merged
from innkeep.plans.bookings import enrich
from innkeep.session import use_utc
from innkeep.sources.tables import SCHEMAS, read_table
from innkeep.streaming.common import read_landing, run_until_caught_up


def booking_stream_enrich(spark: SparkSession, source: str, data_dir: str, sink: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Enrich landed booking messages continuously; guests and hotels are static lookups.

    A stream-static inner join per micro-batch, appended through the file sink, so the sink
    holds each enriched row exactly once across stops and restarts.
    """
    use_utc(spark)
    feed = read_landing(spark, source, SCHEMAS["bookings"], files_per_batch)
    guests, hotels = read_table(spark, data_dir, "guests"), read_table(spark, data_dir, "hotels")
    out = enrich(feed, guests, hotels)
    run_until_caught_up(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(out.schema).parquet(sink)


DAILY_COUNT_SCHEMA = T.StructType([
    T.StructField("ingest_date", T.DateType()), T.StructField("messages", T.LongType()),
    T.StructField("priced", T.LongType()), T.StructField("batch_id", T.LongType())])


def daily_booking_counts_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Running per-day message counts. No watermark: a message landing on any day is counted.

    The streaming aggregate keeps one state row per day and emits changed days each
    micro-batch; ``foreachBatch`` merges them into the target keyed by day (a replayed batch
    writes the same values again, so a restart never double counts).
    """
    use_utc(spark)
    feed = read_landing(spark, source, SCHEMAS["bookings"], files_per_batch)
    counts = feed.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("booking_cost").alias("priced"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(target, batch.withColumn("batch_id", F.lit(batch_id)), ["ingest_date"], "batch_id")

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return read_merged(spark, target, DAILY_COUNT_SCHEMA, ["ingest_date"], "batch_id").drop("batch_id")


def booking_stream_windowed_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                   lateness: str = "2 hours", files_per_batch: int | None = None) -> DataFrame:
    """Hourly landed-message counts per hotel and stay date, by landing time.

    A message whose landing hour is older than the newest landing time seen minus
    ``lateness`` is dropped; each hour is written once, after the watermark closes it.
    """
    use_utc(spark)
    feed = read_landing(spark, source, SCHEMAS["bookings"], files_per_batch)
    counts = (feed.withWatermark("ingested_at", lateness)
              .groupBy(F.window("ingested_at", "1 hour").alias("w"), "hotel_id",
                       parse_stay_date("booking_date").alias("stay_date"))
              .agg(F.count(F.lit(1)).alias("bookings"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "hotel_id", "stay_date", "bookings"))
    run_until_caught_up(counts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(counts.schema).parquet(sink)
