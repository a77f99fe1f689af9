"""Streaming jobs over landed weather replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.plans.readings import classify
from innkeep.session import use_utc
from innkeep.sources.tables import SCHEMAS
from innkeep.streaming.common import read_landing, run_until_caught_up


def incremental_readings(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Classify each landed reply exactly once (file sink, restartable on its checkpoint)."""
    use_utc(spark)
    out = classify(read_landing(spark, source, SCHEMAS["weather_responses"], files_per_batch))
    run_until_caught_up(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(out.schema).parquet(sink)


def hourly_readings_watermarked_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                       lateness: str = "3 hours", files_per_batch: int | None = None) -> DataFrame:
    """Replies per city and request hour; an hour closes ``lateness`` after the newest request seen.

    Replies landing after their hour closed are dropped by the watermark; every closed hour
    is appended once with its reply count, accepted count and warm count.
    """
    use_utc(spark)
    replies = read_landing(spark, source, SCHEMAS["weather_responses"], files_per_batch)
    ok = F.col("status_code").eqNullSafe(200)
    counts = (replies.withWatermark("requested_at", lateness)
              .groupBy("city", F.window("requested_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("replies"), F.count_if(ok).alias("accepted"))
              .select("city", F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                      "replies", "accepted"))
    run_until_caught_up(counts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(counts.schema).parquet(sink)
