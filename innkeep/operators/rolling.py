"""Distinct counts over any span of days, from one stored sketch per key and day.

Sketches merge, so a day's rows are read once, when the day is added. Rolling windows don't merge a
day again for each window it lies in: days are cut into blocks as long as the window, and every window is
the end of one block and the beginning of the next, which two running unions per block provide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import month_start
from innkeep.operators.dedup import latest_per_key

PRECISION = 14  # of a sketch: a standard error of 0.8 %, in at most 16 KB


def store_days(rows: DataFrame, key: str, day: Column, item: str, target: str) -> None:
    """Add the days found in ``rows`` to the summaries at ``target``: one sketch of ``item`` per key and day.

    ``rows`` must hold each day whole. A day may be added again; the load with the most rows counts.
    Rows without key are left out. The summaries lie in folders by month.
    """
    summaries = (rows.where(F.col(key).isNotNull()).groupBy(F.col(key), day.alias("day"))
                 .agg(F.count("*").alias("rows"), F.hll_sketch_agg(item, PRECISION).alias("sketch")))
    (summaries.withColumn("month", month_start("day")).hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(target))


def read_days(spark: SparkSession, target: str, key: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Stored summaries: ``key``, ``day`` and ``sketch``, from ``first`` to ``last`` if these are given."""
    days = spark.read.parquet(target)
    if first is not None:
        days = days.where((F.col("month") >= first.replace(day=1)) & (F.col("day") >= first))
    if last is not None:
        days = days.where((F.col("month") <= last) & (F.col("day") <= last))
    return latest_per_key(days.select(key, "day", "rows", "sketch"), [key, "day"], "rows").drop("rows")


def distinct_between(spark: SparkSession, target: str, key: str, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct items per key from ``first`` to ``last``, both included; only these days are read."""
    days = read_days(spark, target, key, first, last)
    return days.groupBy(key).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct"))


def rolling_distinct(summaries: DataFrame, key: str, days: int) -> DataFrame:
    """Estimated distinct items per key over each stored day and the ``days`` - 1 before it: ``key``, ``day``, ``distinct``."""
    number = F.unix_date("day")
    dealt = summaries.select(key, number.alias("_day"), F.floor(number / days).alias("_block"), "sketch")
    block = Window.partitionBy(key, "_block")
    up_to = F.hll_union_agg("sketch").over(block.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0))
    since = F.hll_union_agg("sketch").over(block.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.lag("_day").over(block.orderBy("_day")), F.col("_block") * days - 1)
    begun = dealt.select(key, "_day", up_to.alias("_begun"))
    # The end of a block from one stored day on serves all windows that begin after the stored day before it.
    ends = dealt.select(key, "_day", since.alias("_ended"), before.alias("_before"))
    ends = ends.select(key, "_ended", F.explode(F.sequence(F.col("_before") + days, F.col("_day").cast("long") + days - 1)).alias("_day"))
    ends = ends.where(F.col("_day") % days != days - 1)  # a window that begins with its block needs no other
    both = F.coalesce(F.hll_union("_begun", "_ended"), "_begun")
    return (begun.join(ends, [key, "_day"], "left")
            .select(key, F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), F.hll_sketch_estimate(both).alias("distinct")))
