"""Price model and demand forecast learned from the booking feed.

``booking_cost_model`` learns robust price levels: the median euro price of each
(room type, hotel stars) cell, backed off to the room type's median for cells not seen in
training. Medians minimise absolute error, the quality measure of the model, and the model is
a table of at most (room types x star levels) rows, so applying it is a bounded broadcast join.

``hotel_demand_forecast`` forecasts next month's stays per hotel from the monthly series,
with missing months counted as zero, blending the recent mean with a linear trend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import month_start, parse_stay_date
from innkeep.functions.money import to_eur
from innkeep.plans.bookings import current_bookings
from innkeep.session import fresh_dir, use_utc
from innkeep.sources.store import replace_table, written
from innkeep.sources.tables import read_table

TRAIN_BEFORE = dt.date(2024, 7, 1)


def price_examples(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    read = bookings.select("booking_id", "ingested_at", "room_type", "hotel_id", "booking_date", "booking_cost", "currency")
    cur = current_bookings(read).select(
        "booking_id", "room_type", "hotel_id",
        parse_stay_date("booking_date").alias("stay_date"),
        to_eur("booking_cost", "currency").cast("double").alias("eur"))
    ex = cur.where(F.col("stay_date").isNotNull() & F.col("eur").isNotNull())
    return ex.join(hotels.select("hotel_id", "stars"), "hotel_id", "left")


def fit_price_levels(train: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Model rows ``(room_type, stars, level)``; ``stars`` NULL rows are the room-type fallback."""
    med = F.percentile_approx("eur", 0.5, accuracy)
    by_cell = train.groupBy("room_type", "stars").agg(med.alias("level"), F.lit(False).alias("fallback"))
    by_room = train.groupBy("room_type").agg(med.alias("level")).select(
        "room_type", F.lit(None).cast("int").alias("stars"), "level", F.lit(True).alias("fallback"))
    return by_cell.unionByName(by_room)


def predict_price(model: DataFrame, rows: DataFrame) -> DataFrame:
    cell = model.where(~F.col("fallback")).select("room_type", "stars", F.col("level").alias("cell_level"))
    room = model.where(F.col("fallback")).select("room_type", F.col("level").alias("room_level"))
    joined = (rows.join(cell, (rows.room_type == cell.room_type) & rows.stars.eqNullSafe(cell.stars), "left")
              .drop(cell.room_type, cell.stars)
              .join(room, "room_type", "left"))
    return joined.withColumn("predicted_eur", F.coalesce("cell_level", "room_level"))


def booking_cost_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       split: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Train on stays before ``split``, store the model table, predict every later stay."""
    use_utc(spark)
    model_dir = model_dir or fresh_dir(spark, "price_model")
    # Training and prediction both read the examples, so they are written once.
    ex = written(price_examples(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "hotels")), "price_examples")
    replace_table(fit_price_levels(ex.where(F.col("stay_date") < F.lit(split))), model_dir)
    model = spark.read.parquet(model_dir)
    test = ex.where(F.col("stay_date") >= F.lit(split))
    return predict_price(model, test).select("booking_id", "predicted_eur")


def monthly_demand(bookings: DataFrame) -> DataFrame:
    """``(hotel_id, month, bookings)`` of current bookings by stay month, gaps filled with 0.

    Each hotel's months run from its first stay month to the last month of the feed; the
    grid is generated per hotel with ``sequence``, not by crossing hotels with months.
    """
    cur = current_bookings(bookings.select("booking_id", "ingested_at", "hotel_id", "booking_date")).where(F.col("hotel_id").isNotNull())
    m = cur.select("hotel_id", month_start(parse_stay_date("booking_date")).alias("month")).where("month IS NOT NULL")
    counts = written(m.groupBy("hotel_id", "month").agg(F.count(F.lit(1)).alias("bookings")), "monthly_counts")
    # The last month of the feed is one scalar, read once and used as a literal.
    last = counts.agg(F.max("month")).first()[0]
    spans = counts.groupBy("hotel_id").agg(F.min("month").alias("first")).withColumn("last", F.lit(last))
    grid = spans.select("hotel_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return grid.join(counts, ["hotel_id", "month"], "left").select(
        "hotel_id", "month", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"))


def forecast_next_month(monthly: DataFrame, window: int = 6) -> DataFrame:
    """Per hotel: forecast for the month after the series ends.

    ``forecast = 0.5 * mean(last 3 months) + 0.5 * linear trend over the last ``window``
    months``, floored at 0.
    """
    w = Window.partitionBy("hotel_id").orderBy(F.col("month").desc())
    recent = monthly.withColumn("age", F.row_number().over(w)).where(F.col("age") <= window)
    x = -F.col("age").cast("double")
    per = recent.groupBy("hotel_id").agg(
        F.max("month").alias("last_month"),
        F.avg(F.when(F.col("age") <= 3, F.col("bookings"))).alias("recent_mean"),
        F.regr_slope(F.col("bookings").cast("double"), x).alias("slope"),
        F.regr_intercept(F.col("bookings").cast("double"), x).alias("intercept"),
        F.max(F.when(F.col("age") == 1, F.col("bookings"))).alias("last_bookings"))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.lit(0.0), F.col("recent_mean"))
    fc = F.greatest(F.lit(0.0), 0.5 * F.col("recent_mean") + 0.5 * trend)
    return per.select("hotel_id", F.add_months("last_month", 1).alias("forecast_month"),
                      F.col("last_bookings").alias("last_month_bookings"),
                      F.col("recent_mean").alias("recent_mean"), fc.alias("forecast_bookings"))


def hotel_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return forecast_next_month(monthly_demand(read_table(spark, data_dir, "bookings")))
