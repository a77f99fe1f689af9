"""Reruns, hot keys and inputs that must not change silently."""

import datetime

import pytest
from pyspark.sql import functions as F

from innkeep.functions.readings import temperature
from innkeep.functions.text import number_or_null
from innkeep.operators.sequences import even_slices
from innkeep.plans import bookings
from innkeep.sources.csv import read_csv_declared
from innkeep.sources.tables import SCHEMAS

DAY = datetime.datetime(2023, 5, 1, 12)


def _folder(spark, path, cost):
    rows = [(1, 1, "2023-07-01", "standard", 1, cost, "EUR", DAY),
            (2, 1, "2023-07-01", "standard", 1, "10.00", "EUR", DAY + datetime.timedelta(days=1))]
    feed = spark.createDataFrame(rows, "booking_id long, client_id long, booking_date string, room_type string, "
                                 "hotel_id long, booking_cost string, currency string, ingested_at timestamp")
    feed.withColumn("booking_cost", F.col("booking_cost").cast("decimal(18,2)")).write.parquet(f"{path}/bookings.parquet")
    spark.createDataFrame([(1, 30.0, "A", "VIP", DAY)], SCHEMAS["guests"]).write.parquet(f"{path}/guests.parquet")
    spark.createDataFrame([(1, "H", "Street 1", 3)], SCHEMAS["hotels"]).write.parquet(f"{path}/hotels.parquet")
    return path


def test_rerun_without_rows_empties_its_day_only(spark, scratch):
    target = f"{scratch}/daily"
    bookings.load_days(spark, _folder(spark, f"{scratch}/a", "5.00"), target)
    assert bookings.read_daily_table(spark, target).count() == 2
    left = bookings.daily_booking_load(spark, _folder(spark, f"{scratch}/b", None), DAY.date(), target)
    assert [r.booking_id for r in left.collect()] == [2]


def test_slices_are_even_when_one_ticket_fills_an_hour(spark):
    rows = spark.range(20_000).select(F.lit(7).alias("k"), F.when(F.col("id") < 19_800, F.col("id") % 3600)
                                      .otherwise(F.col("id") * 1000).alias("t"), F.col("id").alias("s"))
    sizes = [r["count"] for r in even_slices(rows, ["k"], ["t", "s"], slices=10).groupBy("_slice").count().collect()]
    assert max(sizes) <= 2 * 2_000


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["23", " 41.0 ", "23d", "23f", "0x1p3", "unknown", "NaN", "Infinity", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(number_or_null("t")).collect()] == [23.0, 41.0] + [None] * 8


def test_quoted_infinity_is_no_temperature(spark):
    bodies = ['{"main":{"temp":"Infinity"}}', '{"main":{"temp":"12"}}', '{"main":{"temp":12.5}}', '{"main":{"temp":7}}']
    frame = spark.createDataFrame([(b,) for b in bodies], "b string")
    assert [r[0] for r in frame.select(temperature("b")).collect()] == [None, None, 12.5, 7.0]


def test_reordered_header_fails_the_read(spark, scratch):
    names = [f.name for f in SCHEMAS["hotels"].fields]
    spark.createDataFrame([(1, "Street 1", "H", 3)], "hotel_id long, address string, name string, stars int").write.option("header", "true").csv(f"{scratch}/in")
    assert names[1:3] == ["name", "address"]
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_declared(spark, f"{scratch}/in", SCHEMAS["hotels"], f"{scratch}/bad").count()
