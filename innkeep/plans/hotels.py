"""Hotel jobs: records that describe the same property, and guests that hotels have in common."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.dates import utc_date
from innkeep.functions.text import squash
from innkeep.operators.components import connected_components
from innkeep.operators.rolling import read_days, rolling_distinct, store_days
from innkeep.plans.bookings import CURRENT_BOOKINGS_SQL, current_bookings
from innkeep.session import fresh_dir, use_utc
from innkeep.sources.tables import read_table


def duplicate_clusters(hotels: DataFrame) -> DataFrame:
    """``(hotel_id, cluster_id, cluster_size)``: records linked by equal normalised name or address."""
    nodes = hotels.select(F.col("hotel_id").alias("node"))
    links = hotels.select(
        F.col("hotel_id").alias("node"),
        F.explode(F.array(
            F.concat(F.lit("name:"), squash("name")),
            F.concat(F.lit("address:"), squash("address")),
        )).alias("token"))
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (hotels.select(F.col("hotel_id").alias("node"))
            .join(comp, "node").join(sizes, "component")
            .select(F.col("node").alias("hotel_id"), F.col("component").alias("cluster_id"), "cluster_size"))


def hotel_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_clusters(read_table(spark, data_dir, "hotels"))


def shared_guests(stays: DataFrame) -> DataFrame:
    """Per pair of hotels with a common guest: guests of both, and guests of at least one.

    Takes ``hotel_id`` and ``client_id`` in any number of rows; rows without either are ignored.
    Guests who know exactly the same hotels are counted together first, so pairs are formed once
    for each combination of hotels and added up before they are shuffled.
    """
    known = stays.select("hotel_id", "client_id").na.drop().distinct()
    guests = known.groupBy("hotel_id").agg(F.count("*").alias("guests"))
    combinations = (known.groupBy("client_id").agg(F.sort_array(F.collect_list("hotel_id")).alias("hotels"))
                    .where(F.size("hotels") > 1).groupBy("hotels").agg(F.count("*").alias("n")))
    pairs = (combinations.select("n", "hotels", F.posexplode("hotels").alias("place", "hotel_a"))
             .select("n", "hotel_a", F.explode(F.slice("hotels", F.col("place") + 2, F.size("hotels"))).alias("hotel_b"))
             .groupBy("hotel_a", "hotel_b").agg(F.sum("n").alias("shared_guests")))
    for side in ("a", "b"):
        pairs = pairs.join(guests.select(F.col("hotel_id").alias(f"hotel_{side}"), F.col("guests").alias(f"guests_{side}")), f"hotel_{side}")
    either = F.col("guests_a") + F.col("guests_b") - F.col("shared_guests")
    return pairs.select("hotel_a", "hotel_b", "shared_guests", either.alias("either_guests"))


def hotel_shared_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests that every two hotels have in common by current bookings, to choose partners for joint offers."""
    bookings = read_table(spark, data_dir, "bookings").select("booking_id", "ingested_at", "hotel_id", "client_id")
    return shared_guests(current_bookings(bookings))


def hotel_guests_rolling(spark: SparkSession, data_dir: str, target: str | None = None, day: dt.date | None = None, days: int = 30) -> DataFrame:
    """Estimated guests per hotel over the last ``days`` days, for every day on which messages of the hotel landed.

    Stores a summary per hotel and day in ``target``. With ``day`` only that day's messages are read and added to
    the days already stored.
    """
    use_utc(spark)
    target = target or fresh_dir(spark, "guests_by_day")
    bookings = read_table(spark, data_dir, "bookings").select("hotel_id", "client_id", "ingested_at")
    if day is not None:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        bookings = bookings.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + dt.timedelta(days=1)))
    store_days(bookings, "hotel_id", utc_date("ingested_at"), "client_id", target)
    return rolling_distinct(read_days(spark, target, "hotel_id"), "hotel_id", days).withColumnRenamed("distinct", f"guests_{days}d")


HOTEL_SHARED_GUESTS_SQL = f"""
WITH known AS (SELECT DISTINCT hotel_id, client_id FROM ({CURRENT_BOOKINGS_SQL}) WHERE hotel_id IS NOT NULL AND client_id IS NOT NULL),
     guests AS (SELECT hotel_id, count(*) AS n FROM known GROUP BY 1),
     pairs AS (SELECT a.hotel_id AS hotel_a, b.hotel_id AS hotel_b, count(*) AS shared
               FROM known a JOIN known b ON a.client_id = b.client_id AND a.hotel_id < b.hotel_id GROUP BY 1, 2)
SELECT hotel_a, hotel_b, shared AS shared_guests, x.n + y.n - shared AS either_guests
FROM pairs JOIN guests x ON x.hotel_id = hotel_a JOIN guests y ON y.hotel_id = hotel_b
"""
