"""Guests who asked to be forgotten: their rows go, their bookings stay in the accounts without a name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators.erasure import Holding, erase
from innkeep.operators.keyed import BUCKET
from innkeep.sources.store import replace_table
from innkeep.sources.tables import SCHEMAS

GUEST_COLUMNS = ("client_id", "age", "name_x", "type", "updated_at")  # what enriched bookings hold of a guest
FEED_BUCKET = "guest_bucket"


def store_feed(bookings: DataFrame, path: str, buckets: int = 16) -> None:
    """Store every booking message, with a guest's messages in one bucket, so that erasing a guest rewrites no other.

    Messages without a guest are dealt out by booking.
    """
    bucket = F.pmod(F.xxhash64(F.coalesce("client_id", "booking_id")), F.lit(buckets)).cast("int")
    replace_table(bookings.withColumn(FEED_BUCKET, bucket), path, [FEED_BUCKET])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SCHEMAS["bookings"].names)


def feed(path: str) -> Holding:
    """The table of ``store_feed``."""
    return Holding(path, ("client_id",), FEED_BUCKET)


def current_bookings(path: str) -> Holding:
    return Holding(path, ("client_id",), BUCKET)


def current_guests(path: str) -> Holding:
    return Holding(path, partition=BUCKET)


def guest_history(path: str) -> Holding:
    return Holding(path)


def enriched_bookings(path: str) -> Holding:
    """The nightly table."""
    return Holding(path, GUEST_COLUMNS)


def daily_enriched_bookings(path: str) -> Holding:
    """The table that is loaded day by day."""
    return Holding(path, GUEST_COLUMNS, "ingest_date")


def delivered_bookings(path: str) -> list[Holding]:
    """The tables below the folder of ``deliveries.EnrichedBookings``."""
    return [Holding(f"{path}/guests", partition=BUCKET), Holding(f"{path}/bookings_by_client_id", partition=BUCKET),
            Holding(f"{path}/bookings", ("client_id",), BUCKET), Holding(f"{path}/enriched", GUEST_COLUMNS, BUCKET)]


def erase_guests(requests: DataFrame, holdings: Iterable[Holding]) -> None:
    """Erase the guests whose ``client_id`` is in ``requests`` from all these tables.

    Prices, stays and hotels of their bookings stay. Running it again changes nothing. Guests that a source
    delivers again afterwards come back, so the source has to forget them too. Working copies that earlier
    jobs left in the shared checkpoint folder are not stored tables; let them expire.
    """
    # Kept in memory, not in a file. Once counted, Spark knows how few they are and doesn't shuffle the tables to find them.
    asked = requests.select("client_id").na.drop().distinct().persist()
    try:
        asked.count()
        for holding in holdings:
            erase(asked, "client_id", holding)
    finally:
        asked.unpersist()
