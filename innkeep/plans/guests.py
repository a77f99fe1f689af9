"""Guest dimension jobs: current guests, the slowly changing history, type profile, duplicates.

The guest file receives late edits: a guest may have several rows with increasing
``updated_at``; rows equal in ``client_id`` and ``updated_at`` are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.text import fold
from innkeep.operators.asof import as_of_join
from innkeep.operators.dedup import latest_per_key
from innkeep.operators.keyed import KeyedTable
from innkeep.plans.bookings import current_bookings
from innkeep.session import fresh_dir, use_utc
from innkeep.sources.store import replace_table
from innkeep.sources.tables import SCHEMAS, read_table


def _guests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "guests")


def current_guests(guests: DataFrame) -> DataFrame:
    return latest_per_key(guests, ["client_id"], "updated_at")


def guests_current(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the guest file into the current-guests table; newer ``updated_at`` wins."""
    target = target or fresh_dir(spark, "current_guests")
    table = KeyedTable(spark, target, SCHEMAS["guests"], ["client_id"], ["updated_at"])
    table.merge(_guests(spark, data_dir))
    return table.current()


def history(guests: DataFrame) -> DataFrame:
    """Validity intervals per guest version: ``[valid_from, valid_to)``, open for the current one."""
    versions = guests.dropDuplicates(["client_id", "updated_at"])
    nxt = F.lead("updated_at").over(Window.partitionBy("client_id").orderBy("updated_at"))
    return versions.select(
        "client_id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"), "age", "name", "type")


def guests_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the guest history table, closing superseded versions."""
    target = target or fresh_dir(spark, "guest_history")
    replace_table(history(_guests(spark, data_dir)), target)
    return spark.read.parquet(target)


def guest_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_guests(_guests(spark, data_dir).select("client_id", "updated_at", "type"))
    return cur.groupBy(fold("type").alias("guest_type")).agg(F.count(F.lit(1)).alias("guests"))


def guest_rows_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _guests(spark, data_dir).distinct()


def bookings_guest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current booking with the guest version valid when the booking landed.

    The version is the latest one with ``updated_at`` not after ``ingested_at``; bookings without one
    keep NULL guest fields. Guests with very many bookings and versions are spread over tasks.
    """
    bookings = read_table(spark, data_dir, "bookings")
    cur = current_bookings(bookings.select("booking_id", "ingested_at", "client_id", "hotel_id", "room_type"))
    versions = _guests(spark, data_dir).select("client_id", F.col("updated_at").alias("valid_from"), F.col("age").alias("guest_age"),
                                               F.col("name").alias("guest_name"), F.col("type").alias("guest_type"))
    found = as_of_join(cur, versions, "client_id", "ingested_at", "valid_from", ["valid_from", "guest_age", "guest_name", "guest_type"])
    return found.select("booking_id", "client_id", "ingested_at", "hotel_id", "room_type", "valid_from", "guest_age", "guest_name", "guest_type")


CURRENT_GUESTS_SQL = """SELECT * FROM guests
 QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC) = 1"""

GUESTS_HISTORY_SQL = """
SELECT client_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current, age, name, type
FROM (SELECT DISTINCT ON (client_id, updated_at) * FROM guests)
WINDOW w AS (PARTITION BY client_id ORDER BY updated_at)
"""

GUEST_TYPE_COUNTS_SQL = f"""
SELECT lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) AS guest_type, count(*) AS guests
FROM ({CURRENT_GUESTS_SQL}) GROUP BY 1
"""

GUEST_ROWS_DISTINCT_SQL = "SELECT DISTINCT * FROM guests"

BOOKINGS_GUEST_VERSION_SQL = f"""
WITH cur AS (SELECT * FROM bookings
             QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) = 1),
     v AS ({GUESTS_HISTORY_SQL})
SELECT cur.booking_id, cur.client_id, cur.ingested_at, cur.hotel_id, cur.room_type, v.valid_from,
       v.age AS guest_age, v.name AS guest_name, v.type AS guest_type
FROM cur LEFT JOIN v ON cur.client_id = v.client_id AND v.valid_from <= cur.ingested_at
                     AND (v.valid_to IS NULL OR cur.ingested_at < v.valid_to)
"""
