"""The enriched bookings kept up to date, delivery by delivery.

Bookings, guests and hotels arrive in any order and split. A delivery joins only the bookings that it
affects: those it brings, and those of its guests and hotels, which two indexes name. Bookings wait in
the store until their guest and hotel arrive. All tables lie in buckets by key, so the work follows
the delivery's size, not the store's.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.operators.keyed import COMPRESSION, KeyedTable
from innkeep.plans.bookings import ENRICHED_COLUMNS, enrich
from innkeep.session import fresh_dir, use_utc
from innkeep.sources.store import written
from innkeep.sources.tables import SCHEMAS, read_table

FEEDS = ("bookings", "guests", "hotels")
_LONG, _TEXT = T.LongType(), T.StringType()
_ENRICHED = T.StructType([T.StructField(name, kind) for name, kind in (
    ("booking_id", _LONG), ("client_id", _LONG), ("booking_date", T.DateType()), ("room_type", _TEXT), ("hotel_id", _LONG),
    ("ingested_at", T.TimestampType()), ("age", T.DoubleType()), ("name_x", _TEXT), ("type", _TEXT), ("updated_at", T.TimestampType()),
    ("name_y", _TEXT), ("address", _TEXT), ("stars", T.IntegerType()), ("booking_cost_eur", T.DecimalType(22, 4)),
    ("gone", T.BooleanType()), ("delivery", _LONG))])


class EnrichedBookings:
    """Store of the three feeds, their indexes and the enriched table, in folders below ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        use_utc(spark)
        self.spark = spark

        def table(name: str, schema: T.StructType, keys: list[str], order: list[str], dealt_by: list[str] | None = None) -> KeyedTable:
            return KeyedTable(spark, posixpath.join(path, name), schema, keys, order, buckets, dealt_by)

        hotels = SCHEMAS["hotels"]
        self.feeds = {
            "bookings": table("bookings", SCHEMAS["bookings"], ["booking_id"], ["ingested_at"]),
            "guests": table("guests", SCHEMAS["guests"], ["client_id"], ["updated_at"]),
            # Hotels carry no time of change: of different rows the one that sorts last counts, in whatever order they come.
            "hotels": table("hotels", hotels, ["hotel_id"], [n for n in hotels.names if n != "hotel_id"]),
        }
        self.bookings_of = {
            key: table(f"bookings_by_{key}", T.StructType([T.StructField(key, _LONG), T.StructField("booking_id", _LONG)]), [key, "booking_id"], [], [key])
            for key in ("client_id", "hotel_id")}
        self.enriched = table("enriched", _ENRICHED, ["booking_id"], ["delivery"])

    def apply(self, **delivered: DataFrame) -> None:
        """Take in new rows of ``bookings``, ``guests`` or ``hotels``.

        The enriched rows are stored before the feeds. If the job stops in between, the same delivery
        still counts as new and is worked out again, with the same result.
        """
        news = {name: self.feeds[name].news(rows) for name, rows in delivered.items()}
        news = {name: rows for name, rows in news.items() if not rows.isEmpty()}
        if not news:
            return
        affected = [news["bookings"].select("booking_id")] if "bookings" in news else []
        affected += [self._bookings_of(key, news[name]) for key, name in (("client_id", "guests"), ("hotel_id", "hotels")) if name in news]
        affected = written(reduce(DataFrame.union, affected).distinct(), "affected")
        if "bookings" in news:  # newer than the stored ones, which therefore needn't be compared with them
            others = affected.join(news["bookings"], "booking_id", "left_anti")
            bookings = written(self.feeds["bookings"].matching(others), "affected_bookings", COMPRESSION).union(news["bookings"])
        else:
            bookings = written(self.feeds["bookings"].matching(affected), "affected_bookings", COMPRESSION)
        rows = enrich(bookings, self.feeds["guests"].matching(bookings.where("client_id is not null"), news.get("guests")),
                      self.feeds["hotels"].matching(bookings.where("hotel_id is not null"), news.get("hotels")))
        number = F.lit((self.enriched.versions().agg(F.max("delivery")).first()[0] or 0) + 1).cast("long")
        rows = written(rows.withColumns({"gone": F.lit(False), "delivery": number}).select(*_ENRICHED.names), "enriched", COMPRESSION)
        # Bookings of erased guests have no client_id; they stay as they were.
        before = self.enriched.matching(affected).where("not gone and client_id is not null").select("booking_id")
        gone = before.join(rows, "booking_id", "left_anti").withColumns({"gone": F.lit(True), "delivery": number})
        gone = written(rows.where("false").unionByName(gone, allowMissingColumns=True), "gone")
        self.enriched.add(rows.union(gone))
        if "bookings" in news:
            for key, index in self.bookings_of.items():
                index.add(index.news(news["bookings"].select(key, "booking_id")))
        for name, rows in news.items():
            self.feeds[name].add(rows)

    def _bookings_of(self, key: str, owners: DataFrame) -> DataFrame:
        """Bookings that have, or once had, one of these guests or hotels."""
        return self.bookings_of[key].versions(owners).join(owners.select(key), key, "left_semi").select("booking_id")

    def current(self) -> DataFrame:
        return self.enriched.current().where("not gone").select(*ENRICHED_COLUMNS)


def bookings_enriched_current(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Take the folder's bookings, guests and hotels into the store; return one enriched row per priced, matched booking."""
    table = EnrichedBookings(spark, store or fresh_dir(spark, "enriched_bookings"))
    table.apply(**{name: read_table(spark, data_dir, name) for name in FEEDS})
    return table.current()


BOOKINGS_ENRICHED_CURRENT_SQL = """
WITH b AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) = 1),
     g AS (SELECT * FROM guests QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC) = 1)
SELECT b.booking_id, b.client_id,
       CASE WHEN regexp_full_match(b.booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
            THEN TRY_CAST(replace(b.booking_date, '/', '-') AS DATE) END AS booking_date,
       b.room_type, b.hotel_id, b.ingested_at, g.age, g.name AS name_x, g.type, g.updated_at, h.name AS name_y, h.address, h.stars,
       b.booking_cost * CASE b.currency WHEN 'GBP' THEN 1.15 WHEN 'EUR' THEN 1.00 END AS booking_cost_eur
FROM b JOIN g ON b.client_id = g.client_id JOIN hotels h ON b.hotel_id = h.hotel_id
WHERE b.booking_cost IS NOT NULL AND b.currency IS NOT NULL
"""
