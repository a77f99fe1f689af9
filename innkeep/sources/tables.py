"""Declared schemas of the raw input tables and a reader that enforces them.

Jobs never infer schemas: every raw table is read with the schema below, so a changed feed
fails loudly at the scan instead of silently changing types further down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from innkeep.session import table_path

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bookings": _schema(
        ("booking_id", _L), ("client_id", _L), ("booking_date", _S), ("room_type", _S),
        ("hotel_id", _L), ("booking_cost", MONEY), ("currency", _S), ("ingested_at", _TS),
    ),
    "guests": _schema(
        ("client_id", _L), ("age", _D), ("name", _S), ("type", _S), ("updated_at", _TS),
    ),
    "hotels": _schema(("hotel_id", _L), ("name", _S), ("address", _S), ("stars", _I)),
    "ticket_log": _schema(
        ("ticket_id", _L), ("status_time", _L), ("status", _S), ("team", _S),
        ("assignee", _S), ("logged_at", _TS),
    ),
    "players": _schema(
        ("player_id", _S), ("name", _S), ("age", _S), ("nationality", _S), ("club", _S),
        ("position", _S), ("overall", _S), ("joined", _S), ("contract_valid_until", _S),
    ),
    "movies": _schema(
        ("movie_id", _L), ("movies_type", _S), ("director", _S), ("year_of_issue", _I),
        ("length_in_minutes", _I), ("rate", _D), ("batch", _I), ("loaded_at", _TS),
    ),
    "loan_schedules": _schema(
        ("workbook", _S), ("sheet", _S), ("month", _I),
        ("principal_payment", MONEY), ("interest_payment", MONEY),
    ),
    "weather_responses": _schema(
        ("response_id", _L), ("city", _S), ("requested_at", _TS), ("landed_at", _TS),
        ("status_code", _I), ("body", _S),
    ),
    "model_scores": _schema(("run_id", _L), ("model", _S), ("accuracy", _I), ("trained_at", _TS)),
    "staff_assignments": _schema(
        ("employee_id", _S), ("name", _S), ("job_id", _S), ("job_title", _S), ("age", _S),
        ("city", _S),
    ),
}

# Messages of the hotel desks arrive as a stream of their own.
BOOKING_MESSAGES = _schema(("message_id", _L), ("hotel_id", _L), ("stay_date", T.DateType()), ("booked_at", _TS), ("landed_at", _TS))

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
