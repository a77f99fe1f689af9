"""Weather reply jobs: status gate, temperature labels and daily city summaries.

The daily weather job fetched one reply, read ``main.temp`` and branched on warm or cold;
here the same decision is a column over every landed reply, so one plan handles any number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.dates import utc_date
from innkeep.functions.readings import accepted, temperature, threshold_label
from innkeep.session import fresh_dir, use_utc
from innkeep.sources.store import replace_table
from innkeep.sources.tables import read_table

def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "weather_responses")


def flag_status(replies: DataFrame) -> DataFrame:
    return replies.withColumn("accepted", accepted("status_code"))


def classify(replies: DataFrame) -> DataFrame:
    """Accepted replies with their temperature and warm/cold label."""
    ok = replies.where(accepted("status_code"))
    t = temperature("body")
    return ok.select("response_id", "city", "requested_at", t.alias("temperature"),
                     threshold_label(t).alias("label"))


def response_status_check(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Flag every reply; rejected replies are also written to a quarantine table."""
    quarantine = quarantine or fresh_dir(spark, "rejected_replies")
    flagged = flag_status(_replies(spark, data_dir))
    replace_table(flagged.where(~F.col("accepted")).drop("accepted"), quarantine)
    return flagged.select("response_id", "status_code", "accepted")


def classify_readings(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Classify accepted replies; rejected replies go to their own table."""
    rejected = rejected or fresh_dir(spark, "rejected_replies")
    replies = _replies(spark, data_dir)
    replace_table(replies.where(~accepted("status_code")), rejected)
    return classify(replies)


def city_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    r = classify(_replies(spark, data_dir))
    return r.groupBy("city", utc_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("valid"),
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"), F.count_if(F.col("label") == "warm").alias("warm"))


_RAW_TEMP_SQL = """CASE WHEN json_type(TRY_CAST(body AS JSON), '$.main.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(TRY_CAST(body AS JSON), '$.main.temp') AS DOUBLE) END"""
_TEMP_SQL = f"CASE WHEN isnan({_RAW_TEMP_SQL}) THEN NULL ELSE {_RAW_TEMP_SQL} END"

CLASSIFY_READINGS_SQL = f"""
SELECT response_id, city, requested_at, t AS temperature,
       CASE WHEN t > 15 THEN 'warm' WHEN t <= 15 THEN 'cold' END AS label
FROM (SELECT *, {_TEMP_SQL} AS t FROM weather_responses WHERE status_code = 200)
"""

RESPONSE_STATUS_CHECK_SQL = """
SELECT response_id, status_code, coalesce(status_code = 200, false) AS accepted FROM weather_responses
"""

CITY_DAILY_TEMPERATURE_SQL = f"""
SELECT city, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS readings, count(temperature) AS valid,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp,
       count(*) FILTER (WHERE label = 'warm') AS warm
FROM ({CLASSIFY_READINGS_SQL}) GROUP BY ALL
"""
