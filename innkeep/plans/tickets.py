"""Service-desk jobs over the ticket status log.

Within a ticket, rows with a status time are ordered by status_time, status, team, assignee,
logged_at (ascending, NULLs first, text by code point). Rows without a status time take no
place in the order. The log is staged once with declared types; every report reads the stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import utc_date_of_seconds
from innkeep.functions.tickets import CLOSED_STATUS, history_entry
from innkeep.operators.dedup import first_in_order, last_in_order, latest_per_key
from innkeep.operators.sequences import ordered_join, with_next
from innkeep.session import fresh_dir, use_utc
from innkeep.sources.excel import read_workbooks
from innkeep.sources.store import replace_table, written
from innkeep.sources.tables import SCHEMAS, read_table

KEY = ["ticket_id"]
ORDER = ["status_time", "status", "team", "assignee", "logged_at"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ticket_log")


def stage_log(spark: SparkSession, log: DataFrame, target: str) -> DataFrame:
    """Write the raw log with its declared types to a staging table and read it back."""
    replace_table(log.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["ticket_log"].fields]), target)
    return spark.read.schema(SCHEMAS["ticket_log"]).parquet(target)


def ticket_sheet_load(spark: SparkSession, folder: str, target: str | None = None,
                      sheet: str = "Sheet1") -> DataFrame:
    """Load sheet ``sheet`` of every exported workbook in ``folder`` into the staging table."""
    use_utc(spark)
    target = target or fresh_dir(spark, "ticket_staging")
    rows = read_workbooks(spark, folder, [sheet], SCHEMAS["ticket_log"]).drop("workbook", "sheet")
    return stage_log(spark, rows, target)


def status_history(log: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """One readable history string per ticket: '<dd.MM.yy HH.mm> <code>, ...' in event order.

    Built in two levels: each (ticket, day) joins its own entries in order, then each ticket
    joins its day strings in day order. A ticket with a very long history is sorted by many
    tasks; the last step only concatenates one string per day.
    """
    entry = history_entry("status_time", "status")
    day = F.floor(F.col("status_time") / F.lit(chunk_seconds)).cast("long").alias("_day")
    daily = log.groupBy(*KEY, day).agg(ordered_join(ORDER, entry, ", ").alias("_part"))
    nonempty = F.when(F.col("_day").isNotNull() & (F.length("_part") > 0), F.col("_part"))
    return daily.groupBy(*KEY).agg(ordered_join(["_day"], nonempty, ", ").alias("status_list"))


def ticket_status_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stage the log, then replace the history table with one string per ticket."""
    target = target or fresh_dir(spark, "ticket_history")
    staged = stage_log(spark, _log(spark, data_dir), target + "/staging")
    replace_table(status_history(staged), target + "/history")
    return spark.read.parquet(target + "/history")


def dwell(log: DataFrame) -> DataFrame:
    """Every row with ``status_at`` and the fractional hours until the ticket's next change.

    The next change comes from a per-ticket window; a ticket with a very long history is cut
    into time slices with a fix-up between them, so it is spread over many tasks.
    """
    seq = with_next(log, KEY, ORDER, "status_time", ["status_time"])
    return seq.select(
        "ticket_id", "status_time", F.timestamp_seconds("status_time").alias("status_at"),
        "status", "team", "assignee", "logged_at",
        ((F.col("next_status_time") - F.col("status_time")) / F.lit(3600.0)).alias("dwell_hours"))


def ticket_dwell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return dwell(_log(spark, data_dir))


def ticket_status_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dwell(_log(spark, data_dir)).where(F.col("dwell_hours").isNotNull())
    return (d.groupBy("status").agg(F.count(F.lit(1)).alias("rows"), F.sum("dwell_hours").alias("total_hours"))
            .withColumn("avg_hours", F.col("total_hours") / F.col("rows")))


def ticket_dwell_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    d = dwell(_log(spark, data_dir)).where(F.col("dwell_hours").isNotNull())
    q = F.percentile_approx("dwell_hours", [0.5, 0.95], accuracy)
    return (d.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("status", "n", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p95_hours")))


def lifecycle(log: DataFrame) -> DataFrame:
    """Per ticket: events, first and last change, last status, closed flag and hours to close.

    A plain aggregation (min/max of the ordering struct), combined map-side, so a ticket with
    a very long history costs no more than its share of the scan.
    """
    timed = F.col("status_time").isNotNull()
    agg = log.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("events"),
        first_in_order(ORDER, [], timed).alias("first"),
        last_in_order(ORDER, [], timed).alias("last"))
    closed = F.coalesce(F.col("last.status") == F.lit(CLOSED_STATUS), F.lit(False))
    return agg.select(
        "ticket_id", "events",
        F.timestamp_seconds("first.status_time").alias("first_at"),
        F.timestamp_seconds("last.status_time").alias("last_at"),
        F.col("last.status").alias("last_status"),
        closed.alias("is_closed"),
        F.when(closed, (F.col("last.status_time") - F.col("first.status_time")) / F.lit(3600.0)).alias("hours_open"))


def ticket_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle(_log(spark, data_dir))


def transitions(log: DataFrame) -> DataFrame:
    """Pairs (status, next status) within each ticket's timed rows, counted."""
    seq = with_next(log.where(F.col("status_time").isNotNull()), KEY, ORDER, "status_time",
                    ["status", "status_time"])
    return (seq.where(F.col("next_status_time").isNotNull())
            .groupBy(F.col("status").alias("from_status"), F.col("next_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def ticket_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions(_log(spark, data_dir))


def ticket_reopen_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and month of closing: closings, and how many were followed by a reopening.

    A closing is a row with status 'Закрыт'; it counts as reopened when the ticket's next
    change (in event order) has any other status. Team and month are those of the closing row.
    """
    log = _log(spark, data_dir)
    seq = with_next(log, KEY, ORDER, "status_time", ["status", "status_time"])
    closes = seq.where((F.col("status") == CLOSED_STATUS) & F.col("status_time").isNotNull())
    reopened = F.col("next_status_time").isNotNull() & ~F.col("next_status").eqNullSafe(F.lit(CLOSED_STATUS))
    return (closes.groupBy("team", F.trunc(utc_date_of_seconds("status_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("closes"), F.count_if(reopened).alias("reopened"))
            .withColumn("reopen_rate", F.col("reopened") / F.col("closes")))


def cumulative_flow(log: DataFrame) -> DataFrame:
    """How many tickets stood in each status at the end of every UTC day.

    Each ticket is reduced to its last status a day, map-side. Arrivals and departures are summed by
    status and day, and their running total fills the days without changes.
    """
    rows = log.where("status_time IS NOT NULL").select(*KEY, *ORDER, utc_date_of_seconds("status_time").alias("day"))
    leaves = F.lead("day").over(Window.partitionBy(*KEY).orderBy("day"))
    daily = latest_per_key(rows, [*KEY, "day"], ORDER).withColumn("leaves", leaves)
    step = lambda day, n: F.struct(F.col(day).alias("day"), F.lit(n).alias("n"))
    steps = daily.select("status", F.explode(F.array(step("day", 1), step("leaves", -1))).alias("step"))
    changes = written(steps.where("step.day IS NOT NULL").groupBy("status", F.col("step.day").alias("day"))
                      .agg(F.sum("step.n").alias("change")), "status_changes")
    last = F.lit(changes.agg(F.max("day")).first()[0]).cast("date")
    in_order = Window.partitionBy("status").orderBy("day")
    standing = changes.select("status", "day", F.sum("change").over(in_order).alias("tickets"),
                              F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), last).alias("until"))
    return standing.where("tickets > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "status", "tickets")


def ticket_cumulative_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_flow(_log(spark, data_dir))


def team_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir).where(F.col("status_time").isNotNull())
    return log.groupBy("team", utc_date_of_seconds("status_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("ticket_id").alias("tickets"))


_ORDER_SQL = "status_time, status, team, assignee, logged_at"
_ORDER_NULLS_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in _ORDER_SQL.split(", "))
_ENTRY_SQL = """strftime(make_timestamp(status_time * 1000000), '%d.%m.%y %H.%M') || ' ' ||
  coalesce(CASE status WHEN 'Зарегистрирован' THEN 'З' WHEN 'Закрыт' THEN 'ЗТ' ELSE status END, '')"""

TICKET_STATUS_HISTORY_SQL = f"""
SELECT ticket_id, coalesce(string_agg(CASE WHEN status_time IS NOT NULL THEN {_ENTRY_SQL} END, ', '
       ORDER BY {_ORDER_NULLS_SQL}), '') AS status_list
FROM ticket_log GROUP BY ticket_id
"""

TICKET_DWELL_HOURS_SQL = f"""
SELECT ticket_id, status_time, to_timestamp(status_time) AS status_at, status, team, assignee, logged_at,
       (lead(status_time) OVER (PARTITION BY ticket_id ORDER BY {_ORDER_NULLS_SQL}) - status_time) / 3600.0 AS dwell_hours
FROM ticket_log
"""

TICKET_STATUS_DWELL_SUMMARY_SQL = f"""
SELECT status, count(*) AS rows, sum(dwell_hours) AS total_hours, sum(dwell_hours) / count(*) AS avg_hours
FROM ({TICKET_DWELL_HOURS_SQL}) WHERE dwell_hours IS NOT NULL GROUP BY status
"""

TICKET_LIFECYCLE_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY {_ORDER_NULLS_SQL}) AS rn_first,
                     row_number() OVER (PARTITION BY ticket_id ORDER BY {_ORDER_NULLS_SQL.replace('ASC NULLS FIRST', 'DESC NULLS LAST')}) AS rn_last
           FROM ticket_log WHERE status_time IS NOT NULL),
     f AS (SELECT ticket_id, status_time AS t0 FROM t WHERE rn_first = 1),
     l AS (SELECT ticket_id, status_time AS t1, status AS last_status FROM t WHERE rn_last = 1),
     e AS (SELECT ticket_id, count(*) AS events FROM ticket_log GROUP BY ticket_id)
SELECT e.ticket_id, e.events, to_timestamp(t0) AS first_at, to_timestamp(t1) AS last_at,
       last_status, coalesce(last_status = 'Закрыт', false) AS is_closed,
       CASE WHEN last_status = 'Закрыт' THEN (t1 - t0) / 3600.0 END AS hours_open
FROM e LEFT JOIN f USING (ticket_id) LEFT JOIN l USING (ticket_id)
"""

TICKET_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT status AS from_status, lead(status) OVER w AS to_status, lead(status_time) OVER w AS nt
  FROM ticket_log WHERE status_time IS NOT NULL
  WINDOW w AS (PARTITION BY ticket_id ORDER BY {_ORDER_NULLS_SQL}))
WHERE nt IS NOT NULL GROUP BY ALL
"""

TEAM_DAILY_WORKLOAD_SQL = """
SELECT team, CAST(make_timestamp(status_time * 1000000) AS DATE) AS day, count(*) AS events,
       count(DISTINCT ticket_id) AS tickets
FROM ticket_log WHERE status_time IS NOT NULL GROUP BY ALL
"""

TICKET_CURRENT_STATUS_SQL = f"""
SELECT ticket_id, to_timestamp(status_time) AS status_at, status, team, assignee FROM ticket_log
WHERE status_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY {_ORDER_NULLS_SQL.replace('ASC NULLS FIRST', 'DESC NULLS LAST')}) = 1
"""

TICKET_REOPEN_RATE_SQL = f"""
SELECT team, CAST(date_trunc('month', make_timestamp(status_time * 1000000)) AS DATE) AS month, count(*) AS closes,
       count(*) FILTER (WHERE nt IS NOT NULL AND ns IS DISTINCT FROM 'Закрыт') AS reopened,
       count(*) FILTER (WHERE nt IS NOT NULL AND ns IS DISTINCT FROM 'Закрыт') / count(*) AS reopen_rate
FROM (SELECT *, lead(status) OVER w AS ns, lead(status_time) OVER w AS nt FROM ticket_log
      WHERE status_time IS NOT NULL WINDOW w AS (PARTITION BY ticket_id ORDER BY {_ORDER_NULLS_SQL}))
WHERE status = 'Закрыт' GROUP BY ALL
"""

TICKET_CUMULATIVE_FLOW_SQL = """
WITH l AS (SELECT *, CAST(make_timestamp(status_time * 1000000) AS DATE) AS day FROM ticket_log WHERE status_time IS NOT NULL),
     d AS (SELECT ticket_id, day, status, row_number() OVER (PARTITION BY ticket_id, day ORDER BY status_time DESC,
             status DESC NULLS LAST, team DESC NULLS LAST, assignee DESC NULLS LAST, logged_at DESC NULLS LAST) AS n FROM l),
     e AS (SELECT status, day AS since, lead(day) OVER (PARTITION BY ticket_id ORDER BY day) AS until FROM d WHERE n = 1),
     days AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT days.day, e.status, count(*) AS tickets
FROM days JOIN e ON days.day >= e.since AND (e.until IS NULL OR days.day < e.until) GROUP BY ALL
"""
