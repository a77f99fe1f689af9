"""Alerts for tickets that stay in one status for too long, from the status log read as a stream.

Time is what the log says: the latest ``logged_at`` so far. Every stay without an end leaves a timer in a
folder for the day on which it is due. A micro-batch looks at the tickets that it brings and at those
whose timers its time passes, works out their stays anew and stores what has changed: alerts raised,
or withdrawn because a late row ended the stay in time.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from innkeep.functions.dates import utc_date
from innkeep.functions.tickets import CLOSED_STATUS
from innkeep.operators.keyed import KeyedTable
from innkeep.operators.sequences import with_next
from innkeep.plans.tickets import KEY, ORDER
from innkeep.session import use_utc
from innkeep.sources.store import written
from innkeep.sources.tables import SCHEMAS
from innkeep.streaming.common import read_landing, run_until_caught_up


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_LONG, _TEXT, _TIME = T.LongType(), T.StringType(), T.TimestampType()
ALERTS = _schema(ticket_id=_LONG, since=_TIME, status=_TEXT, team=_TEXT, due_at=_TIME, withdrawn=T.BooleanType(), batch_id=_LONG)
TIMERS = _schema(ticket_id=_LONG, due_at=_TIME, due_day=T.DateType())
CLOCK = _schema(logged_at=_TIME, batch_id=_LONG)


class DeadlineStore:
    """Tables of the alert stream, in folders below ``path``."""

    def __init__(self, spark: SparkSession, path: str, hours: float = 24, buckets: int = 16):
        self.spark, self.path, self.seconds = spark, path, int(hours * 3600)
        # Of rows with equal ticket and time the last in order counts, whenever it arrives.
        self.log = KeyedTable(spark, posixpath.join(path, "log"), SCHEMAS["ticket_log"], ["ticket_id", "status_time"], ORDER[1:], buckets, KEY)
        self.alerts = KeyedTable(spark, posixpath.join(path, "alerts"), ALERTS, ["ticket_id", "since"], ["batch_id"], buckets, KEY)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(posixpath.join(self.path, name))
        except AnalysisException:  # nothing stored yet
            return self.spark.createDataFrame([], schema)

    def _stays(self, tickets: DataFrame, news: DataFrame, now: Column) -> DataFrame:
        """All stays of some tickets, with ``alert``: the deadline passed before the stay's end, or before now."""
        rows = with_next(self.log.matching(tickets, news), KEY, ORDER, "status_time", ["status_time"])
        due = F.timestamp_seconds(F.col("status_time") + self.seconds)
        end = F.timestamp_seconds("next_status_time")
        return rows.select("ticket_id", F.timestamp_seconds("status_time").alias("since"), "status", "team", due.alias("due_at"),
                           end.isNull().alias("lasting"), (due < F.coalesce(end, now)).alias("alert")).where(~F.col("status").eqNullSafe(CLOSED_STATUS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch. The log and the clock are stored last, so a batch that was cut short is worked out again."""
        latest = batch.agg(F.max("logged_at")).first()[0]
        if latest is None:
            return
        before = self._read("clock", CLOCK).where(F.col("batch_id") < batch_id).agg(F.max("logged_at")).first()[0]
        now = F.lit(max(latest, before or latest))
        news = self.log.news(batch)
        timers = self._read("timers", TIMERS).where((F.col("due_day") <= utc_date(now)) & (F.col("due_at") < now))
        if before is not None:
            timers = timers.where((F.col("due_day") >= utc_date(F.lit(before))) & (F.col("due_at") >= F.lit(before)))
        tickets = written(news.select("ticket_id").union(timers.select("ticket_id")).distinct(), "changed_tickets")
        stays = written(self._stays(tickets, news, now), "stays")

        raised = stays.where("alert").select("ticket_id", "since", "status", "team", "due_at", F.lit(False).alias("withdrawn"))
        known = self.alerts.matching(tickets).where("not withdrawn").drop("batch_id")
        over = known.join(raised, ["ticket_id", "since"], "left_anti").withColumn("withdrawn", F.lit(True))
        changes = raised.exceptAll(known).unionByName(over).withColumn("batch_id", F.lit(batch_id).cast("long"))
        self.alerts.add(written(changes, "alert_changes"))

        open_stays = stays.where("lasting and not alert").select("ticket_id", "due_at", utc_date("due_at").alias("due_day"))
        open_stays.hint("rebalance", "due_day").write.mode("append").partitionBy("due_day").parquet(posixpath.join(self.path, "timers"))
        self.log.add(news)
        (self.spark.createDataFrame([(latest, batch_id)], CLOCK).coalesce(1).write.mode("append").parquet(posixpath.join(self.path, "clock")))

    def current(self) -> DataFrame:
        return self.alerts.current().where("not withdrawn").select("ticket_id", "since", "status", "team", "due_at")


def ticket_deadline_alerts(spark: SparkSession, source: str, store: str, checkpoint: str, hours: float = 24,
                           files_per_batch: int | None = None) -> DataFrame:
    """Alert to every ticket that stays in a status other than closed for more than ``hours``.

    Returns the alerts that stand: ``ticket_id``, ``since``, ``status``, ``team``, ``due_at``. The folder ``alerts`` in the
    store also has those withdrawn, each with the micro-batch that changed it. Rows without a status time start and end
    nothing. Repeated rows, the size of batches and restarts don't change the result.
    """
    use_utc(spark)
    table = DeadlineStore(spark, store, hours)
    log = read_landing(spark, source, SCHEMAS["ticket_log"], files_per_batch)
    run_until_caught_up(log.writeStream.foreachBatch(table.apply), checkpoint)
    return table.current()


TICKET_DEADLINE_ALERTS_SQL = """
WITH counted AS (
    SELECT * FROM ticket_log WHERE status_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, status_time
        ORDER BY status DESC NULLS LAST, team DESC NULLS LAST, assignee DESC NULLS LAST, logged_at DESC) = 1),
stays AS (SELECT *, lead(status_time) OVER (PARTITION BY ticket_id ORDER BY status_time) AS until FROM counted)
SELECT ticket_id, to_timestamp(status_time) AS since, status, team, to_timestamp(status_time + 86400) AS due_at
FROM stays
WHERE status IS DISTINCT FROM 'Закрыт' AND to_timestamp(status_time + 86400) < coalesce(to_timestamp(until), (SELECT max(logged_at) FROM ticket_log))
"""
