"""Deadline alerts from a log that lands in pieces."""

import datetime as dt

from pyspark.sql import functions as F

from innkeep.sources.tables import SCHEMAS, read_table
from innkeep.streaming import deadlines as D
from tests.conftest import data_dir
from tests.oracle import assert_same

HOUR = 3600
START = 1_700_000_000


def land(rows, path):
    rows.coalesce(1).write.mode("append").parquet(path)


def test_alerts_equal_the_whole_log(spark, scratch):
    folder = data_dir("odd")
    log = read_table(spark, folder, "ticket_log")
    cuts = [float("-inf"), *log.select(F.unix_micros("logged_at").alias("at")).approxQuantile("at", [0.3, 0.31, 0.8], 0), float("inf")]
    for low, high in zip(cuts, cuts[1:]):
        land(log.where((F.unix_micros("logged_at") > low) & (F.unix_micros("logged_at") <= high)), f"{scratch}/landing")
        alerts = D.ticket_deadline_alerts(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint")
    assert_same(alerts, D.TICKET_DEADLINE_ALERTS_SQL, folder)


def test_alerts_are_raised_by_time_alone_and_withdrawn_by_late_rows(spark, scratch):
    def row(ticket, hours, logged, status="open"):  # made-up log rows
        return ticket, START + hours * HOUR, status, "desk", None, dt.datetime.fromtimestamp(START + logged * HOUR, dt.timezone.utc)

    batches = [[row(1, 0, 0), row(2, 0, 0)], [row(3, 20, 20)], [row(3, 30, 30)], [row(1, 10, 40, "Закрыт")], [row(1, 10, 40, "Закрыт")], [row(4, 90, 90)]]
    standing = [set(), set(), {1, 2}, {2}, {2}, {2, 3}]
    for number, (batch, expected) in enumerate(zip(batches, standing)):
        land(spark.createDataFrame(batch, SCHEMAS["ticket_log"]), f"{scratch}/landing")
        alerts = D.ticket_deadline_alerts(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint")
        assert {r.ticket_id for r in alerts.collect()} == expected, number
    changes = [(r.ticket_id, r.withdrawn) for r in D.DeadlineStore(spark, f"{scratch}/store").alerts.versions().orderBy("batch_id", "ticket_id").collect()]
    assert changes == [(1, False), (2, False), (1, True), (3, False)]
