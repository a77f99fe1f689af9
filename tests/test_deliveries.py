"""Enriched bookings from deliveries in any order and split."""

import random

from pyspark.sql import functions as F

from innkeep.operators.keyed import KeyedTable
from innkeep.plans import deliveries as D
from innkeep.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same


def test_any_split_gives_the_same_table(spark, scratch):
    folder = data_dir("odd")
    table = D.EnrichedBookings(spark, scratch, buckets=4)
    parts = [(name, k) for name in D.FEEDS for k in range(2)]
    random.Random(5).shuffle(parts)
    for step in range(0, len(parts), 2):
        delivery = {}
        for name, k in parts[step : step + 2]:
            rows = read_table(spark, folder, name)
            part = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == k)
            delivery[name] = delivery[name].union(part) if name in delivery else part
        table.apply(**delivery)
    table.apply(**delivery)
    assert_same(table.current(), D.BOOKINGS_ENRICHED_CURRENT_SQL, folder)


def test_one_guest_changes_only_their_bookings(spark, scratch):
    folder = data_dir("sf0.001")
    table = D.EnrichedBookings(spark, scratch, buckets=4)
    feeds = {name: read_table(spark, folder, name) for name in D.FEEDS}
    some = feeds["bookings"].join(feeds["guests"], "client_id", "left_semi").where("booking_cost is not null and currency = 'EUR'").first()
    late = F.col("client_id") == some.client_id
    table.apply(**{**feeds, "guests": feeds["guests"].where(~late)})
    before = {r.booking_id: r for r in table.enriched.versions().collect()}
    assert all(r.client_id != some.client_id for r in before.values())
    table.apply(guests=feeds["guests"].where(late))
    rows = table.enriched.versions().collect()
    assert all(before[r.booking_id] == r for r in rows if r.delivery == 1)
    assert {r.client_id for r in rows if r.delivery == 2} == {some.client_id}
    assert_same(table.current(), D.BOOKINGS_ENRICHED_CURRENT_SQL, folder)


def test_correction_without_price_removes_the_booking(spark, scratch):
    folder = data_dir("sf0.001")
    table = D.EnrichedBookings(spark, scratch, buckets=2)
    feeds = {name: read_table(spark, folder, name) for name in D.FEEDS}
    table.apply(**feeds)
    ids = [r.booking_id for r in table.current().limit(3).collect()]
    fixed = feeds["bookings"].where(F.col("booking_id").isin(ids)).withColumns(
        {"ingested_at": F.lit("2030-01-01").cast("timestamp"), "booking_cost": F.lit(None).cast("decimal(18,2)")})
    count = table.current().count()
    table.apply(bookings=fixed)
    assert table.current().count() == count - 3


def test_a_repeated_delivery_stores_nothing_and_old_versions_go(spark, scratch):
    def rows(version):
        return spark.createDataFrame([(k, version, f"{k}-{version}") for k in range(40)], "k long, at long, what string")

    table = KeyedTable(spark, scratch, rows(1).schema, ["k"], ["at"], buckets=3)
    for version in (2, 2, 1, 2):
        table.add(table.news(rows(version)))
        assert table.versions().count() == 40
    for version in range(3, 9):
        table.add(table.news(rows(version)))
        assert table.versions().count() <= 80
    assert sorted(map(tuple, table.current().collect())) == [(k, 8, f"{k}-8") for k in range(40)]


def test_rows_without_other_versions_are_not_shuffled(spark, scratch, capsys):
    table = KeyedTable(spark, scratch, spark.range(0).selectExpr("id k", "id at", "'' what").schema, ["k"], ["at"], buckets=2)
    table.merge(spark.range(50).selectExpr("id k", "1L at", "'a' what"))
    table.current().explain()
    assert "Exchange" not in capsys.readouterr().out
    table.merge(spark.range(5).selectExpr("id k", "2L at", "'b' what"))
    assert sorted(map(tuple, table.current().collect())) == [(k, 2, "b") if k < 5 else (k, 1, "a") for k in range(50)]
