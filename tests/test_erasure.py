"""Erased guests leave every stored table and every file of it; their bookings stay."""

from pyspark.sql import functions as F

from innkeep.operators import erasure
from innkeep.operators.erasure import Holding, erase
from innkeep.plans import bookings as B
from innkeep.plans import deliveries as D
from innkeep.plans import erasure as E
from innkeep.plans import guests as G
from innkeep.sources.store import written
from innkeep.sources.tables import read_table
from tests.conftest import data_dir


def _files(spark, path):
    """Every row of every Parquet file below a folder, whether or not the table still names the file."""
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(path)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_partitions_without_the_key_keep_their_files_and_emptied_ones_lose_theirs(spark, scratch):
    rows = spark.createDataFrame([(1, "a", 0), (1, "b", 0), (2, "c", 1), (3, "d", 1), (None, "e", 1), (4, "f", 2)], "k long, v string, p int")
    rows.write.partitionBy("p").parquet(scratch)
    before = spark.read.parquet(f"{scratch}/p=2").inputFiles()
    requests = spark.createDataFrame([(1,), (1,), (3,), (None,), (99,)], "k long")
    for _ in range(2):
        erase(requests, "k", Holding(scratch, partition="p"))
        table = spark.read.parquet(scratch)
        assert _rows(table.select("k", "v", "p")) == [(2, "c", 1), (4, "f", 2), (None, "e", 1)]
        assert spark.read.parquet(f"{scratch}/p=2").inputFiles() == before
        assert _files(spark, scratch).where("k in (1, 3)").isEmpty()


def test_absent_table_and_no_requests(spark, scratch):
    requests = spark.createDataFrame([], "k long")
    erase(requests, "k", Holding(f"{scratch}/none"))
    spark.range(3).selectExpr("id k").write.parquet(f"{scratch}/t")
    before = spark.read.parquet(f"{scratch}/t").inputFiles()
    erase(requests, "k", Holding(f"{scratch}/t"))
    assert spark.read.parquet(f"{scratch}/t").inputFiles() == before


def test_guests_leave_all_tables_and_bookings_stay(spark, scratch):
    folder = data_dir("odd")
    feeds = {name: read_table(spark, folder, name) for name in D.FEEDS}
    E.store_feed(feeds["bookings"], f"{scratch}/feed", buckets=3)
    B.enrich_bookings(spark, folder, f"{scratch}/enriched")
    B.bookings_upsert(spark, folder, f"{scratch}/current")
    B.load_days(spark, folder, f"{scratch}/days")
    G.guests_current(spark, folder, f"{scratch}/guests")
    G.guests_history(spark, folder, f"{scratch}/history")
    delivered = D.EnrichedBookings(spark, f"{scratch}/delivered", buckets=2)
    delivered.apply(**feeds)
    asked = F.col("client_id") % 3 == 0
    requests = feeds["bookings"].where(asked).select("client_id")
    assert not requests.isEmpty()

    def accounts():
        return [_rows(t.select("booking_id", "hotel_id", "booking_cost_eur")) for t in (
            spark.read.parquet(f"{scratch}/enriched"), B.read_daily_table(spark, f"{scratch}/days"), delivered.current())]

    before = accounts()
    for _ in range(2):
        E.erase_guests(requests, [
            E.feed(f"{scratch}/feed"), E.enriched_bookings(f"{scratch}/enriched"), E.current_bookings(f"{scratch}/current"),
            E.daily_enriched_bookings(f"{scratch}/days"), E.current_guests(f"{scratch}/guests"), E.guest_history(f"{scratch}/history"),
            *E.delivered_bookings(f"{scratch}/delivered")])
        want = feeds["bookings"].withColumn("client_id", F.when(~asked, F.col("client_id")))
        assert _rows(E.read_feed(spark, f"{scratch}/feed")) == _rows(want)
        assert accounts() == before
    names = {r.name for r in feeds["guests"].join(requests, "client_id", "left_semi").collect()} - {
        r.name for r in feeds["guests"].join(requests, "client_id", "left_anti").collect()} - {None}
    for table, name in (("feed", None), ("enriched", "name_x"), ("current", None), ("days", "name_x"), ("guests", "name"), ("history", "name"),
                        ("delivered/guests", "name"), ("delivered/bookings", None), ("delivered/bookings_by_client_id", None),
                        ("delivered/enriched", "name_x")):
        rows = _files(spark, f"{scratch}/{table}")
        assert rows.join(requests, "client_id", "left_semi").isEmpty(), table
        assert name is None or rows.where(F.col(name).isin(list(names))).isEmpty(), table
    hotel = feeds["hotels"].withColumn("name", F.concat(F.lit("~"), "name"))
    delivered.apply(hotels=hotel)
    assert _rows(delivered.current().select("booking_id", "hotel_id", "booking_cost_eur")) == before[2]


def test_few_requests_do_not_shuffle_a_table(spark, scratch, monkeypatch, capsys):
    spark.range(20_000).selectExpr("id client_id", "cast(id as string) name").write.parquet(f"{scratch}/guests")
    requests = spark.read.parquet(f"{scratch}/guests").where("client_id % 5000 = 0").select("client_id")

    def explained(rows, name):
        rows.explain()
        return written(rows, name)

    monkeypatch.setattr(erasure, "written", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        E.erase_guests(requests, [Holding(f"{scratch}/guests")])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert spark.read.parquet(f"{scratch}/guests").count() == 19_996
