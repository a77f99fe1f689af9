"""Streaming jobs: stop and restart on the checkpoint, compared with the batch jobs."""

from pyspark.sql import functions as F

from innkeep.plans import bookings as B
from innkeep.plans import readings as R
from innkeep.plans import tickets as T
from innkeep.sources.tables import read_table
from innkeep.streaming import bookings as SB
from innkeep.streaming import readings as SR
from innkeep.streaming import tickets as ST
from tests.conftest import data_dir


def land_in_order(df, col, folder, parts=4):
    """Write ``df`` into ``folder`` as ``parts`` files, in ``col`` order, one append each."""
    edge = df.agg(F.min(col), F.max(col)).first()
    lo, hi = edge[0], edge[1]
    step = (hi - lo) / parts
    cuts = [lo + step * i for i in range(1, parts)]
    bounds = list(zip([None] + cuts, cuts + [None]))
    for a, b in bounds:
        cond = F.lit(True)
        if a is not None:
            cond &= F.col(col) >= a
        if b is not None:
            cond &= F.col(col) < b
        yield df.where(cond)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def run_in_two_phases(spark, df, col, folder, run):
    parts = list(land_in_order(df, col, folder))
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(folder)
    run()
    run()  # a restart with nothing new adds nothing
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(folder)
    return run()


def test_booking_stream_equals_batch(spark, scratch):
    d = data_dir("odd")
    out = run_in_two_phases(
        spark, read_table(spark, d, "bookings"), "ingested_at", scratch + "/land",
        lambda: SB.booking_stream_enrich(spark, scratch + "/land", d, scratch + "/sink", scratch + "/ck", 1))
    assert multiset(out) == multiset(B.enrich(*B._inputs(spark, d)))


def test_daily_counts_stream(spark, scratch):
    d = data_dir("odd")
    out = run_in_two_phases(
        spark, read_table(spark, d, "bookings"), "ingested_at", scratch + "/land",
        lambda: SB.daily_booking_counts_stream(spark, scratch + "/land", scratch + "/t", scratch + "/ck", 1))
    from innkeep.functions.dates import utc_date
    want = read_table(spark, d, "bookings").groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("booking_cost").alias("priced"))
    assert multiset(out) == multiset(want)


def test_readings_stream_equals_batch(spark, scratch):
    d = data_dir("odd")
    out = run_in_two_phases(
        spark, read_table(spark, d, "weather_responses"), "landed_at", scratch + "/land",
        lambda: SR.incremental_readings(spark, scratch + "/land", scratch + "/sink", scratch + "/ck", 1))
    assert multiset(out) == multiset(R.classify(read_table(spark, d, "weather_responses")))


def test_ticket_streams_equal_batch(spark, scratch):
    d = data_dir("odd")
    log = read_table(spark, d, "ticket_log")
    hist = run_in_two_phases(
        spark, log, "logged_at", scratch + "/land",
        lambda: ST.ticket_history_incremental(spark, scratch + "/land", scratch + "/store", scratch + "/h",
                                              scratch + "/ck", files_per_batch=1))
    assert multiset(hist) == multiset(T.status_history(log))
    cur = ST.ticket_current_status_stream(spark, scratch + "/land", scratch + "/cur", scratch + "/ck2", 1)
    life = T.lifecycle(log).where("last_at IS NOT NULL")
    assert sorted((r.ticket_id, r.status_at, r.status) for r in cur.collect()) == \
        sorted((r.ticket_id, r.last_at, r.last_status) for r in life.collect())


def test_late_row_does_not_overwrite_newer_state(spark, scratch):
    rows1 = [(1, 200, "Закрыт", "a", "x", "2024-01-02 00:00:00")]
    rows2 = [(1, 100, "Зарегистрирован", "a", "x", "2024-01-03 00:00:00")]  # logged later, happened earlier
    schema = "ticket_id bigint, status_time bigint, status string, team string, assignee string, logged_at string"
    for rows in (rows1, rows2):
        spark.createDataFrame(rows, schema).withColumn("logged_at", F.to_timestamp("logged_at")) \
            .coalesce(1).write.mode("append").parquet(scratch + "/land")
    cur = ST.ticket_current_status_stream(spark, scratch + "/land", scratch + "/cur", scratch + "/ck", 1)
    assert [(r.ticket_id, r.status) for r in cur.collect()] == [(1, "Закрыт")]


def test_windowed_streams_count_every_row_once(spark, scratch):
    d = data_dir("sf0.001")
    replies = read_table(spark, d, "weather_responses")
    out = run_in_two_phases(
        spark, replies, "landed_at", scratch + "/land",
        lambda: SR.hourly_readings_watermarked_stream(spark, scratch + "/land", scratch + "/sink", scratch + "/ck",
                                                      lateness="3 hours", files_per_batch=1))
    assert out.groupBy("city", "hour_start").count().where("count > 1").count() == 0
    assert out.agg(F.sum("replies")).first()[0] <= replies.count()


def test_windowed_booking_counts_equal_batch_for_closed_hours(spark, scratch):
    """Landed in arrival order nothing is late, so every emitted hour holds its full count."""
    from innkeep.functions.dates import parse_stay_date
    d = data_dir("sf0.001")
    feed = read_table(spark, d, "bookings")
    out = run_in_two_phases(
        spark, feed, "ingested_at", scratch + "/land",
        lambda: SB.booking_stream_windowed_counts(spark, scratch + "/land", scratch + "/sink", scratch + "/ck",
                                                  files_per_batch=1))
    batch = (feed.groupBy(F.window("ingested_at", "1 hour").alias("w"), "hotel_id",
                          parse_stay_date("booking_date").alias("stay_date"))
             .agg(F.count(F.lit(1)).alias("want"))
             .select(F.col("w.start").alias("window_start"), "hotel_id", "stay_date", "want"))
    same = ((out.window_start == batch.window_start) & out.hotel_id.eqNullSafe(batch.hotel_id)
            & out.stay_date.eqNullSafe(batch.stay_date))
    joined = out.join(batch, same, "left")
    assert joined.where(F.col("want").isNull() | (F.col("want") != F.col("bookings"))).count() == 0
    assert out.count() > 0.9 * batch.count()


def test_hourly_reply_counts_never_exceed_batch(spark, scratch):
    """Replies that land after their hour closed are dropped; nothing is counted twice."""
    d = data_dir("sf0.01")
    replies = read_table(spark, d, "weather_responses")
    out = run_in_two_phases(
        spark, replies, "landed_at", scratch + "/land",
        lambda: SR.hourly_readings_watermarked_stream(spark, scratch + "/land", scratch + "/sink", scratch + "/ck",
                                                      files_per_batch=1))
    batch = (replies.groupBy("city", F.window("requested_at", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("want"), F.count_if(F.col("status_code") == 200).alias("want_ok"))
             .select("city", F.col("w.start").alias("hour_start"), "want", "want_ok"))
    joined = out.join(batch, ["city", "hour_start"], "left")
    assert joined.where(F.col("want").isNull() | (F.col("replies") > F.col("want"))
                        | (F.col("accepted") > F.col("want_ok"))).count() == 0
    assert joined.where(F.col("replies") == F.col("want")).count() >= 0.95 * out.count()
