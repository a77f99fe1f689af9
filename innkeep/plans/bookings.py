"""Booking feed jobs: enrichment, rejects, current bookings and the revenue reports.

The feed is the largest table and grows with the business; guests grow too, hotels are a
fixed-size dimension. One hotel receives about a tenth of all messages, so every per-hotel
aggregate relies on map-side partial aggregation, and hotels are joined by a size-checked
broadcast so that hot hotel never meets a shuffled join partition.
"""

from __future__ import annotations

import posixpath

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.bands import age_band
from innkeep.functions.dates import date_spelling, month_start, parse_stay_date, utc_date
from innkeep.functions.money import is_known_currency, to_eur
from innkeep.operators.census import null_census, null_counts_wide
from innkeep.operators.dedup import last_in_order, latest_per_key
from innkeep.operators.joins import star_join
from innkeep.operators.keyed import KeyedTable
from innkeep.session import fresh_dir, use_utc
from innkeep.sources.csv import read_csv_declared
from innkeep.sources.store import replace_table
from innkeep.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

ENRICHED_COLUMNS = [
    "booking_id", "client_id", "booking_date", "room_type", "hotel_id", "ingested_at", "age",
    "name_x", "type", "updated_at", "name_y", "address", "stars", "booking_cost_eur",
]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    use_utc(spark)
    return (read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "guests"),
            read_table(spark, data_dir, "hotels"))


# --------------------------------------------------------------------------- enrichment

def enrich(bookings: DataFrame, guests: DataFrame, hotels: DataFrame) -> DataFrame:
    """Join bookings to guests and hotels, parse stay dates, convert prices to euros.

    Inner joins on client_id and hotel_id (NULL never matches; repeated keys multiply), rows
    without cost or currency dropped, an unknown currency code gives a NULL euro amount.
    """
    priced = bookings.where(F.col("booking_cost").isNotNull() & F.col("currency").isNotNull())
    joined = star_join(priced, [(guests, "client_id"), (hotels, "hotel_id")])
    return joined.select(
        *[c for c in ENRICHED_COLUMNS[:-1] if c != "booking_date"],
        parse_stay_date("booking_date").alias("booking_date"),
        to_eur("booking_cost", "currency").alias("booking_cost_eur"),
    ).select(*ENRICHED_COLUMNS)


def enrich_bookings(spark: SparkSession, data_dir: str, target: str | None = None,
                    report: str | None = None) -> DataFrame:
    """Nightly job: replace the ``hotel_bookings`` table with the enriched feed.

    Also reports the number of enriched rows whose currency is unknown (NULL euro amount):
    logged, and written with the row count to a one-row report table.
    """
    target = target or fresh_dir(spark, "hotel_bookings")
    report = report or fresh_dir(spark, "hotel_bookings_report")
    replace_table(enrich(*_inputs(spark, data_dir)), target)
    table = spark.read.parquet(target)
    counts = table.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("booking_cost_eur").isNull()).alias("unknown_currency_rows"))
    replace_table(counts, report)
    row = spark.read.parquet(report).first()
    log.info("hotel_bookings: %d rows, %d with an unknown currency", row["rows"], row["unknown_currency_rows"])
    return table


# --------------------------------------------------------------------------- rejects

def rejects(bookings: DataFrame, guests: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per booking row and failed check: ``(booking_id, ingested_at, reason, raw_value)``."""
    guest_ids = guests.select(F.col("client_id").alias("_gid")).where("_gid IS NOT NULL").distinct() \
        .withColumn("_g", F.lit(True))
    hotel_ids = (hotels.select(F.col("hotel_id").alias("_hid")).where("_hid IS NOT NULL").distinct()
        .withColumn("_h", F.lit(True)))
    flagged = (bookings
               .join(guest_ids, F.col("client_id") == F.col("_gid"), "left")
               .join(hotel_ids, F.col("hotel_id") == F.col("_hid"), "left"))
    checks = [
        ("client_missing", F.col("_g").isNull(), None),
        ("hotel_missing", F.col("_h").isNull(), None),
        ("date_unparsed", parse_stay_date("booking_date").isNull(), F.col("booking_date")),
        ("cost_missing", F.col("booking_cost").isNull(), None),
        ("currency_missing", F.col("currency").isNull(), None),
        ("currency_unknown", F.col("currency").isNotNull() & ~is_known_currency("currency"),
         F.col("currency")),
    ]
    reasons = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("reason"),
                              (raw if raw is not None else F.lit(None).cast("string")).alias("raw_value")))
        for name, cond, raw in checks
    ])
    return (flagged
            .select("booking_id", "ingested_at", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("r"))
            .select("booking_id", "ingested_at", "r.reason", "r.raw_value"))


def booking_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write every unusable booking message with its reason to a quarantine table."""
    quarantine = quarantine or fresh_dir(spark, "booking_rejects")
    replace_table(rejects(*_inputs(spark, data_dir)), quarantine)
    return spark.read.parquet(quarantine)


def booking_csv_ingest(spark: SparkSession, folder: str, quarantine: str | None = None,
                       multiline: bool = False) -> DataFrame:
    """Load the CSV exports of the feed with the declared schema; misfit lines are quarantined.

    ``multiline`` is for exports whose quoted fields hold line breaks; each file is then one task.
    """
    use_utc(spark)
    quarantine = quarantine or fresh_dir(spark, "booking_csv_quarantine")
    return read_csv_declared(spark, folder, SCHEMAS["bookings"], quarantine, multiline=multiline)


# --------------------------------------------------------------------------- current bookings

def current_bookings(bookings: DataFrame) -> DataFrame:
    """Per booking_id the most recently received version."""
    return latest_per_key(bookings, ["booking_id"], "ingested_at")


def bookings_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                    batches: int = 1) -> DataFrame:
    """Merge the feed into the current-bookings table; newer ``ingested_at`` replaces older.

    With ``batches > 1`` the feed is applied as that many consecutive ``ingested_at`` slices,
    the way daily deliveries arrive; the result is the same table.
    """
    use_utc(spark)
    target = target or fresh_dir(spark, "current_bookings")
    feed = read_table(spark, data_dir, "bookings")
    table = KeyedTable(spark, target, SCHEMAS["bookings"], ["booking_id"], ["ingested_at"])
    for lo, hi in _time_slices(feed, "ingested_at", batches):
        part = feed if lo is None else feed.where((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi))
        table.merge(part)
    return table.current()


def _time_slices(df: DataFrame, col: str, n: int):
    if n <= 1:
        return [(None, None)]
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    step = (hi - lo) / n
    edges = [lo + step * i for i in range(n)] + [hi + timedelta(microseconds=1)]
    return list(zip(edges, edges[1:]))


# --------------------------------------------------------------------------- profiles

def booking_null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_census(_inputs(spark, data_dir)[0])


def booking_null_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts_wide(_inputs(spark, data_dir)[0])


def booking_date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _inputs(spark, data_dir)[0]
    return b.groupBy(date_spelling("booking_date").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))


def hotel_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct bookings per hotel (NULL hotel is a group)."""
    b = _inputs(spark, data_dir)[0]
    return b.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("booking_id").alias("bookings"))


def hotel_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir)[0].select("hotel_id", "room_type").distinct()


def hotel_distinct_guests_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct guests per hotel (mergeable, refreshable cheaply)."""
    b = _inputs(spark, data_dir)[0].where(F.col("hotel_id").isNotNull())
    return b.groupBy("hotel_id").agg(F.approx_count_distinct("client_id", rsd).alias("distinct_guests"))


def late_booking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: new messages, corrections of earlier ones and exact re-sends.

    Aggregations and one join, no window: copies collapse map-side in the first grouping, the
    first landing per booking is a partial-then-final minimum, and the join back on booking_id
    is a plain shuffle join that adaptive execution can split if one booking is hot.
    """
    b = _inputs(spark, data_dir)[0]
    distinct = b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("copies"))
    first_seen = distinct.groupBy("booking_id").agg(F.min("ingested_at").alias("first_seen"))
    tagged = distinct.join(first_seen, "booking_id").withColumn(
        "original", F.col("ingested_at") == F.col("first_seen"))
    return (tagged.groupBy(utc_date("ingested_at").alias("ingest_date"))
            .agg(F.count_if("original").alias("originals"),
                 F.sum(F.col("copies") - 1).cast("bigint").alias("repeats"),
                 F.count_if(~F.col("original")).alias("corrections")))


# --------------------------------------------------------------------------- euro reports

def _priced_current(bookings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current bookings with ``eur`` and ``stay_date``, carrying only the columns a report needs.

    Projecting before the per-key reduction keeps the scan and the shuffled rows narrow.
    """
    needed = ["booking_id", "ingested_at", "booking_date", "booking_cost", "currency", *keep]
    cur = current_bookings(bookings.select(*dict.fromkeys(needed)))
    return cur.withColumn("eur", to_eur("booking_cost", "currency")) \
        .withColumn("stay_date", parse_stay_date("booking_date"))


def hotel_monthly_revenue_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings, _, hotels = _inputs(spark, data_dir)
    cur = _priced_current(bookings, ("hotel_id",)).where(F.col("eur").isNotNull() & F.col("stay_date").isNotNull())
    known = cur.join(hotels.select("hotel_id"), "hotel_id", "left_semi")
    return (known.groupBy("hotel_id", month_start("stay_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("eur").alias("revenue_eur")))


def guest_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings, guests, _ = _inputs(spark, data_dir)
    cur = _priced_current(bookings, ("client_id",)).join(guests.select("client_id").distinct(), "client_id", "left_semi")
    return cur.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("eur").alias("spend_eur"),
        F.min("stay_date").alias("first_stay"), F.max("stay_date").alias("last_stay"))


def room_type_age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings, guests, _ = _inputs(spark, data_dir)
    cur_guests = latest_per_key(guests.select("client_id", "updated_at", "age"), ["client_id"], "updated_at") \
        .select("client_id", "age")
    cur = current_bookings(bookings.select("booking_id", "ingested_at", "client_id", "room_type"))
    joined = cur.select("client_id", "room_type").join(cur_guests, "client_id")
    return joined.groupBy("room_type", age_band("age").alias("age_band")) \
        .agg(F.count(F.lit(1)).alias("bookings"))


def top_hotels_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hotels with the largest euro revenue; ties go to the smaller hotel_id."""
    bookings, _, hotels = _inputs(spark, data_dir)
    cur = _priced_current(bookings, ("hotel_id",)).where(F.col("eur").isNotNull())
    per_hotel = cur.groupBy("hotel_id").agg(F.sum("eur").alias("revenue_eur"))
    named = per_hotel.join(hotels.select("hotel_id", "name"), "hotel_id")
    top = named.orderBy(F.col("revenue_eur").desc(), F.col("hotel_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue_eur").desc(), F.col("hotel_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "hotel_id", "name", "revenue_eur")


def booking_cost_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of euro prices per room type (exact counts)."""
    cur = _priced_current(_inputs(spark, data_dir)[0], ("room_type",)).where(F.col("eur").isNotNull())
    q = F.percentile_approx(F.col("eur").cast("double"), [0.5, 0.9], accuracy)
    return (cur.groupBy("room_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("room_type", "n", F.col("q")[0].alias("p50_eur"), F.col("q")[1].alias("p90_eur")))


def booking_sample_by_hotel(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """Keep each current booking independently with probability ``fraction``.

    The draw is a hash of the booking id and a seed, so it is the same on every rerun and
    after a lost executor recomputes a partition; every hotel is sampled at the same rate.
    """
    cur = current_bookings(_inputs(spark, data_dir)[0])
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.col("booking_id"), F.lit(seed)), F.lit(scale))
    return cur.where(draw < F.lit(int(fraction * scale)))


def booking_lead_times(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Days between a booking's first landing and its stay, per hotel and stay month.

    The stay date and hotel come from the current version of each booking, the landing day
    from its first message (both from one aggregation per booking_id). Bookings without a
    parseable stay date or a hotel are left out; a negative lead (landed after the stay) is
    kept. ``median_lead_days`` is approximate (rank within 1/accuracy of the middle).
    """
    b = _inputs(spark, data_dir)[0].select("booking_id", "ingested_at", "hotel_id", "booking_date")
    per_booking = b.groupBy("booking_id").agg(
        last_in_order(["ingested_at"], ["hotel_id", "booking_date"]).alias("cur"),
        F.min("ingested_at").alias("first_at"))
    lead = F.datediff(parse_stay_date("cur.booking_date"), utc_date("first_at"))
    rows = per_booking.select(F.col("cur.hotel_id").alias("hotel_id"),
                              month_start(parse_stay_date("cur.booking_date")).alias("stay_month"),
                              lead.alias("lead")).where("hotel_id IS NOT NULL AND stay_month IS NOT NULL")
    return rows.groupBy("hotel_id", "stay_month").agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("lead").alias("avg_lead_days"),
        F.percentile_approx("lead", 0.5, accuracy).alias("median_lead_days"),
        F.min("lead").alias("min_lead_days"), F.max("lead").alias("max_lead_days"),
        F.avg((F.col("lead") >= 30).cast("double")).alias("share_30_days_ahead"))


def booking_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and month of first landing: bookings, and how many had their price changed.

    A booking counts as corrected when its messages carry more than one distinct
    (booking_cost, currency) pair, NULL being a value of its own; exact re-sends are not
    corrections. The hotel is that of the current version (a NULL hotel is its own group), the
    month that of the first message in UTC. Messages without a booking_id are left out.

    One aggregation per booking_id, all of it partial: the smallest and largest price pair
    differ exactly when there are two or more distinct pairs, so no distinct count is needed
    and a booking re-sent many times is reduced map-side before the shuffle.
    """
    b = _inputs(spark, data_dir)[0].where(F.col("booking_id").isNotNull()) \
        .select("booking_id", "ingested_at", "hotel_id", "booking_cost", "currency")
    price = F.struct("booking_cost", "currency")
    per_booking = b.groupBy("booking_id").agg(
        last_in_order(["ingested_at"], ["hotel_id"]).alias("cur"),
        F.min("ingested_at").alias("first_at"),
        F.min(price).alias("lo"), F.max(price).alias("hi"))
    same_price = (F.col("lo.booking_cost").eqNullSafe(F.col("hi.booking_cost"))
                  & F.col("lo.currency").eqNullSafe(F.col("hi.currency")))
    rows = per_booking.select(F.col("cur.hotel_id").alias("hotel_id"),
                              month_start(utc_date("first_at")).alias("landing_month"),
                              (~same_price).alias("corrected"))
    return rows.groupBy("hotel_id", "landing_month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if("corrected").alias("corrected_bookings"),
        F.avg(F.col("corrected").cast("double")).alias("corrected_share"))



def guest_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: guests with a current booking there, and how many stay on two or more dates.

    Only current bookings with a guest, a parseable stay date and a known hotel count. A guest
    returns when their smallest and largest stay dates at the hotel differ, which needs no
    distinct count: both levels of grouping are partial aggregates, and grouping first on
    (hotel, guest) spreads the busiest hotel over many tasks before its one-row-per-guest
    summary meets in the final step.
    """
    bookings, _, hotels = _inputs(spark, data_dir)
    cur = current_bookings(bookings.select("booking_id", "ingested_at", "hotel_id", "client_id", "booking_date"))
    stays = cur.select("hotel_id", "client_id", parse_stay_date("booking_date").alias("stay_date")) \
        .where("client_id IS NOT NULL AND stay_date IS NOT NULL") \
        .join(hotels.select("hotel_id"), "hotel_id", "left_semi")
    per_guest = stays.groupBy("hotel_id", "client_id").agg(
        (F.min("stay_date") < F.max("stay_date")).alias("returning"))
    return per_guest.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("guests"),
        F.count_if("returning").alias("returning_guests"),
        F.avg(F.col("returning").cast("double")).alias("return_share"))


def hotel_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and stay month: revenue as known when the month closed, as known now, and the change.

    Only a booking's last version of each landing month can be its version at a month's end, so
    versions are first reduced to those, map-side; the window then sees one row per landing month.
    """
    bookings, _, hotels = _inputs(spark, data_dir)
    rows = bookings.select("booking_id", "ingested_at", "hotel_id", "booking_date", "booking_cost", "currency",
                           month_start(utc_date("ingested_at")).alias("landed"))
    following = F.lead("landed").over(Window.partitionBy("booking_id").orderBy("landed"))
    versions = (latest_per_key(rows, ["booking_id", "landed"], "ingested_at")
                .select("hotel_id", "landed", following.alias("following"), to_eur("booking_cost", "currency").alias("eur"),
                        month_start(parse_stay_date("booking_date")).alias("month"))
                .withColumn("current", F.col("following").isNull())
                .withColumn("closed", (F.col("landed") <= F.col("month")) & (F.col("current") | (F.col("following") > F.col("month"))))
                .where("month IS NOT NULL AND eur IS NOT NULL AND (current OR closed)")
                .join(hotels.select("hotel_id"), "hotel_id", "left_semi"))
    total = lambda flag: F.sum(F.when(F.col(flag), F.col("eur")).otherwise(0)).cast("decimal(32,4)")
    return (versions.groupBy("hotel_id", "month").agg(total("closed").alias("closed_eur"), total("current").alias("current_eur"))
            .withColumn("change_eur", (F.col("current_eur") - F.col("closed_eur")).cast("decimal(32,4)")))


# --------------------------------------------------------------------------- scheduled daily load

def _with_day(enriched: DataFrame) -> DataFrame:
    return enriched.select(utc_date("ingested_at").alias("ingest_date"), *ENRICHED_COLUMNS)


def daily_booking_load(spark: SparkSession, data_dir: str, run_date, target: str) -> DataFrame:
    """Replace the ``ingest_date = run_date`` slice of the enriched table; reruns are idempotent."""
    return load_days(spark, data_dir, target, [run_date])


def load_days(spark: SparkSession, data_dir: str, target: str, run_dates=None) -> DataFrame:
    """Replace the slices of the given landing days (all days when None) in one Spark job.

    The table is partitioned by ``ingest_date``. A given day's folder is replaced as a whole, so a
    rerun that yields no rows empties the day; other days stay as they are. Rows are rebalanced by
    day, which splits a large day over many tasks and files.
    """
    bookings, guests, hotels = _inputs(spark, data_dir)
    if run_dates is not None:
        cond = F.lit(False)
        for d in run_dates:
            start = F.to_timestamp(F.lit(str(d)))
            cond = cond | ((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 1 DAY")))
        bookings = bookings.where(cond)
    out = _with_day(enrich(bookings, guests, hotels))
    if run_dates is None:
        replace_table(out.hint("rebalance", "ingest_date"), target, ["ingest_date"], dynamic=True)
    for day in run_dates or ():
        rows = out.where(F.col("ingest_date") == F.lit(str(day)).cast("date")).drop("ingest_date")
        replace_table(rows.hint("rebalance"), posixpath.join(target, f"ingest_date={day}"))
    return read_daily_table(spark, target)


def read_daily_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(F.col("ingest_date").cast("date"), *ENRICHED_COLUMNS)


def daily_booking_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the daily load for every landing day, then rerun the first and last day."""
    target = target or fresh_dir(spark, "hotel_bookings_daily")
    load_days(spark, data_dir, target)
    b = _inputs(spark, data_dir)[0]
    edge = b.agg(F.min(utc_date("ingested_at")).alias("a"), F.max(utc_date("ingested_at")).alias("z")).first()
    if edge["a"] is not None:
        load_days(spark, data_dir, target, [edge["z"], edge["a"]])
    return read_daily_table(spark, target)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their names); the tests
# compare each job with its statement.

STAY_DATE_SQL = """CASE WHEN (regexp_full_match(booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       OR regexp_full_match(booking_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}'))
       AND NOT starts_with(booking_date, '0000')
     THEN try_strptime(replace(booking_date, '/', '-'), '%Y-%m-%d')::DATE END"""

EUR_SQL = """CAST(booking_cost AS DECIMAL(22,4)) * CASE currency WHEN 'GBP' THEN 1.15 WHEN 'EUR' THEN 1.00 END"""

CURRENT_BOOKINGS_SQL = """SELECT * FROM bookings
 QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) = 1"""

ENRICH_BOOKINGS_SQL = f"""
SELECT b.booking_id, b.client_id, {STAY_DATE_SQL.replace('booking_date', 'b.booking_date')} AS booking_date,
       b.room_type, b.hotel_id, b.ingested_at, g.age, g.name AS name_x, g.type, g.updated_at,
       h.name AS name_y, h.address, h.stars,
       CAST({EUR_SQL.replace('booking_cost', 'b.booking_cost').replace('currency', 'b.currency')} AS DECIMAL(22,4)) AS booking_cost_eur
FROM bookings b JOIN guests g ON b.client_id = g.client_id JOIN hotels h ON b.hotel_id = h.hotel_id
WHERE b.booking_cost IS NOT NULL AND b.currency IS NOT NULL
"""

BOOKING_NULL_CENSUS_SQL = """
SELECT col_name, null_count FROM (
  SELECT count(*) FILTER (WHERE booking_id IS NULL) AS booking_id,
         count(*) FILTER (WHERE client_id IS NULL) AS client_id,
         count(*) FILTER (WHERE booking_date IS NULL) AS booking_date,
         count(*) FILTER (WHERE room_type IS NULL) AS room_type,
         count(*) FILTER (WHERE hotel_id IS NULL) AS hotel_id,
         count(*) FILTER (WHERE booking_cost IS NULL) AS booking_cost,
         count(*) FILTER (WHERE currency IS NULL) AS currency,
         count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
  FROM bookings) UNPIVOT (null_count FOR col_name IN (COLUMNS(*)))
"""

BOOKING_NULL_COUNTS_WIDE_SQL = """
SELECT count(*) FILTER (WHERE booking_id IS NULL) AS booking_id,
       count(*) FILTER (WHERE client_id IS NULL) AS client_id,
       count(*) FILTER (WHERE booking_date IS NULL) AS booking_date,
       count(*) FILTER (WHERE room_type IS NULL) AS room_type,
       count(*) FILTER (WHERE hotel_id IS NULL) AS hotel_id,
       count(*) FILTER (WHERE booking_cost IS NULL) AS booking_cost,
       count(*) FILTER (WHERE currency IS NULL) AS currency,
       count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
FROM bookings
"""

HOTEL_BOOKING_COUNTS_SQL = """
SELECT hotel_id, count(*) AS rows, count(DISTINCT booking_id) AS bookings FROM bookings GROUP BY hotel_id
"""

HOTEL_ROOM_TYPES_SQL = "SELECT DISTINCT hotel_id, room_type FROM bookings"

BOOKING_DATE_SPELLINGS_SQL = f"""
SELECT spelling, count(*) AS rows FROM (
  SELECT CASE WHEN booking_date IS NULL THEN 'null'
              WHEN ({STAY_DATE_SQL}) IS NULL THEN 'invalid'
              WHEN regexp_full_match(booking_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'dashed'
              WHEN regexp_full_match(booking_date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN 'slashed'
              WHEN contains(booking_date, '/') THEN 'slashed_short'
              ELSE 'dashed_short' END AS spelling
  FROM bookings) GROUP BY spelling
"""

BOOKING_REJECTS_SQL = f"""
WITH f AS (
  SELECT b.*, (SELECT count(*) FROM guests g WHERE g.client_id = b.client_id) > 0 AS has_guest,
         (SELECT count(*) FROM hotels h WHERE h.hotel_id = b.hotel_id) > 0 AS has_hotel,
         {STAY_DATE_SQL} AS stay
  FROM bookings b)
SELECT booking_id, ingested_at, 'client_missing' AS reason, NULL::VARCHAR AS raw_value FROM f WHERE NOT has_guest
UNION ALL SELECT booking_id, ingested_at, 'hotel_missing', NULL FROM f WHERE NOT has_hotel
UNION ALL SELECT booking_id, ingested_at, 'date_unparsed', booking_date FROM f WHERE stay IS NULL
UNION ALL SELECT booking_id, ingested_at, 'cost_missing', NULL FROM f WHERE booking_cost IS NULL
UNION ALL SELECT booking_id, ingested_at, 'currency_missing', NULL FROM f WHERE currency IS NULL
UNION ALL SELECT booking_id, ingested_at, 'currency_unknown', currency FROM f
  WHERE currency IS NOT NULL AND currency NOT IN ('GBP', 'EUR')
"""

HOTEL_MONTHLY_REVENUE_EUR_SQL = f"""
SELECT hotel_id, date_trunc('month', stay)::DATE AS month, count(*) AS bookings,
       CAST(sum(eur) AS DECIMAL(32,4)) AS revenue_eur
FROM (SELECT hotel_id, {STAY_DATE_SQL} AS stay, {EUR_SQL} AS eur FROM ({CURRENT_BOOKINGS_SQL}))
WHERE hotel_id IN (SELECT hotel_id FROM hotels) AND stay IS NOT NULL AND eur IS NOT NULL
GROUP BY ALL
"""

# Guests per known hotel and those with two or more distinct stay dates there (current bookings).
GUEST_RETURN_RATE_SQL = f"""
SELECT hotel_id, count(*) AS guests, count(*) FILTER (WHERE first_stay < last_stay) AS returning_guests,
       avg(CASE WHEN first_stay < last_stay THEN 1.0 ELSE 0.0 END::DOUBLE) AS return_share
FROM (SELECT hotel_id, client_id, min(stay) AS first_stay, max(stay) AS last_stay
      FROM (SELECT hotel_id, client_id, {STAY_DATE_SQL} AS stay FROM ({CURRENT_BOOKINGS_SQL}))
      WHERE stay IS NOT NULL AND client_id IS NOT NULL AND hotel_id IN (SELECT hotel_id FROM hotels)
      GROUP BY hotel_id, client_id)
GROUP BY hotel_id
"""

GUEST_SPEND_SUMMARY_SQL = f"""
SELECT client_id, count(*) AS bookings, CAST(sum(eur) AS DECIMAL(32,4)) AS spend_eur,
       min(stay) AS first_stay, max(stay) AS last_stay
FROM (SELECT client_id, {STAY_DATE_SQL} AS stay, {EUR_SQL} AS eur FROM ({CURRENT_BOOKINGS_SQL}))
WHERE client_id IN (SELECT client_id FROM guests)
GROUP BY client_id
"""

ROOM_TYPE_AGE_BAND_COUNTS_SQL = f"""
SELECT b.room_type,
       CASE WHEN isnan(g.age) THEN NULL WHEN g.age < 20 THEN 'Under 20' WHEN g.age < 30 THEN '20-29'
            WHEN g.age < 36 THEN '30-35' WHEN g.age >= 36 THEN '36 and above' END AS age_band,
       count(*) AS bookings
FROM ({CURRENT_BOOKINGS_SQL}) b
JOIN (SELECT * FROM guests QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY updated_at DESC) = 1) g
  ON b.client_id = g.client_id
GROUP BY ALL
"""

TOP_HOTELS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue_eur DESC, hotel_id) AS INTEGER) AS rank, hotel_id, name, revenue_eur
FROM (SELECT b.hotel_id, h.name, CAST(sum(eur) AS DECIMAL(32,4)) AS revenue_eur
      FROM (SELECT hotel_id, {EUR_SQL} AS eur FROM ({CURRENT_BOOKINGS_SQL})) b JOIN hotels h ON b.hotel_id = h.hotel_id
      WHERE eur IS NOT NULL GROUP BY ALL)
ORDER BY revenue_eur DESC, hotel_id LIMIT 10
"""

LATE_BOOKING_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM bookings GROUP BY ALL),
     t AS (SELECT *, ingested_at = min(ingested_at) OVER (PARTITION BY booking_id) AS original FROM d)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date,
       count(*) FILTER (WHERE original) AS originals,
       CAST(sum(copies - 1) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE NOT original) AS corrections
FROM t GROUP BY 1
"""

# Bookings and price corrections per hotel of the current version and month of first landing.
BOOKING_CORRECTIONS_SQL = """
WITH b AS (SELECT * FROM bookings WHERE booking_id IS NOT NULL),
     versions AS (SELECT booking_id, count(*) AS n
                  FROM (SELECT DISTINCT booking_id, booking_cost, currency FROM b) GROUP BY booking_id),
     cur AS (SELECT booking_id, hotel_id FROM (
               SELECT booking_id, hotel_id, row_number() OVER (
                 PARTITION BY booking_id ORDER BY ingested_at DESC NULLS LAST, hotel_id DESC NULLS LAST) AS rn
               FROM b) WHERE rn = 1),
     first AS (SELECT booking_id, min(ingested_at) AS first_at FROM b GROUP BY booking_id)
SELECT cur.hotel_id,
       CAST(date_trunc('month', CAST(timezone('UTC', first.first_at) AS DATE)) AS DATE) AS landing_month,
       count(*) AS bookings,
       count(*) FILTER (WHERE versions.n > 1) AS corrected_bookings,
       avg(CASE WHEN versions.n > 1 THEN 1.0 ELSE 0.0 END::DOUBLE) AS corrected_share
FROM cur JOIN first USING (booking_id) JOIN versions USING (booking_id)
GROUP BY 1, 2
"""

BOOKINGS_UPSERT_SQL = CURRENT_BOOKINGS_SQL

DAILY_BOOKING_LOAD_SQL = f"""
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, * FROM ({ENRICH_BOOKINGS_SQL})
"""

HOTEL_REVENUE_RESTATEMENTS_SQL = f"""
WITH v AS (SELECT booking_id, ingested_at, hotel_id, {EUR_SQL} AS eur,
                  CAST(date_trunc('month', {STAY_DATE_SQL}) AS DATE) AS month FROM bookings),
     m AS (SELECT DISTINCT booking_id, month AS closing FROM v WHERE month IS NOT NULL),
     at_close AS (SELECT v.*, m.closing, row_number() OVER (PARTITION BY v.booking_id, m.closing ORDER BY v.ingested_at DESC) AS n
                  FROM v JOIN m ON v.booking_id = m.booking_id AND timezone('UTC', v.ingested_at) < m.closing + INTERVAL 1 MONTH),
     now AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS n FROM v),
     both_views AS (SELECT hotel_id, month, eur AS closed, 0 AS current FROM at_close WHERE n = 1 AND month = closing AND eur IS NOT NULL
                    UNION ALL SELECT hotel_id, month, 0, eur FROM now WHERE n = 1 AND month IS NOT NULL AND eur IS NOT NULL)
SELECT hotel_id, month, CAST(sum(closed) AS DECIMAL(32,4)) AS closed_eur, CAST(sum(current) AS DECIMAL(32,4)) AS current_eur,
       CAST(sum(current) - sum(closed) AS DECIMAL(32,4)) AS change_eur
FROM both_views WHERE hotel_id IN (SELECT hotel_id FROM hotels) GROUP BY hotel_id, month
"""
