"""Jobs without exact SQL: approximations, sampling, the price model and the forecast."""

import math

import statistics
import pytest

from innkeep.plans import bookings as B
from innkeep.plans import forecasting as FC
from innkeep.plans import tickets as T
from tests.conftest import data_dir
from tests.oracle import duck_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_guests_estimate_within_tolerance(spark, folder):
    d = data_dir(folder)
    exact = dict(duck_rows("SELECT hotel_id, count(DISTINCT client_id) FROM bookings WHERE hotel_id IS NOT NULL "
                           "GROUP BY 1", d))
    got = {r.hotel_id: r.distinct_guests for r in B.hotel_distinct_guests_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= (2 if n < 40 else 0.05 * n), (h, got[h], n)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    return lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_rank_tolerance(spark, folder):
    d = data_dir(folder)
    rows = duck_rows(f"SELECT room_type, CAST(({B.EUR_SQL}) AS DOUBLE) FROM ({B.CURRENT_BOOKINGS_SQL}) "
                     f"WHERE ({B.EUR_SQL}) IS NOT NULL", d)
    per = {}
    for room, eur in rows:
        per.setdefault(room, []).append(eur)
    got = B.booking_cost_quantiles_approx(spark, d).collect()
    assert {r.room_type for r in got} == set(per)
    for r in got:
        assert r.n == len(per[r.room_type])
        assert _rank_ok(per[r.room_type], r.p50_eur, 0.5) and _rank_ok(per[r.room_type], r.p90_eur, 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dwell_percentiles_within_rank_tolerance(spark, folder):
    d = data_dir(folder)
    rows = duck_rows(f"SELECT status, dwell_hours FROM ({T.TICKET_DWELL_HOURS_SQL}) WHERE dwell_hours IS NOT NULL", d)
    per = {}
    for s, h in rows:
        per.setdefault(s, []).append(h)
    got = T.ticket_dwell_percentiles_approx(spark, d).collect()
    assert {r.status for r in got} == set(per)
    for r in got:
        vals = [round(v, 9) for v in per[r.status]]
        assert r.n == len(vals)
        assert _rank_ok(vals, round(r.p50_hours, 9), 0.5) and _rank_ok(vals, round(r.p95_hours, 9), 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_rate_per_hotel(spark, folder):
    d = data_dir(folder)
    n_per = dict(duck_rows(f"SELECT hotel_id, count(*) FROM ({B.CURRENT_BOOKINGS_SQL}) GROUP BY 1", d))
    sample = B.booking_sample_by_hotel(spark, d)
    rows = sample.collect()
    assert len({r.booking_id for r in rows}) == len(rows)
    k_per = {}
    for r in rows:
        k_per[r.hotel_id] = k_per.get(r.hotel_id, 0) + 1
    for h, n in n_per.items():
        k = k_per.get(h, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, (h, k, n)
    # Sampled rows are unchanged current bookings.
    current = set(duck_rows(f"SELECT booking_id, ingested_at FROM ({B.CURRENT_BOOKINGS_SQL})", d))
    assert all((r.booking_id, r.ingested_at.replace(tzinfo=None)) in {(a, b.replace(tzinfo=None)) for a, b in current}
               for r in rows[:50])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_price_model_beats_room_median(spark, folder):
    d = data_dir(folder)
    pred = {r.booking_id: r.predicted_eur for r in FC.booking_cost_model(spark, d).collect()}
    examples = duck_rows(f"""
        SELECT booking_id, room_type, CAST(({B.EUR_SQL}) AS DOUBLE) AS eur, ({B.STAY_DATE_SQL}) AS stay
        FROM ({B.CURRENT_BOOKINGS_SQL}) WHERE ({B.EUR_SQL}) IS NOT NULL AND ({B.STAY_DATE_SQL}) IS NOT NULL""", d)
    import datetime as dt
    train = [e for e in examples if e[3] < dt.date(2024, 7, 1)]
    test = [e for e in examples if e[3] >= dt.date(2024, 7, 1)]
    assert set(pred) == {e[0] for e in test}
    med = {}
    for room in {e[1] for e in train}:
        med[room] = statistics.median(e[2] for e in train if e[1] == room)
    base = sum(abs(e[2] - med[e[1]]) for e in test) / len(test)
    mae = sum(abs(e[2] - pred[e[0]]) for e in test) / len(test)
    assert mae <= 0.9 * base, (mae, base)


def test_demand_forecast_beats_naive_on_held_out_month(spark):
    """Forecast the last month from the months before it; compare with 'same as last month'."""
    from pyspark.sql import functions as F
    from innkeep.sources.tables import read_table
    monthly = FC.monthly_demand(read_table(spark, data_dir("sf0.1"), "bookings"))
    last = monthly.agg(F.max("month")).first()[0]
    history = monthly.where(F.col("month") < F.add_months(F.lit(last), -1))
    held = {(r.hotel_id): r.bookings for r in monthly.where(F.col("month") == F.add_months(F.lit(last), -1)).collect()}
    fc = {r.hotel_id: (r.forecast_bookings, r.last_month_bookings) for r in FC.forecast_next_month(history).collect()}
    common = [h for h in held if h in fc]
    assert len(common) > 100
    err = sum(abs(fc[h][0] - held[h]) for h in common) / len(common)
    naive = sum(abs(fc[h][1] - held[h]) for h in common) / len(common)
    assert err <= naive
    grid = monthly.groupBy("hotel_id").agg(F.count("*").alias("n"), F.min("month").alias("a"), F.max("month").alias("z"))
    assert grid.where(F.months_between("z", "a") + 1 != F.col("n")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lead_times(spark, folder):
    d = data_dir(folder)
    rows = duck_rows(f"""
        WITH f AS (SELECT booking_id, min(ingested_at) AS first_at FROM bookings GROUP BY 1),
             c AS (SELECT * FROM ({B.CURRENT_BOOKINGS_SQL}))
        SELECT c.hotel_id, date_trunc('month', ({B.STAY_DATE_SQL.replace('booking_date', 'c.booking_date')}))::DATE,
               datediff('day', CAST(timezone('UTC', f.first_at) AS DATE),
                        ({B.STAY_DATE_SQL.replace('booking_date', 'c.booking_date')}))
        FROM c JOIN f USING (booking_id)
        WHERE c.hotel_id IS NOT NULL AND ({B.STAY_DATE_SQL.replace('booking_date', 'c.booking_date')}) IS NOT NULL""", d)
    per = {}
    for h, m, lead in rows:
        per.setdefault((h, m), []).append(lead)
    got = B.booking_lead_times(spark, d).collect()
    assert {(r.hotel_id, r.stay_month) for r in got} == set(per)
    for r in got:
        vals = per[(r.hotel_id, r.stay_month)]
        assert r.bookings == len(vals) and r.min_lead_days == min(vals) and r.max_lead_days == max(vals)
        assert math.isclose(r.avg_lead_days, sum(vals) / len(vals))
        assert math.isclose(r.share_30_days_ahead, sum(v >= 30 for v in vals) / len(vals))
        assert _rank_ok(vals, r.median_lead_days, 0.5)
