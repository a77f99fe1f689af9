"""Every job that has reference SQL is compared with it on the smallest folder and the odd one."""

import pytest

from innkeep.plans import bookings as B
from innkeep.plans import hotels as H
from innkeep.plans import loans as L
from innkeep.plans import movies as M
from innkeep.plans import players as P
from innkeep.plans import quality as Q
from innkeep.plans import readings as R
from innkeep.plans import scores as S
from innkeep.plans import staff as ST
from innkeep.plans import tickets as T
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (B.booking_rejects, B.BOOKING_REJECTS_SQL), (B.bookings_upsert, B.BOOKINGS_UPSERT_SQL),
    (B.booking_null_census, B.BOOKING_NULL_CENSUS_SQL),
    (B.booking_null_counts_wide, B.BOOKING_NULL_COUNTS_WIDE_SQL),
    (Q.all_tables_null_census, Q.ALL_TABLES_NULL_CENSUS_SQL), (B.booking_date_spellings, B.BOOKING_DATE_SPELLINGS_SQL),
    (B.hotel_booking_counts, B.HOTEL_BOOKING_COUNTS_SQL), (B.hotel_room_types, B.HOTEL_ROOM_TYPES_SQL),
    (B.late_booking_report, B.LATE_BOOKING_REPORT_SQL), (B.booking_corrections, B.BOOKING_CORRECTIONS_SQL),
    (B.hotel_monthly_revenue_eur, B.HOTEL_MONTHLY_REVENUE_EUR_SQL),
    (B.guest_spend_summary, B.GUEST_SPEND_SUMMARY_SQL), (B.guest_return_rate, B.GUEST_RETURN_RATE_SQL),
    (B.room_type_age_band_counts, B.ROOM_TYPE_AGE_BAND_COUNTS_SQL),
    (B.top_hotels_by_revenue, B.TOP_HOTELS_BY_REVENUE_SQL),
    (B.daily_booking_backfill, B.DAILY_BOOKING_LOAD_SQL),
    (M.movie_range_buckets, M.MOVIE_RANGE_BUCKETS_SQL), (M.movie_partitioned_write, M.MOVIE_PARTITIONED_WRITE_SQL),
    (M.movie_routed_append, M.MOVIE_ROUTED_APPEND_SQL), (M.movie_partition_read_all, M.MOVIE_PARTITION_READ_ALL_SQL),
    (M.movie_bucket_read, M.MOVIE_BUCKET_READ_SQL), (M.movies_current, M.MOVIES_CURRENT_SQL),
    (M.director_rating_summary, M.DIRECTOR_RATING_SUMMARY_SQL),
    (P.clean_players, P.CLEAN_PLAYERS_ONLY_SQL), (P.player_age_group_counts, P.PLAYER_AGE_GROUP_COUNTS_SQL),
    (P.player_null_census, P.PLAYER_NULL_CENSUS_SQL), (P.players_raw_null_census, P.PLAYERS_RAW_NULL_CENSUS_SQL),
    (P.club_player_counts, P.CLUB_PLAYER_COUNTS_SQL), (P.cleaned_players_preview, P.CLEANED_PLAYERS_PREVIEW_SQL),
    (R.classify_readings, R.CLASSIFY_READINGS_SQL), (R.response_status_check, R.RESPONSE_STATUS_CHECK_SQL),
    (R.city_daily_temperature, R.CITY_DAILY_TEMPERATURE_SQL),
    (S.best_score_gate, S.BEST_SCORE_GATE_SQL), (S.model_win_counts, S.MODEL_WIN_COUNTS_SQL),
    (L.loan_scenario_series, L.LOAN_SCENARIO_SERIES_SQL), (L.loan_scenario_totals, L.LOAN_SCENARIO_TOTALS_SQL),
    (ST.staff_employees_2nf, ST.STAFF_EMPLOYEES_2NF_SQL), (ST.staff_employee_jobs_2nf, ST.STAFF_EMPLOYEE_JOBS_2NF_SQL),
    (ST.staff_jobs_3nf, ST.STAFF_JOBS_3NF_SQL), (ST.staff_employee_jobs_3nf, ST.STAFF_EMPLOYEE_JOBS_3NF_SQL),
    (ST.staff_dependency_violations, ST.STAFF_DEPENDENCY_VIOLATIONS_SQL),
    (T.ticket_status_history, T.TICKET_STATUS_HISTORY_SQL), (T.ticket_dwell_hours, T.TICKET_DWELL_HOURS_SQL),
    (T.ticket_status_dwell_summary, T.TICKET_STATUS_DWELL_SUMMARY_SQL), (T.ticket_lifecycle, T.TICKET_LIFECYCLE_SQL),
    (T.ticket_status_transitions, T.TICKET_STATUS_TRANSITIONS_SQL), (T.team_daily_workload, T.TEAM_DAILY_WORKLOAD_SQL),
    (T.ticket_reopen_rate, T.TICKET_REOPEN_RATE_SQL), (T.ticket_cumulative_flow, T.TICKET_CUMULATIVE_FLOW_SQL),
    (B.hotel_revenue_restatements, B.HOTEL_REVENUE_RESTATEMENTS_SQL), (H.hotel_shared_guests, H.HOTEL_SHARED_GUESTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_upsert_in_slices_equals_one_pass(spark, scratch):
    d = data_dir("odd")
    sliced = B.bookings_upsert(spark, d, target=scratch + "/a", batches=4)
    assert_same(sliced, B.BOOKINGS_UPSERT_SQL, d)
    again = B.bookings_upsert(spark, d, target=scratch + "/a", batches=1)
    assert_same(again, B.BOOKINGS_UPSERT_SQL, d)


def test_daily_load_rerun_of_one_day_changes_nothing(spark, scratch):
    d = data_dir("sf0.001")
    table = B.daily_booking_backfill(spark, d, target=scratch + "/daily")
    before = sorted(map(tuple, table.collect()), key=str)
    day = table.select("ingest_date").first()[0]
    after = B.daily_booking_load(spark, d, day, scratch + "/daily")
    assert sorted(map(tuple, after.collect()), key=str) == before


def test_daily_load_in_any_order_equals_enrichment(spark, scratch):
    """Days loaded one by one, out of order and with reruns, give the enriched feed plus its day."""
    import random
    from pyspark.sql import functions as F
    from innkeep.functions.dates import utc_date
    d = data_dir("sf0.001")
    feed = B._inputs(spark, d)[0]
    days = sorted(r[0] for r in feed.select(utc_date("ingested_at")).distinct().collect())
    picked = random.Random(3).sample(days, 6)
    for day in picked + picked[:2]:
        table = B.daily_booking_load(spark, d, day, scratch + "/days")
    want = B.enrich(*B._inputs(spark, d)).where(utc_date("ingested_at").isin(picked))
    got = table.drop("ingest_date")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert table.where(F.col("ingest_date") != utc_date("ingested_at")).count() == 0
