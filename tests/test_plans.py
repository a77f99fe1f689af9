"""Physical plans: pushdown, broadcast of the fixed dimension, single scans, no Python rows."""

import contextlib
import io
import re

import pytest

from innkeep.operators.dedup import latest_per_key
from innkeep.plans import bookings as B
from innkeep.plans import players as P
from innkeep.plans import readings as R
from innkeep.plans import tickets as T
from innkeep.sources.tables import read_table
from tests.conftest import data_dir


def plan_of(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_enrichment_pushes_filters_and_broadcasts_hotels(spark):
    df = B.enrich(*B._inputs(spark, data_dir("sf0.01")))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(booking_cost), IsNotNull(currency)" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    # No side is forced to broadcast: Spark decides from measured sizes.
    analyzed = plan_of(df, "extended").split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
    assert "ResolvedHint" not in analyzed


def test_null_census_is_one_scan(spark):
    plan = plan_of(B.booking_null_census(spark, data_dir("sf0.01")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_latest_per_key_combines_map_side(spark):
    plan = plan_of(latest_per_key(read_table(spark, data_dir("sf0.01"), "bookings"), ["booking_id"], "ingested_at"))
    assert "partial_max" in plan


@pytest.mark.parametrize("job", [B.hotel_monthly_revenue_eur, B.late_booking_report, P.club_player_counts,
                                 R.city_daily_temperature, T.ticket_dwell_hours, T.ticket_lifecycle,
                                 T.ticket_status_transitions])
def test_no_python_in_transforms(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_projection_reaches_the_scan(spark):
    plan = plan_of(B.hotel_monthly_revenue_eur(spark, data_dir("sf0.01")))
    bookings_schema = [l for l in plan.splitlines() if l.startswith("ReadSchema: struct<booking_id")][0]
    assert "client_id" not in bookings_schema and "room_type" not in bookings_schema


def test_hot_ticket_is_cut_into_slices(spark):
    rows = [(1, d * 86_400 + s, "x") for d in range(30) for s in range(50)] + [(2, 5, "y")]
    df = spark.createDataFrame(rows, "ticket_id long, status_time long, status string")
    from pyspark.sql import functions as F
    chunks = df.select("ticket_id", F.floor(F.col("status_time") / 86_400).alias("c")).distinct() \
        .where("ticket_id = 1").count()
    assert chunks == 30
    from innkeep.operators.sequences import with_next
    out = with_next(df, ["ticket_id"], ["status_time", "status"], "status_time", ["status_time"], slices=8)
    assert "[ticket_id, _slice]" in re.sub(r"#\d+L?", "", plan_of(out))
    gaps = out.where("ticket_id = 1 AND next_status_time IS NOT NULL") \
        .selectExpr("max(next_status_time - status_time)").first()[0]
    assert gaps == 86_400 - 49 and out.where("next_status_time IS NULL").count() == 2


def test_top_hotels_is_a_top_k_not_a_global_sort(spark):
    plan = plan_of(B.top_hotels_by_revenue(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_catalogue_load_is_one_scan_per_write(spark, scratch):
    from innkeep.functions.bands import CATALOGUE_AXES
    from innkeep.operators.ranges import routed_copies
    plan = plan_of(routed_copies(read_table(spark, data_dir("sf0.01"), "movies"), CATALOGUE_AXES, "movies"))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1 and "Exchange" not in plan
