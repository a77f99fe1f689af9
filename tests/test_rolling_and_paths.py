"""Rolling guest counts, frequent ticket paths and message bursts against plain counts."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from innkeep.operators.rolling import distinct_between
from innkeep.plans import hotels, paths
from innkeep.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import duck_rows

STAYS = "SELECT DISTINCT hotel_id, CAST(timezone('UTC', ingested_at) AS DATE), client_id FROM bookings WHERE hotel_id IS NOT NULL"


def close(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_guests_are_close_to_exact_counts(spark, folder):
    seen = defaultdict(lambda: defaultdict(set))
    for hotel, day, client in duck_rows(STAYS, data_dir(folder)):
        seen[hotel][day].add(client)
    got = {(r.hotel_id, r.day): r.guests_30d for r in hotels.hotel_guests_rolling(spark, data_dir(folder)).collect()}
    assert got.keys() == {(hotel, day) for hotel, days in seen.items() for day in days}
    for (hotel, day), estimate in got.items():
        window = set().union(*(seen[hotel].get(day - dt.timedelta(days=k), ()) for k in range(30))) - {None}
        assert close(estimate, len(window)), (hotel, day)


def test_days_added_one_by_one_and_any_span(spark, scratch):
    folder = data_dir("sf0.001")
    days = sorted({day for _, day, _ in duck_rows(STAYS, folder)})[100:106]
    for day in [*days, days[2]]:
        added = hotels.hotel_guests_rolling(spark, folder, f"{scratch}/days", day)
    whole = {(r.hotel_id, r.day) for r in hotels.hotel_guests_rolling(spark, folder).collect() if r.day in days}
    assert {(r.hotel_id, r.day) for r in added.collect()} == whole
    exact = defaultdict(set)
    for hotel, day, client in duck_rows(STAYS, folder):
        if days[1] <= day <= days[4]:
            exact[hotel].add(client)
    got = {r.hotel_id: r["distinct"] for r in distinct_between(spark, f"{scratch}/days", "hotel_id", days[1], days[4]).collect()}
    assert got.keys() == exact.keys() and all(close(got[h], len(exact[h] - {None})) for h in exact)


def test_paths_equal_a_count_of_all_subsequences(spark):
    log = read_table(spark, data_dir("odd"), "ticket_log").where("ticket_id % 9 = 4")
    sequences = defaultdict(list)
    for r in log.distinct().collect():
        sequences[r.ticket_id] += [] if r.status_time is None or r.status is None else [r]
    counts = Counter()
    for rows in sequences.values():
        rows.sort(key=lambda r: tuple((v is not None, v if v is not None else 0) for v in (r.status_time, r.status, r.team, r.assignee, r.logged_at)))
        reached = {()}
        for row in rows:
            reached |= {(*path, row.status) for path in reached if len(path) < 4}
        counts.update(reached - {()})
    expected = {(*path, *[None] * (4 - len(path)), n) for path, n in counts.items() if 100 * n >= 3 * len(sequences)}
    got = paths.frequent_paths(log, percent=3, longest=4).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert paths.frequent_paths(log.where("false")).collect() == []


def test_tickets_of_one_path_are_counted_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(paths, "TICKETS_A_TASK", 50)
    monkeypatch.setattr(paths, "AT_ONCE", 7)
    # Every ticket starts alike, and the last one is very long.
    log = spark.range(400).select(
        F.col("id").alias("ticket_id"), F.explode(F.sequence(F.lit(0), F.when(F.col("id") == 399, 5000).otherwise(2 + F.col("id") % 3))).alias("k"))
    log = log.select("ticket_id", F.timestamp_seconds("k").alias("status_time"), F.get(F.array(*map(F.lit, "abcd")), F.col("k") % 4).alias("status"),
                     F.lit(None).cast("string").alias("team"), F.lit(None).cast("string").alias("assignee"), F.timestamp_seconds("k").alias("logged_at"))
    got = {"".join(s for s in r[:-1] if s): r.tickets for r in paths.frequent_paths(log, percent=20, longest=4).collect()}
    reached = Counter()
    for ticket in range(400):
        route = "abcd" * 5 if ticket == 399 else "abcda"[:3 + ticket % 3]
        for path in ("".join(p) for n in range(1, 5) for p in itertools.product("abcd", repeat=n)):
            rest = iter(route)
            reached[path] += all(status in rest for status in path)
    assert got == {path: n for path, n in reached.items() if n >= 80}
