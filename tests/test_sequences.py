"""Per-key ordered sequences against brute force, including one very long key."""

import random

from pyspark.sql import functions as F

from innkeep.operators.sequences import ordered_join, with_next


def brute_next(rows):
    """rows: (key, t, s) with t possibly None. Next (t, s) of each timed row in (t, s) order."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        timed = sorted([r for r in rs if r[1] is not None], key=lambda r: (r[1], (r[2] is not None, r[2] or "")))
        for i, r in enumerate(timed):
            nxt = timed[i + 1] if i + 1 < len(timed) else None
            out.append((r[0], r[1], r[2], None if nxt is None else nxt[1], None if nxt is None else nxt[2]))
        out += [(r[0], None, r[2], None, None) for r in rs if r[1] is None]
    return sorted(out, key=repr)


def test_with_next_without_crowded_keys(spark):
    rows = [(1, 5, "a"), (1, 5, "a"), (1, None, "z"), (1, 3, None), (2, 9, "q"), (None, 1, "n"), (None, 2, "m")]
    df = spark.createDataFrame(rows, "k long, t long, s string")
    got = with_next(df, ["k"], ["t", "s"], "t", ["t", "s"])
    res = sorted(((r.k, r.t, r.s, r.next_t, r.next_s) for r in got.collect()), key=repr)
    assert res == brute_next(rows)


def test_with_next_matches_brute_force_on_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):  # one ticket holding most rows, spread over ~60 days with gaps
        rows.append((1, rnd.choice([None] + [rnd.randrange(0, 60) * 86_400 + rnd.randrange(0, 3) * 43_200] * 20),
                     rnd.choice(["a", "b", None])))
    for k in range(2, 40):
        for _ in range(rnd.randrange(1, 6)):
            rows.append((k, rnd.choice([None, 86_399, 86_400, 0, 5]), rnd.choice(["x", "y"])))
    df = spark.createDataFrame(rows, "k long, t long, s string")
    got = with_next(df, ["k"], ["t", "s"], "t", ["t", "s"], slices=8)
    res = sorted(((r.k, r.t, r.s, r.next_t, r.next_s) for r in got.collect()), key=repr)
    want = brute_next(rows)
    # Identical rows are interchangeable, so compare multisets of (own, next) pairs.
    assert res == want


def test_with_next_cuts_a_crowded_day(spark):
    """One key with all rows in one day, cut into slices of about 50 rows."""
    rnd = random.Random(11)
    rows = [(1, rnd.randrange(0, 86_400), rnd.choice(["a", "b", None])) for _ in range(2000)]
    rows += [(1, None, "n"), (2, 10, "x"), (2, 10, "x"), (2, 86_400 * 3, "y")]
    df = spark.createDataFrame(rows, "k long, t long, s string")
    got = with_next(df, ["k"], ["t", "s"], "t", ["t", "s"], slices=8)
    res = sorted(((r.k, r.t, r.s, r.next_t, r.next_s) for r in got.collect()), key=repr)
    assert res == brute_next(rows)


def test_ordered_join_is_independent_of_partitioning(spark):
    rows = [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (1, 2, None), (2, 5, "z"), (3, None, "q")]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    agg = lambda d: {r.k: r.s for r in d.groupBy("k").agg(
        ordered_join(["t", "v"], F.when(F.col("t").isNotNull(), F.col("v")), "|").alias("s")).collect()}
    first = agg(df)
    assert first == {1: "a|b|c", 2: "z", 3: ""}
    assert agg(df.repartition(5)) == first and agg(df.coalesce(1)) == first


def test_history_strings_edge_cases(spark):
    from innkeep.plans.tickets import lifecycle, status_history
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    jan31 = 1706745540  # 2024-01-31 23:59:00 UTC
    rows = [
        (1, jan31, "Зарегистрирован", "t", "a", "2024-02-01 00:00:00"),
        (1, jan31 + 60, "Закрыт", "t", "a", "2024-02-01 00:00:00"),           # next month
        (1, jan31, "В работе", "t", "a", "2024-02-01 00:00:00"),              # tied time, sorts by status
        (2, 1700000000, None, None, None, "2023-11-14 22:13:20"),             # NULL status: trailing space
        (3, None, "x", "t", "a", "2024-01-01 00:00:00"),                      # all times NULL
        (4, 1700000000, "in progress", "t", None, "2023-11-14 22:13:20"),    # one event
    ]
    df = spark.createDataFrame(rows, "ticket_id long, status_time long, status string, team string, "
                                     "assignee string, logged_at string").withColumn("logged_at", F.to_timestamp("logged_at"))
    got = {r.ticket_id: r.status_list for r in status_history(df).collect()}
    assert got == {1: "31.01.24 23.59 В работе, 31.01.24 23.59 З, 01.02.24 00.00 ЗТ",
                   2: "14.11.23 22.13 ", 3: "", 4: "14.11.23 22.13 in progress"}
    life = {r.ticket_id: (r.events, r.last_status, r.is_closed, r.hours_open) for r in lifecycle(df).collect()}
    assert life[1] == (3, "Закрыт", True, 1 / 60) and life[3] == (1, None, False, None)
