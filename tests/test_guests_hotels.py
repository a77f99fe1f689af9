import pytest

from innkeep.plans import guests as G
from innkeep.plans import hotels as H
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_guest_jobs_match_sql(spark, scratch, folder):
    d = data_dir(folder)
    assert_same(G.guests_current(spark, d, target=scratch + "/cur"), G.CURRENT_GUESTS_SQL, d)
    assert_same(G.guests_history(spark, d, target=scratch + "/hist"), G.GUESTS_HISTORY_SQL, d)
    assert_same(G.guest_type_counts(spark, d), G.GUEST_TYPE_COUNTS_SQL, d)
    assert_same(G.guest_rows_distinct(spark, d), G.GUEST_ROWS_DISTINCT_SQL, d)
    assert_same(G.bookings_guest_version(spark, d), G.BOOKINGS_GUEST_VERSION_SQL, d)


def brute_force_clusters(rows):
    """Union-find over all pairs: the slow, obviously right version."""
    import re
    norm = lambda s: None if s is None else re.sub(r"\s+", " ", s).strip().lower()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in rows:
        for b in rows:
            if norm(a[1]) == norm(b[1]) or (a[2] is not None and norm(a[2]) == norm(b[2])):
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {r[0]: find(r[0]) for r in rows}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return sorted((h, c, size[c]) for h, c in comp.items())


def test_clusters_small_chain(spark):
    rows = [(1, "Sea View", "1 Main St"), (2, "SEA  VIEW ", None), (3, "Other", "  1 main st"),
            (4, "Lonely", None), (5, "Fifth", "x"), (6, "Sixth", "X "), (7, "Other", None)]
    df = spark.createDataFrame(rows, "hotel_id bigint, name string, address string")
    got = sorted(tuple(r) for r in H.duplicate_clusters(df).collect())
    assert got == brute_force_clusters(rows)


def test_clusters_long_chain(spark):
    """A chain of hotels linked alternately by name and by address needs many rounds."""
    rows = []
    for i in range(12):
        name = f"n{i // 2}"
        address = f"a{(i + 1) // 2}"
        rows.append((100 - i, name, address))
    df = spark.createDataFrame(rows, "hotel_id bigint, name string, address string")
    got = sorted(tuple(r) for r in H.duplicate_clusters(df).collect())
    assert got == brute_force_clusters(rows)
    assert {c for _, c, _ in got} == {89}


def test_clusters_odd_hotels(spark):
    df = spark.read.parquet(data_dir("odd") + "/hotels.parquet")
    rows = [tuple(r) for r in df.select("hotel_id", "name", "address").collect()]
    got = sorted(tuple(r) for r in H.duplicate_clusters(df).collect())
    assert got == brute_force_clusters(rows)
