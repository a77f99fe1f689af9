"""Jobs on a few rows, with results worked out by hand. All rows are made up for these tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from innkeep.plans import bookings, hotels, staff
from innkeep.sources.excel import load_inferred
from innkeep.sources.tables import SCHEMAS
from innkeep.streaming.bookings import booking_stream_windowed_counts
from tests.test_sources import tiny_xlsx, write_file


def at(day, hour=12):
    return dt.datetime(2023, 5, day, hour)


BOOKINGS = [
    (1, 10, "2023-07-01", "standard", 1, D("100.00"), "GBP", at(1)),
    (1, 10, "2023-07-01", "standard", 1, D("100.00"), "GBP", at(1)),  # sent twice
    (1, 10, "2023/07/02", "standard", 1, D("90.00"), "EUR", at(2)),  # corrected a day later
    (2, 11, "2023-02-30", "suite", 2, D("50.00"), "EUR", at(2)),  # no such day
    (3, 99, "2023-07-01", "suite", 1, D("10.00"), "EUR", at(2)),  # unknown guest
    (4, 11, "2023-07-01", "suite", 9, None, None, at(3)),  # unknown hotel, no price
    (5, 11, "2023-07-03", "suite", 1, D("7.00"), "USD", at(3)),  # no rate for the currency
    (6, None, "2023-07-03", "suite", 2, D("7.00"), "EUR", at(3)),
]
GUESTS = [(10, 30.0, "Ann", "VIP", at(1)), (11, None, "Bo", "new", at(1))]
HOTELS = [(1, "Inn", "Street 1", 3), (2, "Lodge", None, 4)]


@pytest.fixture(scope="module")
def folder(spark):
    from innkeep.session import fresh_dir
    path = fresh_dir(spark, "worked")
    for name, rows in (("bookings", BOOKINGS), ("guests", GUESTS), ("hotels", HOTELS)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_enrichment(spark, folder):
    got = rows(bookings.enrich_bookings(spark, folder), "booking_id", "booking_date", "name_x", "name_y", "age", "booking_cost_eur")
    assert got == [
        (1, dt.date(2023, 7, 1), "Ann", "Inn", 30.0, D("115.0000")),
        (1, dt.date(2023, 7, 1), "Ann", "Inn", 30.0, D("115.0000")),
        (1, dt.date(2023, 7, 2), "Ann", "Inn", 30.0, D("90.0000")),
        (2, None, "Bo", "Lodge", None, D("50.0000")),
        (5, dt.date(2023, 7, 3), "Bo", "Inn", None, None),
    ]


def test_rejects(spark, folder):
    assert rows(bookings.booking_rejects(spark, folder), "booking_id", "reason", "raw_value") == [
        (2, "date_unparsed", "2023-02-30"),
        (3, "client_missing", None),
        (4, "cost_missing", None),
        (4, "currency_missing", None),
        (4, "hotel_missing", None),
        (5, "currency_unknown", "USD"),
        (6, "client_missing", None),
    ]


def test_late_bookings(spark, folder):
    assert rows(bookings.late_booking_report(spark, folder), "ingest_date", "originals", "repeats", "corrections") == [
        (dt.date(2023, 5, 1), 1, 1, 0),
        (dt.date(2023, 5, 2), 2, 0, 1),
        (dt.date(2023, 5, 3), 3, 0, 0),
    ]


def test_staff_relations(spark):
    sheet = spark.createDataFrame([
        ("E1", "Ann", "J1", "Cook", "30", "Bonn"), ("E1", "Ann", "J2", "Host", "30", "Bonn"),
        ("E2", "Bo", "J1", "Cook", None, "Kiel"), ("E2", "Bo", "J1", "Cook", None, "Kiel"),
        ("E3", "Cy", "J2", "Porter", "41", "Kiel"), ("E3", "Cy", "J2", "Porter", "41", "Bonn"),
    ], SCHEMAS["staff_assignments"])
    relation = {name: rows(staff.project_relation(sheet, columns)) for name, columns in staff.RELATIONS.items()}
    assert relation == {
        "employees_2nf": [("E1", "Ann", "30", "Bonn"), ("E2", "Bo", None, "Kiel"), ("E3", "Cy", "41", "Bonn"), ("E3", "Cy", "41", "Kiel")],
        "employee_jobs_2nf": [("E1", "J1", "Cook"), ("E1", "J2", "Host"), ("E2", "J1", "Cook"), ("E3", "J2", "Porter")],
        "jobs_3nf": [("J1", "Cook"), ("J2", "Host"), ("J2", "Porter")],
        "employee_jobs_3nf": [("E1", "J1"), ("E1", "J2"), ("E2", "J1"), ("E3", "J2")],
    }
    assert rows(staff.dependency_violations(sheet)) == [("employee", "E3", 2), ("job", "J2", 2)]


def test_guests_in_common(spark):
    stays = [(1, 10), (1, 10), (2, 10), (3, 10), (1, 11), (2, 11), (2, 12), (4, 13), (None, 10), (4, None)]
    assert rows(hotels.shared_guests(spark.createDataFrame(stays, "hotel_id long, client_id long"))) == [(1, 2, 2, 3), (1, 3, 1, 2), (2, 3, 1, 3)]


def test_late_message_is_left_out_of_closed_hours(spark, scratch):
    def land(*times):
        feed = [(k, 10, "2023-07-01", "standard", 1, D("1.00"), "EUR", t) for k, t in enumerate(times)]
        spark.createDataFrame(feed, SCHEMAS["bookings"]).write.mode("append").parquet(f"{scratch}/in")
        return booking_stream_windowed_counts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state")

    land(at(1, 8), at(1, 8), at(1, 12))
    land(at(1, 8), at(1, 11), at(1, 20))  # 8:00 is over two hours behind 12:00, 11:00 is not
    counts = land(at(2, 8))
    assert rows(counts, "window_start", "bookings") == [(at(1, 11), 1), (at(1, 12), 1), (at(1, 20), 1), (at(1, 8), 2)]


def test_types_found_in_workbooks(spark, tmp_path, scratch):
    text = lambda ref, value: f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    head = '<row r="1">' + "".join(text(f"{c}1", n) for c, n in zip("ABCDEF", ("skipped", "id", "age", "price", "none", "beyond"))) + "</row>"
    one = head + '<row r="2"><c r="B2"><v>1.5E+3</v></c><c r="C2"><v>1E+21</v></c><c r="D2"><v>2.50</v></c>' + text("F2", "x") + "</row>"
    two = head + '<row r="2"><c r="B2"><v>41.0</v></c>' + text("C2", "unknown") + '<c r="D2"><v>3</v></c></row>'
    for name, body in (("a.xlsx", one), ("b.xlsx", two)):
        write_file(str(tmp_path / "in"), name, tiny_xlsx({"Sheet1": body}, []))
    found = load_inferred(spark, str(tmp_path / "in"), "Sheet1", f"{scratch}/table", first_column=1, last_column=4)
    assert rows(found) == [(1, "id", "integer", 2, 0), (2, "age", "text", 1, 1), (3, "price", "decimal", 2, 0), (4, "none", "text", 0, 0)]
    assert rows(spark.read.parquet(f"{scratch}/table")) == [
        ("a.xlsx", 1500, "1" + "0" * 21, 2.5, None), ("b.xlsx", 41, "unknown", 3.0, None)]
    with pytest.raises(Exception, match="no sheet"):
        load_inferred(spark, str(tmp_path / "in"), "Other", f"{scratch}/other")
