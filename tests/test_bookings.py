import pytest

from innkeep.plans import bookings as B
from tests.conftest import data_dir
from tests.oracle import assert_same

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrich_bookings_matches_sql(spark, scratch, folder):
    df = B.enrich_bookings(spark, data_dir(folder), target=scratch + "/hb")
    assert df.columns == B.ENRICHED_COLUMNS
    assert_same(df, B.ENRICH_BOOKINGS_SQL, data_dir(folder))


def test_booking_corrections_on_built_rows(spark, scratch):
    """Re-sends, NULL prices, currency-only changes, a NULL hotel and a booking moved between hotels."""
    import datetime as dt
    from decimal import Decimal

    from innkeep.session import table_path
    from innkeep.sources.tables import SCHEMAS

    def at(day, hour=0):
        return dt.datetime(2023, 1, day, hour)

    rows = [
        # exact re-send: not a correction
        (1, 10, "2023-05-01", "standard_2_bed", 7, Decimal("100.00"), "EUR", at(3)),
        (1, 10, "2023-05-01", "standard_2_bed", 7, Decimal("100.00"), "EUR", at(3)),
        # price changed later: corrected, first landing in January
        (2, 11, "2023-05-02", "standard_2_bed", 7, Decimal("100.00"), "GBP", at(31, 23)),
        (2, 11, "2023-05-02", "standard_2_bed", 7, Decimal("120.00"), "GBP", dt.datetime(2023, 2, 2)),
        # NULL price twice: one version, not corrected
        (3, 12, "2023-05-03", "standard_2_bed", 7, None, None, at(4)),
        (3, 12, "2023-05-03", "standard_2_bed", 7, None, None, at(5)),
        # NULL price then a price: corrected
        (4, 13, "2023-05-04", "standard_2_bed", 8, None, "EUR", at(6)),
        (4, 13, "2023-05-04", "standard_2_bed", 8, Decimal("90.00"), "EUR", at(7)),
        # only the currency changes: corrected
        (5, 14, "2023-05-05", "standard_2_bed", 8, Decimal("90.00"), "EUR", at(8)),
        (5, 14, "2023-05-05", "standard_2_bed", 8, Decimal("90.00"), "EUR ", at(9)),
        # no hotel: its own group
        (6, 15, "2023-05-06", "standard_2_bed", None, Decimal("80.00"), "EUR", at(10)),
        # moved from hotel 7 to hotel 8 at the same price: counted under hotel 8, not corrected
        (7, 16, "2023-05-07", "standard_2_bed", 7, Decimal("70.00"), "EUR", at(11)),
        (7, 16, "2023-05-07", "standard_2_bed", 8, Decimal("70.00"), "EUR", at(12)),
        # no booking number: left out
        (None, 17, "2023-05-08", "standard_2_bed", 7, Decimal("60.00"), "EUR", at(13)),
    ]
    spark.createDataFrame(rows, SCHEMAS["bookings"]).write.parquet(table_path(scratch, "bookings"))
    for name in ("guests", "hotels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(scratch, name))

    got = {(r.hotel_id, r.landing_month): (r.bookings, r.corrected_bookings, r.corrected_share)
           for r in B.booking_corrections(spark, scratch).collect()}
    jan = dt.date(2023, 1, 1)
    assert got == {(7, jan): (3, 1, 1 / 3), (8, jan): (3, 2, 2 / 3), (None, jan): (1, 0, 0.0)}


def test_guest_return_rate_on_built_rows(spark, scratch):
    """Same-date repeats, a correction moving the stay, NULL guest, unknown hotel and junk date."""
    import datetime as dt
    from decimal import Decimal

    from innkeep.session import table_path
    from innkeep.sources.tables import SCHEMAS

    def row(booking_id, client_id, stay, hotel_id, hour):
        return (booking_id, client_id, stay, "standard_2_bed", hotel_id, Decimal("50.00"), "EUR",
                dt.datetime(2023, 1, 1, hour))

    rows = [
        row(1, 10, "2023-05-01", 1, 0), row(2, 10, "2023/5/1", 1, 1),   # one date twice: not returning
        row(3, 11, "2023-05-01", 1, 0), row(4, 11, "2023-06-01", 1, 1),  # two dates: returning
        row(5, 12, "2023-05-01", 1, 0), row(6, 12, "2023-05-01", 1, 1),
        row(6, 12, "2023-07-01", 1, 2),                                  # correction moves a stay: returning
        row(7, 13, "2023-05-01", 2, 0), row(8, 13, "n/a", 2, 1),         # junk date ignored: not returning
        row(9, None, "2023-05-01", 2, 0), row(10, None, "2023-06-01", 2, 1),  # no guest: left out
        row(11, 14, "2023-05-01", 99, 0), row(12, 14, "2023-06-01", 99, 1),   # unknown hotel: left out
        row(13, 15, "2023-05-01", 1, 0), row(13, 15, "2023-06-01", 2, 1),     # moved hotel: one stay at 2
    ]
    spark.createDataFrame(rows, SCHEMAS["bookings"]).write.parquet(table_path(scratch, "bookings"))
    spark.createDataFrame([], SCHEMAS["guests"]).write.parquet(table_path(scratch, "guests"))
    spark.createDataFrame([(1, "A", None, 3), (2, "B", None, 4)], SCHEMAS["hotels"]) \
        .write.parquet(table_path(scratch, "hotels"))

    got = {r.hotel_id: (r.guests, r.returning_guests, r.return_share)
           for r in B.guest_return_rate(spark, scratch).collect()}
    assert got == {1: (3, 2, 2 / 3), 2: (2, 0, 0.0)}
