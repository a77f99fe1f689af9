import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innkeep.functions.bands import AGE_BANDS, RATE_BANDS, YEAR_BANDS, LENGTH_BANDS, Band, BandSpec
from innkeep.functions.dates import date_spelling, parse_stay_date
from innkeep.functions.money import to_eur
from innkeep.functions.readings import accepted, temperature, threshold_label
from innkeep.functions.text import fold, number_or_null, squash
from innkeep.functions.tickets import history_entry


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_stay_dates(spark):
    vals = ["2023-07-13", "2023/07/13", "2023/7/3", "2023-7-3", "2023-02-30", "2024-02-29", "31.12.2023",
            "", "n/a", None, "2023-07/13", " 2023-07-13", "12023-07-13"]
    got = {r.v: (r.d, r.s) for r in one_col(spark, vals, "string").select(
        "v", parse_stay_date("v").alias("d"), date_spelling("v").alias("s")).collect()}
    assert str(got["2023-07-13"][0]) == "2023-07-13" and got["2023-07-13"][1] == "dashed"
    assert str(got["2023/07/13"][0]) == "2023-07-13" and got["2023/07/13"][1] == "slashed"
    assert str(got["2023/7/3"][0]) == "2023-07-03" and got["2023/7/3"][1] == "slashed_short"
    assert got["2023-7-3"][1] == "dashed_short"
    assert str(got["2024-02-29"][0]) == "2024-02-29"
    for bad in ["2023-02-30", "31.12.2023", "", "n/a", "2023-07/13", " 2023-07-13", "12023-07-13"]:
        assert got[bad] == (None, "invalid"), bad
    assert got[None] == (None, "null")


def test_euro_conversion(spark):
    df = spark.createDataFrame([(100.0, "GBP"), (100.0, "EUR"), (100.0, "gbp"), (100.0, "EUR "), (100.0, "USD"),
                                (100.0, None)], "c double, cur string").select(
        F.col("c").cast("decimal(18,2)").alias("c"), "cur")
    out = df.select(to_eur("c", "cur").alias("e"))
    assert out.schema["e"].dataType.simpleString() == "decimal(22,4)"
    assert [None if r.e is None else float(r.e) for r in out.collect()] == [115.0, 100.0, None, None, None, None]
    with pytest.raises(Exception):
        df.select(to_eur("c", "cur", on_unknown="error")).collect()


def test_band_edges(spark):
    years = {r.v: r.b for r in one_col(spark, [1989, 1990, 1999, 2000, 2019, 2020, None], "int")
             .select("v", YEAR_BANDS.label("v").alias("b")).collect()}
    assert years == {1989: "before_1990", 1990: "1990_2000", 1999: "1990_2000", 2000: "2000_2010",
                     2019: "2010_2020", 2020: "after_2020", None: None}
    lengths = [r.b for r in one_col(spark, [39, 40, 89, 90, 129, 130], "int")
               .select(LENGTH_BANDS.label("v").alias("b")).collect()]
    assert lengths == ["less_than_40", "40_to_90", "40_to_90", "90_to_130", "90_to_130", "more_than_130"]
    rates = [r.b for r in one_col(spark, [4.99, 5.0, 7.99, 8.0, 10.0, 10.1, float("nan"), None], "double")
             .select(RATE_BANDS.label("v").alias("b")).collect()]
    assert rates == ["less_than_5", "5_to_8", "5_to_8", "8_to_10", "8_to_10", "more_than_10", None, None]


def test_overlapping_ranges_are_rejected():
    with pytest.raises(ValueError):
        BandSpec("x", (Band("a", 0, 10, True, True), Band("b", 10, 20)))


def test_age_bands_from_text(spark):
    vals = ["19", "20", "29", "30", "35", "36", "41.0", " 23", "unknown", None, "NaN"]
    got = [r.b for r in one_col(spark, vals, "string").select(AGE_BANDS.label(number_or_null("v")).alias("b")).collect()]
    assert got == ["Under 20", "20-29", "20-29", "30-35", "30-35", "36 and above", "36 and above", "20-29",
                   None, None, None]


def test_readings(spark):
    # Made-up weather service bodies covering the malformed cases.
    bodies = ['{"main":{"temp":15}}', '{"main":{"temp":15.01}}', '{"main":{"temp":NaN}}', '{"main":{"temp":"12"}}',
              '{"main":{"temp":null}}', '{"weather":[]}', '{"coord":{"lon":1', '{}', None, '{"main":{"temp":-3.5}}']
    rows = one_col(spark, bodies, "string").select(temperature("v").alias("t")).select(
        "t", threshold_label("t").alias("l")).collect()
    assert [(r.t, r.l) for r in rows] == [(15.0, "cold"), (15.01, "warm"), (None, None), (None, None), (None, None),
                                          (None, None), (None, None), (None, None), (None, None), (-3.5, "cold")]
    flags = [r.a for r in one_col(spark, [200, 500, None, 404], "int").select(accepted("v").alias("a")).collect()]
    assert flags == [True, False, False, False]


def test_text_normalisation(spark):
    rows = one_col(spark, [" VIP ", "vip", "Vip", None, "  Grand\t Hotel  "], "string").select(
        fold("v").alias("f"), squash("v").alias("s")).collect()
    assert [r.f for r in rows[:4]] == ["vip", "vip", "vip", None]
    assert rows[4].s == "grand hotel"


def test_history_entry(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(1696118400, "Зарегистрирован"), (1696118400, "Закрыт"), (1696118400, None),
                                (None, "x"), (1696118400, "in progress")], "t long, s string")
    got = [r.e for r in df.select(history_entry("t", "s").alias("e")).collect()]
    assert got == ["01.10.23 00.00 З", "01.10.23 00.00 ЗТ", "01.10.23 00.00 ", None, "01.10.23 00.00 in progress"]


def test_overlapping_buckets():
    assert YEAR_BANDS.overlapping(2000, 2010) == ["2000_2010"]
    assert YEAR_BANDS.overlapping(1995, 2000, True, True) == ["1990_2000", "2000_2010"]
    assert RATE_BANDS.overlapping(8, 10, True, True) == ["8_to_10"]
    assert RATE_BANDS.overlapping(10, 11, False, False) == ["more_than_10"]
    assert RATE_BANDS.overlapping(10, 10, True, True) == ["8_to_10"]
    assert LENGTH_BANDS.overlapping() == LENGTH_BANDS.labels


def test_census_of_empty_and_all_null_input(spark):
    from innkeep.operators.census import null_census, null_counts_wide, tables_census
    empty = spark.createDataFrame([], "a string, `b c` double, `d.e` string")
    assert [tuple(r) for r in null_census(empty).collect()] == [("a", 0), ("b c", 0), ("d.e", 0)]
    assert [tuple(r) for r in null_counts_wide(empty).collect()] == [(0, 0, 0)]
    nulls = spark.createDataFrame([(None, float("nan"), ""), (None, None, None)], "a string, `b c` double, `d.e` string")
    assert dict(tuple(r) for r in null_census(nulls).collect()) == {"a": 2, "b c": 1, "d.e": 1}
    both = tables_census({"x": empty, "y": nulls})
    assert sorted(tuple(r) for r in both.collect()) == [
        ("x", "a", 0, 0), ("x", "b c", 0, 0), ("x", "d.e", 0, 0),
        ("y", "a", 2, 2), ("y", "b c", 2, 1), ("y", "d.e", 2, 1)]


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 12000), st.integers(0, 14), st.integers(0, 33),
                          st.sampled_from(["-", "/", "."]), st.booleans(), st.booleans()), min_size=1, max_size=40))
def test_stay_date_parsing_matches_python(spark, parts):
    """Generated spellings, checked against Python's calendar."""
    import datetime as dt
    texts = []
    for y, m, d, sep, pad_m, pad_d in parts:
        ms = f"{m:02d}" if pad_m else str(m)
        ds = f"{d:02d}" if pad_d else str(d)
        texts.append(f"{y:04d}{sep}{ms}{sep}{ds}" if y < 10000 else f"{y}{sep}{ms}{sep}{ds}")

    def expected(t):
        import re
        m = re.fullmatch(r"([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})", t)
        if not m:
            return None
        try:
            return dt.date(int(m.group(1)), int(m.group(3)), int(m.group(4)))
        except ValueError:
            return None

    got = [r.d for r in one_col(spark, texts, "string").select(parse_stay_date("v").alias("d")).collect()]
    assert got == [expected(t) for t in texts]
