"""Loaders: workbooks, CSV and JDBC, with inputs built by the tests themselves."""

import datetime as dt
import io
import os
import uuid
import zipfile

import pytest
from pyspark.sql import types as T

from innkeep.sources import csv as C
from innkeep.sources.excel import read_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def tiny_xlsx(sheets: dict[str, str], shared: list[str], date1904: bool = False) -> bytes:
    """A hand-written workbook: each sheet's <sheetData> inner XML is given verbatim."""
    names = list(sheets)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        props = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">{props}<sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml" Type="worksheet"/>' for i in range(len(names)))
                   + "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{_MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{sheets[n]}</sheetData></worksheet>')
    return buf.getvalue()


SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.StringType()),
                       T.StructField("at", T.TimestampType()), T.StructField("amount", T.DecimalType(18, 2))])


def write_file(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_workbook_cells(spark, tmp_path):
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="inlineStr"><is><t>amount</t></is></c></row>'
    body = ('<row r="2"><c r="A2"><v>1718531269</v></c><c r="B2" t="s"><v>3</v></c><c r="C2" s="1"><v>45000.5</v></c><c r="D2"><v>12.5</v></c></row>'
            '<row r="3"><c r="A3"><v>2</v></c><c r="D3"><v>7</v></c></row>'
            '<row r="5"><c r="A5"><v>3</v></c><c r="B5" t="inlineStr"><is><t>Закрыт</t></is></c></row>')
    write_file(str(tmp_path / "wb"), "a.xlsx", tiny_xlsx({"Sheet1": header + body, "Other": ""}, ["id", "label", "at", "x, \"y\""]))
    write_file(str(tmp_path / "wb"), "b.xlsx", tiny_xlsx({"Sheet1": header + '<row r="2"><c r="A2"><v>4</v></c></row>'}, ["id", "label", "at", "z"]))
    rows = {r.id: r for r in read_workbooks(spark, str(tmp_path / "wb"), ["Sheet1"], SCHEMA).collect()}
    assert sorted((r.workbook, i) for i, r in rows.items()) == [("a.xlsx", 2), ("a.xlsx", 3), ("a.xlsx", 1718531269),
                                                                 ("b.xlsx", 4)]
    first = rows[1718531269]
    assert first.label == 'x, "y"' and rows[3].label == "Закрыт" and rows[2].label is None
    assert first.at == dt.datetime(2023, 3, 15, 12, 0)
    assert float(first.amount) == 12.5 and float(rows[2].amount) == 7.0 and rows[3].amount is None


def test_workbook_without_header_and_text_times(spark, tmp_path):
    body = ('<row r="1"><c r="A1"><v>9</v></c><c r="B1"><v>5</v></c><c r="C1" t="inlineStr"><is><t></t></is></c>'
            '<c r="D1" t="inlineStr"><is><t>07-13-2023 10:11:12</t></is></c></row>')
    write_file(str(tmp_path / "wb"), "c.xlsx", tiny_xlsx({"Sheet1": body}, []))
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("txt", T.StringType()),
                           T.StructField("at", T.TimestampType())])
    keep = read_workbooks(spark, str(tmp_path / "wb"), ["Sheet1"], schema, header=False, start_column=1,
                          timestamp_format="MM-dd-yyyy HH:mm:ss").collect()
    assert [(r.n, r.txt, r.at) for r in keep] == [(5, "", dt.datetime(2023, 7, 13, 10, 11, 12))]
    nulls = read_workbooks(spark, str(tmp_path / "wb"), ["Sheet1"], schema, header=False, start_column=1,
                           empty_as_null=True, timestamp_format="MM-dd-yyyy HH:mm:ss").collect()
    assert nulls[0].txt is None


def test_1904_date_system(spark, tmp_path):
    body = '<row r="1"><c r="A1" s="1"><v>0.5</v></c></row>'
    write_file(str(tmp_path / "wb"), "d.xlsx", tiny_xlsx({"Sheet1": body}, [], date1904=True))
    schema = T.StructType([T.StructField("at", T.TimestampType())])
    rows = read_workbooks(spark, str(tmp_path / "wb"), ["Sheet1"], schema, header=False).collect()
    assert rows[0].at == dt.datetime(1904, 1, 1, 12, 0)


def test_missing_sheet_fails(spark, tmp_path):
    write_file(str(tmp_path / "wb"), "a.xlsx", tiny_xlsx({"Sheet1": ""}, []))
    with pytest.raises(Exception, match="no sheet"):
        read_workbooks(spark, str(tmp_path / "wb"), ["120K"], SCHEMA).collect()


def _sheet(*rows):
    cells = lambda i, row: "".join(f'<c r="{chr(65 + j)}{i}" t="inlineStr"><is><t>{v}</t></is></c>' for j, v in enumerate(row))
    return "".join(f'<row r="{i}">{cells(i, row)}</row>' for i, row in enumerate(rows, 1))


def test_misfit_cells_are_quarantined_or_fail(spark, tmp_path, scratch):
    write_file(str(tmp_path / "wb"), "a.xlsx", tiny_xlsx({"Sheet1": _sheet(("n", "t"), ("1.7", "a"), ("x", "b"), ("3.0", "c"), ("", "d"))}, []))
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("t", T.StringType())])
    good = read_workbooks(spark, str(tmp_path / "wb"), ["Sheet1"], schema, quarantine=f"{scratch}/bad")
    assert sorted((r.t, r.n) for r in good.collect()) == [("c", 3), ("d", None)]
    assert sorted((r.t, r.n) for r in spark.read.parquet(f"{scratch}/bad").collect()) == [("a", "1.7"), ("b", "x")]
    with pytest.raises(Exception, match="misfit cell in a.xlsx, sheet Sheet1, column n"):
        read_workbooks(spark, str(tmp_path / "wb"), ["Sheet1"], schema).collect()


def test_column_range_and_missing_column(spark, tmp_path):
    write_file(str(tmp_path / "wb"), "a.xlsx", tiny_xlsx({"Sheet1": _sheet(("n", "t", "n"), ("1", "a", "9"))}, []))
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("t", T.StringType())])
    read = lambda **more: read_workbooks(spark, str(tmp_path / "wb"), ["Sheet1"], schema, **more).collect()
    assert [(r.n, r.t) for r in read(end_column=1)] == [(1, "a")]
    assert [(r.n, r.t) for r in read(start_column=1)] == [(9, "a")]
    with pytest.raises(Exception, match="has no column t"):
        read(end_column=0)


def test_csv_round_trip_and_quarantine(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("txt", T.StringType()),
                           T.StructField("ts", T.TimestampType())])
    rows = [(1, "plain", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)), (2, ' spaced, "quoted" ', None),
            (3, None, dt.datetime(2024, 1, 1)), (4, "Cyrillic текст\nsecond line", dt.datetime(2023, 5, 5))]
    df = spark.createDataFrame(rows, schema)
    C.write_csv(df, scratch + "/csv")
    back = C.read_csv_declared(spark, scratch + "/csv", schema, scratch + "/bad", multiline=True)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    # A line whose id is not a number is quarantined, not loaded as NULL.
    spark.createDataFrame([("x", "bad", None)], "id string, txt string, ts string").write.mode("append") \
        .option("header", "true").csv(scratch + "/csv")
    back = C.read_csv_declared(spark, scratch + "/csv", schema, scratch + "/bad2", multiline=True)
    assert back.count() == 4
    assert spark.read.parquet(scratch + "/bad2").count() == 1


def test_replace_refuses_a_folder_that_is_not_a_table(spark, tmp_path):
    from innkeep.sources.store import NotATable, replace_table
    folder = tmp_path / "notes"
    folder.mkdir()
    (folder / "keep.txt").write_text("not a table")
    with pytest.raises(NotATable):
        replace_table(spark.range(3), str(folder))
    assert (folder / "keep.txt").exists()
    replace_table(spark.range(3), str(tmp_path / "fresh"))
    replace_table(spark.range(5), str(tmp_path / "fresh"))
    assert spark.read.parquet(str(tmp_path / "fresh")).count() == 5


def test_star_join_suffixes_and_null_keys(spark):
    from innkeep.operators.joins import star_join
    fact = spark.createDataFrame([(1, 10, "f"), (None, 10, "g"), (2, None, "h")], "c bigint, h bigint, v string")
    clients = spark.createDataFrame([(1, "ann"), (None, "nobody")], "c bigint, name string")
    hotels = spark.createDataFrame([(10, "sea"), (None, "void")], "h bigint, name string")
    plain = star_join(fact, [(clients, "c"), (hotels, "h")])
    assert plain.columns == ["c", "h", "v", "name_x", "name_y"]
    assert [tuple(r) for r in plain.collect()] == [(1, 10, "f", "ann", "sea")]
    safe = star_join(fact, [(clients, "c"), (hotels, "h")], null_safe=True)
    assert sorted((tuple(r) for r in safe.collect()), key=repr) == \
        sorted([(1, 10, "f", "ann", "sea"), (None, 10, "g", "nobody", "sea")], key=repr)


def test_inferred_csv(spark, scratch):
    spark.createDataFrame([(1, 2.5, "x"), (2, None, "y")], "a int, b double, c string").write \
        .option("header", "true").csv(scratch + "/inf")
    df = C.read_csv_inferred(spark, scratch + "/inf", sampling_ratio=1.0)
    assert dict(df.dtypes) == {"a": "int", "b": "double", "c": "string"}
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.5, "x"), (2, None, "y")]
