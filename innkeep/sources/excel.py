"""Excel workbooks (.xlsx) read in parallel, one task per group of files.

``spark.read.format("binaryFile")`` lists the workbooks and hands their bytes to executors;
``mapInPandas`` decodes each file's requested sheets and yields rows in bounded batches.
Cells come out as text - numbers in plain decimal notation (never with an exponent),
date-time cells as ISO timestamps, absent cells as NULL - and are then cast to the declared
schema by Spark. A workbook that lacks a requested sheet or column fails the job; a row with a
cell that its declared type cannot hold goes to quarantine, or fails the job where none is given.

The decoder understands the parts of the Office Open XML package a value reader needs:
the workbook's sheet list and relationships, shared strings, inline strings, booleans, the
number formats that mark date-time cells, and sparse rows and cells.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.sources.store import replace_table, written

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = dt.datetime(1904, 1, 1)  # workbooks saved with the 1904 date system
BATCH_ROWS = 10_000


class MissingSheet(ValueError):
    pass


class MissingColumn(ValueError):
    pass


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


class Number(str):
    """Text of a numeric cell."""


def _plain_number(text: str) -> Number:
    plain = format(Decimal(text), "f")
    return Number(plain.rstrip("0").rstrip(".") if "." in plain else plain)


def _serial_to_iso(text: str, epoch: dt.datetime = _EXCEL_EPOCH) -> str:
    micros = round(Decimal(text) * 86_400_000_000)
    return (epoch + dt.timedelta(microseconds=int(micros))).isoformat(sep=" ")


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", code))


class Workbook:
    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        self.epoch = _EXCEL_EPOCH
        self.sheets = self._sheet_paths()
        self.strings = self._shared_strings()
        self.date_styles = self._date_styles()

    def _read(self, name: str) -> bytes | None:
        try:
            return self.zip.read(name)
        except KeyError:
            return None

    def _sheet_paths(self) -> dict[str, str]:
        rels = {}
        raw = self._read("xl/_rels/workbook.xml.rels")
        if raw is not None:
            for r in ET.fromstring(raw).findall("rel:Relationship", _NS):
                target = r.get("Target")
                rels[r.get("Id")] = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
        out = {}
        book = ET.fromstring(self._read("xl/workbook.xml"))
        props = book.find("m:workbookPr", _NS)
        if props is not None and props.get("date1904", "0").lower() in ("1", "true"):
            self.epoch = _EXCEL_EPOCH_1904
        for s in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            out[s.get("name")] = rels.get(s.get("{%s}id" % _NS["r"]))
        return out

    def _shared_strings(self) -> list[str]:
        """The shared string table, streamed so a large table is never held as one XML tree."""
        if "xl/sharedStrings.xml" not in self.zip.namelist():
            return []
        out = []
        with self.zip.open("xl/sharedStrings.xml") as f:
            for _, el in ET.iterparse(f, events=("end",)):
                if el.tag == _M + "si":
                    # Rich-text runs are concatenated; phonetic hints (rPh) are not cell text.
                    phonetic = {id(t) for ph in el.iter(_M + "rPh") for t in ph.iter(_M + "t")}
                    out.append("".join(t.text or "" for t in el.iter(_M + "t") if id(t) not in phonetic))
                    el.clear()
        return out

    def _date_styles(self) -> set[int]:
        raw = self._read("xl/styles.xml")
        if raw is None:
            return set()
        root = ET.fromstring(raw)
        custom = {}
        fmts = root.find("m:numFmts", _NS)
        if fmts is not None:
            for f in fmts.findall("m:numFmt", _NS):
                custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
        out = set()
        xfs = root.find("m:cellXfs", _NS)
        for i, xf in enumerate([] if xfs is None else xfs.findall("m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                out.add(i)
        return out

    def _cell_text(self, c) -> str | None:
        kind = c.get("t", "n")
        if kind == "inlineStr":
            node = c.find("m:is", _NS)
            return None if node is None else "".join(t.text or "" for t in node.iter(_M + "t"))
        v = c.find("m:v", _NS)
        if v is None or v.text is None:
            return None
        if kind == "s":
            return self.strings[int(v.text)]
        if kind == "b":
            return "true" if v.text.strip() == "1" else "false"
        if kind in ("str", "e"):
            return v.text
        if int(c.get("s", "0")) in self.date_styles:
            return _serial_to_iso(v.text, self.epoch)
        return _plain_number(v.text)

    def rows(self, sheet: str) -> Iterator[list[str | None]]:
        """Rows of a sheet as lists of cell texts; absent cells are None, gaps keep positions."""
        if sheet not in self.sheets or self.sheets[sheet] is None:
            raise MissingSheet(f"workbook has no sheet {sheet!r}")
        with self.zip.open(self.sheets[sheet]) as f:
            for _, el in ET.iterparse(f, events=("end",)):
                if el.tag != _M + "row":
                    continue
                values: dict[int, str | None] = {}
                for pos, c in enumerate(el.findall("m:c", _NS)):
                    ref = c.get("r")
                    values[_column_index(ref) if ref else pos] = self._cell_text(c)
                el.clear()
                width = max(values) + 1 if values else 0
                yield [values.get(i) for i in range(width)]


def decode_sheets(files: Iterator[pd.DataFrame], sheets: Sequence[str], columns: Sequence[str],
                  header: bool = True, empty_as_null: bool = False,
                  start_column: int = 0, end_column: int | None = None) -> Iterator[pd.DataFrame]:
    """Per file and sheet, the rows as text named by ``columns``.

    Only the sheet's columns ``start_column`` to ``end_column`` (both included, from 0) count. With a
    header row, columns are matched to it by name; without one, they are taken by position. Empty text cells stay empty text unless ``empty_as_null``;
    absent cells are always NULL.
    """
    out_cols = ["workbook", "sheet", *columns]
    last = None if end_column is None else end_column + 1
    buf: list[list] = []
    for batch in files:
        for path, content in zip(batch["path"], batch["content"]):
            wb = Workbook(bytes(content))
            name = posixpath.basename(path)
            for sheet in sheets:
                it = wb.rows(sheet)
                if header:
                    head = next(it, None)
                    if head is None:  # an empty sheet
                        continue
                    pos = {h: i for i, h in enumerate(head[:last]) if h is not None and i >= start_column}
                    if missing := [c for c in columns if c not in pos]:
                        raise MissingColumn(f"sheet {sheet!r} of {name} has no column {', '.join(missing)}")
                    index = [pos[c] for c in columns]
                else:
                    index = list(range(start_column, start_column + len(columns)))
                for row in it:
                    if not any(v is not None for v in row):
                        continue
                    values = [row[i] if i < len(row[:last]) else None for i in index]
                    if empty_as_null:
                        values = [None if v == "" else v for v in values]
                    buf.append([name, sheet, *values])
                    if len(buf) >= BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=out_cols, dtype=object)
                        buf = []
    if buf:
        yield pd.DataFrame(buf, columns=out_cols, dtype=object)


def read_workbooks(spark: SparkSession, path: str, sheets: Sequence[str], schema: T.StructType,
                   header: bool = True, glob: str = "*.xlsx", empty_as_null: bool = False,
                   start_column: int = 0, timestamp_format: str | None = None, end_column: int | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Rows of the named sheets of every workbook under ``path``: ``workbook, sheet`` + ``schema``.

    Date-time cells become timestamps directly; text cells of a timestamp column are parsed
    as ISO text or, when given, with ``timestamp_format`` (e.g. ``MM-dd-yyyy HH:mm:ss``). Rows with a
    misfit cell are written, as text, to the table ``quarantine``; without one they fail the job.
    An empty text cell in a column of another type is NULL.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    columns = schema.fieldNames()
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in ["workbook", "sheet", *columns]])
    sheets, header, empty, start = list(sheets), bool(header), bool(empty_as_null), int(start_column)
    text = files.mapInPandas(lambda it: decode_sheets(it, sheets, columns, header, empty, start, end_column), text_schema)
    cells = {f.name: _typed(F.col(f.name), f.dataType, timestamp_format) for f in schema.fields}
    misfits = {c: cell.isNull() & (F.trim(c) != "") for c, cell in cells.items()}
    if quarantine is None:
        place = F.concat(F.lit("misfit cell in "), "workbook", F.lit(", sheet "), "sheet", F.lit(", column "))
        cells = {c: F.when(misfits[c], F.raise_error(F.concat(place, F.lit(c), F.lit(": "), c))).otherwise(cell)
                 for c, cell in cells.items()}
    else:
        text = written(text, "workbook_rows")
        misfit = F.coalesce(F.array_contains(F.array(*misfits.values()), True), F.lit(False))
        replace_table(text.where(misfit), quarantine)
        text = text.where(~misfit)
    return text.select("workbook", "sheet", *[cell.alias(c) for c, cell in cells.items()])


def _typed(c, dtype: T.DataType, timestamp_format: str | None = None):
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return F.when(c.rlike(r"^\s*[+-]?\d+(\.0*)?\s*$"), c.try_cast(T.DecimalType(38, 0)).try_cast(dtype))
    if isinstance(dtype, T.TimestampType) and timestamp_format:
        return F.coalesce(c.try_cast(dtype), F.try_to_timestamp(c, F.lit(timestamp_format)))
    return c.try_cast(dtype)


def _named_cells(files: Iterator[pa.RecordBatch], sheet: str, first: int, last: int | None) -> Iterator[pa.RecordBatch]:
    """Rows as maps from column name to cell. A sheet's header comes first, as a row of empty cells."""
    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=_CELLS)

    for file in files:
        for path, content in zip(file["path"].to_pylist(), file["content"].to_pylist()):
            name, lines = posixpath.basename(path), Workbook(content).rows(sheet)
            head = [(k, h) for k, h in enumerate(next(lines, [])) if h is not None and first <= k and (last is None or k <= last)]
            if len({h for _, h in head}) < len(head):
                raise ValueError(f"sheet {sheet!r} of {name} repeats a column name")
            out = [{"workbook": name, "header": True, "cells": [(h, {"place": k}) for k, h in head]}]
            for line in lines:
                cells = [(h, {"place": k, "text": line[k], "number": isinstance(line[k], Number)}) for k, h in head if k < len(line) and line[k] is not None]
                if any(v is not None for v in line):
                    out.append({"workbook": name, "header": False, "cells": cells})
                if len(out) >= BATCH_ROWS:
                    yield batch(out)
                    out = []
            yield batch(out)


_CELLS = pa.schema([("workbook", pa.string()), ("header", pa.bool_()),
                    ("cells", pa.map_(pa.string(), pa.struct([("place", pa.int32()), ("text", pa.string()), ("number", pa.bool_())])))])


def load_inferred(spark: SparkSession, path: str, sheet: str, target: str, first_column: int = 0, last_column: int | None = None,
                  glob: str = "*.xlsx") -> DataFrame:
    """Load workbooks whose column types nobody declared into the table ``target``; report the types.

    Columns ``first_column`` to ``last_column`` (both included, from 0) with a name in the first row
    count. All cells decide a column's type: any text cell, or no cell at all, makes it text; whole
    numbers make it an integer, others a decimal. Integers are stored with all their digits, beyond 38 as text. Numbers in text columns are written without an
    exponent. Returns ``position``, ``col_name``, ``col_type``, ``numbers`` and ``texts`` (cells of
    each kind). A workbook without the sheet, or with a repeated column name, fails the job.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    rows = written(files.mapInArrow(lambda it: _named_cells(it, sheet, first_column, last_column),
                                    "workbook string, header boolean, cells map<string, struct<place: int, text: string, number: boolean>>"), "named_cells")
    cell, whole = F.col("cell"), ~F.col("cell.text").contains(".")
    kind = (F.when((F.col("texts") > 0) | (F.col("numbers") == 0), "text")
            .when(F.col("whole") == F.col("numbers"), F.when(F.col("longest") > 38, "text").otherwise("integer")).otherwise("decimal"))
    found = written(rows.select(F.explode("cells").alias("col_name", "cell")).groupBy("col_name").agg(
        F.min("cell.place").alias("position"), F.count_if(cell["number"]).alias("numbers"),
        F.count_if(~cell["number"]).alias("texts"), F.count_if(cell["number"] & whole).alias("whole"),
        F.max(F.when(cell["number"], F.length(cell["text"]))).alias("longest")).withColumn("col_type", kind), "column_types")

    def typed(column) -> Column:
        text = F.col("cells")[column["col_name"]]["text"]
        if column["col_type"] == "text":
            return text
        if column["col_type"] == "integer":
            return text.cast("long" if column["longest"] <= 18 else "decimal(38,0)")
        return text.cast("double")

    columns = [typed(c).alias(c["col_name"]) for c in found.orderBy("position", "col_name").collect()]
    replace_table(rows.where("not header").select("workbook", *columns), target)
    return found.select("position", "col_name", "col_type", "numbers", "texts")
