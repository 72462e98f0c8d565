"""Workbook (.xlsx) source: the first sheet of every workbook, as rows.

Files are decoded on the executors with the standard library (an .xlsx file is a zip of XML
parts). Every cell becomes text: shared and inline strings as they are, numbers in plain digits,
and cells with a date format as ``YYYY-MM-DD``, followed by the time of day unless it is midnight.
Skipped cells are NULL. A file that can't be decoded gives one row with the error in place of
its cells, and doesn't stop the others.
"""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_COLUMNS = "row_number INT, cells ARRAY<STRING>, error STRING"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Number formats that every workbook has without listing them and that show a date or time.
_DATE_FORMATS = {*range(14, 23), *range(45, 48)}
_DAYS = 2_900_000  # a date cell beyond the year 9800 or before the first day stays a number
# In a format code, quoted and escaped text, colours and conditions aren't date parts.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook names no first sheet")


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ET.fromstring(book.read("xl/styles.xml"))
    dates = _DATE_FORMATS | {int(f.get("numFmtId")) for f in styles.findall("m:numFmts/m:numFmt", _NS)
                             if re.search("[ymdhs]", _FORMAT_TEXT.sub("", f.get("formatCode", "")), re.IGNORECASE)}
    return {i for i, style in enumerate(styles.findall("m:cellXfs/m:xf", _NS)) if int(style.get("numFmtId", 0)) in dates}


def _day(serial: str, from_1904: bool) -> str:
    """A date cell's number, days since the workbook's first day, as text."""
    days = float(serial)
    if not 0 <= days < _DAYS:
        return _number(serial)
    # The calendar that starts in 1900 has a 29 February in that year.
    start = datetime.datetime(1904, 1, 1) if from_1904 else datetime.datetime(1899, 12, 31 if days < 60 else 30)
    found = start + datetime.timedelta(seconds=round(days * 86400))
    return found.strftime("%Y-%m-%d" if found.time() == datetime.time() else "%Y-%m-%d %H:%M:%S")


def _number(text: str) -> str:
    return format(Decimal(text), "f") if "e" in text.lower() else text


def sheet_rows(content: bytes) -> list[tuple[int, list]]:
    """(row number, cells) of a workbook's first sheet; cells are text or None."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = [_text(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
    dates = _date_styles(book)
    settings = ET.fromstring(book.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")

    def read(cell) -> str | None:
        kind, value = cell.get("t", "n"), cell.find("m:v", _NS)
        if kind == "inlineStr":
            return _text(cell)
        if value is None or value.text is None:
            return None
        if kind == "s":
            return shared[int(value.text)]
        if kind == "b":
            return "TRUE" if value.text == "1" else "FALSE"
        if kind == "n":
            return _day(value.text, from_1904) if int(cell.get("s", 0)) in dates else _number(value.text)
        return value.text

    out = []
    for row in ET.fromstring(book.read(_first_sheet_path(book))).iter(f"{{{_NS['m']}}}row"):
        cells = {}
        for position, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            cells[_column_index(_REF.match(ref).group(1)) if ref else position] = read(cell)
        number = int(row.get("r")) if row.get("r") else (out[-1][0] + 1 if out else 1)
        out.append((number, [cells.get(i) for i in range(max(cells, default=-1) + 1)]))
    return out


def decode_workbooks(files: DataFrame, key: str, content: str = "content") -> DataFrame:
    """First sheet of every workbook in column ``content`` of ``files``: (key, row_number, cells, error),
    with row numbers from 1 as in the sheet. A damaged file gives one row with only its key and error."""
    kind = next(f for f in files.schema if f.name == key).dataType.simpleString()

    def decode(batches):
        for batch in batches:
            for name, data in zip(batch[key], batch[content]):
                try:
                    rows = [(number, cells, None) for number, cells in sheet_rows(data.as_py() or b"")]
                # Damaged archives and sheets fail in many ways; none may stop the other files.
                except Exception as error:
                    rows = [(None, None, f"{type(error).__name__}: {error}")]
                numbers, cells, errors = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(rows), name.type), pa.array(numbers, pa.int32()),
                     pa.array(cells, pa.list_(pa.string())), pa.array(errors, pa.string())], [key, "row_number", "cells", "error"])

    return files.select(key, content).mapInArrow(decode, f"{key} {kind}, {SHEET_COLUMNS}")


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``path`` matching ``pattern``, with its ``file``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return decode_workbooks(files.select(F.col("path").alias("file"), "content"), "file")
