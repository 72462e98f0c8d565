"""Delivered workbooks: cell texts, the loads they go to, and the account of every file."""

from __future__ import annotations

import datetime
import io
import math
import zipfile

import pytest

from harvestar.plans import workbooks
from harvestar.sources.store import TableStore
from harvestar.sources.workbook import sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
# Styles made up for the test: plain, a built-in date, a date with text in its format, a number whose format only quotes letters.
STYLES = (f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="&quot;on&quot; yyyy\\-mm\\-dd hh:mm"/>'
          '<numFmt numFmtId="171" formatCode="0.0 &quot;days&quot;"/></numFmts>'
          '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')


def _book(*rows, settings="") -> bytes:
    """A made-up workbook; a cell is text, a number, (number, style) or None."""
    def cell(ref, value):
        if isinstance(value, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        value, style = value if isinstance(value, tuple) else (value, 0)
        return f'<c r="{ref}" s="{style}"><v>{value}</v></c>'

    sheet = "".join(f'<row r="{n}">' + "".join(cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row) if v is not None) + "</row>" for n, row in rows)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        relations = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{relations}">{settings}<sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                    '<Relationship Id="r1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/styles.xml", STYLES)
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
    return out.getvalue()


def test_dates_and_numbers_as_text():
    row = [(36727, 1), (36727.5, 2), (36727, 3), 36727, "1.5E-3", "text"]
    assert sheet_rows(_book((1, row))) == [(1, ["2000-07-20", "2000-07-20 12:00:00", "36727", "36727", "1.5E-3", "text"])]
    assert sheet_rows(_book((1, [(1, 1), (59, 1), (61, 1), "x"]), (2, [1.5e-07]))) == [
        (1, ["1900-01-01", "1900-02-28", "1900-03-01", "x"]), (2, ["0.00000015"])]
    assert sheet_rows(_book((1, [(0, 1)]), settings='<workbookPr date1904="1"/>')) == [(1, ["1904-01-01"])]


def test_loads_and_accounts(spark):
    day = datetime.datetime(2017, 1, 1)
    files = [
        (1, "cpi.xlsx", "price_index", "CPI", day, _book((1, [None, 2000, 2001, "note"]), (2, ["Eggs", 1.5, "NA", 9]), (4, [None, 3, 4]), (5, ["Eggs", 2, None]), (6, ["Milk", "1", 1]))),
        (2, "old.xlsx", "daily_price", "crude", day, _book((1, ["day", "price"]), (2, [(36727, 1), 10]), (3, ["n/a", 11]), (4, [(36727, 2), 12]), (5, ["07/21/2000", "13"]))),
        (3, "new.xlsx", "daily_price", "crude", day + datetime.timedelta(1), _book((1, ["day", "price"]), (2, [(36727, 1), 20]), (3, [(36728, 1), None]))),
        (4, "codes.xlsx", "industry_codes", "NAICS", day, _book((1, ["code", "title"]), (2, [111, "\tOld "]), (3, ["112.0", "Two"]), (4, ["x", "No"]), (5, [111, " New"]))),
        (5, "cut.xlsx", "daily_price", "crude", day, _book((1, ["day", "price"]))[:300]),
        (6, "empty.xlsx", "price_index", "PPI", day, _book()),
    ]
    frame = spark.createDataFrame(files, "file_id bigint, file_name string, kind string, target string, delivered_at timestamp_ntz, content binary")
    items = spark.createDataFrame([(7, "Milk")], "food_item_code int, food_item_description string")
    history = spark.createDataFrame([("crude", datetime.date(2000, 7, 20), 5.0), ("crude", datetime.date(1999, 1, 4), 6.0)], "series string, day date, price double")
    store = TableStore.fresh(spark, "test-workbooks")
    got = sorted(tuple(r)[0:1] + tuple(r)[4:] for r in workbooks.load_workbooks_job(frame, items, history, store).collect())
    assert got == [(1, True, 4, 1, 4.0), (2, True, 2, 1, 25.0), (3, True, 1, 1, 20.0), (4, True, 2, 1, None), (5, False, 0, 0, None), (6, True, 0, 0, None)]
    assert sorted((r.food_item_description, r.year, r.percent_change) for r in store.read("cpi_facts").collect()) == [
        ("Eggs", 2000, 2.0), ("Eggs", 2001, None), ("Milk", 2000, 1.0), ("Milk", 2001, 1.0)]
    assert {r.food_item_code for r in store.read("cpi_facts").where("food_item_description = 'Milk'").collect()} == {7}
    assert {str(r.day): r.price for r in store.read("daily_prices").collect()} == {"1999-01-04": 6.0, "2000-07-20": 20.0, "2000-07-21": 13.0}
    assert {r.naics_code: r.naics_description for r in store.read("industries").collect()} == {111: "New", 112: "Two"}
    assert sorted((r.file_id, r.row_number, r.reason) for r in store.read("workbook_quarantine").collect()) == [
        (1, 4, "no_label"), (2, 3, "bad_day"), (3, 3, "bad_price"), (4, 4, "bad_code")]
    workbooks.load_workbooks_job(frame, items, history, store)
    facts = store.read("cpi_facts")
    assert facts.count() == facts.select("id").distinct().count() == 8


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_every_delivered_workbook_is_accounted_for(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = workbooks.read_workbook_folder(spark, folder).collect()
    damaged = {r.file_id for r in lines if r.error is not None}
    got = {r.file_id: r for r in workbooks.load_workbooks(spark, folder).collect()}
    assert got.keys() == {r.file_id for r in spark.read.parquet(f"{folder}/workbook_files.parquet").select("file_id").collect()}
    assert {i for i, r in got.items() if not r.readable} == damaged
    for r in got.values():
        assert r.readable or (r.loaded, r.rejected, r.value_total) == (0, 0, None)
        assert r.value_total is None or math.isfinite(r.value_total)
        assert not r.readable or r.loaded > 0
