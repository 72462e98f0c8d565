"""Sources: stable row ids, workbook decoding, partitioned database reads."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from harvestar.session import fresh_folder
from harvestar.sources.tables import read_table, with_source_row_id
from harvestar.sources.workbook import read_workbooks, sheet_rows


def test_row_ids_do_not_depend_on_file_splits(spark, medium):
    def ids():
        df = with_source_row_id(read_table(spark, medium, "census_dump"))
        return {(r.row_id, r.value, r.domaincat_desc) for r in df.select("row_id", "value", "domaincat_desc").collect()}

    default = ids()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert with_source_row_id(read_table(spark, medium, "census_dump")).rdd.getNumPartitions() > 1
        small_splits = ids()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert small_splits == default
    assert len({i for i, _, _ in default}) == read_table(spark, medium, "census_dump").count()


def _xlsx_with_shared_strings() -> bytes:
    # A made-up workbook laid out as spreadsheet programs save it: shared strings, numbers,
    # a boolean, a skipped cell and a sheet path named through the relationships part.
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>code</t></si><si><t>title</t></si><si><r><t>Berry </t></r><r><t>Farming</t></r></si></sst>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
             '<row r="2"><c r="A2"><v>111334</v></c><c r="B2" t="s"><v>2</v></c><c r="D2" t="b"><v>1</v></c></row>'
             '<row r="4"><c r="B4"><v>2.5</v></c></row>'
             '</sheetData></worksheet>')
    workbook = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                '<sheets><sheet name="Data" sheetId="3" r:id="rId7"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/data.xml", sheet)
    return buf.getvalue()


def test_sheet_rows_decode_shared_strings_numbers_and_gaps():
    rows = sheet_rows(_xlsx_with_shared_strings())
    assert rows == [(1, ["code", "title"]), (2, ["111334", "Berry Farming", None, "TRUE"]), (4, [None, "2.5"])]


def test_read_workbooks_from_a_folder(spark):
    folder = fresh_folder(spark, "test-workbooks")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(local, name), "wb") as fh:
            fh.write(_xlsx_with_shared_strings())
    with open(os.path.join(local, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    got = read_workbooks(spark, folder).collect()
    assert len(got) == 6
    assert {os.path.basename(r.file) for r in got} == {"a.xlsx", "b.xlsx"}
