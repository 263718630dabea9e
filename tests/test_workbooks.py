"""Workbook codec and folder jobs: hand-written sheets, round trips and the folder audit."""

import gc
import io
import os
import tempfile
import zipfile
from datetime import datetime
from xml.etree import ElementTree

import pytest
from tabulon.sources import xlsx

SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>issued_at</t></is></c>
<c r="D1" t="s"><v>2</v></c></row>
<row r="2"><c r="A2"><v>3001234</v></c><c r="B2" t="s"><v>3</v></c><c r="C2" s="1"><v>44289.5</v></c><c r="D2"><v>1.5</v></c></row>
<row r="4"><c r="B4" t="inlineStr"><is><r><t>Havuz </t></r><r><t>PLT</t></r></is></c><c r="D4" t="b"><v>1</v></c></row>
</sheetData></worksheet>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>patient_id</t></si><si><t>product</t></si><si><t>ward</t></si>
<si><r><t xml:space="preserve">Eritrosit </t></r><rPh sb="0" eb="1"><t>phonetic</t></rPh></si></sst>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>"""
WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Veri" sheetId="1" r:id="rId7"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId7" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
 Target="worksheets/data.xml"/></Relationships>"""


def hand_written_workbook() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/worksheets/data.xml", SHEET)
        zf.writestr("xl/sharedStrings.xml", SHARED)
        zf.writestr("xl/styles.xml", STYLES)
    return buffer.getvalue()


def test_reads_hand_written_sheet():
    rows = list(xlsx.read_first_sheet(hand_written_workbook()))
    assert rows[0] == ["patient_id", "product", "issued_at", "ward"]
    assert rows[1] == ["3001234", "Eritrosit ", "2021-04-03 12:00:00", "1.5"]
    assert rows[2] == []
    assert rows[3] == [None, "Havuz PLT", None, "TRUE"]
    table = list(xlsx.read_table(hand_written_workbook(), ["product", "patient_id", "missing"]))
    assert table == [["Eritrosit ", "3001234", None], ["Havuz PLT", None, None]]


def test_reads_dates_of_the_1904_date_system():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK.replace("<sheets>", '<workbookPr date1904="1"/><sheets>'))
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/worksheets/data.xml", SHEET)
        zf.writestr("xl/sharedStrings.xml", SHARED)
        zf.writestr("xl/styles.xml", STYLES)
    rows = list(xlsx.read_first_sheet(buffer.getvalue()))
    assert rows[1][2] == "2025-04-04 12:00:00"


def test_write_then_read_round_trip():
    # Made-up cell texts, including characters XML cannot hold directly.
    values = [["a & <b>", "  pad ", "x\r\ny"], [None, "_x0041_", "\x07bell"], ["Şişli", "", "=1"]]
    buffer = io.BytesIO()
    assert xlsx.write_workbook(buffer, "page", ["one", "two", "three"], values) == 3
    rows = list(xlsx.read_first_sheet(buffer.getvalue()))
    assert rows[0] == ["one", "two", "three"]
    assert rows[1:] == [["a & <b>", "  pad ", "x\r\ny"], [None, "_x0041_", "\x07bell"], ["Şişli", "", "=1"]]


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_reading_a_sheet_keeps_no_rows_behind():
    buffer = io.BytesIO()
    xlsx.write_workbook(buffer, "Sheet1", ["a"], ([str(i)] for i in range(20_000)))
    rows = xlsx.read_first_sheet(buffer.getvalue())
    for _ in range(19_000):
        next(rows)
    assert sum(isinstance(x, ElementTree.Element) for x in gc.get_objects()) < 5_000
    assert [row[0] for row in rows][-1] == "19999"
