"""Reading and writing the first sheet of ``.xlsx`` workbooks inside Spark tasks.

Only what report workbooks need: one sheet, a header row, text and number
cells. Reading handles shared and inline strings, formula results, booleans,
skipped (empty) cells and date-formatted numbers; numbers that hold whole
values come back without a decimal part, so a patient number typed as a number
stays ``3001234``. Writing uses inline strings, one streaming pass, and
escapes characters XML cannot hold the way spreadsheet programs do
(``_xHHHH_``).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = f"{{{MAIN_NS}}}"

_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_XML_BAD = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = datetime(1904, 1, 1)


# --- reading -------------------------------------------------------------------

def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(node) -> str:
    """The text of a string item: its own ``<t>`` or its rich-text runs, never phonetic runs."""
    parts = []
    for child in node:
        if child.tag == f"{_M}t":
            parts.append(child.text or "")
        elif child.tag == f"{_M}r":
            parts.extend(t.text or "" for t in child.findall(f"{_M}t"))
    return _unescape("".join(parts))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_M}sheets/{_M}sheet")
    rel_id = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, node in ET.iterparse(fh):
            if node.tag == f"{_M}si":
                out.append(_text_of(node))
                node.clear()
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    custom_dates = set()
    for fmt in styles.iter(f"{_M}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", fmt.get("formatCode", "")).lower()
        if any(ch in code for ch in "dyhs") or ("m" in code and "0" not in code):
            custom_dates.add(int(fmt.get("numFmtId")))
    xfs = styles.find(f"{_M}cellXfs")
    if xfs is None:
        return set()
    return {
        i for i, xf in enumerate(xfs.findall(f"{_M}xf"))
        if int(xf.get("numFmtId", "0")) in _DATE_FORMAT_IDS | custom_dates
    }


def _epoch(zf: zipfile.ZipFile) -> datetime:
    """Day zero of the workbook's date serials (the 1900 or the 1904 date system)."""
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{_M}workbookPr")
    uses_1904 = properties is not None and properties.get("date1904", "0").lower() in ("1", "true")
    return _EXCEL_EPOCH_1904 if uses_1904 else _EXCEL_EPOCH


def _number_text(raw: str, is_date: bool, epoch: datetime = _EXCEL_EPOCH) -> str:
    value = float(raw)
    if is_date:
        moment = epoch + timedelta(days=value)
        moment = moment.replace(microsecond=0) + timedelta(seconds=round(moment.microsecond / 1e6))
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    if value.is_integer() and abs(value) < 2**53:
        return str(int(value))
    return repr(value)


def read_first_sheet(data: bytes) -> Iterator[list[str | None]]:
    """Yield the rows of the first sheet as lists of text (None for empty cells).

    The first yielded row is the header. Rows are streamed, so memory holds the
    shared strings and one row at a time.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = _shared_strings(zf)
        dates = _date_styles(zf)
        epoch = _epoch(zf)
        with zf.open(_first_sheet_path(zf)) as fh:
            expected_row = 1
            sheet = None
            for event, node in ET.iterparse(fh, ("start", "end")):
                if event == "start":
                    sheet = node if node.tag == f"{_M}sheetData" else sheet
                    continue
                if node.tag != f"{_M}row":
                    continue
                row_number = int(node.get("r", expected_row))
                for _ in range(expected_row, row_number):
                    yield []
                expected_row = row_number + 1
                cells: dict[int, str | None] = {}
                position = 0
                for cell in node.findall(f"{_M}c"):
                    ref = cell.get("r")
                    position = _column_index(ref) if ref else position
                    kind = cell.get("t", "n")
                    value_node = cell.find(f"{_M}v")
                    raw = value_node.text if value_node is not None else None
                    if kind == "s" and raw is not None:
                        value = shared[int(raw)]
                    elif kind == "inlineStr":
                        inline = cell.find(f"{_M}is")
                        value = _text_of(inline) if inline is not None else None
                    elif kind in ("str", "e"):
                        value = _unescape(raw) if raw is not None else None
                    elif kind == "b":
                        value = None if raw is None else ("TRUE" if raw == "1" else "FALSE")
                    elif raw is not None:
                        value = _number_text(raw, int(cell.get("s", "0")) in dates, epoch)
                    else:
                        value = None
                    cells[position] = value
                    position += 1
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]
                # The sheet would keep every row it has read, even an emptied one.
                sheet.clear()


def read_table(data: bytes, columns: Sequence[str]) -> Iterator[list[str | None]]:
    """Rows of the first sheet aligned to ``columns`` by header name.

    Columns missing from the sheet read as None; empty text reads as None; rows
    with no value at all are skipped.
    """
    rows = read_first_sheet(data)
    header = next(rows, [])
    position: dict[str, int] = {}
    for i, name in enumerate(header):
        if name is not None and name not in position:
            position[name] = i
    picks = [position.get(c) for c in columns]
    for row in rows:
        values = [(row[i] if i is not None and i < len(row) else None) for i in picks]
        values = [v if v != "" else None for v in values]
        if any(v is not None for v in values) or any(v not in (None, "") for v in row):
            yield values


# --- writing -------------------------------------------------------------------

def _column_letters(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def _xml_text(value: str) -> str:
    value = _ESCAPED.sub(lambda m: "_x005F" + m.group(0), value)
    value = _XML_BAD.sub(lambda m: f"_x{ord(m.group(0)):04X}_", value)
    return escape(value).replace("\r", "&#13;")


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = _xml_text(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{PKG_REL_NS}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{PKG_REL_NS}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)


def _workbook_xml(sheet_name: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>'
        f'<sheet name="{escape(sheet_name[:31], {chr(34): "&quot;"})}" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>"
    )


def write_workbook(out, sheet_name: str, header: Sequence[str], rows: Iterable[Sequence]) -> int:
    """Write a one-sheet workbook to the binary stream ``out``; return the data rows written.

    ``out`` may be unseekable (zip data descriptors are used). Rows stream
    through, so memory does not grow with the sheet.
    """
    written = 0
    with zipfile.ZipFile(out, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/workbook.xml", _workbook_xml(sheet_name))
        zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        with zf.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(
                f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{MAIN_NS}"><sheetData>'
                .encode()
            )
            letters = [_column_letters(i) for i in range(len(header))]
            head = "".join(_cell(f"{letters[i]}1", h) for i, h in enumerate(header))
            sheet.write(f'<row r="1">{head}</row>'.encode())
            chunk = []
            for r, row in enumerate(rows, start=2):
                cells = "".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(row))
                chunk.append(f'<row r="{r}">{cells}</row>')
                written += 1
                if len(chunk) >= 2000:
                    sheet.write("".join(chunk).encode())
                    chunk = []
            sheet.write(("".join(chunk) + "</sheetData></worksheet>").encode())
    return written
