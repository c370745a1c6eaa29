"""A small reader and writer for .xlsx workbooks (zipped SpreadsheetML).

Used inside Spark tasks by ephyslake.sources.workbooks; it handles one
workbook at a time. Reading covers sheet lookup by name, shared and inline
strings, omitted cells, booleans, cached formula values and date cells in
both the 1900 and 1904 date systems. Writing produces one sheet with inline
strings, numbers and dates.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import cache
from typing import IO
from xml.etree import ElementTree as ET
from xml.parsers import expat
from xml.sax.saxutils import escape

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that show dates or times.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
MAX_ROWS = 1_048_576


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "").lower())
        custom[int(nf.get("numFmtId"))] = any(t in code for t in ("yy", "dd", "mmm", "d/", "m/"))
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            styles.add(i)
    return styles


def _serial_to_iso(value: float, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    stamp = base + dt.timedelta(days=value)
    if stamp.time() == dt.time(0):
        return stamp.date().isoformat()
    return stamp.isoformat(sep=" ")


def _target(part: str) -> str:
    return part.lstrip("/") if part.startswith("/") else "xl/" + part


@cache
def _column(letters: str) -> int:
    return column_index(letters)


def _place(cell: str | None, last: int) -> int:
    """The column of a cell reference; without one, that after the last."""
    return _column(cell.rstrip("0123456789")) if cell else last + 1


def _width(sheet: IO[bytes]) -> int:
    """The number of columns up to the last cell of any row."""
    row, cell = f"{NS['m']} row", f"{NS['m']} c"
    last = widest = -1

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal last, widest
        if name == cell:
            last = max(last, _place(attributes.get("r"), last))
            widest = max(widest, last)
        elif name == row:
            last = -1

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.StartElementHandler = start
    parser.ParseFile(sheet)
    return widest + 1


def _elements(part: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """The elements of a kind below the root or its children, each dropped when the next one is asked for."""
    open_elements: list[ET.Element] = []
    for event, element in ET.iterparse(part, ("start", "end")):
        if event == "start":
            open_elements.append(element)
            continue
        open_elements.pop()
        if element.tag == f"{{{NS['m']}}}{tag}":
            yield element
            open_elements[-1].remove(element)


def stream_sheets(data: bytes, names: list[str] | None = None) -> Iterator[tuple[str, Iterator[tuple[int, list[str | None]]]]]:
    """The named sheets of a workbook (its first one if None) that it has, each with its rows as (row number, cell texts).

    Rows are padded to the width of their sheet, which takes a first pass over it, and are held one at a time. Rows
    and cells that the file leaves out are blank, and so are error cells.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("pr:Relationship", NS)}
    sheets = {s.get("name"): targets[s.get(f"{{{NS['r']}}}id")] for s in wb.iterfind("m:sheets/m:sheet", NS)}
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        with z.open("xl/sharedStrings.xml") as part:
            shared = ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in _elements(part, "si")]
    date_styles = _date_styles(z)

    def value(c) -> str | None:
        kind = c.get("t", "n")
        v = c.find("m:v", NS)
        text = v.text if v is not None else None
        if kind == "inlineStr":
            is_ = c.find("m:is", NS)
            return "".join(t.text or "" for t in is_.iter(f"{{{NS['m']}}}t")) if is_ is not None else None
        if text is None or kind == "e":
            return None
        if kind == "s":
            return shared[int(text)]
        if kind == "b":
            return "true" if text == "1" else "false"
        if kind == "n" and int(c.get("s", "0")) in date_styles:
            return _serial_to_iso(float(text), date1904)
        return text

    def rows(path: str) -> Iterator[tuple[int, list[str | None]]]:
        with z.open(path) as part:
            width = _width(part)
        number = 0
        with z.open(path) as part:
            for row in _elements(part, "row"):
                number = int(row.get("r") or number + 1)
                cells: list[str | None] = [None] * width
                last = -1
                for c in row.iterfind("m:c", NS):
                    place = _place(c.get("r"), last)
                    cells[place] = value(c)
                    last = max(last, place)
                yield number, cells

    for name in list(sheets)[:1] if names is None else names:
        if name in sheets:
            yield name, rows(_target(sheets[name]))


def read_sheets(data: bytes, names: list[str] | None = None) -> dict[str, list[tuple[int, list[str | None]]]]:
    """The sheets that stream_sheets gives, each with all its rows."""
    return {name: list(rows) for name, rows in stream_sheets(data, names)}


def read_sheet(data: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """Rows of cell texts of one sheet (the first if None). Raises KeyError when the sheet is missing."""
    sheets = read_sheets(data, None if sheet is None else [sheet])
    if not sheets:
        raise KeyError(f"sheet {sheet!r} not found")
    return [cells for _, cells in next(iter(sheets.values()))]


_CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/><Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/><Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/><Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/></Types>"""
_ROOT_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>"""
_WB_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/></Relationships>"""
_STYLES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts><fills count="1"><fill><patternFill patternType="none"/></fill></fills><borders count="1"><border/></borders><cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs><cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/><xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs></styleSheet>"""


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, float) and value != value:
        return ""
    if isinstance(value, (dt.datetime, dt.date)):
        if isinstance(value, dt.datetime) and value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        day = value if isinstance(value, dt.datetime) else dt.datetime(value.year, value.month, value.day)
        serial = (day - dt.datetime(1899, 12, 30)).total_seconds() / 86400
        return f'<c r="{ref}" s="1"><v>{serial!r}</v></c>'
    if isinstance(value, (int, float)) or hasattr(value, "as_tuple"):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def stream_sheet(out: IO[bytes], header: list[str], rows: Iterable, sheet: str = "Sheet1", index: bool = True, comment: bytes = b"") -> int:
    """Write a workbook with one sheet, holding one row at a time; returns the number of rows.

    The sheet has a header row, then the rows, with a leading 0-based index column. The comment ends the file.
    """
    cols = ([""] if index else []) + list(header)
    letters = [column_letters(i) for i in range(len(cols))]
    workbook = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    count = 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.comment = comment
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", _WB_RELS)
        z.writestr("xl/styles.xml", _STYLES)
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as raw, io.TextIOWrapper(raw, "utf-8", newline="") as entry:
            entry.write(
                '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            )
            entry.write('<row r="1">' + "".join(_cell(f"{column}1", h) for column, h in zip(letters, cols, strict=True) if h != "") + "</row>")
            for count, row in enumerate(rows, 1):
                values = ([count - 1] if index else []) + list(row)
                r = count + 1
                entry.write(f'<row r="{r}">' + "".join(_cell(f"{column}{r}", v) for column, v in zip(letters, values, strict=True)) + "</row>")
            entry.write("</sheetData></worksheet>")
    return count


def write_sheet(header: list[str], rows: Iterable, sheet: str = "Sheet1", index: bool = True) -> bytes:
    """The bytes of a workbook as stream_sheet writes it."""
    out = io.BytesIO()
    stream_sheet(out, header, rows, sheet, index)
    return out.getvalue()
