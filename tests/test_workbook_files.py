"""Delivered workbook files: loading them gives what a literal reading of their XML and of the load rules gives."""

import base64
import datetime as dt
import io
import os
import re
import zipfile
from html import unescape

import brute
import pandas as pd
import pytest

from ephyslake import jobs
from ephyslake.plans.loads import load_workbooks
from ephyslake.sources.raw import read_raw
from ephyslake.sources.workbooks import BLANK_TEXTS, read_workbook_sheets
from ephyslake.sources.xlsx import read_sheets
from ephyslake.specs import ALL_SPECS, CURRENTS
from ephyslake.warehouse import Warehouse


def _value(column, attributes, body, shared, base):
    """One cell by its raw XML, as the sheet tables would have it."""
    kind = re.search(r't="(\w+)"', attributes)
    kind = kind.group(1) if kind else "n"
    text = re.search(r"<(?:v|t)[^>]*>(.*?)</(?:v|t)>", body or "", re.S)
    if kind == "e" or text is None:
        return None
    text = shared[int(text.group(1))] if kind == "s" else unescape(text.group(1))
    if text in BLANK_TEXTS:
        return None
    if column.kind == "date":
        return base + dt.timedelta(days=float(text))
    if column.kind == "boolean":
        return text == "1"
    if column.kind == "text":
        return text
    try:
        return float(text)
    except ValueError:
        return float("inf")  # no number at all: the row can't be stored either


def _literal(files, spec):
    rows = []
    for file, received_at, content in files:
        z = zipfile.ZipFile(io.BytesIO(base64.b64decode(content)))
        text = {name: z.read(name).decode() for name in z.namelist()}
        book = text["xl/workbook.xml"]
        base = dt.datetime(1904, 1, 1) if re.search(r'date1904="(1|true)"', book) else dt.datetime(1899, 12, 30)
        number = re.search(rf'name="{spec.sheet}" sheetId="\d+" r:id="rId(\d+)"', book).group(1)
        shared = [unescape("".join(re.findall(r"<t[^>]*>(.*?)</t>", item, re.S))) for item in re.findall(r"<si>(.*?)</si>", text.get("xl/sharedStrings.xml", ""), re.S)]
        for row, cells in re.findall(r'<row r="(\d+)"[^>]*>(.*?)</row>', text[f"xl/worksheets/sheet{number}.xml"], re.S)[1:]:
            found = dict.fromkeys(spec.column_names)
            for letter, attributes, body in re.findall(r'<c r="([A-Z])\d+"([^>]*?)(?:/>|>(.*?)</c>)', cells, re.S):
                column = spec.columns[ord(letter) - 65]
                found[column.name] = _value(column, attributes, body, shared, base)
            rows.append({"workbook": file, "sheet_row": int(row), "received_at": received_at, **found})
    return pd.DataFrame(rows, columns=["workbook", "sheet_row", "received_at", *spec.column_names], dtype=object)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_files_fill_all_five_tables(spark, data_root, scratch, scale):
    files = read_raw(spark, os.path.join(data_root, scale), "workbook_files")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    load_workbooks(wh, files.selectExpr("file", "received_at", "unbase64(content_base64) AS content"))
    delivered = files.select("file", "received_at", "content_base64").toPandas().itertuples(index=False, name=None)
    delivered = list(delivered)
    for spec in ALL_SPECS:
        decisions, stored = brute.load(_literal(delivered, spec), spec)
        found = {row["workbook"]: row["status"] for row in wh.deliveries(spec).collect()}
        text = lambda rows: sorted(tuple(None if row[c] is None else str(row[c]) for c in spec.column_names) for row in rows)
        assert text(wh.stored(spec).collect()) == text(stored) and len(stored) > 0
        assert wh.quarantine(spec).select("workbook").distinct().count() == sum(status == "rejected" for status in found.values())


def test_files_are_loaded_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = jobs.load_workbook_files(spark, folder)
    assert first.columns == list(CURRENTS.stored_columns) and first.count() == jobs.load_workbook_files(spark, folder).count() > 0


def test_omitted_rows_keep_their_numbers(spark, scratch):
    from ephyslake.sources.xlsx import write_sheet

    data = write_sheet(["a", "b"], [[1, None], [2, "x"], [3, "y"]], sheet="S", index=False)
    source, target = zipfile.ZipFile(io.BytesIO(data)), io.BytesIO()
    with zipfile.ZipFile(target, "w") as out:
        for name in source.namelist():
            out.writestr(name, re.sub(r'<row r="3">.*?</row>', "", source.read(name).decode()))
    assert read_sheets(target.getvalue(), ["S", "T"]) == {"S": [(1, ["a", "b"]), (2, ["1", None]), (4, ["3", "y"])]}
    with open(os.path.join(scratch, "gap.xlsx"), "wb") as file:
        file.write(target.getvalue())
    assert [row["row_number"] for row in read_workbook_sheets(spark, scratch, "S").collect()] == [1, 2, 4]
