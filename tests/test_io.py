"""Workbook and SQL database round trips."""

import datetime as dt
import os
import tracemalloc
import zipfile
from dataclasses import replace
from decimal import Decimal

import pytest

from ephyslake.plans.loads import stored_table
from ephyslake.sources.workbooks import bind_sheet, export_workbooks, read_workbook_sheets
from ephyslake.sources.xlsx import read_sheet, stream_sheet, stream_sheets, write_sheet
from ephyslake.specs import CURRENTS


def test_xlsx_round_trip_keeps_cells():
    # Made-up rows covering text, numbers, dates, booleans, blanks and markup characters.
    rows = [
        [dt.date(2021, 1, 4), 1, "deep", Decimal("-50.001"), True, None],
        [dt.date(2000, 2, 29), 32767, "a < b & c", 0.5, False, "ünïcødé"],
        [None, None, None, None, None, None],
    ]
    data = write_sheet(["date", "n", "layer", "rev", "flag", "note"], rows, sheet="voltage_clamp_data", index=True)
    got = read_sheet(data, "voltage_clamp_data")
    assert got[0] == [None, "date", "n", "layer", "rev", "flag", "note"]
    assert got[1] == ["0", "2021-01-04", "1", "deep", "-50.001", "true", None]
    assert got[2] == ["1", "2000-02-29", "32767", "a < b & c", "0.5", "false", "ünïcødé"]
    assert got[3] == ["2", None, None, None, None, None, None]


def test_export_and_read_back_in_order(spark, data_root, scratch):
    from ephyslake.plans.analyses import neuron_response_table
    from ephyslake.specs import POTENTIALS

    folder = os.path.join(data_root, "sf0.001")
    table = neuron_response_table(stored_table(spark, folder, CURRENTS), stored_table(spark, folder, POTENTIALS), ordered=False)
    out = os.path.join(scratch, "export")
    manifest = export_workbooks(table, out, ["date_of_recording", "neuron_number"], max_rows=150, partitions=3).collect()
    expected = [tuple(str(v) if v is not None else None for v in r) for r in table.orderBy("date_of_recording", "neuron_number").collect()]
    assert sum(m.rows for m in manifest) == len(expected)
    assert all(m.rows <= 150 for m in manifest)
    assert sorted(os.path.join(out, name) for name in os.listdir(out) if name[0] != ".") == [m.file for m in manifest]
    with zipfile.ZipFile(manifest[0].file) as archive:
        assert archive.testzip() is None
    cells = read_workbook_sheets(spark, out, "Sheet1").collect()
    by_file = {}
    for c in cells:
        by_file.setdefault(c.file, []).append(c)
    back = []
    for name in sorted(by_file):
        rows = sorted(by_file[name], key=lambda r: r.row_number)
        assert rows[0].cells[1:] == table.columns
        assert [int(r.cells[0]) for r in rows[1:]] == list(range(len(rows) - 1))
        back.extend(tuple(r.cells[1:]) for r in rows[1:])
    assert back == expected


def test_export_of_no_rows_and_to_a_used_folder(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "n int, text string")
    assert export_workbooks(rows.filter("n > 2"), scratch, ["n"]).count() == 0
    assert [m.rows for m in export_workbooks(rows, scratch, ["n"], partitions=1).collect()] == [2]
    with pytest.raises(FileExistsError):
        export_workbooks(rows, scratch, ["n"], partitions=1)
    assert [name for name in os.listdir(scratch) if name[0] != "."] == ["part-00000-00000.xlsx"]


def test_large_sheet_is_written_in_bounded_memory(tmp_path):
    """Three hundred thousand rows, of which only one is held at a time."""
    tracemalloc.start()
    with open(tmp_path / "large.xlsx", "wb") as out:
        assert stream_sheet(out, ["n", "text"], ((i, f"text {i}") for i in range(300_000))) == 300_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_000_000


def test_large_sheet_is_read_in_bounded_memory():
    """Thirty thousand rows, of which only one is held at a time."""
    data = write_sheet(["n", "text"], ([i, f"text {i}"] for i in range(30_000)), sheet="S", index=False)
    tracemalloc.start()
    [(name, rows)] = stream_sheets(data, ["S", "T"])
    assert name == "S" and sum(number - 1 == int(cells[0]) + 1 for number, cells in rows if number > 1) == 30_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_000_000


def test_bind_sheet_by_position(spark, scratch):
    data = write_sheet(["a", "b"], [[1, "x"], [2, "y"]], sheet="S", index=False)
    path = os.path.join(scratch, "one.xlsx")
    with open(path, "wb") as fh:
        fh.write(data)
    bound = bind_sheet(read_workbook_sheets(spark, scratch, "S"), ["first", "second"]).orderBy("row_number").collect()
    assert [(r.first, r.second, r.width_ok) for r in bound] == [("1", "x", True), ("2", "y", True)]
