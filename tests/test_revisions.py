"""A database without a withdrawn lab equals one that the lab never delivered to."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ephyslake.plans.loads import load_sheet
from ephyslake.plans.revisions import neuron_changes, outdated_values, withdraw_workbooks
from ephyslake.sources.raw import read_raw
from ephyslake.specs import CURRENTS
from ephyslake.warehouse import Warehouse


def content(warehouse):
    return [sorted(map(repr, table(CURRENTS).collect())) for table in (warehouse.stored, warehouse.quarantine, warehouse.deliveries)]


@pytest.fixture(scope="module")
def raw(spark, data_root):
    # The second lab's copies of a part of the first one's neurons, made up for the test, are shut out until the
    # first lab withdraws; once in, they shut out a third lab's later rows, which were accepted before.
    rows = read_raw(spark, os.path.join(data_root, "sf0.001"), CURRENTS).filter(F.year("date_of_recording") < 2006)
    one = rows.filter(F.col("neuron_number").between(1, 4) & (F.col("sheet_row") > 1)).dropDuplicates(["date_of_recording", "neuron_number"])
    clean = one.filter("abs(psc_peaktime_ms) < 900 AND abs(reversal_potential_at_peaktime_mv) < 900 AND increased_firing IN (0, 1) AND decreased_firing IN (0, 1) AND layer IN ('deep', 'superficial') AND slice_number > 0")
    clean = clean.withColumn("sheet_row", F.row_number().over(Window.orderBy("date_of_recording", "neuron_number")) + 1)

    def delivered(workbook, day, condition):
        return clean.filter(condition).withColumns({"workbook": F.lit(workbook), "received_at": F.lit(f"1999-01-0{day} 00:00:00").cast("timestamp")})

    made_up = delivered("first/a.xlsx", 1, "sheet_row <= 6").unionByName(delivered("second/b.xlsx", 2, "sheet_row BETWEEN 6 AND 9")).unionByName(delivered("third/c.xlsx", 3, "sheet_row BETWEEN 9 AND 12"))
    return rows.unionByName(made_up).checkpoint()


@pytest.mark.parametrize("start", ["first/", "labs/lab01/", "none/", ""])
def test_withdrawn_workbooks_leave_no_trace(spark, raw, scratch, start):
    loaded, rest, never = (Warehouse(spark, os.path.join(scratch, name)) for name in ("loaded", "rest", "never"))
    load_sheet(loaded, CURRENTS, raw)
    load_sheet(never, CURRENTS, raw.filter(~F.col("workbook").startswith(start)))
    withdraw_workbooks(loaded, rest, CURRENTS, raw, start)
    assert content(rest) == content(never)
    keys = [{(r.date_of_recording, r.neuron_number) for r in wh.stored(CURRENTS).collect()} for wh in (loaded, rest)]
    assert tuple(neuron_changes(loaded, rest, CURRENTS).first()) == (CURRENTS.table_name, len(keys[1]), len(keys[0] - keys[1]), len(keys[1] - keys[0]))
    status = {r.workbook: r.status for r in rest.deliveries(CURRENTS).collect()}
    if start == "first/":
        assert (status["second/b.xlsx"], status["third/c.xlsx"]) == ("accepted", "rejected")
    if start == "none/":
        assert (status["second/b.xlsx"], status["third/c.xlsx"]) == ("rejected", "accepted") and content(rest) == content(loaded)


def test_withdrawing_does_not_move_rows_that_stay(spark, raw, scratch, monkeypatch):
    loaded, rest = (Warehouse(spark, os.path.join(scratch, name)) for name in ("loaded", "rest"))
    load_sheet(loaded, CURRENTS, raw)
    plans, write = {}, Warehouse.write_batch

    def noted(warehouse, name, batch, rows, by_year=False):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        write(warehouse, name, batch, rows, by_year)

    monkeypatch.setattr(Warehouse, "write_batch", noted)
    withdraw_workbooks(loaded, rest, CURRENTS, raw, "first/")
    # Only rows that come in anew are put in order.
    assert plans[CURRENTS.table_name].count("Exchange rangepartitioning") == 1


def test_only_later_rows_have_their_cells_typed(spark, raw, scratch):
    loaded = Warehouse(spark, os.path.join(scratch, "loaded"))
    load_sheet(loaded, CURRENTS, raw)
    found = outdated_values(loaded, CURRENTS)
    # The latest row of a neuron is found by its key and place; its measures take no part in that.
    sums = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert sums and not any("reversal_potential" in line for line in sums)
    stored = {(r.date_of_recording, r.neuron_number): r for r in loaded.stored(CURRENTS).collect()}
    for r in found.collect():
        assert str(stored[r.date_of_recording, r.neuron_number][r.column_name]) == str(r.stored_value) != str(r.latest_value)
