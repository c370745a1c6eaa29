"""Sheet loads against a literal, sequential Python rendering of the load rules."""

import datetime as dt
import os
import threading

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from ephyslake import jobs
from ephyslake.operators.cleaning import typed_rows
from ephyslake.operators.deliveries import decide
from ephyslake.plans import loads
from ephyslake.plans.loads import build_report, load_sheet
from ephyslake.sources.raw import read_raw
from ephyslake.specs import ALL_SPECS, CURRENTS
from ephyslake.warehouse import Warehouse


def _utc(ts):
    t = pd.Timestamp(ts)
    return (t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t).to_pydatetime()


def _spark_decisions(spark, raw_df, spec):
    d = decide(typed_rows(raw_df, spec))
    return {(r.received_at, r.workbook): r.status for r in d.collect()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("spec", ALL_SPECS, ids=lambda s: s.raw_name)
def test_decisions_match_sequential_rules(spark, data_root, scale, spec):
    folder = os.path.join(data_root, scale)
    raw = pd.read_parquet(os.path.join(folder, f"{spec.raw_name}.parquet"))
    expected, stored = brute.load(raw, spec)
    expected = {(_utc(k[0]), k[1]): v for k, v in expected.items()}
    got = _spark_decisions(spark, read_raw(spark, folder, spec), spec)
    assert got == expected


def test_conflict_chains(spark):
    # Made-up deliveries: A and B share key 1, B and C share key 2, D breaks a
    # rule and shares key 3 with E, F repeats a key inside itself.
    rows = []

    def t(hour):
        return dt.datetime(2020, 1, 1, hour)

    def add(wb, hour, neuron, row, slice_number=1.0):
        rows.append((wb, row, t(hour), dt.datetime(2019, 5, 1), float(neuron), slice_number, "deep", 1.0, -50.0, 1.0, 0.0, None))

    add("A", 1, 1, 2)
    add("B", 2, 1, 2)
    add("B", 2, 2, 3)
    add("C", 3, 2, 2)
    add("D", 4, 3, 2, slice_number=float("nan"))
    add("E", 5, 3, 2)
    add("F", 6, 4, 2)
    add("F", 6, 4.4, 3)
    schema = (
        "workbook string, sheet_row int, received_at timestamp, date_of_recording timestamp_ntz, neuron_number double, "
        "slice_number double, layer string, psc_peaktime_ms double, reversal_potential_at_peaktime_mv double, "
        "increased_firing double, decreased_firing double, further_comments string"
    )
    df = spark.createDataFrame(rows, schema)
    got = {r.workbook: (r.status, r.first_rule) for r in decide(typed_rows(df, CURRENTS)).collect()}
    assert got == {
        "A": ("accepted", None),
        "B": ("rejected", "key_stored"),
        "C": ("accepted", None),
        "D": ("rejected", "required_blank"),
        "E": ("accepted", None),
        "F": ("rejected", "key_repeated"),
    }


def test_rerun_after_stop_neither_loses_nor_repeats(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = Warehouse(spark, os.path.join(scratch, "wh"))
    # A run that stopped after two of the five tables.
    for spec in ALL_SPECS[:2]:
        load_sheet(first, spec, read_raw(spark, folder, spec))
    again = Warehouse(spark, first.root, first.database)
    for spec in ALL_SPECS:
        load_sheet(again, spec, read_raw(spark, folder, spec))
    report = {r.table_name: tuple(r)[1:] for r in build_report(again).collect()}
    once = Warehouse(spark, os.path.join(scratch, "wh2"))
    for spec in ALL_SPECS:
        load_sheet(once, spec, read_raw(spark, folder, spec))
    assert report == {r.table_name: tuple(r)[1:] for r in build_report(once).collect()}
    for spec in ALL_SPECS:
        a = sorted(map(tuple, again.stored(spec).collect()), key=repr)
        b = sorted(map(tuple, once.stored(spec).collect()), key=repr)
        assert a == b
        assert again.quarantine(spec).count() == once.quarantine(spec).count()


def test_further_rows_of_a_decided_delivery_are_refused(spark, data_root, scratch):
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), CURRENTS)
    decisions = decide(typed_rows(raw, CURRENTS)).filter("rows > 1")
    for status in ("accepted", "rejected"):
        one = decisions.filter(F.col("status") == status).orderBy("received_at", "workbook").first()
        rows = raw.filter((F.col("workbook") == one["workbook"]) & (F.col("received_at") == one["received_at"]))
        if status == "rejected":
            # Two rows with one key, made up for the test, so that the first part is rejected by itself.
            first = rows.orderBy("sheet_row").limit(1)
            rows = rows.unionByName(first.withColumn("sheet_row", F.col("sheet_row") + 100_000))
            part = first.unionByName(first.withColumn("sheet_row", F.col("sheet_row") + 100_000))
        else:
            part = rows.orderBy("sheet_row").limit(1)
        wh = Warehouse(spark, os.path.join(scratch, status))
        load_sheet(wh, CURRENTS, part)
        before = wh.stored(CURRENTS).count(), wh.quarantine(CURRENTS).count()
        assert before == ((1, 0) if status == "accepted" else (0, 2))
        with pytest.raises(ValueError, match="brings further rows"):
            load_sheet(wh, CURRENTS, rows)
        load_sheet(wh, CURRENTS, part)
        assert (wh.stored(CURRENTS).count(), wh.quarantine(CURRENTS).count()) == before


def test_stored_rows_equal_sequential_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    spec = CURRENTS
    load_sheet(wh, spec, read_raw(spark, folder, spec))
    raw = pd.read_parquet(os.path.join(folder, f"{spec.raw_name}.parquet"))
    _, stored = brute.load(raw, spec)
    cols = spec.column_names
    expect = sorted(tuple(None if r[c] is None else str(r[c]) for c in cols) for r in stored)
    got = sorted(tuple(None if v is None else str(v) for v in row) for row in wh.stored(spec).select(*cols).collect())
    assert got == expect


def test_tables_load_side_by_side(spark, scratch, monkeypatch):
    # Nobody passes the barrier until all five loads have begun.
    together = threading.Barrier(len(ALL_SPECS), timeout=30)
    monkeypatch.setattr(loads, "ensure_loaded", lambda warehouse, data_dir, spec: together.wait())
    loads.ensure_all_loaded(Warehouse(spark, scratch), scratch)


def test_layer_conflicts_load_only_tables_with_a_layer(spark, data_root, monkeypatch):
    asked, load = [], loads.ensure_loaded
    monkeypatch.setattr(loads, "ensure_loaded", lambda warehouse, data_dir, spec: (asked.append(spec), load(warehouse, data_dir, spec))[1])
    jobs.layer_conflicts(spark, os.path.join(data_root, "sf0.001"))
    assert {spec.raw_name for spec in asked} == {"potentials_raw", "currents_raw", "intrinsic_raw", "double_patch_raw"}
