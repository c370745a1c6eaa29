"""Streaming ingest and merges: same result as the batch jobs, across restarts."""

import os
import threading

from pyspark.sql import functions as F

from ephyslake.operators.cleaning import typed_rows
from ephyslake.operators.deliveries import decide
from ephyslake.plans.loads import load_sheet
from ephyslake.plans.merges import HISTORY, MERGED, history_output, merge_quarantine, merged_output, upsert_corrected_workbooks
from ephyslake.sources.raw import read_raw
from ephyslake.specs import ALL_SPECS, CURRENTS
from ephyslake.streaming import ingest as ST
from ephyslake.warehouse import Warehouse


def _land(spark, raw, folder, cuts, prefix="batch"):
    """Write raw rows to numbered files split at received_at cut points (arrival order)."""
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = raw
        if bounds[i] is not None:
            part = part.filter(F.col("received_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.filter(F.col("received_at") < F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(folder, f"{prefix}-{i:03d}"))


def test_incremental_load_survives_restart(spark, data_root, scratch):
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), CURRENTS)
    landing = os.path.join(scratch, "landing")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    ck = os.path.join(scratch, "ck")
    pattern = {CURRENTS.raw_name: "*.parquet"}
    _land(spark, raw.filter(F.col("received_at") < F.lit("2015-01-01")), landing, ["2008-01-01"])
    ST.run_incremental_load(spark, wh, os.path.join(landing, "*"), ck, specs=[CURRENTS], patterns=pattern)
    # Restart: a new run on the same checkpoint after more files arrived.
    _land(spark, raw.filter(F.col("received_at") >= F.lit("2015-01-01")), landing, ["2022-01-01"], prefix="later")
    ST.run_incremental_load(spark, wh, os.path.join(landing, "*"), ck, specs=[CURRENTS], patterns=pattern)
    got = {(r.workbook, r.received_at): (r.status, r.rows) for r in ST.delivery_decisions(wh, [CURRENTS]).collect()}
    batch = {(r.workbook, r.received_at): (r.status, r.rows) for r in decide(typed_rows(raw, CURRENTS)).collect()}
    assert got == batch
    assert wh.stored(CURRENTS).count() == sum(v[1] for v in batch.values() if v[0] == "accepted")


def test_upsert_is_order_free(spark, data_root, scratch):
    raw = read_raw(spark, os.path.join(data_root, "odd"), CURRENTS)
    once = merged_output(upsert_corrected_workbooks(Warehouse(spark, os.path.join(scratch, "a")), raw))
    split = Warehouse(spark, os.path.join(scratch, "b"))
    upsert_corrected_workbooks(split, raw.filter(F.col("received_at") >= F.lit("2012-01-01")))
    twice = merged_output(upsert_corrected_workbooks(split, raw.filter(F.col("received_at") < F.lit("2012-01-01"))))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    keys = once.groupBy("date_of_recording", "neuron_number").count().filter("count > 1").count()
    assert keys == 0


def test_upsert_matches_literal_merge(spark, data_root, scratch):
    import brute
    import pandas as pd

    folder = os.path.join(data_root, "odd")
    raw = read_raw(spark, folder, CURRENTS)
    got = merged_output(upsert_corrected_workbooks(Warehouse(spark, os.path.join(scratch, "m")), raw)).collect()
    want = brute.upsert(pd.read_parquet(os.path.join(folder, f"{CURRENTS.raw_name}.parquet")), CURRENTS)
    assert len(got) == len(want)
    for r in got:
        dkey, typed = want[(r.date_of_recording, r.neuron_number)]
        assert r.workbook == dkey[1]
        for c in CURRENTS.column_names:
            assert (None if typed[c] is None else str(typed[c])) == (None if r[c] is None else str(r[c])), c


def test_merge_rewrites_only_touched_years(spark, data_root, scratch):
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), CURRENTS)
    wh = Warehouse(spark, os.path.join(scratch, "m"))
    upsert_corrected_workbooks(wh, raw.filter(F.col("received_at") < F.lit("2026-01-01")))
    files = lambda name: set(wh.read(name).inputFiles())
    before = {name: files(name) for name in (MERGED, HISTORY)}
    late = raw.filter((F.col("received_at") >= F.lit("2026-01-01")) & (F.year("date_of_recording") >= 2025))
    upsert_corrected_workbooks(wh, late)
    for name, old in before.items():
        kept = files(name) & old
        touched = {file for file in old | files(name) if any(f"recording_year={year}" in file for year in (2025, 2026))}
        assert kept and kept == old - touched and touched
    assert merge_quarantine(wh).count() > 0


def test_history_is_the_same_from_any_order_and_split(spark, data_root, scratch):
    raw = read_raw(spark, os.path.join(data_root, "odd"), CURRENTS)
    parts = [F.col("received_at") >= F.lit("2015-01-01"), F.col("received_at") < F.lit("2008-01-01"), F.col("received_at").between("2008-01-01", "2014-12-31 23:59:59.999999")]
    once, split = (Warehouse(spark, os.path.join(scratch, name)) for name in ("once", "split"))
    upsert_corrected_workbooks(once, raw)
    for part in parts:
        upsert_corrected_workbooks(split, raw.filter(part))
    whole = sorted(map(tuple, history_output(once).collect()), key=repr)
    assert sorted(map(tuple, history_output(split).collect()), key=repr) == whole
    last = history_output(once).filter("valid_to IS NULL").select(*CURRENTS.stored_columns)
    merged = merged_output(once.read(MERGED)).select(*CURRENTS.stored_columns)
    assert last.exceptAll(merged).isEmpty() and merged.exceptAll(last).isEmpty() and len(whole) > merged.count()


def test_late_delivery_of_a_stored_key_is_rejected_by_rule(spark, data_root, scratch):
    """Keys that earlier batches stored are taken, also for a delivery that was received before theirs."""
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), CURRENTS)
    one = decide(typed_rows(raw, CURRENTS)).filter("status = 'accepted'").orderBy("received_at", "workbook").first()
    rows = raw.filter((F.col("workbook") == one["workbook"]) & (F.col("received_at") == one["received_at"]))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    load_sheet(wh, CURRENTS, rows)
    # The same rows as a made-up delivery of the day before.
    early = load_sheet(wh, CURRENTS, rows.withColumn("received_at", F.col("received_at") - F.expr("interval 1 day"))).first()
    assert (early["status"], early["first_rule"]) == ("rejected", "key_stored") and early["stored_keys"] == early["rows"]


def test_counts_keep_late_rows_of_folder_tables(spark, data_root, scratch):
    """One table in many files by falling arrival, one in a single file: no row is too late to count."""
    source = os.path.join(data_root, "sf0.001")
    for spec in ST.ALL_SPECS:
        files = 6 if spec.raw_name == "histology_raw" else 1
        rows = read_raw(spark, source, spec).repartitionByRange(files, F.desc("received_at"))
        rows.write.parquet(os.path.join(scratch, "in", f"{spec.raw_name}.parquet"))
    found = ST.run_recording_counts(spark, os.path.join(scratch, "in"), os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    counted = {r["table_name"]: r["n"] for r in found.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    for spec in ST.ALL_SPECS:
        rows = read_raw(spark, source, spec).dropDuplicates(["workbook", "received_at", "sheet_row"])
        assert counted[spec.raw_name] == rows.filter(F.col("date_of_recording").isNotNull()).count()


def test_stream_follows_a_batch_merge(spark, data_root, scratch):
    """The stream's first batch isn't taken for the version that the batch merge committed, nor merged twice."""
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), CURRENTS)
    once = merged_output(upsert_corrected_workbooks(Warehouse(spark, os.path.join(scratch, "once")), raw))
    warehouse = Warehouse(spark, os.path.join(scratch, "both"))
    upsert_corrected_workbooks(warehouse, raw.filter("false"))
    upsert_corrected_workbooks(warehouse, raw.filter(F.col("received_at") < F.lit("2012-01-01")))
    raw.filter(F.col("received_at") >= F.lit("2012-01-01")).write.parquet(os.path.join(scratch, "in", "currents_raw.parquet"))
    for _ in range(2):
        found = ST.run_upsert_stream(spark, warehouse, os.path.join(scratch, "in"), os.path.join(scratch, "ck"))
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_sheet_kinds_stream_side_by_side(spark, data_root, scratch, monkeypatch):
    # No batch passes the barrier until all five streams have brought one.
    together = threading.Barrier(len(ALL_SPECS), timeout=60)
    monkeypatch.setattr(ST, "load_sheet", lambda warehouse, spec, batch, name: together.wait())
    patterns = {spec.raw_name: f"{spec.raw_name}.parquet" for spec in ALL_SPECS}
    ST.run_incremental_load(spark, Warehouse(spark, os.path.join(scratch, "wh")), os.path.join(data_root, "sf0.001"), os.path.join(scratch, "ck"), patterns=patterns)
