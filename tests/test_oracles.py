"""Reports over the raw tables against their reference SQL, run by DuckDB."""

import math
import os

import duckdb
import pytest

from ephyslake import jobs
from ephyslake.plans import quality as Q
from ephyslake.streaming import ingest as ST

RAW = ["potentials_raw", "currents_raw", "intrinsic_raw", "histology_raw", "double_patch_raw"]
CASES = {
    "dedupe_sheet_rows": Q.DEDUPE_SHEET_ROWS_SQL,
    "key_violations": Q.KEY_VIOLATIONS_SQL,
    "arrival_lag_report": Q.ARRIVAL_LAG_REPORT_SQL,
    "resubmitted_workbooks": Q.RESUBMITTED_WORKBOOKS_SQL,
    "missing_value_profile": Q.MISSING_VALUE_PROFILE_SQL,
    "streaming_recording_counts": ST.RECORDING_COUNTS_SQL,
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.sql(CASES[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert got == want
