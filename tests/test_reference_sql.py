"""Every job that has reference SQL agrees with it, run by DuckDB over the raw tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from ephyslake import jobs
from ephyslake.plans import analyses as A
from ephyslake.plans import loads as L
from ephyslake.plans import merges as MG
from ephyslake.plans import neurons as N
from ephyslake.plans import quality as Q
from ephyslake.plans import revisions as RV
from ephyslake.plans import statistics as S
from ephyslake.streaming import ingest as ST

RAW = ["potentials_raw", "currents_raw", "intrinsic_raw", "histology_raw", "double_patch_raw"]

CASES = {
    "load_potentials": L.LOAD_POTENTIALS_SQL,
    "load_currents_and_firing": L.LOAD_CURRENTS_AND_FIRING_SQL,
    "load_intrinsic_properties": L.LOAD_INTRINSIC_PROPERTIES_SQL,
    "load_histology": L.LOAD_HISTOLOGY_SQL,
    "load_double_patch": L.LOAD_DOUBLE_PATCH_SQL,
    "build_database": L.BUILD_DATABASE_SQL,
    "delivery_report": Q.DELIVERY_REPORT_SQL,
    "typed_sheet_rows": Q.TYPED_SHEET_ROWS_SQL,
    "value_violations": Q.VALUE_VIOLATIONS_SQL,
    "psp_amplitude_by_layer": A.PSP_AMPLITUDE_BY_LAYER_SQL,
    "input_resistance_by_layer": A.INPUT_RESISTANCE_BY_LAYER_SQL,
    "reversal_by_layer": A.REVERSAL_BY_LAYER_SQL,
    "reversal_by_modulation_and_layer": A.REVERSAL_BY_MODULATION_AND_LAYER_SQL,
    "peaktime_by_layer": A.PEAKTIME_BY_LAYER_SQL,
    "response_by_modulation": A.RESPONSE_BY_MODULATION_SQL,
    "neuron_response_table": A.NEURON_RESPONSE_TABLE_SQL,
    "reversal_by_sublayer": A.REVERSAL_BY_SUBLAYER_SQL,
    "firing_categories": A.FIRING_CATEGORIES_SQL,
    "scatter_series": A.SCATTER_SERIES_SQL,
    "double_patch_pairs": A.DOUBLE_PATCH_PAIRS_SQL,
    "responses_by_morphology": A.RESPONSES_BY_MORPHOLOGY_SQL,
    "intrinsic_summary_by_layer": A.INTRINSIC_SUMMARY_BY_LAYER_SQL,
    "swr_summary_by_layer": A.SWR_SUMMARY_BY_LAYER_SQL,
    "double_patch_summary_by_layer": A.DOUBLE_PATCH_SUMMARY_BY_LAYER_SQL,
    "cross_corr_by_usage": A.CROSS_CORR_BY_USAGE_SQL,
    "modulation_counts_by_layer": A.MODULATION_COUNTS_BY_LAYER_SQL,
    "staining_coexpression": A.STAINING_COEXPRESSION_SQL,
    "morphology_by_sublayer": A.MORPHOLOGY_BY_SUBLAYER_SQL,
    "spines_by_morphology": A.SPINES_BY_MORPHOLOGY_SQL,
    "intrinsic_by_sublayer": A.INTRINSIC_BY_SUBLAYER_SQL,
    "modulation_by_sublayer": A.MODULATION_BY_SUBLAYER_SQL,
    "psp_psc_coupling": A.PSP_PSC_COUPLING_SQL,
    "recording_day_summary": A.RECORDING_DAY_SUMMARY_SQL,
    "slice_summary": A.SLICE_SUMMARY_SQL,
    "intrinsic_by_modulation": A.INTRINSIC_BY_MODULATION_SQL,
    "threshold_difference_by_layer": A.THRESHOLD_DIFFERENCE_BY_LAYER_SQL,
    "input_resistance_histogram": A.INPUT_RESISTANCE_HISTOGRAM_SQL,
    "neuron_coverage": N.NEURON_COVERAGE_SQL,
    "neuron_profile": N.NEURON_PROFILE_SQL,
    "monthly_recording_activity": N.MONTHLY_RECORDING_ACTIVITY_SQL,
    "busiest_recording_days": N.BUSIEST_RECORDING_DAYS_SQL,
    "layer_conflicts": N.LAYER_CONFLICTS_SQL,
    "measure_quantiles_exact": S.MEASURE_QUANTILES_EXACT_SQL,
    "top_psp_amplitude_neurons": S.TOP_PSP_AMPLITUDE_NEURONS_SQL,
    "firing_rate_rank_within_layer": S.FIRING_RATE_RANK_WITHIN_LAYER_SQL,
    "upsert_corrected_workbooks": MG.UPSERT_CORRECTED_WORKBOOKS_SQL,
    "outdated_values": RV.OUTDATED_VALUES_SQL,
    "currents_history": MG.CURRENTS_HISTORY_SQL,
    "streaming_upsert_corrections": MG.UPSERT_CORRECTED_WORKBOOKS_SQL,
    "incremental_workbook_load": ST.INCREMENTAL_LOAD_SQL,
    "streaming_rejection_alerts": ST.REJECTION_ALERTS_SQL,
    "read_tables_from_sql": L.LOAD_CURRENTS_AND_FIRING_SQL,
    "bind_by_position": jobs.BIND_BY_POSITION_SQL,
    "nan_to_null": jobs.NAN_TO_NULL_SQL,
    "coerce_types": jobs.COERCE_TYPES_SQL,
    "derive_firing_modulation": jobs.DERIVE_FIRING_MODULATION_SQL,
    "scan_table": jobs.SCAN_TABLE_SQL,
    "append_batch": jobs.APPEND_BATCH_SQL,
    "join_on_neuron": jobs.JOIN_ON_NEURON_SQL,
    "project": jobs.PROJECT_SQL,
    "filter_not_null": jobs.FILTER_NOT_NULL_SQL,
    "filter_compare": jobs.FILTER_COMPARE_SQL,
    "sort_by_date": jobs.SORT_BY_DATE_SQL,
    "group_mean": jobs.GROUP_MEAN_SQL,
    "group_stddev": jobs.GROUP_STDDEV_SQL,
    "round_decimal": jobs.ROUND_DECIMAL_SQL,
    "read_jdbc": jobs.SCAN_TABLE_SQL,
}


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def scale(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, scale, name):
    folder, con = scale
    rel = con.sql(CASES[name])
    want = [tuple(norm(v) for v in r) for r in rel.fetchall()]
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    if name in ("neuron_response_table", "sort_by_date"):
        assert got == want
    assert sorted(got, key=repr) == sorted(want, key=repr)
