"""Runnable jobs: each takes a SparkSession and a folder of raw sheet tables.

The loads write the stored tables into the session's warehouse once; every
analysis then reads those stored tables. See README.md for the list.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephyslake.operators import cleaning as C
from ephyslake.operators import relational as R
from ephyslake.operators import summary as SM
from ephyslake.plans import analyses as A
from ephyslake.plans import effects as E
from ephyslake.plans import inference as I
from ephyslake.plans import loads as L
from ephyslake.plans import merges as MG
from ephyslake.plans import models as M
from ephyslake.plans import neurons as N
from ephyslake.plans import quality as Q
from ephyslake.plans import revisions as RV
from ephyslake.plans import statistics as S
from ephyslake.sources import dataset as DS
from ephyslake.sources import sql as SQ
from ephyslake.sources import workbooks as WB
from ephyslake.sources.raw import read_raw
from ephyslake.functions.stats import mean_sql, std_sql
from ephyslake.plans.load_sql import label_sql, stored_ctes, stored_table_sql, typed_columns_sql
from ephyslake.specs import ALL_SPECS, CURRENTS, DOUBLE_PATCH, HISTOLOGY, INTRINSIC, INTRINSIC_MEASURES, POTENTIALS
from ephyslake.streaming import ingest as ST
from ephyslake.warehouse import Warehouse, folder_warehouse


def _stored(spark, data_dir, spec) -> DataFrame:
    return L.stored_table(spark, data_dir, spec)


def _tables(spark, data_dir, *specs) -> list[DataFrame]:
    return L.stored_tables(spark, data_dir, *specs)


def _all_stored(spark, data_dir, specs=ALL_SPECS) -> dict[str, DataFrame]:
    return {spec.short_name: table for spec, table in zip(specs, _tables(spark, data_dir, *specs))}


def _raws(spark, data_dir) -> dict[str, DataFrame]:
    return {s.raw_name: read_raw(spark, data_dir, s) for s in ALL_SPECS}


# -- loads ---------------------------------------------------------------------


def load_potentials(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, POTENTIALS)


def load_currents_and_firing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, CURRENTS)


def load_intrinsic_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, INTRINSIC)


def load_histology(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, HISTOLOGY)


def load_double_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, DOUBLE_PATCH)


def build_database(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.build_database(spark, data_dir)


def load_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files of the workbook_files table into five stored tables of their own; the stored currents."""
    wh = folder_warehouse(spark, data_dir, ["workbook_files"])
    wh.create_stored_tables(ALL_SPECS[-1])
    # The last table's decisions are the last thing that a load writes.
    if wh.deliveries(ALL_SPECS[-1]).isEmpty():
        files = read_raw(spark, data_dir, "workbook_files")
        L.load_workbooks(wh, files.select("file", "received_at", F.unbase64("content_base64").alias("content")))
    wh.create_stored_tables(CURRENTS)
    return wh.stored(CURRENTS)


# -- core analyses ----------------------------------------------------------------


def psp_amplitude_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.psp_amplitude_by_layer(_stored(spark, data_dir, POTENTIALS))


def input_resistance_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.input_resistance_by_layer(_stored(spark, data_dir, INTRINSIC))


def reversal_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reversal_by_layer(_stored(spark, data_dir, CURRENTS))


def reversal_by_modulation_and_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reversal_by_modulation_and_layer(_stored(spark, data_dir, CURRENTS))


def peaktime_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.peaktime_by_layer(_stored(spark, data_dir, CURRENTS))


def response_by_modulation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.response_by_modulation(*_tables(spark, data_dir, CURRENTS, POTENTIALS))


def neuron_response_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.neuron_response_table(*_tables(spark, data_dir, CURRENTS, POTENTIALS))


def reversal_by_sublayer(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reversal_by_sublayer(*_tables(spark, data_dir, HISTOLOGY, CURRENTS))


def firing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.firing_categories(_stored(spark, data_dir, CURRENTS))


def scatter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.scatter_series(*_tables(spark, data_dir, CURRENTS, POTENTIALS))


def response_trend_by_modulation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.response_trend_by_modulation(*_tables(spark, data_dir, CURRENTS, POTENTIALS))


def double_patch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.double_patch_pairs(_stored(spark, data_dir, DOUBLE_PATCH))


def stored_sql(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    """The result of any SELECT on the stored tables of a folder, by the names that build_database lists.

    Tables that aren't stored yet are loaded first.
    """
    for spec, table in zip(ALL_SPECS, _tables(spark, data_dir, *ALL_SPECS)):
        table.createOrReplaceTempView(spec.table_name)
    return spark.sql(text)


#: Mean responses of neurons that three tables hold, per cell morphology. Means are rounded once, from exact sums.
RESPONSES_BY_MORPHOLOGY = """
SELECT morphology, count(*) AS neurons,
       CAST(round(try_divide(CAST(sum(reversal_potential_at_peaktime_mv) AS decimal(28,3)), count(reversal_potential_at_peaktime_mv)), 3) AS decimal(7,3)) AS mean_rev_pot,
       CAST(round(try_divide(CAST(sum(psps_coupled_to_standard_amplitude_mv) AS decimal(28,3)), count(psps_coupled_to_standard_amplitude_mv)), 3) AS decimal(7,3)) AS mean_psp_amp
FROM histology_superficial_layers
JOIN postsynaptic_currents_and_firing USING (date_of_recording, neuron_number)
JOIN postsynaptic_potentials USING (date_of_recording, neuron_number)
GROUP BY morphology
"""


def responses_by_morphology(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_sql(spark, data_dir, RESPONSES_BY_MORPHOLOGY)


# -- further summaries ------------------------------------------------------------


def intrinsic_summary_by_layer(spark, data_dir):
    return A.intrinsic_summary_by_layer(_stored(spark, data_dir, INTRINSIC))


def swr_summary_by_layer(spark, data_dir):
    return A.swr_summary_by_layer(_stored(spark, data_dir, POTENTIALS))


def double_patch_summary_by_layer(spark, data_dir):
    return A.double_patch_summary_by_layer(_stored(spark, data_dir, DOUBLE_PATCH))


def cross_corr_by_usage(spark, data_dir):
    return A.cross_corr_by_usage(_stored(spark, data_dir, DOUBLE_PATCH))


def modulation_counts_by_layer(spark, data_dir):
    return A.modulation_counts_by_layer(_stored(spark, data_dir, CURRENTS))


def staining_coexpression(spark, data_dir):
    return A.staining_coexpression(_stored(spark, data_dir, HISTOLOGY))


def morphology_by_sublayer(spark, data_dir):
    return A.morphology_by_sublayer(_stored(spark, data_dir, HISTOLOGY))


def spines_by_morphology(spark, data_dir):
    return A.spines_by_morphology(_stored(spark, data_dir, HISTOLOGY))


def intrinsic_by_sublayer(spark, data_dir):
    return A.intrinsic_by_sublayer(*_tables(spark, data_dir, HISTOLOGY, INTRINSIC))


def modulation_by_sublayer(spark, data_dir):
    return A.modulation_by_sublayer(*_tables(spark, data_dir, HISTOLOGY, CURRENTS))


def psp_psc_coupling(spark, data_dir):
    return A.psp_psc_coupling(*_tables(spark, data_dir, POTENTIALS, DOUBLE_PATCH))


def recording_day_summary(spark, data_dir):
    return A.recording_day_summary(_stored(spark, data_dir, CURRENTS))


def slice_summary(spark, data_dir):
    return A.slice_summary(_stored(spark, data_dir, CURRENTS))


def intrinsic_by_modulation(spark, data_dir):
    return A.intrinsic_by_modulation(*_tables(spark, data_dir, INTRINSIC, CURRENTS))


def threshold_difference_by_layer(spark, data_dir):
    return A.threshold_difference_by_layer(_stored(spark, data_dir, INTRINSIC))


def input_resistance_histogram(spark, data_dir):
    return A.input_resistance_histogram(_stored(spark, data_dir, INTRINSIC))


# -- neuron views across tables ------------------------------------------------------


def neuron_coverage(spark, data_dir):
    return N.neuron_coverage(_all_stored(spark, data_dir))


def neuron_profile(spark, data_dir):
    return N.neuron_profile(_all_stored(spark, data_dir))


def monthly_recording_activity(spark, data_dir):
    return N.monthly_recording_activity(_all_stored(spark, data_dir))


def busiest_recording_days(spark, data_dir):
    return N.busiest_recording_days(_all_stored(spark, data_dir))


def layer_conflicts(spark, data_dir):
    return N.layer_conflicts(_all_stored(spark, data_dir, (POTENTIALS, CURRENTS, INTRINSIC, DOUBLE_PATCH)))


# -- statistics ------------------------------------------------------------------------


def measure_quantiles_exact(spark, data_dir):
    return S.measure_quantiles_exact(_stored(spark, data_dir, CURRENTS))


def measure_quantiles_approx(spark, data_dir):
    return S.measure_quantiles_approx(_stored(spark, data_dir, CURRENTS))


def firing_rate_rank_within_layer(spark, data_dir):
    return S.firing_rate_rank_within_layer(_stored(spark, data_dir, INTRINSIC))


def top_psp_amplitude_neurons(spark, data_dir):
    return S.top_psp_amplitude_neurons(_stored(spark, data_dir, POTENTIALS))


def outlier_neurons(spark, data_dir):
    return S.outlier_neurons(_stored(spark, data_dir, INTRINSIC))


def layer_difference_test(spark, data_dir):
    return S.layer_difference_test(_stored(spark, data_dir, INTRINSIC))


def sublayer_intrinsic_test(spark, data_dir):
    return S.sublayer_intrinsic_test(*_tables(spark, data_dir, HISTOLOGY, INTRINSIC))


def modulation_difference_test(spark, data_dir):
    return S.modulation_difference_test(A.neuron_response_table(*_tables(spark, data_dir, CURRENTS, POTENTIALS), ordered=False))


def response_model(spark, data_dir):
    """Effect of each property of a neuron on its PSP amplitude, the others held constant."""
    responses = A.neuron_response_table(*_tables(spark, data_dir, CURRENTS, POTENTIALS), ordered=False)
    return E.response_model(responses, _stored(spark, data_dir, INTRINSIC))


def variance_by_level(spark, data_dir):
    """How much of each measure's variation lies between recording days, slices and neurons."""
    return E.variance_by_level({spec: _stored(spark, data_dir, spec) for spec in (POTENTIALS, CURRENTS, INTRINSIC)})


def measure_correlations(spark, data_dir):
    return S.measure_correlations(_stored(spark, data_dir, INTRINSIC))


# -- data quality ----------------------------------------------------------------------


def typed_sheet_rows(spark, data_dir):
    return Q.typed_sheet_rows(read_raw(spark, data_dir, CURRENTS), CURRENTS)


def value_violations(spark, data_dir):
    return Q.value_violations(_raws(spark, data_dir), list(ALL_SPECS))


def key_violations(spark, data_dir):
    return Q.key_violations(read_raw(spark, data_dir, CURRENTS))


def delivery_report(spark, data_dir):
    return Q.delivery_report({s.raw_name: L.stored_decisions(spark, data_dir, s) for s in ALL_SPECS})


def dedupe_sheet_rows(spark, data_dir):
    return Q.dedupe_sheet_rows(read_raw(spark, data_dir, CURRENTS))


def missing_value_profile(spark, data_dir):
    return Q.missing_value_profile(_raws(spark, data_dir))


def arrival_lag_report(spark, data_dir):
    return Q.arrival_lag_report(_raws(spark, data_dir))


def resubmitted_workbooks(spark, data_dir):
    return Q.resubmitted_workbooks(read_raw(spark, data_dir, CURRENTS))


def sheet_layout_check(spark, data_dir):
    return Q.sheet_layout_check(spark, _raws(spark, data_dir), list(ALL_SPECS))


def distinct_neurons_approx(spark, data_dir):
    return Q.distinct_neurons_approx(read_raw(spark, data_dir, CURRENTS))


# -- models ------------------------------------------------------------------------------


def kmeans_intrinsic_clusters(spark, data_dir):
    return M.kmeans_clusters(_stored(spark, data_dir, INTRINSIC))


def intrinsic_pca(spark, data_dir):
    return M.intrinsic_pca(spark, _stored(spark, data_dir, INTRINSIC))


def layer_classifier(spark, data_dir):
    return M.layer_classifier(_stored(spark, data_dir, INTRINSIC))


def sublayer_classifier(spark, data_dir):
    return M.sublayer_classifier(_stored(spark, data_dir, HISTOLOGY))


# -- resampling inference -------------------------------------------------------------------


def bootstrap_mean_ci(spark, data_dir):
    return I.bootstrap_mean_ci(_stored(spark, data_dir, CURRENTS))


def permutation_test_layer(spark, data_dir):
    return I.permutation_test_layer(spark, _stored(spark, data_dir, INTRINSIC))


# -- merges and streams -----------------------------------------------------------------------


def _side_warehouse(spark, data_dir, name: str) -> Warehouse:
    base = L.session_warehouse(spark, data_dir)
    return Warehouse(spark, os.path.join(base.root, name))


def _merged(spark, data_dir) -> Warehouse:
    """The merged currents and their history, made from all deliveries unless an earlier session did so."""
    wh = _side_warehouse(spark, data_dir, "merged")
    MG.create_merged_tables(wh)
    if wh.read(MG.HISTORY).isEmpty():
        MG.upsert_corrected_workbooks(wh, read_raw(spark, data_dir, CURRENTS))
    return wh


def upsert_corrected_workbooks(spark, data_dir):
    return MG.merged_output(_merged(spark, data_dir).read(MG.MERGED))


def currents_history(spark, data_dir):
    """Every version of each neuron's voltage-clamp values, and when it was the latest."""
    return MG.history_output(_merged(spark, data_dir))


def _each_table(of) -> DataFrame:
    out = of(ALL_SPECS[0])
    for spec in ALL_SPECS[1:]:
        out = out.unionByName(of(spec))
    return out


def outdated_values(spark, data_dir):
    """Every stored value that a later delivery corrects, with the correction."""
    L.build_database(spark, data_dir)
    wh = L.session_warehouse(spark, data_dir)
    return _each_table(lambda spec: RV.outdated_values(wh, spec))


def withdraw_lab(spark, data_dir, workbooks: str = "labs/lab01/"):
    """Copy the database without the workbooks whose path has this start; what that changes in each stored table."""
    L.build_database(spark, data_dir)
    wh = L.session_warehouse(spark, data_dir)
    rest = _side_warehouse(spark, data_dir, "without-" + hashlib.sha1(workbooks.encode()).hexdigest()[:12])
    for spec in ALL_SPECS:
        rest.create_stored_tables(spec)
        if rest.deliveries(spec).isEmpty():
            RV.withdraw_workbooks(wh, rest, spec, read_raw(spark, data_dir, spec), workbooks)
    return _each_table(lambda spec: RV.neuron_changes(wh, rest, spec))


def _stream_patterns() -> dict[str, str]:
    return {s.raw_name: f"{s.raw_name}.parquet" for s in ALL_SPECS}


def _incremental(spark, data_dir) -> Warehouse:
    wh = _side_warehouse(spark, data_dir, "stream-load")
    ST.run_incremental_load(spark, wh, data_dir, os.path.join(wh.root, "_checkpoints"), patterns=_stream_patterns())
    return wh


def incremental_workbook_load(spark, data_dir):
    return ST.delivery_decisions(_incremental(spark, data_dir))


def streaming_rejection_alerts(spark, data_dir):
    return ST.rejection_alerts(_incremental(spark, data_dir))


def streaming_recording_counts(spark, data_dir):
    wh = _side_warehouse(spark, data_dir, "stream-counts")
    out = ST.run_recording_counts(
        spark, data_dir, os.path.join(wh.root, "_checkpoints"), os.path.join(wh.root, "weekly_counts"), patterns=_stream_patterns()
    )
    return out.select("table_name", "week_start", F.col("rows").cast("bigint").alias("rows"), "last_received")


def streaming_upsert_corrections(spark, data_dir):
    wh = _side_warehouse(spark, data_dir, "stream-merge")
    return ST.run_upsert_stream(spark, wh, data_dir, os.path.join(wh.root, "_checkpoints"), pattern=f"{CURRENTS.raw_name}.parquet")


# -- workbooks and SQL databases -------------------------------------------------------------


def export_response_table(spark, data_dir):
    wh = L.session_warehouse(spark, data_dir)
    folder = os.path.join(wh.root, "exports", f"response-table-{uuid.uuid4().hex}")
    table = A.neuron_response_table(*_tables(spark, data_dir, CURRENTS, POTENTIALS), ordered=False)
    return WB.export_workbooks(table, folder, ["date_of_recording", "neuron_number"])


def publish_dataset(spark, data_dir):
    """Write the five stored tables as CSV files with a dictionary of their columns; the dictionary."""
    wh = L.session_warehouse(spark, data_dir)
    tables = {spec.table_name: table for spec, table in zip(ALL_SPECS, _tables(spark, data_dir, *ALL_SPECS))}
    return DS.publish(tables, os.path.join(wh.root, "exports", "dataset"))


def _session_database_url() -> str:
    return f"jdbc:derby:memory:ephys_{uuid.uuid4().hex[:12]};create=true"


def export_tables_to_sql(spark, data_dir, url: str | None = None):
    """Append the five stored tables to a SQL database and report rows per table, as counted there.

    Without a url the tables go to an embedded in-memory database that only
    this Spark process can see.
    """
    url = url or _session_database_url()
    counts = []
    for spec in ALL_SPECS:
        SQ.write_table(_stored(spark, data_dir, spec), url, spec.table_name)
        counts.append(
            spark.read.format("jdbc")
            .option("url", url)
            .option("query", f"SELECT COUNT(*) AS n FROM {spec.table_name}")
            .load()
            .select(F.lit(spec.table_name).alias("table_name"), F.col("n").cast("bigint").alias("rows_written"))
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_tables_from_sql(spark, data_dir, url: str | None = None):
    """Read the currents table back from a SQL database it was copied to, with declared types."""
    url = url or _session_database_url()
    SQ.write_table(_stored(spark, data_dir, CURRENTS), url, CURRENTS.table_name)
    return SQ.read_table(spark, url, CURRENTS.table_name, CURRENTS)


# -- building blocks, each over the given tables ---------------------------------------------


def bind_by_position(spark, data_dir):
    """Raw currents cells named by the declared sheet layout."""
    return C.bind_by_position(read_raw(spark, data_dir, CURRENTS), CURRENTS)


def nan_to_null(spark, data_dir):
    """Raw currents with blank cells set to NULL (delivery columns left as they are)."""
    return C.nan_to_null(read_raw(spark, data_dir, CURRENTS), exclude=("workbook", "sheet_row", "received_at"))


def coerce_types(spark, data_dir):
    """Raw currents cells in their declared types."""
    return C.coerce_types(read_raw(spark, data_dir, CURRENTS), CURRENTS)


def derive_firing_modulation(spark, data_dir):
    """Typed currents cells with the firing label."""
    return C.derive_firing_modulation(C.coerce_types(read_raw(spark, data_dir, CURRENTS), CURRENTS))


def scan_table(spark, data_dir):
    """All rows of the stored currents table with its declared columns."""
    return _stored(spark, data_dir, CURRENTS)


def create_table(spark, data_dir):
    """Create the database and the five stored tables, and fill them; their columns, with how many rows have a value."""
    tables = []
    for spec in ALL_SPECS:
        stored = _stored(spark, data_dir, spec)
        columns = [
            F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.count(F.col(f.name)).alias("filled"))
            for i, f in enumerate(stored.schema.fields, start=1)
        ]
        tables.append(stored.agg(F.count(F.lit(1)).alias("stored_rows"), F.array(*columns).alias("columns")).withColumn("table_name", F.lit(spec.table_name)))
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out.select("table_name", "stored_rows", F.explode("columns").alias("c")).select("table_name", "c.*", "stored_rows")


def append_batch(spark, data_dir):
    """Append the currents sheets' accepted deliveries to the stored table; the per-delivery decisions."""
    return L.stored_decisions(spark, data_dir, CURRENTS)


def project(spark, data_dir):
    """The joined response columns, table-qualified names mapped to output names."""
    currents, potentials = _tables(spark, data_dir, CURRENTS, POTENTIALS)
    joined = R.join_on_neuron(
        currents.select(*R.NEURON_KEY, "layer", "firing_modulation", "reversal_potential_at_peaktime_mv"),
        potentials.select(*R.NEURON_KEY, "psps_coupled_to_standard_amplitude_mv"),
    )
    return R.project(joined, ["date_of_recording", "neuron_number", "layer", "firing_modulation", "reversal_potential_at_peaktime_mv", "psps_coupled_to_standard_amplitude_mv"])


def filter_not_null(spark, data_dir):
    """Stored currents rows that have a firing label."""
    return R.filter_not_null(_stored(spark, data_dir, CURRENTS), "firing_modulation")


def filter_compare(spark, data_dir):
    """Stored currents rows labelled, but not with the mixed label."""
    labelled = R.filter_not_null(_stored(spark, data_dir, CURRENTS), "firing_modulation")
    return R.filter_compare(labelled, not_equal={"firing_modulation": "increase_&_decrease"})


def join_on_neuron(spark, data_dir):
    """Neurons in both the currents and the potentials tables."""
    currents, potentials = _tables(spark, data_dir, CURRENTS, POTENTIALS)
    return R.join_on_neuron(
        currents.select(*R.NEURON_KEY, "firing_modulation", "reversal_potential_at_peaktime_mv"),
        potentials.select(*R.NEURON_KEY, "psps_coupled_to_standard_amplitude_mv"),
    )


def group_mean(spark, data_dir):
    """Exact mean of every intrinsic measure per layer."""
    return SM.group_mean(_stored(spark, data_dir, INTRINSIC), ["layer"], list(M.MEASURES))


def group_stddev(spark, data_dir):
    """Exact sample deviation of the reversal potential per firing label and layer."""
    return SM.group_stddev(_stored(spark, data_dir, CURRENTS), ["firing_modulation", "layer"], "reversal_potential_at_peaktime_mv")


def sort_by_date(spark, data_dir):
    """Stored currents in recording-date order."""
    return R.sort_by_date(_stored(spark, data_dir, CURRENTS))


def round_decimal(spark, data_dir):
    """Reversal potentials rounded to one place, half away from zero."""
    cur = _stored(spark, data_dir, CURRENTS)
    return cur.select(*R.NEURON_KEY, "reversal_potential_at_peaktime_mv", SM.round_decimal("reversal_potential_at_peaktime_mv", 1).alias("rounded"))


def export_workbooks(spark, data_dir):
    """Write the stored currents table to workbook files in date order; the file manifest."""
    wh = L.session_warehouse(spark, data_dir)
    folder = os.path.join(wh.root, "exports", f"currents-{uuid.uuid4().hex}")
    return WB.export_workbooks(_stored(spark, data_dir, CURRENTS), folder, R.NEURON_KEY, sheet=CURRENTS.sheet)


def write_jdbc(spark, data_dir, url: str | None = None):
    """Append the stored currents table to a SQL database; rows counted there."""
    url = url or _session_database_url()
    SQ.write_table(_stored(spark, data_dir, CURRENTS), url, CURRENTS.table_name)
    return (
        spark.read.format("jdbc").option("url", url).option("query", f"SELECT COUNT(*) AS n FROM {CURRENTS.table_name}").load()
        .select(F.lit(CURRENTS.table_name).alias("table_name"), F.col("n").cast("bigint").alias("rows_written"))
    )


def read_jdbc(spark, data_dir, url: str | None = None):
    """Read the stored currents table back from a SQL database in parallel ranges, declared types restored."""
    return read_tables_from_sql(spark, data_dir, url)


# -- reference SQL (DuckDB dialect) for the building blocks; see ephyslake.plans.load_sql -------

BIND_BY_POSITION_SQL = "SELECT * FROM currents_raw"
NAN_TO_NULL_SQL = "SELECT workbook, sheet_row, received_at, " + ", ".join(
    f"CASE WHEN CAST({c.name} AS VARCHAR) NOT IN ('nan', '-nan', 'NaN') THEN {c.name} END AS {c.name}"
    if c.kind in ("decimal", "smallint", "text")
    else c.name
    for c in CURRENTS.columns
) + " FROM currents_raw"
COERCE_TYPES_SQL = f"SELECT workbook, sheet_row, received_at, {', '.join(typed_columns_sql(CURRENTS))} FROM currents_raw"
DERIVE_FIRING_MODULATION_SQL = f"SELECT *, {label_sql()} AS firing_modulation FROM ({COERCE_TYPES_SQL})"
SCAN_TABLE_SQL = stored_table_sql(CURRENTS.table_name)
APPEND_BATCH_SQL = stored_ctes(CURRENTS.table_name) + (
    "SELECT workbook, received_at, rows, bad_rows, repeated_keys, stored_keys, status, rules, rules[1] AS first_rule FROM cur_decisions"
)
JOIN_ON_NEURON_SQL = stored_ctes(CURRENTS.table_name, POTENTIALS.table_name) + (
    "SELECT c.date_of_recording, c.neuron_number, c.firing_modulation, c.reversal_potential_at_peaktime_mv, "
    "p.psps_coupled_to_standard_amplitude_mv FROM cur_stored c JOIN pot_stored p USING (date_of_recording, neuron_number)"
)
PROJECT_SQL = stored_ctes(CURRENTS.table_name, POTENTIALS.table_name) + (
    "SELECT c.date_of_recording, c.neuron_number, c.layer, c.firing_modulation, c.reversal_potential_at_peaktime_mv, "
    "p.psps_coupled_to_standard_amplitude_mv FROM cur_stored c JOIN pot_stored p USING (date_of_recording, neuron_number)"
)
FILTER_NOT_NULL_SQL = stored_ctes(CURRENTS.table_name) + "SELECT * FROM cur_stored WHERE firing_modulation IS NOT NULL"
FILTER_COMPARE_SQL = stored_ctes(CURRENTS.table_name) + (
    "SELECT * FROM cur_stored WHERE firing_modulation IS NOT NULL AND firing_modulation <> 'increase_&_decrease'"
)
SORT_BY_DATE_SQL = stored_ctes(CURRENTS.table_name) + "SELECT * FROM cur_stored ORDER BY date_of_recording, neuron_number"
GROUP_MEAN_SQL = stored_ctes(INTRINSIC.table_name) + (
    "SELECT layer, " + ", ".join(f"{mean_sql(m)} AS mean_{m}" for m in INTRINSIC_MEASURES) + " FROM intr_stored GROUP BY layer"
)
GROUP_STDDEV_SQL = stored_ctes(CURRENTS.table_name) + (
    f"SELECT firing_modulation, layer, {std_sql('reversal_potential_at_peaktime_mv')} AS std_reversal_potential_at_peaktime_mv "
    "FROM cur_stored GROUP BY firing_modulation, layer"
)
ROUND_DECIMAL_SQL = stored_ctes(CURRENTS.table_name) + (
    "SELECT date_of_recording, neuron_number, reversal_potential_at_peaktime_mv, "
    "round(reversal_potential_at_peaktime_mv, 1) AS rounded FROM cur_stored"
)

