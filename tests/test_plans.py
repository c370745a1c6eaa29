"""Plan shape: scans are pruned, analyses stay in the JVM, top-k cuts before the shuffle."""

import os

from ephyslake import jobs
from ephyslake.plans.loads import stored_table
from ephyslake.specs import POTENTIALS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analyses_use_no_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ["psp_amplitude_by_layer", "response_by_modulation", "neuron_response_table", "reversal_by_sublayer", "scatter_series", "firing_categories"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_stored_scan_reads_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.psp_amplitude_by_layer(spark, folder))
    assert "ReadSchema: struct<layer:string,psps_coupled_to_standard_amplitude_mv:decimal(6,3)>" in plan


def test_top_k_limits_groups_before_the_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = jobs.top_psp_amplitude_neurons(spark, folder)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_cell_typing_is_code_generated(spark, data_root):
    from ephyslake.operators.cleaning import typed_rows
    from ephyslake.sources.raw import read_raw
    from ephyslake.specs import POTENTIALS

    typed = typed_rows(read_raw(spark, os.path.join(data_root, "sf0.001"), POTENTIALS), POTENTIALS, dedupe=False)
    plan = _plan(typed)
    assert plan.startswith("*(")


def test_raw_scan_prunes_columns(spark, data_root):
    df = jobs.key_violations(spark, os.path.join(data_root, "sf0.001"))
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<workbook:string,sheet_row:int,received_at:timestamp,date_of_recording:timestamp_ntz,neuron_number:double>" in formatted


def test_loading_shuffles_each_row_once(spark, data_root):
    from ephyslake.operators.cleaning import checked_rows
    from ephyslake.operators.deliveries import decide_keys, delivery_keys
    from ephyslake.plans.loads import accepted_rows
    from ephyslake.sources.raw import read_raw

    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), POTENTIALS)
    keys = delivery_keys(checked_rows(raw, POTENTIALS))
    assert _plan(keys).count("Exchange") == 1
    plan = _plan(accepted_rows(raw, decide_keys(keys).checkpoint(), POTENTIALS))
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_rejected_rows_are_kept_without_typing_their_cells(spark, data_root):
    from ephyslake.operators.cleaning import checked_rows
    from ephyslake.operators.deliveries import decide_keys, delivery_keys
    from ephyslake.plans.loads import quarantine_rows
    from ephyslake.sources.raw import read_raw

    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), POTENTIALS)
    decisions = decide_keys(delivery_keys(checked_rows(raw, POTENTIALS))).checkpoint()
    assert "as decimal" not in _plan(quarantine_rows(raw, decisions, POTENTIALS))
