"""Resampling, sketches and the layout check against exact answers on small made-up tables."""

import math
from itertools import combinations

import pytest

from ephyslake.plans.inference import bootstrap_mean_ci, permutation_test_layer
from ephyslake.plans.quality import distinct_neurons_approx, sheet_layout_check
from ephyslake.specs import CURRENTS


@pytest.mark.parametrize("apart, block_rows", [(0, 250_000), (4, 3), (30, 3)])
def test_permutation_test_nears_the_share_of_all_relabelings(spark, apart, block_rows):
    deep = [v + apart for v in (3.5, 9.25, 1, 12, 7)]
    superficial = [4, 8.5, 2, 11, 6.75, 5]
    rows = [("deep", v) for v in deep] + [("superficial", v) for v in superficial] + [("deep", None), ("Deep", 900.0), (None, 900.0)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate([(a, b if b is None else float(b)) for a, b in rows])], "neuron_number int, layer string, v double")
    intrinsic = frame.selectExpr("DATE'2020-01-01' AS date_of_recording", "neuron_number", "layer", "CAST(v AS decimal(6,3)) AS input_resistance_mohm")
    values = deep + superficial
    distance = lambda chosen: abs(sum(chosen) / 5 - (sum(values) - sum(chosen)) / 6)
    every = [distance(chosen) for chosen in combinations(values, 5)]
    got = permutation_test_layer(spark, intrinsic, block_rows=block_rows).first()
    assert got.observed == pytest.approx(distance(deep)) and got.permutations >= 1000
    assert got.p_value == pytest.approx(sum(d >= distance(deep) - 1e-9 for d in every) / len(every), abs=0.01)


def test_permutation_test_of_one_group_is_blank(spark):
    one = spark.sql("SELECT DATE'2020-01-01' AS date_of_recording, 1 AS neuron_number, 'deep' AS layer, 1.5BD AS input_resistance_mohm")
    assert tuple(permutation_test_layer(spark, one).first()) == (None, None, 0)


def test_bootstrap_interval_is_as_wide_as_theory_has_it(spark):
    # Each layer holds the values -50.000 to 49.999 in even steps, shifted by 100 in one of them; the third has a single value.
    rows = spark.range(4000).selectExpr(
        "DATE'2020-01-01' AS date_of_recording", "CAST(id AS SMALLINT) AS neuron_number",
        "CASE WHEN id < 2000 THEN 'deep' WHEN id < 3999 THEN 'superficial' END AS layer",
        "CAST((id % 2000) / 20 - 50 + IF(id < 2000, 100, 0) AS decimal(6,3)) AS reversal_potential_at_peaktime_mv",
    )
    got = {r.layer: r for r in bootstrap_mean_ci(rows).collect()}
    again = {r.layer: r for r in bootstrap_mean_ci(rows.repartition(5)).collect()}
    error = 100 / math.sqrt(12) / math.sqrt(2000)
    for layer, n, mean in (("deep", 2000, 99.975), ("superficial", 1999, -0.05)):
        r = got[layer]
        assert (r.n, r.replicates) == (n, 200) and float(r.mean_rev_pot) == pytest.approx(mean, abs=1e-9)
        assert r.ci_low < mean < r.ci_high and r.ci_high - r.ci_low == pytest.approx(2 * 1.96 * error, rel=0.3)
        assert (again[layer].ci_low, again[layer].ci_high) == pytest.approx((r.ci_low, r.ci_high))
    assert got[None].n == 1 and got[None].ci_low == pytest.approx(got[None].ci_high) == pytest.approx(float(got[None].mean_rev_pot))


def test_distinct_neurons_are_estimated_within_five_percent(spark):
    # 40,000 rows of 20,000 neurons in 2020, one neuron in 2021 under two spellings of its number, and blank keys.
    many = spark.range(40_000).selectExpr("TIMESTAMP_NTZ'2020-01-01' + make_dt_interval(CAST(id % 20 AS INT)) AS date_of_recording", "CAST((id DIV 20) % 1000 AS DOUBLE) AS neuron_number")
    few = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'2021-05-01 08:00:00', 7.5D), (TIMESTAMP_NTZ'2021-05-01', 8D), (TIMESTAMP_NTZ'2021-05-01', double('NaN')), (NULL, 3D) AS t(date_of_recording, neuron_number)")
    got = {r.recording_year: r.neurons_estimate for r in distinct_neurons_approx(many.unionByName(few)).collect()}
    assert got == {2020: pytest.approx(20_000, rel=0.05), 2021: 1}


def test_layout_check_counts_columns_by_position(spark):
    names = CURRENTS.column_names
    check = lambda columns: [tuple(r) for r in sheet_layout_check(spark, {CURRENTS.raw_name: spark.createDataFrame([], ", ".join(f"{c} string" for c in ("workbook", "sheet_row", "received_at", *columns)))}, [CURRENTS]).collect()]
    row = lambda i, expected, found: (CURRENTS.raw_name, i, expected, found, None not in (expected, found))
    assert check(names) == [row(i, name, name) for i, name in enumerate(names, 1)]
    assert check(names[:-1])[-1] == row(len(names), names[-1], None)
    assert check([*names, "more"])[-1] == row(len(names) + 1, None, "more")
    assert check(["other", *names[1:]])[0] == row(1, names[0], "other")
