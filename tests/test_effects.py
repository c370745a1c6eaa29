"""The linear model and the split of variation against plain versions."""

import datetime as dt
import math
import os
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from ephyslake import jobs
from ephyslake.functions.distributions import f_tail, student_tails
from ephyslake.plans.effects import AMPLITUDE, REVERSAL, measure_names, response_model, variance_by_level
from ephyslake.specs import CURRENTS, INTRINSIC, INTRINSIC_MEASURES


def test_f_tail_matches_closed_forms():
    for f in (1e-4, 0.5, 1, 3, 80, 1e5):
        assert f_tail(f, 2, 7) == pytest.approx((1 + 2 * f / 7) ** -3.5, rel=1e-9, abs=0)
        assert f_tail(f, 1, 9) == pytest.approx(student_tails(math.sqrt(f), 9), rel=1e-9, abs=0)
    assert f_tail(0, 3, 4) == 1


def neurons(spark, count, amplitude):
    # Made-up neurons, every tenth with a blank measure.
    draw = random.Random(5)
    number = lambda: Decimal(draw.randint(-90_000, 90_000)).scaleb(-3)
    rows = []
    for i in range(count):
        x = [number() for _ in range(9)]
        layer, label = draw.choice(["deep", "superficial"]), draw.choice(["increase", "decrease", "no_change"])
        rows.append([dt.date(2020, 1, 1), i, layer, label, x[0], amplitude(x, layer, label, draw), *x[1:8], None if i % 10 == 9 else x[8]])
    measures = ", ".join(f"{m} decimal(6,3)" for m in (REVERSAL, AMPLITUDE, *INTRINSIC_MEASURES))
    frame = spark.createDataFrame(rows, f"date_of_recording date, neuron_number smallint, layer string, firing_modulation string, {measures}")
    key = ["date_of_recording", "neuron_number"]
    return rows, frame.select(*key, "layer", "firing_modulation", REVERSAL, AMPLITUDE), frame.select(*key, *INTRINSIC_MEASURES)


def test_model_matches_a_plain_fit(spark):
    made = lambda x, layer, label, draw: Decimal(round(draw.gauss(3 * (layer == "deep") + float(x[0]) / 5 - float(x[4]) / 9, 2), 3)).quantize(Decimal("0.001"))
    rows, responses, intrinsic = neurons(spark, 200, made)
    used = [r for r in rows if r[-1] is not None]
    x = np.array([[1, r[2] == "deep", r[3] == "increase", r[3] == "decrease", *map(float, [r[4], *r[6:]])] for r in used], dtype=float)
    y = np.array([float(r[5]) for r in used])
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    error = np.sqrt(((y - x @ b) ** 2).sum() / (len(y) - 13) * np.diag(np.linalg.inv(x.T @ x)))
    got = response_model(responses, intrinsic).collect()
    assert [r.term for r in got] == ["intercept", "deep", "increase", "decrease", REVERSAL, *INTRINSIC_MEASURES]
    assert {r.neurons for r in got} == {180}
    np.testing.assert_allclose([(r.coefficient, r.std_error, r.t) for r in got], np.column_stack([b, error, b / error]), rtol=1e-7)
    assert [r.p_value for r in got] == pytest.approx([student_tails(t, 167) for t in b / error])


@pytest.mark.parametrize("count, amplitude", [(0, 1), (14, None), (60, 2)])
def test_model_without_a_fit_has_blank_rows(spark, count, amplitude):
    # No neurons; 13 of them; one amplitude throughout.
    value = lambda x, layer, label, draw: x[3] if amplitude is None else Decimal(amplitude)
    got = response_model(*neurons(spark, count, value)[1:]).collect()
    assert [tuple(r)[1:] for r in got] == [(count - count // 10, None, None, None, None)] * 13


def test_variation_adds_up_as_in_a_plain_version(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.measure: r for r in jobs.variance_by_level(spark, folder).collect()}
    assert len(got) == 21
    for spec, load in ((CURRENTS, jobs.load_currents_and_firing), (INTRINSIC, jobs.load_intrinsic_properties)):
        rows = load(spark, folder).collect()
        for name in measure_names(spec):
            days, slices = defaultdict(list), defaultdict(list)
            for r in rows:
                if r[name] is not None:
                    days[r.date_of_recording].append(float(r[name]))
                    slices[r.date_of_recording, r.slice_number].append(float(r[name]))
            values = [v for day in days.values() for v in day]
            m, d = np.mean(values), {day: np.mean(v) for day, v in days.items()}
            ss = [
                sum(len(v) * (d[day] - m) ** 2 for day, v in days.items()),
                sum(len(v) * (np.mean(v) - d[day]) ** 2 for (day, _), v in slices.items()),
                sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in slices.values()),
            ]
            row = got[name]
            assert (row.neurons, row.slices, row.days) == (len(values), len(slices), len(days))
            assert (row.ss_days, row.ss_slices, row.ss_neurons) == pytest.approx(ss, rel=1e-9, abs=1e-9)
            above, below = len(slices) - len(days), len(values) - len(slices)
            if above and below and row.ss_neurons:
                assert row.f == pytest.approx(ss[1] / above / (ss[2] / below)) and row.p_value == pytest.approx(f_tail(row.f, above, below))
            else:
                assert row.f is row.p_value is None


def test_variation_of_constant_and_missing_values(spark):
    # Made-up rows: one value in two slices of a day, and no reversal potential.
    rows = spark.sql("SELECT DATE'2020-01-01' AS date_of_recording, CAST(id % 2 AS SMALLINT) AS slice_number, 0.1BD AS psc_peaktime_ms, CAST(NULL AS decimal(6,3)) AS reversal_potential_at_peaktime_mv FROM range(9)")
    got = {r.measure: tuple(r)[1:] for r in variance_by_level({CURRENTS: rows}).collect()}
    assert got == {"psc_peaktime_ms": (9, 2, 1, 0, 0, 0, None, None), REVERSAL: (0, 0, 0, 0, 0, 0, None, None)}
