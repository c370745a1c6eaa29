"""Tail probabilities against closed forms, and the tests built on them against plain versions."""

import math
import os

import pytest

from ephyslake import jobs
from ephyslake.functions.distributions import chi_square_tail, student_tails
from ephyslake.plans.loads import stored_table
from ephyslake.plans.statistics import RESPONSES, modulation_difference_test
from ephyslake.specs import HISTOLOGY, INTRINSIC, INTRINSIC_MEASURES


def test_tails_match_closed_forms():
    close = lambda value: pytest.approx(value, rel=1e-9, abs=0)
    for x in (1e-6, 0.3, 1, 2.9, 3.1, 40, 900, 1300):
        assert chi_square_tail(x, 2) == close(math.exp(-x / 2))
        assert chi_square_tail(x, 4) == close(math.exp(-x / 2) * (1 + x / 2))
        assert chi_square_tail(x, 1) == close(math.erfc(math.sqrt(x / 2)))
    for t in (1e-6, 0.5, 1.3, 8, 1e4, 1e90):
        assert student_tails(-t, 1) == close(2 / math.pi * math.atan2(1, t))
        root = math.sqrt(2 + t * t)
        assert student_tails(t, 2) == close(2 / (root * (root + t)))
    # With many degrees of freedom, Student's distribution nears the normal one.
    assert student_tails(6, 1e9) == pytest.approx(math.erfc(6 / math.sqrt(2)), rel=1e-5)
    assert student_tails(36, 1e6) > 0 and student_tails(60, 1e6) == 0 == chi_square_tail(1400, 2)
    assert chi_square_tail(0, 2) == student_tails(0, 7) == 1


def _kruskal(groups):
    values = sorted(value for group in groups for value in group)
    rank = {value: (values.index(value) + len(values) - values[::-1].index(value) + 1) / 2 for value in set(values)}
    n = len(values)
    h = 12 / (n * (n + 1)) * sum(sum(rank[v] for v in group) ** 2 / len(group) for group in groups) - 3 * (n + 1)
    return h / (1 - sum(values.count(v) ** 3 - values.count(v) for v in rank) / (n**3 - n))


def test_rank_test_matches_a_plain_one(spark):
    # Made-up responses with many ties, a blank one, and a measure with a single value.
    rows = [("increase", 1.5, 2.0), ("increase", 2.5, 2.0), ("decrease", 2.5, 2.0), ("decrease", 9, 2.0), ("no_change", 2.5, None), ("no_change", -4, 2.0), ("no_change", None, 2.0), ("increase", 7.25, 2.0)]
    schema = f"firing_modulation string, {RESPONSES[0]} double, {RESPONSES[1]} double"
    table = spark.createDataFrame([(label, None if a is None else float(a), b) for label, a, b in rows], schema)
    table = table.selectExpr("firing_modulation", *(f"cast({name} as decimal(6,3)) as {name}" for name in RESPONSES))
    found = {row["measure"]: row for row in modulation_difference_test(table).collect()}
    groups = [[a for name, a, _ in rows if name == label and a is not None] for label in ("increase", "decrease", "no_change")]
    first, second = (found[name] for name in RESPONSES)
    assert (first["neurons"], first["categories"]) == (7, 3) and first["h"] == pytest.approx(_kruskal(groups))
    assert first["p_value"] == pytest.approx(math.exp(-first["h"] / 2))
    assert (second["neurons"], second["categories"], second["h"], second["p_value"]) == (7, 3, None, None)
    nothing = modulation_difference_test(table.limit(0)).collect()
    assert sorted(map(tuple, nothing)) == sorted((name, 0, 0, None, None) for name in RESPONSES)


def test_sublayer_test_matches_plain_moments(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {row["measure"]: row for row in jobs.sublayer_intrinsic_test(spark, folder).collect()}
    joined = stored_table(spark, folder, HISTOLOGY).join(stored_table(spark, folder, INTRINSIC), ["date_of_recording", "neuron_number"]).toPandas()
    assert set(found) == set(INTRINSIC_MEASURES)
    for name, row in found.items():
        a, b = (joined[joined["superficial_layer"].astype(float) == layer][name].dropna().astype(float) for layer in (2, 3))
        va, vb = a.var() / len(a), b.var() / len(b)
        assert (row["n_2"], row["n_3"]) == (len(a), len(b))
        assert row["t"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(va + vb))
        assert row["df"] == pytest.approx((va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1)))
        assert row["p_value"] == pytest.approx(student_tails(row["t"], row["df"]))
