"""Analyses over loaded tables against plain pandas computations of the same definitions."""

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from ephyslake import jobs
from ephyslake.plans.loads import stored_table
from ephyslake.specs import ALL_SPECS, CURRENTS, INTRINSIC, POTENTIALS


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def stored(spark, folder):
    return {s.short_name: stored_table(spark, folder, s).toPandas() for s in ALL_SPECS}


def _key(v):
    return "\x00" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)


def test_neuron_coverage_and_busiest_days(spark, folder, stored):
    keys = {}
    for name, df in stored.items():
        for d, n in zip(df["date_of_recording"], df["neuron_number"]):
            keys.setdefault((d, int(n)), set()).add(name)
    got = {(r.date_of_recording, r.neuron_number): r.tables for r in jobs.neuron_coverage(spark, folder).collect()}
    assert got == {k: len(v) for k, v in keys.items()}
    per_day = pd.Series([d for d, _ in keys]).value_counts()
    ranked = sorted(per_day.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got_days = [(r.date_of_recording, r.neurons) for r in jobs.busiest_recording_days(spark, folder).orderBy("rank").collect()]
    assert got_days == [(d, n) for d, n in ranked]


def test_quantiles_and_ranks(spark, folder, stored):
    cur = stored["currents"]
    rev = "reversal_potential_at_peaktime_mv"
    exact = {_key(r.layer): (r.n, r.q25, r.median, r.q75) for r in jobs.measure_quantiles_exact(spark, folder).collect()}
    approx = {_key(r.layer): (r.n, r.q25, r.median, r.q75) for r in jobs.measure_quantiles_approx(spark, folder).collect()}
    for layer, g in cur[cur[rev].notna()].groupby(cur["layer"].map(_key)):
        vals = sorted(g[rev])
        n = len(vals)
        want = tuple(vals[math.ceil(p * n) - 1] for p in (0.25, 0.5, 0.75))
        assert exact[layer] == (n, *want)
        assert approx[layer][0] == n
        for p, q in zip((0.25, 0.5, 0.75), approx[layer][1:]):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == q]
            assert positions and min(abs(i - target) for i in positions) <= max(1, 0.01 * n)
    intr = stored["intrinsic"]
    ranks = {(r.date_of_recording, r.neuron_number): (r.rank, r.percent_rank) for r in jobs.firing_rate_rank_within_layer(spark, folder).collect()}
    sub = intr[intr["max_firing_hz"].notna()]
    for layer, g in sub.groupby(sub["layer"].map(_key)):
        vals = list(g["max_firing_hz"])
        n = len(vals)
        for d, k, v in zip(g["date_of_recording"], g["neuron_number"], vals):
            rank = 1 + sum(1 for w in vals if w < v)
            assert ranks[(d, int(k))][0] == rank
            assert ranks[(d, int(k))][1] == pytest.approx((rank - 1) / (n - 1) if n > 1 else 0.0)


def test_top_psp_amplitude(spark, folder, stored):
    pot = stored["potentials"]
    amp = "psps_coupled_to_standard_amplitude_mv"
    sub = pot[pot[amp].notna()]
    got = {}
    for r in jobs.top_psp_amplitude_neurons(spark, folder).collect():
        got.setdefault(_key(r.layer), []).append((r.rank, r.date_of_recording, r.neuron_number))
    for layer, g in sub.groupby(sub["layer"].map(_key)):
        ordered = sorted(zip(g[amp], g["date_of_recording"], g["neuron_number"]), key=lambda t: (-t[0], t[1], t[2]))[:10]
        assert sorted(got[layer]) == [(i + 1, d, int(n)) for i, (_, d, n) in enumerate(ordered)]


def test_share_rounding_and_profile(spark, folder, stored):
    cur = stored["currents"]
    got = {(_key(r.layer), _key(r.firing_modulation)): (r.neurons, r.share) for r in jobs.modulation_counts_by_layer(spark, folder).collect()}
    layer_totals = cur["layer"].map(_key).value_counts()
    pairs = pd.Series(list(zip(cur["layer"].map(_key), cur["firing_modulation"].map(_key)))).value_counts()
    for (layer, label), n in pairs.items():
        share = (Decimal(int(n)) / Decimal(int(layer_totals[layer]))).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
        assert got[(layer, label)] == (n, share)
    prof = {(r.date_of_recording, r.neuron_number): r for r in jobs.neuron_profile(spark, folder).collect()}
    for d, n, layer, label in zip(cur["date_of_recording"], cur["neuron_number"], cur["layer"], cur["firing_modulation"]):
        row = prof[(d, int(n))]
        assert row.firing_modulation == label
        if layer is not None:
            assert row.layer == layer


def test_layer_difference_and_correlations(spark, folder, stored):
    intr = stored["intrinsic"]
    t = {r.measure: r for r in jobs.layer_difference_test(spark, folder).collect()}
    m = "input_resistance_mohm"
    deep = intr.loc[(intr["layer"] == "deep") & intr[m].notna(), m].astype(float)
    sup = intr.loc[(intr["layer"] == "superficial") & intr[m].notna(), m].astype(float)
    se2 = deep.var() / len(deep) + sup.var() / len(sup)
    assert t[m].n_deep == len(deep) and t[m].n_superficial == len(sup)
    assert t[m].t == pytest.approx((deep.mean() - sup.mean()) / math.sqrt(se2), rel=1e-9)
    r = {(x.measure_a, x.measure_b): x for x in jobs.measure_correlations(spark, folder).collect()}
    assert len(r) == 28
    a, b = "input_resistance_mohm", "sag_amplitude_mv"
    both = intr[intr[a].notna() & intr[b].notna()]
    assert r[(a, b)].n == len(both)
    assert r[(a, b)].r == pytest.approx(both[a].astype(float).corr(both[b].astype(float)), rel=1e-9)


def test_outliers_follow_three_sigma(spark, folder, stored):
    intr = stored["intrinsic"]
    v = "input_resistance_mohm"
    sub = intr[intr[v].notna()]
    want = set()
    for _, g in sub.groupby(sub["layer"].map(_key)):
        x = g[v].astype(float)
        if len(x) < 2 or x.std() == 0:
            continue
        z = (x - x.mean()) / x.std()
        want |= {(d, int(n)) for d, n, zz in zip(g["date_of_recording"], g["neuron_number"], z) if abs(zz) > 3}
    got = {(r.date_of_recording, r.neuron_number) for r in jobs.outlier_neurons(spark, folder).collect()}
    assert got == want
