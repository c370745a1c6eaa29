"""The core analyses on a small hand-made set of stored neurons.

Rows are made up for the test; expected results were worked out by hand from
the query definitions (ties, null groups, single values, unmatched neurons).
"""

import datetime as dt
from decimal import Decimal

import pytest

from ephyslake.plans import analyses as A


def D(x):
    return None if x is None else Decimal(x)


def day(d):
    return dt.date(2021, 1, d)


@pytest.fixture(scope="module")
def tables(spark):
    currents = [
        (4, 1, "deep", "10.000", "-50.001", 1, 0),
        (4, 2, "deep", "12.000", "-50.002", 1, 0),
        (5, 1, "superficial", "20.000", "-60.000", 0, 1),
        (5, 2, "superficial", None, "-64.000", 0, 0),
        (6, 1, "superficial", "24.000", "-62.000", 1, 1),
        (6, 2, None, None, None, 1, None),
        (7, 1, "deep", "14.000", None, 2, 0),
    ]
    labels = {(1, 0): "increase", (0, 1): "decrease", (0, 0): "no_change", (1, 1): "increase_&_decrease"}
    c = spark.createDataFrame(
        [
            (day(d), n, 1, layer, D(p), D(r), D(str(i)) if i is not None else None, D(str(j)) if j is not None else None, None, labels.get((i, j)))
            for d, n, layer, p, r, i, j in currents
        ],
        "date_of_recording date, neuron_number smallint, slice_number smallint, layer string, psc_peaktime_ms decimal(6,3), "
        "reversal_potential_at_peaktime_mv decimal(6,3), increased_firing decimal(1,0), decreased_firing decimal(1,0), "
        "further_comments string, firing_modulation string",
    )
    potentials = [(4, 1, "deep", "1.000"), (4, 2, "deep", "1.000"), (5, 1, "superficial", None), (6, 1, "superficial", "2.500"), (7, 1, "deep", "1.000"), (8, 1, "deep", "1.001")]
    p = spark.createDataFrame(
        [(day(d), n, layer, D(a)) for d, n, layer, a in potentials],
        "date_of_recording date, neuron_number smallint, layer string, psps_coupled_to_standard_amplitude_mv decimal(6,3)",
    )
    intrinsic = [(4, 1, "deep", "100.000"), (4, 2, "deep", "999.999"), (5, 1, "superficial", "80.500")]
    i = spark.createDataFrame(
        [(day(d), n, layer, D(v)) for d, n, layer, v in intrinsic],
        "date_of_recording date, neuron_number smallint, layer string, input_resistance_mohm decimal(6,3)",
    )
    histology = [(5, 1, "2"), (5, 2, "2"), (6, 1, "3"), (6, 2, None), (9, 1, "3")]
    h = spark.createDataFrame(
        [(day(d), n, D(s)) for d, n, s in histology], "date_of_recording date, neuron_number smallint, superficial_layer decimal(1,0)"
    )
    return {"currents": c, "potentials": p, "intrinsic": i, "histology": h}


def rows(df):
    return sorted((tuple(None if v is None else str(v) for v in r) for r in df.collect()), key=lambda t: tuple("" if v is None else v for v in t))


def expect(*items):
    return sorted((tuple(None if v == "NULL" else v for v in s.split(",")) for s in items), key=lambda t: tuple("" if v is None else v for v in t))


def test_psp_amplitude_by_layer(tables):
    assert rows(A.psp_amplitude_by_layer(tables["potentials"])) == expect("deep,1.000,0.001", "superficial,2.500,NULL")


def test_input_resistance_by_layer(tables):
    assert rows(A.input_resistance_by_layer(tables["intrinsic"])) == expect("deep,550.000,636.395", "superficial,80.500,NULL")


def test_reversal_by_layer(tables):
    assert rows(A.reversal_by_layer(tables["currents"])) == expect("deep,-50.002,0.001", "superficial,-62.000,2.000", "NULL,NULL,NULL")


def test_reversal_by_modulation_and_layer(tables):
    assert rows(A.reversal_by_modulation_and_layer(tables["currents"])) == expect(
        "increase,deep,-50.002,0.001", "decrease,superficial,-60.000,NULL", "no_change,superficial,-64.000,NULL", "increase_&_decrease,superficial,-62.000,NULL"
    )


def test_peaktime_by_layer(tables):
    assert rows(A.peaktime_by_layer(tables["currents"])) == expect("deep,12.000,2.000", "superficial,22.000,2.828")


def test_response_by_modulation(tables):
    assert rows(A.response_by_modulation(tables["currents"], tables["potentials"])) == expect(
        "increase,-50.002,1.000", "decrease,-60.000,NULL", "increase_&_decrease,-62.000,2.500"
    )


def test_neuron_response_table_order(tables):
    got = [tuple(None if v is None else str(v) for v in r) for r in A.neuron_response_table(tables["currents"], tables["potentials"]).collect()]
    assert got == [
        ("2021-01-04", "1", "deep", "increase", "-50.001", "1.000"),
        ("2021-01-04", "2", "deep", "increase", "-50.002", "1.000"),
        ("2021-01-05", "1", "superficial", "decrease", "-60.000", None),
    ]


def test_reversal_by_sublayer(tables):
    assert rows(A.reversal_by_sublayer(tables["histology"], tables["currents"])) == expect("2,-62.000,2.828", "3,-62.000,NULL")


def test_firing_categories(tables):
    assert [r[0] for r in A.firing_categories(tables["currents"]).collect()] == ["decrease", "increase", "no_change"]


def test_scatter_series(tables):
    got = rows(A.scatter_series(tables["currents"], tables["potentials"]))
    assert got == expect("2021-01-04,1,-50.001,1.000,increase,1", "2021-01-04,2,-50.002,1.000,increase,1")
