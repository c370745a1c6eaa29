"""Exact rounding of means and sample deviations against Python decimals."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ephyslake.operators.summary import summary


def _expected(values):
    xs = [Decimal(v) for v in values if v is not None]
    q = Decimal("0.001")
    if not xs:
        return None, None
    n = len(xs)
    mean = (sum(xs) / n).quantize(q, rounding=ROUND_HALF_UP)
    if n < 2:
        return mean, None
    m = sum(xs) / n
    var = sum((x - m) ** 2 for x in xs) / (n - 1)
    std = var.sqrt(context=__import__("decimal").Context(prec=60)).quantize(q, rounding=ROUND_HALF_UP)
    return mean, std


def _run(spark, groups):
    rows = [(g, None if v is None else Decimal(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, x decimal(6,3)")
    out = summary(df, ["g"], [("x", {"mean": "mean", "std": "std"})]).collect()
    return {r["g"]: (r["mean"], r["std"]) for r in out}


def test_ties_round_away_from_zero(spark):
    groups = {
        "a": ["1.000", "1.000", "1.000", "1.001"],
        "b": ["-50.001", "-50.002"],
        "c": ["0.001"] * 3 + ["0.000"] * 4,
        "d": ["2.500"],
        "e": [None, None],
        "f": ["999.999", "-999.999", "999.999"],
    }
    got = _run(spark, groups)
    for g, vs in groups.items():
        assert got[g] == _expected(vs), g
    assert str(got["a"][1]) == "0.001"
    assert str(got["b"][0]) == "-50.002"


values = st.integers(min_value=-999_999, max_value=999_999).map(lambda i: str(Decimal(i).scaleb(-3)))


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.sampled_from(["x", "y", "z"]), st.lists(st.one_of(values, st.none()), min_size=1, max_size=12), min_size=1))
def test_matches_decimal_arithmetic(spark, groups):
    got = _run(spark, groups)
    for g, vs in groups.items():
        assert got[g] == _expected(vs)
