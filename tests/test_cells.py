"""Cell typing and row rules on hand-made cells."""

import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ephyslake.functions.cells import firing_modulation, typed_cell, typed_columns
from ephyslake.operators.cleaning import checked_rows, typed_rows
from ephyslake.operators.deliveries import row_flags
from ephyslake.sources.raw import read_raw
from ephyslake.specs import ALL_SPECS, DELIVERY_COLUMNS, Column


def _type(spark, col, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))
    value, rule = typed_cell(col, F.col("x"), dtype)
    return [(r[0], r[1]) for r in df.select(value, rule).collect()]


def test_measures_round_half_away_from_zero(spark):
    col = Column("m", "decimal", 6, 3)
    out = _type(spark, col, [1.0005, -1.0005, -50.0015, 2.675, 999.9995, math.inf, -math.inf, math.nan, None, 1e30], T.DoubleType())
    values = [None if v is None else str(v) for v, _ in out]
    rules = [r for _, r in out]
    assert values[:4] == ["1.001", "-1.001", "-50.002", "2.675"]
    assert rules[:4] == [None] * 4
    assert (values[4], rules[4]) == (None, "out_of_range")
    assert rules[5:7] == ["not_finite", "not_finite"]
    assert out[7] == (None, None) and out[8] == (None, None)
    assert rules[9] == "out_of_range"


def test_required_blank_and_smallint_range(spark):
    col = Column("neuron_number", "smallint", required=True)
    out = _type(spark, col, [3.0, 2.5, 7.5, 32767.4, 32767.5, -32768.0, math.nan, None], T.DoubleType())
    assert [v for v, _ in out[:4]] == [3, 3, 8, 32767]
    assert out[4] == (None, "out_of_range")
    assert out[5] == (-32768, None)
    assert out[6] == (None, "required_blank") and out[7] == (None, "required_blank")


def test_flags_fit_one_digit(spark):
    col = Column("increased_firing", "decimal", 1, 0)
    out = _type(spark, col, [1.0, 2.0, -9.0, 9.4, 9.5, 12.0], T.DoubleType())
    assert [None if v is None else int(v) for v, _ in out] == [1, 2, -9, 9, None, None]
    assert [r for _, r in out] == [None, None, None, None, "out_of_range", "out_of_range"]


def test_text_limits_cut_only_trailing_spaces(spark):
    col = Column("spines", "text", max_length=3)
    out = _type(spark, col, ["yes", "yes  ", " yes", "many", "NaN", None, "no"], T.StringType())
    assert out == [("yes", None), ("yes", None), (None, "too_long"), (None, "too_long"), (None, None), (None, None), ("no", None)]


def test_firing_label_needs_both_flags(spark):
    rows = [(1, 0), (0, 1), (0, 0), (1, 1), (2, 0), (1, None), (None, None)]
    df = spark.createDataFrame(rows, "increased_firing int, decreased_firing int")
    labels = [r[0] for r in df.select(firing_modulation()).collect()]
    assert labels == ["increase", "decrease", "no_change", "increase_&_decrease", None, None, None]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("spec", ALL_SPECS, ids=lambda s: s.raw_name)
def test_checks_agree_with_typed_cells(spark, data_root, scale, spec):
    raw = read_raw(spark, os.path.join(data_root, scale), spec)
    # Numbers around the ends of each declared range, made up for the test.
    ends = [999.9994, 999.9995, 999.99949999999, -999.9995, -999.9994999, 9.5, 9.4999999, -9.5, 32767.5, 32767.49, -32768.5, -32768.4999, 1e300, float("inf"), float("-inf"), float("nan"), None]
    first = raw.limit(1).withColumn("end", F.explode(F.array(*map(F.lit, ends))))
    doubles = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "double"]
    edges = first.select("workbook", F.lit(-1).alias("sheet_row"), "received_at", *[F.col("end").alias(c) if c in doubles else F.col(c) for c in raw.columns if c not in DELIVERY_COLUMNS])
    rows = raw.unionByName(edges)
    checked = checked_rows(rows, spec)
    typed = row_flags(typed_rows(rows, spec, dedupe=False)).select(*checked.columns)
    assert checked.exceptAll(typed).isEmpty() and typed.exceptAll(checked).isEmpty()
    named = rows.select(*DELIVERY_COLUMNS, typed_columns(spec, rows.schema)[1].alias("rules"))
    typed = typed_rows(rows, spec, dedupe=False).select(*named.columns)
    assert named.exceptAll(typed).isEmpty() and typed.exceptAll(named).isEmpty()
