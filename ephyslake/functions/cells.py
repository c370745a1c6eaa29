"""Turn raw workbook cells into typed values, and name the rule a cell breaks.

Blanks are null, NaN or the text 'NaN'. Numbers round half away from zero
from their shortest decimal form: Spark's cast from double to decimal goes
through that form and rounds half up, so a single try_cast both rounds and
detects values that do not fit. Text keeps its case and inner spaces; only
trailing spaces beyond the declared length are cut.

Everything here is a plain Column expression, so typing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column as SparkColumn
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ephyslake.specs import Column, TableSpec

# Names of the row rules, in alphabetical order.
NOT_FINITE = "not_finite"
OUT_OF_RANGE = "out_of_range"
REQUIRED_BLANK = "required_blank"
TOO_LONG = "too_long"
ROW_RULES = (NOT_FINITE, OUT_OF_RANGE, REQUIRED_BLANK, TOO_LONG)
# Names of the delivery rules.
KEY_REPEATED = "key_repeated"
KEY_STORED = "key_stored"

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
RULE_TYPE = "array<struct<column_name:string,rule:string>>"


#: A number as typed into a text cell.
NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def present(items: list[tuple[SparkColumn, SparkColumn]], element_type: str) -> SparkColumn:
    """Array of the values whose condition holds, in order.

    Built with concat of one-element arrays rather than a lambda filter, so
    the expression stays inside whole-stage code generation.
    """
    empty = F.array().cast(element_type)
    return F.concat(*[F.when(cond, F.array(value)).otherwise(empty) for cond, value in items])


def _numeric(c: SparkColumn, dtype: T.DataType) -> SparkColumn:
    """A raw cell as a double; text cells are parsed, other text than a plain number is null."""
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(NUMBER), c.try_cast("double"))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.cast("double")
    return c.cast("double")


def is_blank(c: SparkColumn, dtype: T.DataType) -> SparkColumn:
    """True for null, NaN and the text 'NaN'; never null itself."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit("NaN"))
    return c.isNull()


def typed_cell(col: Column, c: SparkColumn, dtype: T.DataType) -> tuple[SparkColumn, SparkColumn]:
    """Return (typed value, rule broken or null) for one cell.

    The typed value is null for blanks and for cells that cannot be stored.
    """
    blank = is_blank(c, dtype)
    required_rule = F.lit(REQUIRED_BLANK) if col.required else F.lit(None).cast("string")
    if col.kind == "date":
        value = F.when(~blank, F.to_date(c))
        return value, F.when(blank, required_rule)
    if col.kind == "boolean":
        value = F.when(~blank, c.cast("boolean"))
        return value, F.when(blank, required_rule)
    if col.kind == "text":
        text = F.when(~blank, c.cast("string"))
        if col.max_length is None:
            return text, F.when(blank, required_rule)
        n = col.max_length
        value = F.when(F.length(text) <= n, text).when(F.length(F.rtrim(text)) <= n, F.substring(text, 1, n))
        rule = F.when(blank, required_rule).when(value.isNull(), F.lit(TOO_LONG))
        return value, rule
    x = _numeric(c, dtype)
    infinite = x.isin(float("inf"), float("-inf"))
    if col.kind == "smallint":
        whole = x.try_cast("decimal(5,0)")
        value = F.when(whole.between(SMALLINT_MIN, SMALLINT_MAX), whole.cast("smallint"))
    elif col.kind == "decimal":
        value = x.try_cast(f"decimal({col.precision},{col.scale})")
    else:
        raise ValueError(f"unknown column kind {col.kind}")
    value = F.when(~blank, value)
    rule = (
        F.when(blank, required_rule)
        .when(infinite, F.lit(NOT_FINITE))
        .when(value.isNull(), F.lit(OUT_OF_RANGE))
    )
    return value, rule


def broken_rules(col: Column, c: SparkColumn, dtype: T.DataType) -> dict[str, SparkColumn]:
    """For each rule that a cell can break, whether it does; at most one holds, the one that typed_cell names.

    Rounding half away from zero leaves a number in range as long as it stays within half a step beyond
    the largest value, so comparing does where typed_cell casts each cell to its declared type.
    """
    blank = is_blank(c, dtype)
    broken = {REQUIRED_BLANK: blank} if col.required else {}
    if col.kind == "text" and col.max_length is not None:
        broken[TOO_LONG] = ~blank & (F.length(F.rtrim(c.cast("string"))) > col.max_length)
    if col.kind in ("smallint", "decimal"):
        x = _numeric(c, dtype)
        least, most = SMALLINT_MIN - 0.5, SMALLINT_MAX + 0.5
        if col.kind == "decimal":
            most = (10**col.precision - 0.5) / 10**col.scale
            least = -most
        infinite = F.coalesce(x.isin(float("inf"), float("-inf")), F.lit(False))
        fits = F.coalesce((x > least) & (x < most), F.lit(False))
        broken |= {NOT_FINITE: infinite, OUT_OF_RANGE: ~(blank | infinite | fits)}
    return broken


def key_neuron(c: SparkColumn, dtype: T.DataType = T.DoubleType()) -> SparkColumn:
    """Neuron number of a raw cell rounded half away from zero to a whole bigint."""
    c = _numeric(c, dtype)
    return F.when(~(c.isNull() | F.isnan(c)), c.try_cast("decimal(38,0)").try_cast("bigint"))


def key_date(c: SparkColumn) -> SparkColumn:
    """Date part of a raw recording timestamp."""
    return F.to_date(c)


def firing_modulation(increased: str = "increased_firing", decreased: str = "decreased_firing") -> SparkColumn:
    """Label of the firing response from the two typed flags; null for any other pair."""
    inc, dec = F.col(increased), F.col(decreased)
    return (
        F.when((inc == 1) & (dec == 0), F.lit("increase"))
        .when((inc == 0) & (dec == 1), F.lit("decrease"))
        .when((inc == 0) & (dec == 0), F.lit("no_change"))
        .when((inc == 1) & (dec == 1), F.lit("increase_&_decrease"))
    )


def typed_columns(spec: TableSpec, schema: T.StructType) -> tuple[list[SparkColumn], SparkColumn]:
    """Typed sheet columns of a raw table, and an array of (column_name, rule) it breaks.

    Sheet cells bind by position: the i-th sheet column of the raw table is
    typed as the i-th declared column, whatever its header says. The rules
    don't need the typed values, so that either can be had without the other.
    """
    fields = [f for f in schema.fields if f.name not in ("workbook", "sheet_row", "received_at")]
    if len(fields) != len(spec.columns):
        raise ValueError(
            f"{spec.raw_name}: sheet has {len(fields)} columns, the layout declares {len(spec.columns)}"
        )
    values, rules = [], []
    for col, f in zip(spec.columns, fields):
        cell = F.col(f"`{f.name}`")
        values.append(typed_cell(col, cell, f.dataType)[0].alias(col.name))
        if broken := broken_rules(col, cell, f.dataType):
            rule = F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in broken.items()])
            rules.append((reduce(or_, broken.values()), F.struct(F.lit(col.name).alias("column_name"), rule.alias("rule"))))
    return values, present(rules, RULE_TYPE)


def typed_frame(df, spec: TableSpec, keep: list[str]):
    """Typed sheet columns and their rules in two projections.

    The first projection computes each cell's typed value and its blank and
    infinity flags once; the second derives the rules from those columns.
    Keeping the steps apart keeps each generated method small enough for
    whole-stage code generation, instead of repeating every cast inside
    every rule.
    """
    skip = {"workbook", "sheet_row", "received_at", *keep}
    fields = [f for f in df.schema.fields if f.name not in skip]
    if len(fields) != len(spec.columns):
        raise ValueError(
            f"{spec.raw_name}: sheet has {len(fields)} columns, the layout declares {len(spec.columns)}"
        )
    first = [F.col(f"`{k}`") for k in keep]
    for i, (col, f) in enumerate(zip(spec.columns, fields)):
        c = F.col(f"`{f.name}`")
        value, _ = typed_cell(col, c, f.dataType)
        first.append(value.alias(col.name))
        first.append(is_blank(c, f.dataType).alias(f"_b{i}"))
        if col.kind in ("smallint", "decimal"):
            first.append(_numeric(c, f.dataType).isin(float("inf"), float("-inf")).alias(f"_i{i}"))
    staged = df.select(*first)
    rules = []
    for i, col in enumerate(spec.columns):
        blank, value = F.col(f"_b{i}"), F.col(col.name)
        required = F.lit(REQUIRED_BLANK) if col.required else F.lit(None).cast("string")
        rule = F.when(blank, required)
        if col.kind in ("smallint", "decimal"):
            rule = rule.when(F.col(f"_i{i}"), F.lit(NOT_FINITE)).when(value.isNull(), F.lit(OUT_OF_RANGE))
        elif col.kind == "text" and col.max_length is not None:
            rule = rule.when(value.isNull(), F.lit(TOO_LONG))
        rules.append((rule.isNotNull(), F.struct(F.lit(col.name).alias("column_name"), rule.alias("rule"))))
    return staged.select(*[F.col(f"`{k}`") for k in keep], *[F.col(c.name) for c in spec.columns], present(rules, RULE_TYPE).alias("rules"))

