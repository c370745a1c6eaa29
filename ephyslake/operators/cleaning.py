"""Distinct raw rows and their typed, rule-checked form."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephyslake.functions.cells import ROW_RULES, broken_rules, firing_modulation, is_blank, key_date, key_neuron, typed_columns, typed_frame
from ephyslake.specs import DELIVERY_COLUMNS, TableSpec

ROW_IDENTITY = list(DELIVERY_COLUMNS)


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One copy of each raw row.

    Rows of one delivery that share a sheet row are copies of each other, so
    the three delivery columns identify a row; hashing on them spreads even a
    very large workbook evenly over the shuffle.
    """
    return raw.dropDuplicates(ROW_IDENTITY)


def sheet_fields(raw: DataFrame) -> list[str]:
    return [f for f in raw.columns if f not in DELIVERY_COLUMNS]


def typed_rows(raw: DataFrame, spec: TableSpec, dedupe: bool = True) -> DataFrame:
    """Typed sheet columns plus the cells' broken rules, one row per distinct raw row.

    Output columns: workbook, received_at, sheet_row, key_date, key_neuron
    (the neuron key as rounded from the raw cell), the declared columns,
    firing_modulation when the table derives it, and rules, an array of
    (column_name, rule) structs. Nothing is rejected here.
    """
    rows = distinct_rows(raw) if dedupe else raw
    fields = sheet_fields(rows)
    keyed = rows.withColumn("key_date", key_date(F.col(f"`{fields[0]}`"))).withColumn(
        "key_neuron", key_neuron(F.col(f"`{fields[1]}`"), rows.schema[fields[1]].dataType)
    )
    out = typed_frame(keyed, spec, ["workbook", "received_at", "sheet_row", "key_date", "key_neuron"])
    if spec.derives_firing_label:
        out = out.withColumn("firing_modulation", firing_modulation())
    return out


def checked_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Each raw row's identity, its neuron key and, as has_RULE, which row rules its cells break.

    The keys and rules are those of typed_rows, found without typing every cell.
    """
    fields = sheet_fields(raw)
    if len(fields) != len(spec.columns):
        raise ValueError(f"{spec.raw_name}: sheet has {len(fields)} columns, the layout declares {len(spec.columns)}")
    cells = [broken_rules(col, F.col(f"`{f}`"), raw.schema[f].dataType) for col, f in zip(spec.columns, fields)]
    return raw.select(
        *ROW_IDENTITY,
        key_date(F.col(f"`{fields[0]}`")).alias("key_date"),
        key_neuron(F.col(f"`{fields[1]}`"), raw.schema[fields[1]].dataType).alias("key_neuron"),
        *[reduce(or_, [cell[rule] for cell in cells if rule in cell], F.lit(False)).alias(f"has_{rule}") for rule in ROW_RULES],
    )


def rule_rows(typed: DataFrame, table_name: str) -> DataFrame:
    """One row per broken (row, column, rule) of typed rows."""
    return typed.select(
        F.lit(table_name).alias("table_name"),
        "workbook",
        "received_at",
        "sheet_row",
        F.explode("rules").alias("r"),
    ).select("table_name", "workbook", "received_at", "sheet_row", "r.column_name", "r.rule")


def bind_by_position(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Name the sheet columns by the declared layout, position by position; a wrong count fails."""
    fields = sheet_fields(raw)
    if len(fields) != len(spec.columns):
        raise ValueError(f"{spec.raw_name}: sheet has {len(fields)} columns, the layout declares {len(spec.columns)}")
    return raw.select(*DELIVERY_COLUMNS, *[F.col(f"`{f}`").alias(c.name) for f, c in zip(fields, spec.columns)])


def nan_to_null(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Blank cells to NULL: numeric NaN and the exact text 'NaN', in every column not excluded."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(c if f.name in exclude else F.when(~is_blank(c, f.dataType), c).alias(f.name))
    return df.select(*cols)


def coerce_types(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared types for every sheet column (unstorable cells become NULL), plus the delivery columns."""
    values, _ = typed_columns(spec, raw.schema)
    return raw.select(*DELIVERY_COLUMNS, *values)


def derive_firing_modulation(df: DataFrame) -> DataFrame:
    """Add the firing label derived from the two typed flags."""
    return df.withColumn("firing_modulation", firing_modulation())

