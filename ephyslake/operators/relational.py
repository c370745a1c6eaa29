"""Relational building blocks of the analyses: projection, filters, the neuron join, ordering.

Each is a single DataFrame call, kept here so that analyses read as a chain
of named steps and the optimizer still sees one declarative plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEURON_KEY = ["date_of_recording", "neuron_number"]


def project(df: DataFrame, columns: list[str | Column] | dict[str, str]) -> DataFrame:
    """Select columns in order; a dict maps output names to (possibly table-qualified) inputs."""
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(out) for out, src in columns.items()])
    return df.select(*columns)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column has a value."""
    return df.where(F.col(column).isNotNull())


def filter_compare(df: DataFrame, equal: dict | None = None, not_equal: dict | None = None) -> DataFrame:
    """Rows where every `equal` column equals its literal and every `not_equal` column differs; NULL never passes."""
    cond = F.lit(True)
    for c, v in (equal or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (not_equal or {}).items():
        cond = cond & (F.col(c) != F.lit(v))
    return df.where(F.coalesce(cond, F.lit(False)))


def join_on_neuron(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on (date_of_recording, neuron_number); project each side first to avoid clashing columns."""
    return left.join(right, NEURON_KEY, how)


def sort_by_date(df: DataFrame) -> DataFrame:
    """Ascending by recording date (nulls last), ties broken by neuron number."""
    return df.orderBy(F.asc_nulls_last("date_of_recording"), F.asc_nulls_last("neuron_number"))


def cluster_by_date(df: DataFrame) -> DataFrame:
    """Range-partition and sort by recording date, the layout the stored tables are written in."""
    return df.repartitionByRange("date_of_recording", "neuron_number").sortWithinPartitions(*NEURON_KEY)
