"""Merge deliveries so each neuron holds its latest valid values.

Per row: a row that breaks a rule is skipped, and a key held by two distinct
rows of one delivery is skipped in that delivery. Of what remains, the row
of the latest delivery (received_at, then workbook, the larger winning) is
kept. max_by is an ordinary partial aggregate, so merging needs one shuffle
by neuron key and no sort; and since it is a maximum, merging deliveries in
any order or in several runs gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephyslake.functions.cells import KEY_REPEATED

DELIVERY = ["workbook", "received_at"]
KEY = ["key_date", "key_neuron"]


def _repeated(typed: DataFrame) -> DataFrame:
    complete = F.col("key_date").isNotNull() & F.col("key_neuron").isNotNull()
    return (
        typed.filter(complete)
        .groupBy(*DELIVERY, *KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .select(*DELIVERY, *KEY)
    )


def mergeable_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that may take part in a merge."""
    ok = typed.filter(F.size("rules") == 0)
    return ok.join(_repeated(typed), DELIVERY + KEY, "left_anti")


def skipped_rows(typed: DataFrame) -> DataFrame:
    """Typed rows left out of a merge, with every rule they broke."""
    rep = _repeated(typed).withColumn("_rep", F.lit(True))
    marked = typed.join(rep, DELIVERY + KEY, "left")
    rules = F.when(
        F.col("_rep"),
        F.array_union(F.col("rules"), F.array(F.struct(F.lit("neuron_number").alias("column_name"), F.lit(KEY_REPEATED).alias("rule")))),
    ).otherwise(F.col("rules"))
    return marked.withColumn("rules", rules).filter(F.size("rules") > 0).drop("_rep")


def latest_per_key(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per neuron key: the values from the latest delivery."""
    order = F.struct("received_at", "workbook")
    payload = F.struct(*[F.col(c) for c in columns], "workbook", "received_at")
    latest = rows.groupBy("date_of_recording", "neuron_number").agg(F.max_by(payload, order).alias("r"))
    return latest.select("r.*")
