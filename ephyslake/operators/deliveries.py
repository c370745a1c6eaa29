"""Decide which deliveries a load accepts.

Deliveries are taken in order of received_at, then workbook. One is rejected
whole when a row breaks a rule, when it holds a neuron key in two distinct
rows, or when a key it holds was stored by a delivery accepted before it.

Taken literally that is a loop over deliveries. Here it is computed as the
lexicographically first independent set of the "shares a key" relation, in
rounds of distributed joins and aggregations:

* deliveries that break a row rule or repeat a key are rejected up front;
* of the rest, a delivery sharing no key with another is accepted at once;
* the remaining, conflicting deliveries are settled in rounds. In a round, a
  delivery is accepted when it is the earliest still-possible holder of every
  key it has, and rejected when another holder of one of its keys is
  accepted. The earliest undecided delivery is always settled, and in
  practice a round settles a whole chain level (first delivery, then its
  resubmissions).

The rounds never pair up deliveries: per key they keep only the earliest
live holder, so a key held by many deliveries costs no more than its rows.
Rows are shuffled once, by key and with little more than it. That finds the
keys that deliveries share; all others are summed up at once, so that every
later step handles shared keys and deliveries only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ephyslake.functions.cells import KEY_REPEATED, KEY_STORED, ROW_RULES, present

DELIVERY = ["workbook", "received_at"]
KEY = ["key_date", "key_neuron"]
PLACE = [*KEY, "part"]
UNDECIDED, ACCEPTED, REJECTED = 0, 1, 2


#: How many deliveries are sent to every task that looks for their rows.
MOST_SENT = 200_000


def join_deliveries(rows: DataFrame, deliveries: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with deliveries, which should be checkpointed.

    Unless there are very many, the deliveries go to the rows: shuffled, the rows of a large workbook would all meet in one task.
    """
    few = deliveries.count() <= MOST_SENT
    return rows.join(F.broadcast(deliveries) if few else deliveries, DELIVERY, how)


def row_flags(typed: DataFrame) -> DataFrame:
    """What checked_rows gives, for rows that are typed already."""
    return typed.select(*DELIVERY, "sheet_row", *KEY, *[F.array_contains(F.col("rules.rule"), F.lit(name)).alias(f"has_{name}") for name in ROW_RULES])


def _complete() -> F.Column:
    return F.col("key_date").isNotNull() & F.col("key_neuron").isNotNull()


def delivery_keys(checked: DataFrame) -> DataFrame:
    """One row per (delivery, key) with the number of distinct rows holding it, dealt out by key.

    Copies of a row are dropped here, where a row is only its identity, its key and its flags. Rows without
    a whole key have no conflicts; their part, a number from the sheet row, spreads them over the tasks.
    """
    part = F.when(~_complete(), F.pmod("sheet_row", F.lit(1000))).cast("int").alias("part")
    flags = [f"has_{name}" for name in ROW_RULES]
    rows = checked.select(*DELIVERY, "sheet_row", *KEY, part, *flags).repartition(*PLACE).dropDuplicates([*DELIVERY, "sheet_row", *PLACE])
    return rows.groupBy(*DELIVERY, *PLACE).agg(
        F.count(F.lit(1)).alias("key_rows"), F.count(F.when(reduce(or_, map(F.col, flags)), 1)).alias("key_bad_rows"), *[F.max(flag).alias(flag) for flag in flags]
    )


def delivery_sums(keys: DataFrame) -> DataFrame:
    """Per delivery, rows, bad_rows, repeated_keys and which row rules occur, apart for each key that it shares with others.

    Keys of one delivery only, nearly all as a rule, are summed up in a row without a key.
    """
    holders = keys.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy(*PLACE)))
    shared = _complete() & (F.col("holders") >= 2)
    return holders.groupBy(*DELIVERY, *[F.when(shared, F.col(k)).alias(k) for k in KEY]).agg(
        F.sum("key_rows").alias("rows"),
        F.sum("key_bad_rows").alias("bad_rows"),
        F.count(F.when(_complete() & (F.col("key_rows") >= 2), 1)).alias("repeated_keys"),
        *[F.max(f"has_{name}").alias(f"has_{name}") for name in ROW_RULES],
    )


def delivery_facts(sums: DataFrame) -> DataFrame:
    """Per delivery: rows, bad_rows, repeated_keys and which row rules occur."""
    return sums.groupBy(*DELIVERY).agg(
        *[F.sum(c).alias(c) for c in ("rows", "bad_rows", "repeated_keys")], *[F.max(f"has_{name}").alias(f"has_{name}") for name in ROW_RULES]
    )


def _order(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}received_at").alias("received_at"), F.col(f"{prefix}workbook").alias("workbook"))


def settle_conflicts(incidence: DataFrame) -> DataFrame:
    """Settle deliveries that share keys, first arrival winning.

    incidence holds (workbook, received_at, key_date, key_neuron) for
    candidate deliveries, restricted to keys with two or more holders.
    Every round settles at least the first undecided delivery, so the rounds end.
    Returns (workbook, received_at, state) for every delivery in incidence.
    """
    inc = incidence.select(*DELIVERY, *KEY).checkpoint()
    status = inc.select(*DELIVERY).distinct().withColumn("state", F.lit(UNDECIDED)).checkpoint()
    while not status.filter(F.col("state") == UNDECIDED).isEmpty():
        alive = inc.join(status.filter(F.col("state") != REJECTED), DELIVERY)
        # Per key, so that a key with many holders is summed up before it meets them again.
        holders = alive.groupBy(*KEY).agg(F.min(_order()).alias("first"), F.max((F.col("state") == ACCEPTED).cast("int")).alias("taken"))
        verdict = alive.filter(F.col("state") == UNDECIDED).join(holders, KEY).groupBy(*DELIVERY).agg(
            F.min((F.col("first") == _order()).cast("int")).alias("first_everywhere"), F.max("taken").alias("blocked")
        )
        update = verdict.select(
            *DELIVERY,
            F.when(F.col("blocked") == 1, F.lit(REJECTED))
            .when(F.col("first_everywhere") == 1, F.lit(ACCEPTED))
            .alias("new_state"),
        ).filter(F.col("new_state").isNotNull())
        status = (
            status.join(update, DELIVERY, "left")
            .select(*DELIVERY, F.coalesce("new_state", "state").alias("state"))
            .checkpoint()
        )
    return status


def accepted_keys(stored: DataFrame) -> DataFrame:
    """What delivery_keys gives for the rows of a stored table: their deliveries hold each key once and break no rule."""
    return stored.select(
        F.col("source_workbook").alias("workbook"),
        F.col("source_received_at").alias("received_at"),
        F.col("date_of_recording").alias("key_date"),
        F.col("neuron_number").cast("bigint").alias("key_neuron"),
        F.lit(None).cast("int").alias("part"),
        F.lit(1).cast("bigint").alias("key_rows"),
        F.lit(0).cast("bigint").alias("key_bad_rows"),
        *[F.lit(False).alias(f"has_{name}") for name in ROW_RULES],
    )


def decide(typed: DataFrame, stored_keys: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Accept or reject every delivery of a typed sheet table, see decide_keys."""
    return decide_keys(delivery_keys(row_flags(typed)), stored_keys)


def decide_keys(keys: DataFrame, stored_keys: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Accept or reject every delivery, given its keys as delivery_keys has them.

    stored_keys optionally finds which of some (key_date, key_neuron) were stored before. Whenever
    their deliveries were received, these keys are taken for all deliveries here.

    Returns one row per delivery: workbook, received_at, rows, bad_rows,
    repeated_keys, stored_keys, status ('accepted' or 'rejected'), rules (the
    sorted names of every rule it breaks) and first_rule.
    """
    before = None
    if stored_keys:
        keys = keys.checkpoint()
        whole = keys.filter(_complete()).select(*DELIVERY, *KEY)
        before = whole.join(stored_keys(whole.select(*KEY)), KEY, "left_semi").checkpoint()
    sums = delivery_sums(keys).checkpoint()
    facts = delivery_facts(sums)
    complete = sums.filter(_complete()).select(*DELIVERY, *KEY)
    good = facts.filter((F.col("bad_rows") == 0) & (F.col("repeated_keys") == 0)).select(*DELIVERY)
    if before is not None:
        good = good.join(before.select(*DELIVERY).distinct(), DELIVERY, "left_anti")
    held = complete.join(good, DELIVERY, "left_semi").select(*DELIVERY, *KEY)
    shared = held.groupBy(*KEY).agg(F.count(F.lit(1)).alias("holders")).filter("holders >= 2")
    settled = settle_conflicts(held.join(shared, KEY))
    accepted = good.join(settled.filter(F.col("state") != ACCEPTED), DELIVERY, "left_anti").withColumn("accepted", F.lit(True)).checkpoint()
    holders = complete.join(accepted, DELIVERY).select(*KEY, _order().alias("holder"))
    late = complete.join(holders, KEY).filter(F.col("holder") < _order()).select(*DELIVERY, *KEY)
    taken = late if before is None else late.unionByName(before.select(*DELIVERY, *KEY))
    stored = taken.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("stored_keys"))
    out = (
        facts.join(accepted, DELIVERY, "left")
        .join(stored, DELIVERY, "left")
        .withColumn("stored_keys", F.coalesce("stored_keys", F.lit(0)).cast("bigint"))
        .withColumn("status", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")))
    )
    named = [
        (F.col("repeated_keys") > 0, F.lit(KEY_REPEATED)),
        (F.col("stored_keys") > 0, F.lit(KEY_STORED)),
        *[(F.col(f"has_{name}"), F.lit(name)) for name in ROW_RULES],
    ]
    out = out.withColumn("rules", present(named, "array<string>"))
    return out.select(
        "workbook",
        "received_at",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("bad_rows").cast("bigint").alias("bad_rows"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        "stored_keys",
        "status",
        "rules",
        F.get(F.col("rules"), 0).alias("first_rule"),
    )
