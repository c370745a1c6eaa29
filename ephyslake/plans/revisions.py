"""What becomes of a database after its load: values that were corrected since, and labs that withdraw their data.

Both start from the stored and the quarantined rows. The accepted ones, by far the most, are neither typed nor checked again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephyslake.functions.cells import ROW_RULES, present, typed_columns
from ephyslake.operators.cleaning import ROW_IDENTITY, checked_rows
from ephyslake.operators.deliveries import DELIVERY, accepted_keys, decide_keys, delivery_keys, join_deliveries
from ephyslake.plans.load_sql import ALL_TABLES, PREFIX, stored_ctes
from ephyslake.plans.loads import accepted_rows, quarantine_rows
from ephyslake.specs import BY_TABLE, TableSpec
from ephyslake.warehouse import BATCH, YEAR, Warehouse, deliveries_name, quarantine_name

KEY = ["date_of_recording", "neuron_number"]
#: The key as a raw row has it.
PLACE = ["key_date", "key_neuron"]
CHANGE = "array<struct<column_name:string,stored_value:string,latest_value:string>>"


def rejected_rows(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """The quarantined rows as they were delivered."""
    return warehouse.quarantine(spec).drop("row_rules", "delivery_rules")


def latest_places(checked: DataFrame) -> DataFrame:
    """Per neuron key (key_date, key_neuron), where its latest delivered row lies: workbook, received_at and sheet_row.

    Rows that break a rule are left out, and so are keys that a delivery holds twice.
    """
    bad = reduce(or_, [F.col(f"has_{name}") for name in ROW_RULES])
    whole = checked.filter("key_date IS NOT NULL AND key_neuron IS NOT NULL").select(*ROW_IDENTITY, *PLACE, bad.alias("bad")).repartition(*PLACE)
    held = whole.groupBy(*DELIVERY, *PLACE).agg(F.count(F.lit(1)).alias("n"), F.max("bad").alias("bad"), F.max("sheet_row").alias("sheet_row"))
    return held.filter("n = 1 AND NOT bad").groupBy(*PLACE).agg(F.max(F.struct("received_at", "workbook", "sheet_row")).alias("latest")).select(*PLACE, "latest.*")


def outdated_values(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """One row for each stored value that the neuron's latest delivered row has differently.

    Rows that break a rule, and keys that a delivery holds twice, correct nothing. As no two accepted deliveries
    share a key, only rejected ones can hold a later row, so that the quarantine is all there is to search.
    Keys tell which of its rows are later than a stored one; only these have their cells typed.
    """
    values = [name for name in spec.column_names if name not in KEY]
    rejected = rejected_rows(warehouse, spec)
    stored = warehouse.read(spec.table_name).select(
        F.col("date_of_recording").alias("key_date"), F.col("neuron_number").cast("bigint").alias("key_neuron"), F.struct("source_received_at", "source_workbook").alias("source"), F.struct(*spec.column_names).alias("stored")
    )
    later = stored.join(latest_places(checked_rows(rejected, spec)), PLACE).filter(F.struct("received_at", "workbook") > F.col("source"))
    typed, _ = typed_columns(spec, rejected.schema)
    both = rejected.join(later.select("stored", *ROW_IDENTITY), ROW_IDENTITY).select("stored", *DELIVERY, *typed)
    old = lambda name: F.col(f"stored.{name}")
    changes = [
        (~old(name).eqNullSafe(F.col(name)), F.struct(F.lit(name).alias("column_name"), old(name).cast("string").alias("stored_value"), F.col(name).cast("string").alias("latest_value")))
        for name in values
    ]
    rows = both.select(*KEY, F.explode(present(changes, CHANGE)).alias("c"), *DELIVERY)
    return rows.select(F.lit(spec.table_name).alias("table_name"), *KEY, "c.*", *DELIVERY)


def withdraw_workbooks(source: Warehouse, target: Warehouse, spec: TableSpec, raw: DataFrame, start: str) -> None:
    """Write one table of a database to another one, as if workbooks whose path has this start had never been delivered.

    All other deliveries are decided anew, from the keys they hold: one that only a withdrawn delivery had
    shut out is accepted, and may shut out others in turn. ``raw`` is the sheet's raw table. It is only read for
    deliveries that lose their place, as the database doesn't keep how accepted rows were delivered.
    """
    target.create_stored_tables(spec)
    target.create_quarantine_table(spec, raw)
    stored = source.read(spec.table_name).drop(BATCH).filter(~F.col("source_workbook").startswith(start))
    rejected = rejected_rows(source, spec).filter(~F.col("workbook").startswith(start))
    decisions = decide_keys(accepted_keys(stored).unionByName(delivery_keys(checked_rows(rejected, spec)))).checkpoint()
    accepted = decisions.filter(F.col("status") == "accepted").select(*DELIVERY)
    lineage = {"workbook": F.col("source_workbook"), "received_at": F.col("source_received_at")}
    kept = join_deliveries(stored.withColumns(lineage), accepted, "left_semi").select(*stored.columns).unionByName(accepted_rows(rejected, decisions, spec))
    # Both parts lie in the order of their dates already; sorting each task's rows again keeps its files so without moving them.
    target.write_batch(spec.table_name, "0", kept.sortWithinPartitions(YEAR, *KEY), by_year=True)
    held = source.deliveries(spec).filter(F.col("status") == "accepted").select(*DELIVERY)
    displaced = held.join(decisions.filter(F.col("status") == "rejected"), DELIVERY, "left_semi")
    if not displaced.isEmpty():
        rejected = rejected.unionByName(join_deliveries(raw, displaced.select(*DELIVERY), "left_semi"))
    target.write_batch(quarantine_name(spec), "0", quarantine_rows(rejected, decisions, spec))
    # The decisions come last, as in a load: without them, the table counts as not written.
    if not decisions.isEmpty():
        target.write_batch(deliveries_name(spec), "0", decisions)


def neuron_changes(before: Warehouse, after: Warehouse, spec: TableSpec) -> DataFrame:
    """How many neurons a table has in the second database, and how many it lost and gained against the first."""
    side = lambda warehouse, old, new: warehouse.stored(spec).select(*KEY, F.lit(old).alias("old"), F.lit(new).alias("new"))
    keys = side(before, 1, 0).unionByName(side(after, 0, 1)).groupBy(*KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    count = lambda condition: F.count(F.when(condition, 1))
    return keys.agg(
        count(F.col("new") == 1).alias("stored_rows"), count(F.col("new") == 0).alias("removed_neurons"), count(F.col("old") == 0).alias("added_neurons")
    ).select(F.lit(spec.table_name).alias("table_name"), "*")


# -- reference SQL (DuckDB dialect) over the raw tables; see ephyslake.plans.load_sql ----------


def _latest_ctes(p: str) -> str:
    return f"""
, {p}_twice AS (
  SELECT workbook, received_at, key_date, key_neuron FROM {p}_complete WHERE key_rows >= 2
), {p}_latest AS (
  SELECT t.* FROM {p}_typed t ANTI JOIN {p}_twice r
    ON t.workbook = r.workbook AND t.received_at = r.received_at AND t.key_date = r.key_date AND t.key_neuron = r.key_neuron
  WHERE NOT t.bad
  QUALIFY row_number() OVER (PARTITION BY date_of_recording, neuron_number ORDER BY received_at DESC, workbook DESC) = 1
)"""


def _outdated_sql(table: str) -> str:
    p = PREFIX[table]
    changes = ", ".join(
        f"CASE WHEN s.{name} IS DISTINCT FROM l.{name} THEN {{'column_name': '{name}', 'stored_value': CAST(s.{name} AS VARCHAR), 'latest_value': CAST(l.{name} AS VARCHAR)}} END"
        for name in BY_TABLE[table].column_names
        if name not in KEY
    )
    return (
        f"SELECT '{table}' AS table_name, date_of_recording, neuron_number, c.column_name, c.stored_value, c.latest_value, workbook, received_at "
        f"FROM (SELECT s.date_of_recording, s.neuron_number, unnest([{changes}]) AS c, l.workbook, l.received_at "
        f"FROM {p}_stored s JOIN {p}_latest l ON s.date_of_recording = l.date_of_recording AND s.neuron_number = l.neuron_number) WHERE c IS NOT NULL"
    )


OUTDATED_VALUES_SQL = stored_ctes(*ALL_TABLES) + "".join(_latest_ctes(PREFIX[t]) for t in ALL_TABLES) + "\n" + "\nUNION ALL\n".join(map(_outdated_sql, ALL_TABLES))
