"""Corrected deliveries of the currents sheets: each neuron's latest valid values, and every version of them.

All valid rows of every delivery are kept in one table, a partition for each batch. The merged table and the
history are derived from it, anew for the recording years that a batch touches. As both only depend on
what was delivered, batches may come in any order, in parts, or again after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ephyslake.operators.cleaning import typed_rows
from ephyslake.operators.merge import latest_per_key, mergeable_rows, skipped_rows
from ephyslake.plans.load_sql import stored_ctes
from ephyslake.specs import CURRENTS, TableSpec
from ephyslake.warehouse import BATCH, YEAR, Warehouse

CORRECTIONS, MERGED, HISTORY, SKIPPED = "currents_corrections", "merged_currents", "currents_history", "merged_currents_quarantine"
KEY = ["date_of_recording", "neuron_number"]


def create_merged_tables(warehouse: Warehouse, spec: TableSpec = CURRENTS) -> None:
    delivery = "workbook string, received_at timestamp"
    rules = "rules array<struct<column_name:string,rule:string>>"
    warehouse.create(CORRECTIONS, f"{spec.ddl()}, {delivery}", {BATCH: "string", YEAR: "int"})
    warehouse.create(MERGED, f"{spec.ddl()}, {delivery}", {YEAR: "int"})
    warehouse.create(HISTORY, f"{spec.ddl()}, workbook string, version int, valid_from timestamp, valid_to timestamp", {YEAR: "int"})
    warehouse.create(SKIPPED, f"{delivery}, sheet_row int, key_date date, key_neuron bigint, {spec.ddl()}, {rules}", {BATCH: "string"})


def versions(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each version of a neuron's values: version (from 1), valid_from and valid_to (null for the last).

    A row starts a version unless it has the same values as the one delivered before it.
    """
    arrived = Window.partitionBy(*KEY).orderBy("received_at", "workbook")
    values = F.struct(*columns)
    changed = rows.withColumn("_new", (F.row_number().over(arrived) == 1) | ~values.eqNullSafe(F.lag(values).over(arrived))).filter("_new")
    return changed.select(
        *columns, "workbook", F.row_number().over(arrived).alias("version"), F.col("received_at").alias("valid_from"), F.lead("received_at").over(arrived).alias("valid_to")
    )


def upsert_batch(warehouse: Warehouse, raw: DataFrame, batch: str, spec: TableSpec = CURRENTS) -> None:
    """Add a batch of raw rows, then bring the merged table and the history up to date in the years it touches.

    The rows it skipped are kept with their rules. A batch that comes again replaces itself.
    """
    create_merged_tables(warehouse, spec)
    typed = typed_rows(raw, spec).checkpoint()
    year = F.year("date_of_recording").alias(YEAR)
    columns = list(spec.stored_columns)
    valid = mergeable_rows(typed).select(*columns, "workbook", "received_at", year)
    warehouse.write_batch(CORRECTIONS, batch, valid.repartitionByRange(*KEY).sortWithinPartitions(YEAR, *KEY), by_year=True)
    warehouse.write_batch(SKIPPED, batch, skipped_rows(typed).select("workbook", "received_at", "sheet_row", "key_date", "key_neuron", *columns, "rules"))
    # At most one row for each calendar year.
    years = [row[YEAR] for row in valid.select(YEAR).distinct().collect()]
    # Both results need the rows of a neuron together; ranges of the key also keep the years in few files.
    touched = warehouse.read(CORRECTIONS).filter(F.col(YEAR).isin(years)).repartitionByRange(*KEY)
    for name, rows in ((MERGED, latest_per_key(touched, columns)), (HISTORY, versions(touched, columns))):
        warehouse.write_years(name, rows.select("*", year).sortWithinPartitions(YEAR, *KEY))


def upsert_corrected_workbooks(warehouse: Warehouse, raw: DataFrame, spec: TableSpec = CURRENTS) -> DataFrame:
    """Merge every delivery of the raw currents sheets; returns the merged table."""
    create_merged_tables(warehouse, spec)
    batches = warehouse.read(CORRECTIONS).select(BATCH).union(warehouse.read(SKIPPED).select(BATCH)).distinct()
    upsert_batch(warehouse, raw, str(batches.count()), spec)
    return warehouse.read(MERGED)


def merge_quarantine(warehouse: Warehouse) -> DataFrame:
    """Every row skipped by any merge batch, with its rules."""
    return warehouse.read(SKIPPED).drop(BATCH)


def merged_output(df: DataFrame, spec: TableSpec = CURRENTS) -> DataFrame:
    """The merged table's columns, without its partitioning."""
    return df.select(*spec.stored_columns, "workbook", "received_at")


def history_output(warehouse: Warehouse, spec: TableSpec = CURRENTS) -> DataFrame:
    """Every version of every neuron's values, with the time from which and until which it was the latest."""
    return warehouse.read(HISTORY).select(*KEY, "version", *(c for c in spec.stored_columns if c not in KEY), "workbook", "valid_from", "valid_to")


# -- reference SQL (DuckDB dialect) over the raw tables; see ephyslake.plans.load_sql ----------

UPSERT_CORRECTED_WORKBOOKS_SQL = stored_ctes(CURRENTS.table_name) + (
    ", repeated AS (SELECT workbook, received_at, key_date, key_neuron FROM cur_typed "
    "WHERE key_date IS NOT NULL AND key_neuron IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) "
    f"SELECT {', '.join(CURRENTS.stored_columns)}, workbook, received_at FROM ("
    "SELECT t.* FROM cur_typed t ANTI JOIN repeated r ON t.workbook = r.workbook AND t.received_at = r.received_at "
    "AND t.key_date = r.key_date AND t.key_neuron = r.key_neuron WHERE NOT t.bad) "
    "QUALIFY row_number() OVER (PARTITION BY date_of_recording, neuron_number ORDER BY received_at DESC, workbook DESC) = 1"
)


# A neuron's rows in order of arrival, those that repeat the values before them left out.
_VALUES = ", ".join(f"{name} := {name}" for name in CURRENTS.stored_columns)
CURRENTS_HISTORY_SQL = stored_ctes(CURRENTS.table_name) + f"""
, repeated AS (
  SELECT workbook, received_at, key_date, key_neuron FROM cur_typed
  WHERE key_date IS NOT NULL AND key_neuron IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
), valid AS (
  SELECT t.*, struct_pack({_VALUES}) AS held FROM cur_typed t ANTI JOIN repeated r
    ON t.workbook = r.workbook AND t.received_at = r.received_at AND t.key_date = r.key_date AND t.key_neuron = r.key_neuron
  WHERE NOT t.bad
), changed AS (
  SELECT * FROM valid
  WINDOW arrived AS (PARTITION BY date_of_recording, neuron_number ORDER BY received_at, workbook)
  QUALIFY row_number() OVER arrived = 1 OR held IS DISTINCT FROM lag(held) OVER arrived
)
SELECT date_of_recording, neuron_number, CAST(row_number() OVER arrived AS INTEGER) AS version,
       {", ".join(name for name in CURRENTS.stored_columns if name not in KEY)},
       workbook, received_at AS valid_from, lead(received_at) OVER arrived AS valid_to
FROM changed WINDOW arrived AS (PARTITION BY date_of_recording, neuron_number ORDER BY received_at, workbook)
"""
