"""Load raw sheet tables into the stored tables, whole deliveries at a time.

The chain for one sheet kind is: keys and row rules of the distinct rows ->
delivery decisions -> append accepted rows, typed and clustered by recording
date -> quarantine the rows of rejected deliveries with their rules. Decisions
only need each row's key and flags; the full rows are read again for the one
time that they are written. Every rule is checked before anything is written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ephyslake.functions.cells import key_date, key_neuron, typed_columns
from ephyslake.plans.load_sql import ALL_TABLES, PREFIX, stored_ctes, stored_table_sql
from ephyslake.operators.cleaning import ROW_IDENTITY, checked_rows, derive_firing_modulation, distinct_rows, sheet_fields, typed_rows
from ephyslake.operators.deliveries import DELIVERY, decide_keys, delivery_keys, join_deliveries
from ephyslake.sources.raw import read_raw
from ephyslake.sources.workbooks import delivered_sheet, sheet_rows
from ephyslake.specs import ALL_SPECS, BY_RAW, CURRENTS, DOUBLE_PATCH, HISTOLOGY, INTRINSIC, POTENTIALS, TableSpec
from ephyslake.warehouse import BATCH, YEAR, Warehouse, deliveries_name, folder_warehouse, quarantine_name


def accepted_rows(raw: DataFrame, decisions: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of accepted deliveries, one copy each and in date order: declared columns, lineage and recording year.

    An accepted delivery holds each neuron once, so copies of a row share their neuron key, and the
    order by date also serves to drop them. Cells are typed last, when every row is in its place.
    """
    accepted = decisions.filter(F.col("status") == "accepted").select(*DELIVERY)
    day, number = (F.col(f"`{f}`") for f in sheet_fields(raw)[:2])
    placed = {"key_date": key_date(day), "key_neuron": key_neuron(number, raw.schema[sheet_fields(raw)[1]].dataType), YEAR: F.year(key_date(day))}
    order = [YEAR, "key_date", "key_neuron"]
    copies = Window.partitionBy(*order).orderBy("key_neuron")
    rows = join_deliveries(raw, accepted, "left_semi").withColumns(placed).repartitionByRange("key_date", "key_neuron")
    single = rows.withColumn("copy", F.row_number().over(copies)).filter("copy = 1").sortWithinPartitions(*order)
    values, _ = typed_columns(spec, raw.schema)
    lineage = [F.col("workbook").alias("source_workbook"), F.col("received_at").alias("source_received_at")]
    typed = single.select(*values, *lineage, YEAR)
    if spec.derives_firing_label:
        typed = derive_firing_modulation(typed)
    return typed.select(*spec.stored_columns, "source_workbook", "source_received_at", YEAR)


def quarantine_rows(raw: DataFrame, decisions: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows of rejected deliveries, one copy each, with the rules their row and delivery broke.

    Only rejected deliveries are deduplicated here, after the join has
    filtered the raw rows down to them.
    """
    rej = decisions.filter(F.col("status") == "rejected").select(*DELIVERY, F.col("rules").alias("delivery_rules"))
    _, rules = typed_columns(spec, raw.schema)
    return distinct_rows(join_deliveries(raw, rej)).select(*raw.columns, rules.alias("row_rules"), "delivery_rules")


def refuse_late_rows(warehouse: Warehouse, spec: TableSpec, typed: DataFrame, known: DataFrame) -> None:
    """Raise an error if one of the known deliveries brings rows that it didn't have when it was decided.

    A delivery is decided as a whole, so rows that come after the decision can neither be added nor left out.
    """
    again = typed.join(known, DELIVERY, "left_semi")
    lineage = [F.col("source_workbook").alias("workbook"), F.col("source_received_at").alias("received_at")]
    stored = warehouse.read(spec.table_name).select(*lineage, *spec.stored_columns).join(known, DELIVERY, "left_semi")
    accepted = again.join(stored.select(*DELIVERY).distinct(), DELIVERY, "left_semi").select(*ROW_IDENTITY, *spec.stored_columns).dropDuplicates(ROW_IDENTITY)
    both = accepted.select(*stored.columns, F.lit(1).alias("n")).unionByName(stored.withColumn("n", F.lit(-1)))
    late = [both.groupBy(*stored.columns).agg(F.sum("n").alias("n")).filter("n > 0")]
    if warehouse.exists(quarantine_name(spec)):
        held = warehouse.quarantine(spec).join(known, DELIVERY, "left_semi").select(*ROW_IDENTITY)
        late.append(again.join(held.select(*DELIVERY).distinct(), DELIVERY, "left_semi").select(*ROW_IDENTITY).subtract(held))
    for rows in late:
        if found := rows.select(*DELIVERY).first():
            raise ValueError(f"{spec.raw_name}: delivery {found['workbook']} of {found['received_at']} was decided before and now brings further rows; load all its files together")


def stored_before(warehouse: Warehouse, spec: TableSpec, batch: str, keys: DataFrame) -> DataFrame:
    """Which of the keys (key_date, key_neuron) other batches have stored.

    Only the recording years of the keys are read, and in them the files and row groups between the first and the last date.
    """
    # At most one row for each calendar year.
    years = [row["year"] for row in keys.select(F.year("key_date").alias("year")).distinct().collect()]
    first, last = keys.agg(F.min("key_date"), F.max("key_date")).first()
    rows = warehouse.read(spec.table_name).filter(F.col(YEAR).isin(years) & (F.col(BATCH) != batch))
    if years:
        rows = rows.filter(F.col("date_of_recording").between(F.lit(first), F.lit(last)))
    return rows.select(F.col("date_of_recording").alias("key_date"), F.col("neuron_number").cast("bigint").alias("key_neuron"))


def load_sheet(warehouse: Warehouse, spec: TableSpec, raw: DataFrame, batch: str | None = None) -> DataFrame:
    """Load one raw sheet table into its stored table; returns the delivery decisions.

    The batch's name is its place in the tables: loading it again replaces what it wrote. Without a name, it
    gets the number of batches before it, so that a load that stopped is also replaced by the next one.
    Deliveries that other batches decided are left as they are; if such a delivery brings further rows,
    nothing is written and an error is raised.
    """
    warehouse.create_stored_tables(spec)
    warehouse.create_quarantine_table(spec, raw)
    ledger = warehouse.read(deliveries_name(spec))
    if batch is None:
        batch = str(ledger.select(BATCH).distinct().count())
    earlier = ledger.filter(F.col(BATCH) != batch).select(*DELIVERY)
    first_load = earlier.isEmpty()
    if not first_load:
        known = earlier.join(raw.select(*DELIVERY).distinct(), DELIVERY, "left_semi").checkpoint()
        if not known.isEmpty():
            refuse_late_rows(warehouse, spec, typed_rows(raw, spec, dedupe=False), known)
            raw = join_deliveries(raw, known, "left_anti").select(*raw.columns)
    decisions = decide_keys(delivery_keys(checked_rows(raw, spec)), None if first_load else lambda keys: stored_before(warehouse, spec, batch, keys)).checkpoint()
    warehouse.write_batch(spec.table_name, batch, accepted_rows(raw, decisions, spec), by_year=True)
    warehouse.write_batch(quarantine_name(spec), batch, quarantine_rows(raw, decisions, spec))
    # The decisions come last: as long as they are missing, the batch counts as not loaded.
    if not decisions.isEmpty():
        warehouse.write_batch(deliveries_name(spec), batch, decisions)
    warehouse.loaded.add(spec.table_name)
    return decisions


def load_workbooks(warehouse: Warehouse, files: DataFrame) -> None:
    """Load delivered workbook files (file, received_at, content) into the five stored tables.

    Every file is opened once, by many tasks at a time; its sheets then go through the same loads as raw sheet tables.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sheet_rows(files.repartition(tasks, "file"), [spec.sheet for spec in ALL_SPECS]).checkpoint()
    for spec in ALL_SPECS:
        load_sheet(warehouse, spec, delivered_sheet(rows, spec))


def session_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The database of a folder of raw sheet tables, see folder_warehouse."""
    return folder_warehouse(spark, data_dir, [spec.raw_name for spec in ALL_SPECS])


def ensure_loaded(warehouse: Warehouse, data_dir: str, spec: TableSpec) -> Warehouse:
    """Load one sheet kind into the database, unless this or an earlier session has done so."""
    if spec.table_name not in warehouse.loaded:
        warehouse.create_stored_tables(spec)
        if warehouse.deliveries(spec).isEmpty():
            load_sheet(warehouse, spec, read_raw(warehouse.spark, data_dir, spec))
        else:
            warehouse.create_quarantine_table(spec, read_raw(warehouse.spark, data_dir, spec))
            warehouse.loaded.add(spec.table_name)
    return warehouse


def ensure_all_loaded(warehouse: Warehouse, data_dir: str, specs=ALL_SPECS) -> Warehouse:
    """Load several sheet kinds side by side, so that the small steps of one load leave the cluster to the others."""
    with ThreadPoolExecutor(len(specs)) as pool:
        # Wrapped one by one, as each load needs local properties of its own.
        loads = [pool.submit(inheritable_thread_target(warehouse.spark)(ensure_loaded), warehouse, data_dir, spec) for spec in specs]
    for load in loads:
        load.result()
    return warehouse


def stored_tables(spark: SparkSession, data_dir: str, *specs: TableSpec) -> list[DataFrame]:
    """The stored tables for a folder of raw sheets, loading them first if needed."""
    warehouse = ensure_all_loaded(session_warehouse(spark, data_dir), data_dir, specs)
    return [warehouse.stored(spec) for spec in specs]


def stored_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """The stored table for a folder of raw sheets, loading it first if needed."""
    return ensure_loaded(session_warehouse(spark, data_dir), data_dir, spec).stored(spec)


def stored_decisions(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return ensure_loaded(session_warehouse(spark, data_dir), data_dir, spec).deliveries(spec)


def build_report(warehouse: Warehouse, specs=ALL_SPECS) -> DataFrame:
    """Per stored table: stored rows and the deliveries kept and rejected."""
    parts = []
    for spec in specs:
        d = warehouse.deliveries(spec)
        outcome = d.agg(
            F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted_deliveries"),
            F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected_deliveries"),
            F.coalesce(F.sum(F.when(F.col("status") == "rejected", F.col("rows"))), F.lit(0)).cast("bigint").alias("quarantined_rows"),
        ).withColumn("table_name", F.lit(spec.table_name))
        count = warehouse.stored(spec).agg(F.count(F.lit(1)).alias("stored_rows")).withColumn("table_name", F.lit(spec.table_name))
        parts.append(count.join(outcome, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "stored_rows", "accepted_deliveries", "rejected_deliveries", "quarantined_rows")


def build_database(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Create the database and run all five sheet loads; report what was kept and rejected."""
    wh = warehouse or session_warehouse(spark, data_dir)
    return build_report(ensure_all_loaded(wh, data_dir))


# -- reference SQL (DuckDB dialect) over the raw tables; see ephyslake.plans.load_sql ----------

LOAD_POTENTIALS_SQL = stored_table_sql("postsynaptic_potentials")
LOAD_CURRENTS_AND_FIRING_SQL = stored_table_sql("postsynaptic_currents_and_firing")
LOAD_INTRINSIC_PROPERTIES_SQL = stored_table_sql("intrinsic_properties")
LOAD_HISTOLOGY_SQL = stored_table_sql("histology_superficial_layers")
LOAD_DOUBLE_PATCH_SQL = stored_table_sql("double_patch")

BUILD_DATABASE_SQL = stored_ctes(*ALL_TABLES) + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {PREFIX[t]}_stored) AS stored_rows, "
    f"count(*) FILTER (WHERE status = 'accepted') AS accepted_deliveries, "
    f"count(*) FILTER (WHERE status = 'rejected') AS rejected_deliveries, "
    f"CAST(coalesce(sum(rows) FILTER (WHERE status = 'rejected'), 0) AS BIGINT) AS quarantined_rows "
    f"FROM {PREFIX[t]}_decisions"
    for t in ALL_TABLES
)

