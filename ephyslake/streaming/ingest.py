"""Streaming ingest of delivered sheets.

Each raw sheet kind is read as a file stream (new Parquet files landing in a
folder, or one table file replayed). Every micro-batch goes through the same
load as the batch job: decisions are taken within the batch in arrival order,
and deliveries stored by earlier batches count as accepted earlier. Progress
lives in the stream checkpoint. A micro-batch writes partitions named by its
number, so one that comes again after a stop replaces what it wrote, and a
restart at any point resumes without loss or repeats.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ephyslake.plans.loads import load_sheet
from ephyslake.plans.merges import MERGED, create_merged_tables, merged_output, upsert_batch
from ephyslake.plans.quality import decision_union_sql
from ephyslake.specs import ALL_SPECS, CURRENTS, TableSpec
from ephyslake.warehouse import BATCH, YEAR, Warehouse

COUNTED = "counted_rows"


def sheet_stream(spark: SparkSession, folder: str, spec: TableSpec, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw rows of one sheet kind from Parquet files or folders of them landing in a folder.

    Without a limit, all files that have landed make one batch. A limit must not part a delivery that
    spans several files, as a delivery is decided in the batch that brings it.
    """
    path = os.path.join(folder, pattern or f"{spec.raw_name}*.parquet")
    if not set("*?[{") & set(path):
        # The source takes a plain path for a folder; as a pattern it may also be a single file.
        path = f"{path[:-1]}[{path[-1]}]"
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def _start(stream: DataFrame, checkpoint: str, take: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Hand every new micro-batch to ``take`` under a name of its own, until no new files remain."""

    def run(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            take(batch, f"stream-{number:09d}")

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_incremental_load(
    spark: SparkSession,
    warehouse: Warehouse,
    folder: str,
    checkpoint: str,
    specs=ALL_SPECS,
    patterns: dict[str, str] | None = None,
) -> None:
    """Ingest every sheet kind found in `folder`, side by side, until no new files remain."""
    queries = []
    try:
        for spec in specs:
            warehouse.create_stored_tables(spec)
            stream = sheet_stream(spark, folder, spec, (patterns or {}).get(spec.raw_name))
            queries.append(_start(stream, os.path.join(checkpoint, spec.raw_name), lambda batch, name, spec=spec: load_sheet(warehouse, spec, batch, name)))
        for query in queries:
            query.awaitTermination()
    finally:
        # If one fails, the others stop as well; the next run takes them up where they were.
        for query in queries:
            query.stop()


def _decisions(warehouse: Warehouse, specs) -> DataFrame:
    parts = [warehouse.deliveries(spec).withColumn("table_name", F.lit(spec.raw_name)) for spec in specs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def delivery_decisions(warehouse: Warehouse, specs=ALL_SPECS) -> DataFrame:
    """Final per-delivery outcome of the stream."""
    return _decisions(warehouse, specs).select("table_name", "workbook", "received_at", "status", "rows")


def rejection_alerts(warehouse: Warehouse, specs=ALL_SPECS) -> DataFrame:
    """One alert per rejected delivery, naming the first rule (alphabetically) it broke."""
    rejected = _decisions(warehouse, specs).filter(F.col("status") == "rejected")
    return rejected.select("table_name", "workbook", "received_at", F.col("first_rule").alias("rule"), "bad_rows")


def run_recording_counts(spark: SparkSession, folder: str, checkpoint: str, out: str, patterns: dict[str, str] | None = None) -> DataFrame:
    """Running count of distinct sheet rows per table and recording week.

    Files may land in any order of arrival, so no row is ever too late, and weeks are never closed. Only the
    identity and week of every counted row are kept, by the year of its arrival. A batch's rows are
    compared with those of the same years, as a delivery may come in parts.
    """
    parts = []
    for spec in ALL_SPECS:
        s = sheet_stream(spark, folder, spec, (patterns or {}).get(spec.raw_name))
        date_col = [c for c in s.columns if c not in ("workbook", "sheet_row", "received_at")][0]
        week = F.date_trunc("week", F.col(date_col)).cast("date").alias("week_start")
        parts.append(s.filter(F.col(date_col).isNotNull()).select(F.lit(spec.raw_name).alias("table_name"), "workbook", "received_at", "sheet_row", week))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    warehouse = Warehouse(spark, out)
    warehouse.create(COUNTED, "table_name string, workbook string, received_at timestamp, sheet_row int, week_start date", {BATCH: "string", YEAR: "int"})
    identity = ["table_name", "workbook", "received_at", "sheet_row"]

    def count(batch: DataFrame, name: str) -> None:
        fresh = batch.dropDuplicates(identity).withColumn(YEAR, F.year("received_at"))
        # At most one row for each calendar year.
        years = [row[YEAR] for row in batch.select(F.year("received_at").alias(YEAR)).distinct().collect()]
        held = warehouse.read(COUNTED).filter(F.col(YEAR).isin(years) & (F.col(BATCH) != name))
        if not held.isEmpty():
            fresh = fresh.join(held.select(*identity), identity, "left_anti").select(*fresh.columns)
        warehouse.write_batch(COUNTED, name, fresh.repartitionByRange(YEAR, "received_at"), by_year=True)

    _start(rows, checkpoint, count).awaitTermination()
    return warehouse.read(COUNTED).groupBy("table_name", "week_start").agg(F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("last_received"))


def run_upsert_stream(spark: SparkSession, warehouse: Warehouse, folder: str, checkpoint: str, pattern: str | None = None) -> DataFrame:
    """Merge each arriving batch of currents rows into the merged table."""
    create_merged_tables(warehouse)
    _start(sheet_stream(spark, folder, CURRENTS, pattern), checkpoint, lambda batch, name: upsert_batch(warehouse, batch, name)).awaitTermination()
    return merged_output(warehouse.read(MERGED))


# Reference SQL (DuckDB dialect) for the final result of run_recording_counts over whole tables.
RECORDING_COUNTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, CAST(date_trunc('week', date_of_recording) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS rows, max(received_at) AS last_received
FROM (SELECT DISTINCT ON (workbook, received_at, sheet_row) * FROM {name})
WHERE date_of_recording IS NOT NULL
GROUP BY ALL"""
    for name in ("potentials_raw", "currents_raw", "intrinsic_raw", "histology_raw", "double_patch_raw")
)

# Reference SQL for the final results of the ingest stream: the same decisions as the batch loads.
INCREMENTAL_LOAD_SQL = decision_union_sql("workbook, received_at, status, rows")
REJECTION_ALERTS_SQL = decision_union_sql("workbook, received_at, rules[1] AS rule, bad_rows", "WHERE status = 'rejected'")

