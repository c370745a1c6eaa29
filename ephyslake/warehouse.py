"""The database that holds the stored tables, as Parquet tables in one folder on shared storage.

Every load writes partitions of its own, named by load_batch, and its delivery decisions last. A load
that stopped half-way is simply run again: it replaces what it left, instead of adding to it. Below a
batch, rows lie by recording year and in the order of their dates, so that a lookup reads little else.

Nothing about a database is kept outside its folder. Any later session finds its tables by opening
the folder again, under the names in ephyslake.specs. Only one application may write to a database at a time.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephyslake.session import checkpoint_root, folder_state, make_folder
from ephyslake.specs import TableSpec

LINEAGE_DDL = "source_workbook string, source_received_at timestamp"
DECISION_DDL = (
    "workbook string, received_at timestamp, rows bigint, bad_rows bigint, repeated_keys bigint, stored_keys bigint, "
    "status string, rules array<string>, first_rule string"
)
RULES_DDL = "row_rules array<struct<column_name:string,rule:string>>, delivery_rules array<string>"
BATCH, YEAR = "load_batch", "recording_year"


class Warehouse:
    """A database of stored tables at a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "ephys_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self.loaded: set[str] = set()

    # -- catalog -----------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table_path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def create(self, name: str, ddl: str, partitions: dict[str, str]) -> None:
        """Create a table, or register the one that the folder already holds."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")
        if not self.exists(name):
            make_folder(self.spark, self.table_path(name))
            columns = ", ".join([ddl, *(f"{column} {kind}" for column, kind in partitions.items())])
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet PARTITIONED BY ({', '.join(partitions)}) LOCATION '{self.table_path(name)}'")
            self.found_anew(name)

    def create_stored_tables(self, spec: TableSpec) -> None:
        """The stored table of a sheet, and the table of its delivery decisions."""
        self.create(spec.table_name, f"{spec.ddl()}, {LINEAGE_DDL}", {BATCH: "string", YEAR: "int"})
        self.create(deliveries_name(spec), DECISION_DDL, {BATCH: "string"})

    def create_quarantine_table(self, spec: TableSpec, raw: DataFrame) -> None:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw.schema.fields)
        self.create(quarantine_name(spec), f"{ddl}, {RULES_DDL}", {BATCH: "string"})

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    # -- writes --------------------------------------------------------------
    def write_batch(self, name: str, batch: str, rows: DataFrame, by_year: bool = False) -> None:
        """Write a batch's rows to a table, in place of any that the same batch wrote before."""
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(YEAR) if by_year else writer).parquet(os.path.join(self.table_path(name), f"{BATCH}={batch}"))
        self.found_anew(name)

    def write_years(self, name: str, rows: DataFrame) -> None:
        """Write rows to a table that is partitioned by recording year, in place of the years that they belong to."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(YEAR).parquet(self.table_path(name))
        self.found_anew(name)

    def found_anew(self, name: str) -> None:
        """Let the catalog see the partitions that the table's folder holds now."""
        self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.qualified(name))

    # -- reads ---------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """A table of this database, its file listing refreshed (streams write from other sessions)."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def stored(self, spec: TableSpec) -> DataFrame:
        """The stored table with its declared columns only."""
        return self.read(spec.table_name).select(*spec.stored_columns)

    def quarantine(self, spec: TableSpec) -> DataFrame:
        return self.read(quarantine_name(spec)).drop(BATCH)

    def deliveries(self, spec: TableSpec) -> DataFrame:
        """The decision on every delivery that was loaded."""
        return self.read(deliveries_name(spec)).drop(BATCH)


def quarantine_name(spec: TableSpec) -> str:
    return f"{spec.table_name}_quarantine"


def deliveries_name(spec: TableSpec) -> str:
    return f"{spec.table_name}_deliveries"


_OPENED: dict[tuple[str, str], Warehouse] = {}


def folder_warehouse(spark: SparkSession, data_dir: str, tables: list[str]) -> Warehouse:
    """The database that the jobs on a folder of raw tables load it into.

    It lies in the shared folder as ``ephyslake/databases/NAME-STATE``: the folder's own name, and a digest
    of its path and of the size and time of the given tables' files. So later sessions find what an
    earlier one loaded, and a folder whose tables change gets a new database.
    """
    folder = data_dir.rstrip("/")
    state = hashlib.sha1(repr([folder, *(folder_state(spark, f"{folder}/{name}.parquet") for name in tables)]).encode()).hexdigest()[:12]
    root = os.path.join(checkpoint_root(spark), "databases", f"{os.path.basename(folder)}-{state}")
    return _OPENED.setdefault((spark.sparkContext.applicationId, root), Warehouse(spark, root))
