"""Workbook files as a Spark source and sink.

Reading: every .xlsx file in a folder is loaded with the binaryFile source and
parsed inside a task (a workbook cannot be split, so parallelism comes from
the number of files). Writing: rows are range-partitioned in their sort
order; each task makes its consecutive run into workbooks of at most the sheet
row limit, which Spark writes to any storage it can write to. Names follow from
the partition and chunk number, so file name order is row order and a retried
task gives the same names.
"""

from __future__ import annotations

import io
import re
import uuid
from itertools import chain, count, islice

import pandas as pd
from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephyslake.session import make_folder, ship_package
from ephyslake.sources.xlsx import MAX_ROWS
from ephyslake.specs import Column, TableSpec


def _plain(v):
    """A cell value as a plain Python value; missing values (None, NaN, NaT) become None."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        return v
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    return v


#: Texts that stand for a blank cell.
BLANK_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


#: How many rows of a sheet a task holds at once.
ROWS_AT_ONCE = 5_000


def sheet_rows(files: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """One row per row of the named sheets of every workbook: file, received_at, sheet, row_number (1 = header), cells.

    ``files`` has file, received_at and content (bytes). Each workbook is opened once, whatever number of
    sheets it is read for, and read row by row; sheets that it lacks give no rows. Without names, the first sheet is read.
    """
    ship_package(files.sparkSession)

    def parse(batches):
        from ephyslake.sources.xlsx import stream_sheets

        for pdf in batches:
            for file, received_at, content in zip(pdf["file"], pdf["received_at"], pdf["content"]):
                for sheet, rows in stream_sheets(bytes(content), sheets):
                    while some := list(islice(rows, ROWS_AT_ONCE)):
                        yield pd.DataFrame({
                            "file": file, "received_at": received_at, "sheet": sheet,
                            "row_number": [number for number, _ in some], "cells": [cells for _, cells in some],
                        })

    schema = "file string, received_at timestamp, sheet string, row_number int, cells array<string>"
    return files.select("file", "received_at", "content").mapInPandas(parse, schema)


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every workbook below a folder, as sheet_rows takes them; a file counts as received when it was last changed."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file"), F.col("modificationTime").alias("received_at"), "content")


def read_workbook_sheets(spark: SparkSession, folder: str, sheet: str | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """One row per sheet row of every workbook in a folder: file, sheet, row_number (1 = header), cells.

    A workbook lacking the sheet contributes no rows.
    """
    rows = sheet_rows(workbook_files(spark, folder, pattern), None if sheet is None else [sheet])
    return rows.select("file", "sheet", "row_number", "cells")


def delivered_sheet(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of one sheet kind as its raw table has them: the file as workbook, and cells bound by position.

    Numbers stay texts, so that a load can tell a blank cell from one that holds no number.
    """
    of_kind = rows.filter((F.col("sheet") == spec.sheet) & (F.col("row_number") > 1))

    def cell(i: int, column: Column) -> SparkColumn:
        text = F.get(F.col("cells"), i)
        filled = F.when(~text.isin(*BLANK_TEXTS), text)
        types = {"date": "timestamp_ntz", "boolean": "boolean"}
        return (filled.try_cast(types[column.kind]) if column.kind in types else filled).alias(column.name)

    return of_kind.select(F.col("file").alias("workbook"), F.col("row_number").alias("sheet_row"), "received_at", *(cell(i, column) for i, column in enumerate(spec.columns)))


def bind_sheet(cells: DataFrame, names: list[str]) -> DataFrame:
    """Bind cell positions to column names (header row dropped); rows with a wrong cell count are flagged."""
    return cells.filter(F.col("row_number") > 1).select(
        "file",
        "row_number",
        (F.size("cells") == len(names)).alias("width_ok"),
        *[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)],
    )


def _move_workbooks(spark: SparkSession, written: str, folder: str) -> list[tuple[str, int]]:
    """Give the workbooks that Spark wrote below name=.../rows=... their final names; returns these with their rows."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source = hadoop.Path(written)
    storage = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], storage.listFiles(source, True)
    while files.hasNext():
        path = files.next().getPath()
        place = re.search(r"/name=([\d-]+)/rows=(\d+)/[^/]+$", path.toString())
        if place:
            found.append((f"{folder.rstrip('/')}/part-{place[1]}.xlsx", int(place[2]), path))
    try:
        for name, _, _ in found:
            if storage.exists(hadoop.Path(name)):
                raise FileExistsError(name)
        for name, _, path in found:
            if not storage.rename(path, hadoop.Path(name)):
                raise OSError(f"{name} can't be written")
    finally:
        storage.delete(source, True)
    return sorted((name, rows) for name, rows, _ in found)


def export_workbooks(
    df: DataFrame,
    folder: str,
    order: list[str],
    sheet: str = "Sheet1",
    max_rows: int = MAX_ROWS - 1,
    partitions: int | None = None,
    index: bool = True,
) -> DataFrame:
    """Write df, sorted by `order`, to workbook files in `folder`; returns (file, rows) per file.

    The files are written when this is called, once. Files already in the folder are kept; one with a
    name that is needed raises an error. A table without rows gives no file.
    """
    spark = df.sparkSession
    ship_package(spark)
    header = [c for c in df.columns]
    parts = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = parts.sortWithinPartitions(*order)

    def pack(batches):
        from pyspark import TaskContext

        from ephyslake.sources.xlsx import stream_sheet

        partition = TaskContext.get().partitionId()
        rows = ([_plain(v) for v in row] for batch in batches for row in batch.itertuples(index=False, name=None))
        for chunk in count():
            first = next(rows, None)
            if first is None:
                return
            out = io.BytesIO()
            written = stream_sheet(out, header, chain([first], islice(rows, max_rows - 1)), sheet, index, comment=b"\n")
            # The text writer ends each row, here a whole file, with a line end: the archive's comment.
            yield pd.DataFrame({"name": [f"{partition:05d}-{chunk:05d}"], "rows": [written], "content": [out.getvalue()[:-1]]})

    make_folder(spark, folder)
    written = f"{folder.rstrip('/')}/_written-{uuid.uuid4().hex}"
    workbooks = ordered.mapInPandas(pack, "name string, rows long, content binary")
    workbooks.select("name", "rows", F.col("content").cast("string")).write.partitionBy("name", "rows").option("lineSep", "\n").text(written, compression="none")
    return spark.createDataFrame(_move_workbooks(spark, written, folder), "file string, rows long")
