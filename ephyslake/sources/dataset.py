"""Publish tables as a dataset of text files that any program can read, with a dictionary of their columns."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ephyslake.session import write_bytes

#: As common CSV readers have it: quotes are doubled, nothing stands for null, "" for empty text, and spaces count.
CSV = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: What Spark's reader takes an absent value for, before it makes it null. It must differ from empty text and from any value.
ABSENT = "\x00absent\x00"
DICTIONARY = "dictionary"
DICTIONARY_DDL = "table_name string, position int, column_name string, type string, filled bigint, different_values bigint, smallest string, largest string"


def dictionary(rows: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, how many values and different values it has, and the least and greatest one.

    Text and booleans have no least value. Texts are told apart by their SHA-256, so that long ones aren't shuffled.
    """
    fields = list(enumerate(rows.schema.fields, start=1))
    name = lambda field: F.col(f"`{field.name}`")
    ordered = lambda field: not isinstance(field.dataType, (T.StringType, T.BooleanType))
    value = lambda field: name(field).cast("string") if ordered(field) else F.sha2(name(field).cast("string"), 256)
    cells = rows.select(F.explode(F.array(*(F.struct(F.lit(i).alias("position"), value(f).alias("value")) for i, f in fields))).alias("c")).select("c.*")
    counted = cells.filter("value IS NOT NULL").groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counted.groupBy("position").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("different_values"))
    end = lambda of, field: (of(name(field)).cast("string") if ordered(field) else F.lit(None).cast("string"))
    columns = [
        F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"), end(F.min, f).alias("smallest"), end(F.max, f).alias("largest")
        )
        for i, f in fields
    ]
    described = rows.agg(F.array(*columns).alias("c")).select(F.explode("c").alias("c")).select("c.*")
    both = described.join(counts, "position", "left").fillna(0, ["filled", "different_values"])
    return both.select(F.lit(table_name).alias("table_name"), "position", "column_name", "type", "filled", "different_values", "smallest", "largest")


def publish(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write every table and the dictionary as CSV files; returns the dictionary.

    Each call writes a release folder of its own. Once it is whole, the file LATEST in ``folder`` names it in place
    of the one before, so that nobody reads half a dataset. Earlier releases are kept.
    """
    spark = next(iter(tables.values())).sparkSession
    release = f"release-{uuid.uuid4().hex}"
    target = f"{folder.rstrip('/')}/{release}"
    described = None
    for name, rows in tables.items():
        rows.write.options(**CSV).csv(f"{target}/{name}")
        one = dictionary(rows, name)
        described = one if described is None else described.unionByName(one)
    described.coalesce(1).sortWithinPartitions("table_name", "position").write.options(**CSV).csv(f"{target}/{DICTIONARY}")
    write_bytes(spark, f"{folder.rstrip('/')}/LATEST", release.encode())
    return read_published(spark, folder, DICTIONARY, DICTIONARY_DDL)


def latest_release(spark: SparkSession, folder: str) -> str:
    """The folder of the newest whole release."""
    return f"{folder.rstrip('/')}/{spark.read.text(f'{folder.rstrip("/")}/LATEST').first()[0]}"


def read_published(spark: SparkSession, folder: str, name: str, schema: str | T.StructType) -> DataFrame:
    """A table of the newest release, exactly as it was published."""
    return spark.read.options(**CSV, multiLine="true", nullValue=ABSENT).schema(schema).csv(f"{latest_release(spark, folder)}/{name}")
