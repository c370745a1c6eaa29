"""Reading the given tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephyslake.session import checkpoint_root, shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder, so that a lost executor costs no rerun."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder on shared storage that nothing uses yet."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to shared storage as Parquet and read again: compressed, and read by column."""
    folder = new_folder(rows.sparkSession, "rows")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


#: Values that a key's hash takes in likely_needed, and so the most rows that it sends to every task.
HASH_VALUES = 1 << 20


def likely_needed(rows: DataFrame, key: str, needed: DataFrame) -> DataFrame:
    """The rows whose key is among those of ``needed`` (in a column of the same name), with a few others.

    Put before a join, this keeps most unneeded rows out of the shuffle. Only hashes of the keys are
    sent to the tasks, HASH_VALUES of them at most; with more keys, fewer rows are spared.
    """
    value = lambda of: F.pmod(F.xxhash64(of), F.lit(HASH_VALUES)).cast("int")
    hashes = F.broadcast(needed.select(value(key).alias("_hash")).distinct())
    return rows.join(hashes, value(rows[key]) == hashes["_hash"], "left_semi")
