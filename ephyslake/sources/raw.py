"""Raw sheet tables as delivered: one Parquet table per sheet kind in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ephyslake.specs import TableSpec


def raw_path(data_dir: str, raw_name: str) -> str:
    return os.path.join(data_dir, f"{raw_name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, spec_or_name: TableSpec | str) -> DataFrame:
    """Read one raw sheet table from a folder of Parquet tables."""
    name = spec_or_name if isinstance(spec_or_name, str) else spec_or_name.raw_name
    return spark.read.parquet(raw_path(data_dir, name))
