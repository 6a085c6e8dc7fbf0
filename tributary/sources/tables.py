"""Batch readers for the input tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema.

    Columns are selected by name, so extra columns in the files are ignored
    and Catalyst prunes unused ones at the scan.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
