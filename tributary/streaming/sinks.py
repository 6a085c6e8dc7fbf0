"""Writers shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_split(df: DataFrame, route_col: str, path: str) -> None:
    """Write ``df`` once, partitioned by ``route_col``: each route is its own folder (table).

    One pass over the input serves every route, instead of one scan per route.
    """
    df.write.mode("errorifexists").partitionBy(route_col).parquet(path)


def read_split(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back every route written by :func:`write_split`, with the route as a column.

    ``schema`` is that of the DataFrame written; with it an empty one reads back as empty.
    """
    return spark.read.schema(schema).parquet(path)


def write_text_lines(df: DataFrame, line: str, path: str) -> None:
    """Export one text line per row (the distributed form of printing each record)."""
    df.select(line).write.mode("errorifexists").text(path)
