"""Record contracts and quarantine splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


class ContractViolation(ValueError):
    """A DataFrame lacks a column required by a record contract, or has it mistyped."""


def check_columns(df: DataFrame, required: Sequence[tuple[str, DataType]]) -> None:
    """Fail at planning time, before anything runs, if a required column is missing or mistyped."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in required:
        if name not in fields:
            raise ContractViolation(f"required column {name!r} is missing")
        if fields[name] != dtype:
            raise ContractViolation(
                f"column {name!r} has type {fields[name].simpleString()}, expected {dtype.simpleString()}"
            )


def null_field_reason(fields: Sequence[tuple[str, str]]) -> Column:
    """Comma-joined names of the null fields, in the given order; null when none is null.

    ``fields`` pairs a column with the name reported for it.
    """
    parts = [F.when(F.col(c).isNull(), F.lit(name)) for c, name in fields]
    joined = F.concat_ws(",", *parts)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def flag_required(
    df: DataFrame,
    fields: Sequence[tuple[str, str]],
    ok: str = "valid",
    bad: str = "rejected",
) -> DataFrame:
    """Add ``status`` (``ok``/``bad``) and ``reason`` (null fields) columns; no row is dropped."""
    reason = null_field_reason(fields)
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(ok)).otherwise(F.lit(bad))
    )
