"""Writer schemas from a schema-registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.avro import RecordSchema


def writer_schemas(registry: DataFrame, subject: str | None = None) -> dict[int, RecordSchema]:
    """Schema id -> parsed record schema, optionally for one subject only.

    The registry is read once on the driver (it is metadata: one row
    per registered version) and becomes part of the plan, like a schema cache: a newly registered
    version is picked up the next time the plan is built.
    """
    if subject is not None:
        registry = registry.where(F.col("subject") == subject)
    rows = registry.select("schema_id", "schema_json").collect()
    return {r.schema_id: RecordSchema.parse(r.schema_json) for r in rows}


def registered(registry: DataFrame, schema_id: int, subject: str | None = None) -> RecordSchema:
    """The schema registered under ``schema_id`` (and ``subject``); fails if it is not registered."""
    schemas = writer_schemas(registry.where(F.col("schema_id") == schema_id), subject)
    if schema_id not in schemas:
        where = f" under subject {subject!r}" if subject else ""
        raise LookupError(f"schema id {schema_id} is not registered{where}")
    return schemas[schema_id]
