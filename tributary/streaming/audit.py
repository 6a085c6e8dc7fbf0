"""Filtering a stream with an audit trail: rejected rows leave a fresh event, and nothing of themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.ids import is_canonical_uuid
from tributary.plans.event_log import EVENT_COLUMNS, route_with_audit
from tributary.schemas import EVENT_LOG
from tributary.session import new_run_dir
from tributary.streaming.fan_out import Route, fan_out
from tributary.streaming.runner import read_table_stream


def audit_routes() -> dict[str, Route]:
    """Rows whose id is canonical UUID text go to ``kept``; each other row puts one audit event into ``audit``.

    Where a row goes depends on its id alone. So when a batch is run again
    after a failure, both routes replace their share of it by the same rows,
    audit events under new ids.
    """
    passes = is_canonical_uuid(F.col("event_id"))

    def kept(batch: DataFrame) -> DataFrame:
        return batch.where(passes).select(*EVENT_COLUMNS)

    def audit(batch: DataFrame) -> DataFrame:
        return route_with_audit(batch.where(~passes), F.lit(False)).select(*EVENT_COLUMNS)

    return {"kept": (kept, "parquet"), "audit": (audit, "parquet")}


def read_audited(spark: SparkSession, root: str) -> DataFrame:
    """Both outputs, tagged by ``route``."""
    outputs = [
        spark.read.schema(EVENT_LOG).parquet(f"{root}/{route}").select(F.lit(route).alias("route"), *EVENT_COLUMNS)
        for route in audit_routes()]
    return outputs[0].union(outputs[1])


def event_audit_filter_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event log through the id filter; every row ends as one kept row or one audit event."""
    run = new_run_dir(spark, "event-audit-stream")
    stream = read_table_stream(spark, tables_dir, "event_log", EVENT_LOG)
    fan_out(stream, audit_routes(), f"{run}/out", f"{run}/checkpoint")
    return read_audited(spark, f"{run}/out")
