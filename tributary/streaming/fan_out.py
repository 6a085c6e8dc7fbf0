"""Sending every record of a stream to several outputs.

Each micro-batch is cached once and written to every route with
``foreachBatch``. A route writes its batch into its own ``batch_id=N``
folder, replacing whatever an earlier attempt of the same batch left there,
so a batch that failed halfway and is run again leaves each route with every
row exactly once. Routes do not commit together; readers see a route's
batch as soon as that route's write completes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tributary.plans.event_log import event_json
from tributary.schemas import EVENT_LOG
from tributary.session import new_run_dir
from tributary.streaming.runner import read_table_stream, run_available_now

# A route: how to shape a batch, and the format to write it in.
Route = tuple[Callable[[DataFrame], DataFrame], str]


def write_batch(df: DataFrame, root: str, route: str, batch_id: int, fmt: str) -> None:
    """Write one route's share of one batch, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(f"{root}/{route}/batch_id={batch_id}")


def fan_out(
    stream: DataFrame,
    routes: Mapping[str, Route],
    root: str,
    checkpoint: str,
) -> None:
    """Write every row of ``stream`` to every route under ``root``, then stop."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, (shape, fmt) in routes.items():
                write_batch(shape(batch), root, name, batch_id, fmt)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    run_available_now(writer)


def event_routes() -> dict[str, Route]:
    """The event log's three zones: validated Parquet (no check yet), raw Parquet and JSON text lines."""
    def same(df: DataFrame) -> DataFrame:
        return df

    def as_json_lines(df: DataFrame) -> DataFrame:
        return df.select(event_json().alias("value"))

    return {"validated": (same, "parquet"), "raw": (same, "parquet"), "text": (as_json_lines, "text")}


def read_routes(spark: SparkSession, root: str) -> DataFrame:
    """All three zones read back and tagged by route; text lines are parsed back into their fields."""
    json_schema = StructType([StructField("eventId", StringType()), StructField("eventTimestamp", LongType())])
    parquet = [
        spark.read.parquet(f"{root}/{r}").select(
            F.lit(r).alias("route"), "event_id", "event_ts", F.lit(None).cast("string").alias("line")
        )
        for r in ("validated", "raw")
    ]
    text = spark.read.text(f"{root}/text").select(
        F.lit("text").alias("route"),
        F.from_json("value", json_schema).alias("j"),
        F.col("value").alias("line"),
    ).select("route", F.col("j.eventId").alias("event_id"), F.col("j.eventTimestamp").alias("event_ts"), "line")
    return parquet[0].unionByName(parquet[1]).unionByName(text)


def event_log_fan_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event log to three zones and read them back, tagged by route."""
    run = new_run_dir(spark, "event-log-fan-out")
    root = f"{run}/zones"
    fan_out(read_table_stream(spark, tables_dir, "event_log", EVENT_LOG), event_routes(), root, f"{run}/checkpoint")
    return read_routes(spark, root)
