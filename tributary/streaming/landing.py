"""Landing streams as Parquet tables in hourly arrival buckets, and manifests of committed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.functions.time import hour_bucket
from tributary.schemas import EVENT_LOG, SENSOR_READINGS
from tributary.session import new_run_dir
from tributary.streaming.runner import read_parquet_stream, read_table_stream, run_available_now


def hourly_buckets(df: DataFrame, time_ms: str = "arrival_ms") -> DataFrame:
    """Add ``bucket``, the UTC hour of ``time_ms`` as ``yyyy-MM-dd--HH`` (the folder of each row)."""
    return df.withColumn("bucket", hour_bucket(time_ms))


def parquet_sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = "bucket"):
    """A checkpointed Parquet file sink.

    Files become visible only when their batch commits to the sink's log, and
    a restarted batch is written again under the same batch id, so readers
    never see a partial or repeated batch.
    """
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.outputMode("append")


def land(spark: SparkSession, inbox: str, schema: StructType, out: str, checkpoint: str) -> None:
    """Land every new file of ``inbox`` once, bucketed by arrival hour, then stop."""
    stream = hourly_buckets(read_parquet_stream(spark, inbox, schema))
    run_available_now(parquet_sink(stream, out, checkpoint))


def _land_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType, job: str) -> str:
    """Land table ``name`` as a stream, stopping and resuming once; returns the landed table's folder."""
    run = new_run_dir(spark, job)
    stream = hourly_buckets(read_table_stream(spark, tables_dir, name, schema))
    for _ in range(2):
        run_available_now(parquet_sink(stream, f"{run}/table", f"{run}/checkpoint"))
    return f"{run}/table"


def event_log_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the event log stream in hourly arrival buckets across a restart; return the landed table."""
    out = _land_table(spark, tables_dir, "event_log", EVENT_LOG, "event-log-landing")
    return spark.read.parquet(out).select(*EVENT_LOG.fieldNames(), "bucket")


def sensor_readings_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the sensor stream in hourly arrival buckets across a restart; return the landed table."""
    out = _land_table(spark, tables_dir, "sensor_readings", SENSOR_READINGS, "sensor-landing")
    return spark.read.parquet(out).select(*SENSOR_READINGS.fieldNames(), "bucket")


def committed_files(spark: SparkSession, table: str) -> DataFrame:
    """One row per committed data file of a landed table: path, bucket, size on disk, rows.

    Reading the table goes through the sink's commit log, so files of
    uncommitted or failed batches are never listed.
    """
    files = spark.read.parquet(table).select(
        F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_size").alias("file_size"), "bucket"
    )
    manifest = files.groupBy("uri", "file_size", "bucket").agg(F.count(F.lit(1)).alias("row_count"))
    path = F.regexp_replace("uri", "^file:(//)?", "")
    return manifest.select(path.alias("file_path"), "bucket", "file_size", "row_count")


def event_log_commit_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the event log, then publish a manifest table of its committed files."""
    out = _land_table(spark, tables_dir, "event_log", EVENT_LOG, "event-log-manifest")
    manifest_path = f"{out}-manifest"
    committed_files(spark, out).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)
