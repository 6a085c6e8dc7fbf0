"""Topic pipelines: read, publish, relay and re-wrap schema-tagged messages, with a lineage ledger.

A topic is addressed by a format and options. With ``format="kafka"`` the
jobs use Spark's Kafka source and sink (``subscribe``, earliest offsets,
``topic`` column). The default is a folder of Parquet files partitioned by
``topic`` with the Kafka columns, which needs no broker and keeps the same
job code.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.avro import decode_frames, encode_framed
from tributary.operators.dedup import TOPIC_POSITION
from tributary.operators.quality import flag_required
from tributary.operators.wrap import super_event_fields
from tributary.plans.messages import BIZ_READER, BIZ_SCHEMA_ID
from tributary.schemas import EVENT_LOG, KEY_VALUES, TOPIC_MESSAGES
from tributary.session import new_run_dir
from tributary.sources.registry import registered, writer_schemas
from tributary.sources.tables import read_table, table_path
from tributary.streaming.events import read_registry
from tributary.streaming.fan_out import write_batch
from tributary.streaming.offsets import OffsetRecord
from tributary.streaming.runner import read_parquet_stream, read_table_stream, run_available_now

SUPER_BIZ_SCHEMA_ID = 7
BIZ_SUBJECT = "biz-value"


def topic_read(
    spark: SparkSession, topic: str, path: str | None = None, fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic from its earliest offset with the topic reader's fixed columns."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(
            "topic", "partition", "offset", F.col("timestamp").alias("publish_time"), "key", "value"
        )
    stream = read_parquet_stream(spark, path, TOPIC_MESSAGES)
    return stream.where(F.col("topic") == topic)


def topic_writer(df: DataFrame, checkpoint: str, path: str | None = None, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None):
    """A checkpointed writer of ``topic, key, value`` rows (Parquet partitioned by topic, or Kafka)."""
    if fmt == "kafka":
        writer = df.select("topic", "key", "value").writeStream.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        return writer.option("checkpointLocation", checkpoint)
    return (
        df.select("topic", "key", "value").writeStream.format("parquet").partitionBy("topic")
        .option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    )


def read_topic_folder(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Messages written to ``topic`` under a topic folder (committed batches only)."""
    return spark.read.parquet(path).where(F.col("topic") == topic).select("topic", "key", "value")


def read_topic_batches(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Messages a ``foreachBatch`` job wrote to ``topic`` (folders ``topic=T/batch_id=N``)."""
    return spark.read.parquet(path).where(F.col("topic") == topic).select("topic", "key", "value")


def biz_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every stored message from the earliest offset, raw, stopping and resuming once."""
    run = new_run_dir(spark, "biz-topic-read")
    stream = read_table_stream(spark, tables_dir, "biz_messages", TOPIC_MESSAGES)
    for _ in range(2):
        writer = (stream.writeStream.format("parquet").option("path", f"{run}/copy")
                  .option("checkpointLocation", f"{run}/checkpoint"))
        run_available_now(writer)
    return spark.read.parquet(f"{run}/copy").select(*TOPIC_MESSAGES.fieldNames())


def key_value_messages(updates: DataFrame, topic: str = "kv") -> DataFrame:
    """Keyed messages of key/value updates: UTF-8 bytes of key and value, byte for byte; null stays null."""
    return updates.select(
        F.lit(topic).alias("topic"), F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )


def topic_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every key/value update to topic ``kv`` once, across a restart; return what was written."""
    run = new_run_dir(spark, "topic-write")
    stream = key_value_messages(read_table_stream(spark, tables_dir, "key_values", KEY_VALUES))
    for _ in range(2):
        run_available_now(topic_writer(stream, f"{run}/checkpoint", f"{run}/topics"))
    return read_topic_folder(spark, f"{run}/topics", "kv")


def produce_biz_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """EventLog rows as BizEvent messages framed under schema id 1 of subject ``biz-value``.

    Adds ``status``/``reason``; ``value`` is null for rows with a null field.
    Fails at planning if schema 1 is not registered under the subject.
    """
    schema = registered(registry, BIZ_SCHEMA_ID, BIZ_SUBJECT)
    checked = flag_required(events, [("event_id", "eventId"), ("event_ts", "eventTimestamp")])
    value = encode_framed({"eventId": F.col("event_id"), "eventTimestamp": F.col("event_ts")}, schema, BIZ_SCHEMA_ID)
    return checked.select(
        "event_id", "event_ts", "status", "reason",
        F.lit("biz").alias("topic"), F.lit(None).cast("binary").alias("key"),
        F.when(F.col("status") == "valid", value).alias("value"),
    )


def biz_topic_produce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish event log records to topic ``biz``; rows with a null field go to a quarantine."""
    run = new_run_dir(spark, "biz-produce")
    registry = read_table(spark, tables_dir, "schema_registry")
    stream = produce_biz_events(read_table_stream(spark, tables_dir, "event_log", EVENT_LOG), registry)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.where(F.col("status") == "valid").select("key", "value")
            write_batch(valid, f"{run}/topics", "topic=biz", batch_id, "parquet")
            rejected = batch.where(F.col("status") != "valid").select("event_id", "event_ts", "reason")
            write_batch(rejected, f"{run}/quarantine", "rows", batch_id, "parquet")
        finally:
            batch.unpersist()

    run_available_now(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{run}/checkpoint"))
    return read_topic_batches(spark, f"{run}/topics", "biz")


def _relay_messages(batch: DataFrame, target: str, registry_schema, schema_id: int) -> DataFrame:
    value = encode_framed({"eventId": F.col("event_id"), "eventTimestamp": F.col("event_ts")}, registry_schema, schema_id)
    return batch.select(F.lit(target).alias("topic"), F.lit(None).cast("binary").alias("key"), value.alias("value"))


def run_topic_job(messages: DataFrame, registry: str, run: str, job: str, source: str, target: str,
                  shape: Callable[[DataFrame], DataFrame]) -> None:
    """Re-publish what ``shape`` makes of the decoded events of a stream, then stop.

    Each batch reads the schemas registered by then, and writes its output,
    quarantine and ledger below ``run``. A message counts once, however late
    and often it is delivered again.
    """
    spark = messages.sparkSession
    record = OffsetRecord(spark, f"{run}/record")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_frames(batch, "value", writer_schemas(read_registry(spark, registry)), BIZ_READER)
        decoded = decoded.withColumn("filled", F.col("value").isNotNull()).drop("key", "value")
        fresh = record.fresh(decoded, batch_id).persist()
        try:
            ok = F.col("filled") & F.col("reason").isNull()
            out = shape(fresh.where(ok))
            write_batch(out.select("key", "value"), f"{run}/topics", f"topic={target}", batch_id, "parquet")
            bad = fresh.where(F.col("filled") & F.col("reason").isNotNull())
            write_batch(bad.select(*TOPIC_POSITION, "header_id", "reason"), f"{run}/quarantine", "rows", batch_id, "parquet")
            ledger = fresh.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(ok).alias("rows_out")).select(
                F.lit(job).alias("job"), F.lit(source).alias("input_dataset"), F.lit(target).alias("output_dataset"),
                "rows_in", "rows_out")
            write_batch(ledger, f"{run}/ledger", "batches", batch_id, "parquet")
            record.add(batch.select(*TOPIC_POSITION), batch_id)
        finally:
            fresh.unpersist()

    run_available_now(messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{run}/checkpoint"))


def _run_on_biz(spark: SparkSession, tables_dir: str, run: str, job: str, target: str,
                shape: Callable[[DataFrame], DataFrame]) -> None:
    """Run a job over the stored messages of topic ``biz``, stopping and resuming once."""
    messages = read_table_stream(spark, tables_dir, "biz_messages", TOPIC_MESSAGES).where(F.col("topic") == "biz")
    for _ in range(2):
        run_topic_job(messages, table_path(tables_dir, "schema_registry"), run, job, "biz", target, shape)


def biz_topic_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode topic ``biz`` under its writer schemas and re-publish the events under schema 1 to ``sink-biz``."""
    run = new_run_dir(spark, "biz-relay")
    schema = registered(read_table(spark, tables_dir, "schema_registry"), BIZ_SCHEMA_ID)
    _run_on_biz(spark, tables_dir, run, "biz-relay", "sink-biz",
                lambda ok: _relay_messages(ok, "sink-biz", schema, BIZ_SCHEMA_ID))
    return read_topic_batches(spark, f"{run}/topics", "sink-biz")


def wrap_new(ok: DataFrame, schema, schema_id: int, target: str) -> DataFrame:
    """Wrap each decoded event in a new SuperBizEvent: fresh ids, processing-clock times, nothing copied."""
    fields = super_event_fields("event_id", "event_ts")
    return ok.select(F.lit(target).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     encode_framed(fields, schema, schema_id).alias("value"))


def run_lineage_job(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Run the wrapping job to the end of topic ``biz`` (with a restart); returns its run folder."""
    run = new_run_dir(spark, "biz-lineage")
    schema = registered(read_table(spark, tables_dir, "schema_registry"), SUPER_BIZ_SCHEMA_ID)
    _run_on_biz(spark, tables_dir, run, job, "sink-super-biz",
                lambda ok: wrap_new(ok, schema, SUPER_BIZ_SCHEMA_ID, "sink-super-biz"))
    return run


def biz_topic_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrap each decodable ``biz`` message in a new SuperBizEvent sent to ``sink-super-biz``."""
    run = run_lineage_job(spark, tables_dir, "biz-lineage")
    return read_topic_batches(spark, f"{run}/topics", "sink-super-biz").select("topic", "value")


def lineage_summary(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Sum the per-batch ledger into one row per job and input/output dataset."""
    ledger = spark.read.parquet(ledger_path)
    return ledger.groupBy("job", "input_dataset", "output_dataset").agg(
        F.sum("rows_in").alias("rows_in"), F.sum("rows_out").alias("rows_out")
    )


def lineage_ledger(spark: SparkSession, tables_dir: str, job: str = "biz-lineage") -> DataFrame:
    """Lineage of a complete run of the wrapping job: datasets and rows read and written."""
    run = run_lineage_job(spark, tables_dir, job)
    return lineage_summary(spark, f"{run}/ledger/batches")
