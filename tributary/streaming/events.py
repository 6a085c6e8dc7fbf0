"""Decoding topics continuously: events landed once, and schemas that are registered while the job runs.

Writer schemas are read anew for every batch, so a job learns of new ones
without a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.avro import decode_frames, header_id
from tributary.functions.avro_batches import UNKNOWN_SCHEMA
from tributary.functions.time import DAY_MS, epoch_millis, floor_to, hour_bucket
from tributary.operators.dedup import TOPIC_POSITION
from tributary.plans.messages import BIZ_READER
from tributary.schemas import SCHEMA_REGISTRY, TOPIC_MESSAGES
from tributary.session import new_run_dir
from tributary.sources.registry import writer_schemas
from tributary.sources.tables import read_table, table_path
from tributary.streaming.fan_out import write_batch
from tributary.streaming.offsets import OffsetRecord
from tributary.streaming.replay import deliver
from tributary.streaming.runner import read_parquet_stream, read_table_stream, run_available_now

EVENTS = "event_id string, event_ts long, topic string, publish_time timestamp, batch_id int, bucket string"
SEEN = "event_id string, event_ts long, batch_id int, day long"
#: Beyond so many days in one batch, all days are searched for events that have landed.
LISTED_DAYS = 1000
WAITING = "topic string, partition int, offset long, value binary, batch_id int"
SETTLED = ("topic string, partition int, offset long, schema_id int, event_id string, event_ts long, "
           "batch_id int, status string")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """All schemas registered by now in the table or folder of tables at ``path``."""
    return spark.read.schema(SCHEMA_REGISTRY).option("recursiveFileLookup", "true").parquet(path)


class EventTable:
    """Events landed in hourly folders of their publish time, each (id, time) once.

    A list of the landed events by day of event time stands beside them. New
    events are only compared with those of the days they belong to.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        for name, schema, part in (("events", EVENTS, "bucket"), ("seen", SEEN, "day")):
            spark.createDataFrame([], schema).drop("batch_id", part).write.mode("ignore").parquet(
                f"{folder}/{name}/batch_id=-1/{part}=0")

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Land those of ``events`` (id, time, topic, publish time) that no earlier batch has landed."""
        first = F.min(F.struct("publish_time", "topic")).alias("first")
        events = events.groupBy("event_id", "event_ts").agg(first).withColumn(
            "day", F.floor(floor_to("event_ts", DAY_MS) / DAY_MS).cast("long")).persist()
        try:
            days = [r.day for r in events.select("day").distinct().limit(LISTED_DAYS + 1).collect()]
            seen = self.spark.read.schema(SEEN).parquet(f"{self.folder}/seen").where(F.col("batch_id") < batch_id)
            if len(days) <= LISTED_DAYS:
                seen = seen.where(F.col("day").isin(days))
            fresh = events.join(seen, ["day", "event_id", "event_ts"], "left_anti").select(
                "event_id", "event_ts", "first.topic", "first.publish_time", "day",
                hour_bucket(epoch_millis("first.publish_time")).alias("bucket")).persist()
            try:
                for name, part, columns in (("seen", "day", ["event_id", "event_ts"]),
                                            ("events", "bucket", ["event_id", "event_ts", "topic", "publish_time"])):
                    fresh.select(*columns, part).write.mode("overwrite").partitionBy(part).parquet(
                        f"{self.folder}/{name}/batch_id={batch_id}")
            finally:
                fresh.unpersist()
        finally:
            events.unpersist()

    def read(self) -> DataFrame:
        return self.spark.read.schema(EVENTS).parquet(f"{self.folder}/events").drop("batch_id")


def land_events(messages: DataFrame, registry: str, folder: str) -> None:
    """Decode the messages of a stream and land their events in ``folder``, then stop; broken ones go to a quarantine."""
    spark = messages.sparkSession
    table, record = EventTable(spark, f"{folder}/table"), OffsetRecord(spark, f"{folder}/record")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_frames(batch.where("value is not null"), "value", writer_schemas(read_registry(spark, registry)),
                                BIZ_READER).drop("key", "value").persist()
        try:
            table.add(decoded.where("reason is null"), batch_id)
            broken = decoded.where("reason is not null").select(*TOPIC_POSITION, "header_id", "reason")
            write_batch(record.fresh(broken, batch_id), folder, "quarantine", batch_id, "parquet")
            record.add(broken.select(*TOPIC_POSITION), batch_id)
        finally:
            decoded.unpersist()

    run_available_now(messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{folder}/checkpoint"))


def biz_event_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the events of all biz topics, each once however often it was sent; stops and resumes once."""
    run = new_run_dir(spark, "event-landing")
    messages = read_table_stream(spark, tables_dir, "biz_messages", TOPIC_MESSAGES)
    for _ in range(2):
        land_events(messages, table_path(tables_dir, "schema_registry"), run)
    return EventTable(spark, f"{run}/table").read().select("event_id", "event_ts", "topic", "publish_time", "bucket")


def decode_as_registered(messages: DataFrame, registry: str, folder: str) -> None:
    """Decode every message of a stream once its schema is known, then stop.

    Messages under unknown schemas wait in ``folder`` and are tried again with
    every batch. Each batch writes what it settled and what still waits.
    ``registry`` is a table or folder of tables that may grow.
    """
    spark = messages.sparkSession
    record = OffsetRecord(spark, f"{folder}/record")
    spark.createDataFrame([], WAITING).drop("batch_id").write.mode("ignore").parquet(f"{folder}/waiting/batch_id=-1")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        new = record.fresh(batch.where("value is not null").select(*TOPIC_POSITION, "value"), batch_id)
        held = spark.read.schema(WAITING).parquet(f"{folder}/waiting").where(F.col("batch_id") == batch_id - 1)
        decoded = decode_frames(new.union(held.drop("batch_id")), "value", writer_schemas(read_registry(spark, registry)),
                                BIZ_READER)
        status = F.when(F.col("reason").isNull(), "decoded").when(F.col("reason") == UNKNOWN_SCHEMA, "waiting").otherwise(
            "rejected")
        decoded = decoded.withColumn("status", status).persist()
        try:
            settled = decoded.where("status <> 'waiting'").select(
                *TOPIC_POSITION, F.col("header_id").alias("schema_id"), "event_id", "event_ts", "reason", "status")
            settled.write.mode("overwrite").partitionBy("status").parquet(f"{folder}/settled/batch_id={batch_id}")
            write_batch(decoded.where("status = 'waiting'").select(*TOPIC_POSITION, "value"), folder, "waiting", batch_id,
                        "parquet")
            record.add(batch.where("value is not null").select(*TOPIC_POSITION), batch_id)
        finally:
            decoded.unpersist()

    run_available_now(messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{folder}/checkpoint"))


def message_states(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message that :func:`decode_as_registered` has read: decoded, rejected, or waiting for its schema."""
    waiting = spark.read.schema(WAITING).parquet(f"{folder}/waiting")
    settled = spark.read.schema(SETTLED).parquet(f"{folder}/settled")
    open_messages = waiting.join(settled, list(TOPIC_POSITION), "left_anti").dropDuplicates(list(TOPIC_POSITION))
    states = open_messages.select(
        *TOPIC_POSITION, header_id(F.col("value")).alias("schema_id"), F.lit("waiting").alias("status"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("long").alias("event_ts"))
    return settled.select(*states.columns).union(states)


def biz_schema_rollout_job(
    spark: SparkSession, tables_dir: str, steps: tuple[tuple[int, ...], ...] = ((1,), (2, 4, 6))
) -> DataFrame:
    """Decode the biz topics while schemas are registered; return what became of every message.

    The ids of ``steps`` become known one step after the other, each before a
    further part of the messages arrives; all others follow before the last part.
    """
    run = new_run_dir(spark, "schema-rollout")
    registry = read_table(spark, tables_dir, "schema_registry")
    messages = read_table(spark, tables_dir, "biz_messages")
    inbox, known = f"{run}/inbox", [k for step in steps for k in step]
    for k in range(len(steps) + 1):
        now = F.col("schema_id").isin(list(steps[k])) if k < len(steps) else ~F.col("schema_id").isin(known)
        deliver(registry.where(now), f"{run}/registry", f"step-{k}")
        deliver(messages.where(F.pmod("offset", F.lit(len(steps) + 1)) == k), inbox, f"part-{k}")
        decode_as_registered(read_parquet_stream(spark, inbox, TOPIC_MESSAGES), f"{run}/registry", run)
    return message_states(spark, run)
