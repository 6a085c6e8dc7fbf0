"""Batch jobs over schema-tagged topic messages (``biz_messages``) and their encoding.

Messages are decoded where they are read, before copies are dropped: the
decode is a per-row projection, and dropping copies afterwards shuffles only
positions and decoded fields instead of whole payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.avro import RecordSchema, decode_frames, encode_framed
from tributary.functions.ids import random_uuid
from tributary.functions.time import MINUTE_MS, epoch_millis, floor_to
from tributary.operators.dedup import TOPIC_POSITION
from tributary.plans.event_log import EVENT_COLUMNS, check_event_log_contract
from tributary.session import new_run_dir
from tributary.sources.registry import registered, writer_schemas
from tributary.sources.tables import read_table
from tributary.streaming.sinks import read_split, write_split

# Reader schema of decoded BizEvents: (field, type, output column).
BIZ_READER = (("eventId", "string", "event_id"), ("eventTimestamp", "long", "event_ts"))
# The BizEvent layout that schema id 1 stands for.
BIZ_EVENT_V1 = RecordSchema("BizEvent", (("eventId", "string"), ("eventTimestamp", "long")))
EVENT_LOG_SCHEMA_ID = 6
BIZ_SCHEMA_ID = 1

DECODED_COLUMNS = [*TOPIC_POSITION, "publish_time", "header_id", "schema_id", "reason", "event_id", "event_ts"]


def decode_messages(messages: DataFrame, writers: dict[int, RecordSchema]) -> DataFrame:
    """Decode every message, then keep each (topic, partition, offset) once.

    Adds ``value_len``, ``null_value``, ``header_id``, ``schema_id``,
    ``reason`` (null when decoded or when the value is null), ``event_id``
    and ``event_ts``. The payload itself is dropped.
    """
    flagged = decode_frames(messages, "value", writers, BIZ_READER)
    flagged = flagged.withColumn("value_len", F.length("value")).withColumn("null_value", F.col("value").isNull())
    return flagged.select(*DECODED_COLUMNS, "value_len", "null_value").dropDuplicates(list(TOPIC_POSITION))


def registry_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All messages decoded under the writer schemas of the registry."""
    writers = writer_schemas(read_table(spark, tables_dir, "schema_registry"))
    return decode_messages(read_table(spark, tables_dir, "biz_messages"), writers)


def decoded_only(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.col("null_value") & F.col("reason").isNull())


def _split_decoded(spark: SparkSession, flagged: DataFrame, name: str) -> DataFrame:
    """Write decoded messages and the quarantine as two routes; return the decoded route."""
    routed = flagged.where(~F.col("null_value")).withColumn(
        "route", F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantine"))
    )
    out = new_run_dir(spark, name)
    write_split(routed, "route", out)
    return read_split(spark, out, routed.schema).where(F.col("route") == "decoded")


def decode_biz_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode messages written under schema 1; everything else goes to the quarantine."""
    flagged = decode_messages(read_table(spark, tables_dir, "biz_messages"), {BIZ_SCHEMA_ID: BIZ_EVENT_V1})
    decoded = _split_decoded(spark, flagged, "decode-biz")
    return decoded.select(*TOPIC_POSITION, "event_id", "event_ts")


def decode_mixed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each message by its registered writer schema, resolved to the BizEvent reader."""
    decoded = _split_decoded(spark, registry_decoded(spark, tables_dir), "decode-mixed")
    return decoded.select(*TOPIC_POSITION, "schema_id", "event_id", "event_ts")


def biz_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null message that cannot be decoded, with the first reason it fails."""
    flagged = registry_decoded(spark, tables_dir)
    bad = flagged.where(~F.col("null_value") & F.col("reason").isNotNull())
    return bad.select(*TOPIC_POSITION, F.col("header_id").alias("schema_id"), "value_len", "reason")


def biz_message_schema_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and writer schema id, and how many of them decode."""
    flagged = registry_decoded(spark, tables_dir)
    ok = ~F.col("null_value") & F.col("reason").isNull()
    return flagged.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(ok).alias("decodable")
    )


def biz_publish_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and writer schema: gap between publish time and the event's own timestamp."""
    d = decoded_only(registry_decoded(spark, tables_dir))
    latency = epoch_millis("publish_time") - F.col("event_ts")
    return d.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min(latency).alias("min_latency_ms"),
        F.max(latency).alias("max_latency_ms"),
        F.avg(latency).alias("avg_latency_ms"),
    )


def biz_event_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and one-minute event-time window: decoded messages and distinct events."""
    d = decoded_only(registry_decoded(spark, tables_dir)).withColumn(
        "window_start_ms", floor_to("event_ts", MINUTE_MS)
    )
    per_event = d.groupBy("topic", "window_start_ms", "event_id", "event_ts").agg(F.count(F.lit(1)).alias("n"))
    return per_event.groupBy("topic", "window_start_ms").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("events")
    )


def biz_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (event id, event time): copies, first publish time and topics."""
    d = decoded_only(registry_decoded(spark, tables_dir))
    per_topic = d.groupBy("event_id", "event_ts", "topic").agg(
        F.count(F.lit(1)).alias("n"), F.min("publish_time").alias("first")
    )
    return per_topic.groupBy("event_id", "event_ts").agg(
        F.sum("n").alias("copies"), F.min("first").alias("first_publish_time"), F.count(F.lit(1)).alias("topics")
    )


def biz_message_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, copies, offset range and gaps, null values, publish span."""
    m = read_table(spark, tables_dir, "biz_messages").select(
        *TOPIC_POSITION, "publish_time", F.col("value").isNull().alias("null_value")
    )
    per_offset = m.groupBy(*TOPIC_POSITION).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("null_value").alias("null_value"),
        F.min("publish_time").alias("lo"),
        F.max("publish_time").alias("hi"),
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("n").alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if("null_value").alias("null_values"),
        F.min("lo").alias("first_publish"),
        F.max("hi").alias("last_publish"),
    )
    return agg.select(
        "topic", "partition", "messages",
        (F.col("rows") - F.col("messages")).alias("copies"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        "null_values", "first_publish", "last_publish",
    )


BIZ_MESSAGE_PARTITION_SUMMARY_SQL = """
SELECT topic, partition, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS copies,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       count(DISTINCT "offset") FILTER (WHERE value IS NULL) AS null_values,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM biz_messages GROUP BY 1, 2
"""


def wrap_linked(decoded: DataFrame, id_col: Column | None = None) -> DataFrame:
    """Wrap decoded events in SuperBizEvents that keep the source id and time.

    ``event_id`` is fresh (random unless ``id_col`` is given); the publish
    time becomes ``event_publish_timestamp`` in epoch milliseconds.
    """
    return decoded.select(
        *TOPIC_POSITION,
        (random_uuid() if id_col is None else id_col).alias("event_id"),
        F.col("event_id").alias("event_event_id"),
        F.col("event_ts").alias("event_timestamp"),
        epoch_millis("publish_time").alias("event_publish_timestamp"),
    )


def wrap_events_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded BizEvent wrapped in a traceable SuperBizEvent."""
    return wrap_linked(decoded_only(registry_decoded(spark, tables_dir)))


def encode_event_log(df: DataFrame, schema: RecordSchema, schema_id: int) -> DataFrame:
    """Frame each valid EventLog row as a message under ``schema``; flag the rest ``rejected``."""
    checked = check_event_log_contract(df)
    value = encode_framed({"eventId": F.col("event_id"), "eventTimestamp": F.col("event_ts")}, schema, schema_id)
    return checked.withColumn("value", F.when(F.col("status") == "valid", value))


def encode_event_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize event log rows under the registered EventLog schema; null rows go to the quarantine."""
    schema = registered(read_table(spark, tables_dir, "schema_registry"), EVENT_LOG_SCHEMA_ID)
    encoded = encode_event_log(read_table(spark, tables_dir, "event_log"), schema, EVENT_LOG_SCHEMA_ID)
    out = new_run_dir(spark, "encode-event-log")
    encoded = encoded.select(*EVENT_COLUMNS, "reason", "value", "status")
    write_split(encoded, "status", out)
    return read_split(spark, out, encoded.schema).where(F.col("status") == "valid").select("event_id", "event_ts", "value")
