"""Explicit schemas for every table and record the library reads or writes.

Nothing is inferred from data: readers and streams always pass one of these.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DoubleType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw input tables, as producers and topic readers land them.
SENSOR_READINGS = _struct(
    ("sensor_id", StringType()),
    ("reading_ts", LongType()),
    ("temperature", DoubleType()),
    ("src_partition", IntegerType()),
    ("src_offset", LongType()),
    ("arrival_ms", LongType()),
)

EVENT_LOG = _struct(
    ("event_id", StringType()),
    ("event_ts", LongType()),
    ("producer_task", IntegerType()),
    ("arrival_ms", LongType()),
)

# The fixed columns a topic reader returns for every message.
TOPIC_MESSAGES = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("publish_time", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

KEY_VALUES = _struct(
    ("key", StringType()),
    ("value", StringType()),
    ("seq", LongType()),
)

KEY_VALUE_TIMES = _struct(
    ("seq", LongType()),
    ("arrival_ms", LongType()),
)

LOOKUP_KEYS = _struct(
    ("request_id", LongType()),
    ("key", StringType()),
    ("asked_ms", LongType()),
)

SCHEMA_REGISTRY = _struct(
    ("schema_id", IntegerType()),
    ("subject", StringType()),
    ("version", IntegerType()),
    ("schema_json", StringType()),
)

LABEL_RULES = _struct(
    ("rule_no", IntegerType()),
    ("divisors", ArrayType(LongType())),
    ("label", StringType()),
)

TABLES = {
    "sensor_readings": SENSOR_READINGS,
    "event_log": EVENT_LOG,
    "biz_messages": TOPIC_MESSAGES,
    "key_values": KEY_VALUES,
    "key_value_times": KEY_VALUE_TIMES,
    "lookup_keys": LOOKUP_KEYS,
    "schema_registry": SCHEMA_REGISTRY,
    "label_rules": LABEL_RULES,
}

# Record contracts: field name and Spark type, in wire order. Every field
# of these records is required (non-null).
EVENT_LOG_RECORD = (("eventId", StringType()), ("eventTimestamp", LongType()))
BIZ_EVENT_RECORD = EVENT_LOG_RECORD
SUPER_BIZ_EVENT_RECORD = (
    ("eventId", StringType()),
    ("eventEventId", StringType()),
    ("eventTimestamp", LongType()),
    ("eventPublishTimestamp", LongType()),
)
