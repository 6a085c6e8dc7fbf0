"""Repeatable event generation as projections over an index column.

Producers that emit records in paced loops become one projection over a
DataFrame of indices (``spark.range`` or a ``rate`` stream): ids are salted
hashes of the index, so every run with the same seed gives the same rows, and
the work spreads over all partitions of the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.ids import hashed_uuid

# Records per burst and the pause between bursts of the paced producers, in ms.
BURST_SIZE = 100
BURST_PAUSE_MS = 100
# Sensor producer: number of sensors, readings per sensor in turn, ms between readings.
SENSOR_COUNT = 10
READINGS_PER_SENSOR = 100
READING_INTERVAL_MS = 100


def _uniform(seed: str, i: Column) -> Column:
    """A repeatable value in [0, 1) from the salted hash of the index."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), i.cast("string"))), 1, 13), 16, 10).cast("double")
    return h / F.lit(float(16**13))


def generate_events(index_df: DataFrame, seed: str, start_ms: int, index: str = "id") -> DataFrame:
    """EventLog records ``(event_id, event_ts)``: a hashed id and bursts of 100 records 100 ms apart."""
    i = F.col(index).cast("long")
    return index_df.select(
        hashed_uuid(seed, i).alias("event_id"),
        (F.lit(start_ms) + F.floor(i / BURST_SIZE) * BURST_PAUSE_MS).cast("long").alias("event_ts"),
    )


def generate_key_values(index_df: DataFrame, seed: str, prefix: str, index: str = "id") -> DataFrame:
    """Key/value pairs ``(key, value)``: a hashed key and ``<prefix>:<second hashed id>``."""
    i = F.col(index).cast("long")
    return index_df.select(
        hashed_uuid(f"{seed}:key", i).alias("key"),
        F.concat_ws(":", F.lit(prefix), hashed_uuid(f"{seed}:value", i)).alias("value"),
        i.alias("seq"),
    )


def generate_readings(index_df: DataFrame, seed: str, start_ms: int, index: str = "id") -> DataFrame:
    """Sensor readings: sensors ``id:0``..``id:9`` in turn, 100 readings each, 100 ms apart, values in [0, 1)."""
    i = F.col(index).cast("long")
    sensor = F.pmod(F.floor(i / READINGS_PER_SENSOR), F.lit(SENSOR_COUNT))
    return index_df.select(
        F.concat(F.lit("id:"), sensor.cast("string")).alias("id"),
        (F.lit(start_ms) + i * READING_INTERVAL_MS).alias("timestamp"),
        _uniform(seed, i).alias("temperature"),
    )
