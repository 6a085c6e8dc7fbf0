"""Tumbling event-time windows over epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.time import window_bounds


def assign_tumbling_window(df: DataFrame, time_ms: str, size_ms: int, prefix: str = "window") -> DataFrame:
    """Tag rows with the half-open window ``[start, end)`` holding ``time_ms``.

    Windows are epoch-aligned; a time of -1 belongs to ``[-size, 0)``.
    """
    start, end = window_bounds(time_ms, size_ms)
    return df.withColumn(f"{prefix}_start_ms", start).withColumn(f"{prefix}_end_ms", end)


def window_average(
    df: DataFrame,
    key: str,
    time_ms: str,
    value: str,
    size_ms: int = 5_000,
    avg_name: str = "temperature",
    count_name: str = "reading_count",
) -> DataFrame:
    """Per key and tumbling window, the mean of ``value`` and the row count.

    Emits ``(key, window_end_ms, avg_name, count_name)``; empty windows emit
    nothing. A ``window_end_ms`` column already present is used as is. Only sum and count are kept per group, so the aggregate is
    partial on the map side and its streaming state is two numbers per window.
    """
    if "window_end_ms" not in df.columns:
        df = df.withColumn("window_end_ms", window_bounds(time_ms, size_ms)[1])
    return (
        df.groupBy(key, "window_end_ms")
        .agg(F.avg(value).alias(avg_name), F.count(F.lit(1)).alias(count_name))
    )


def all_present(*cols: str) -> Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
