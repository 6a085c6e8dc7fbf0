"""Removing redelivered copies and picking one row per key.

Topic readers redeliver messages; a copy carries the same position
(partition and offset) and is identical to the original. Dropping copies is
a hash aggregate on the position, which spreads evenly because offsets are
unique within a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENSOR_POSITION = ("src_partition", "src_offset")
TOPIC_POSITION = ("topic", "partition", "offset")
#: Rows that one task holds at most, on average, where it groups whole rows in memory.
ROWS_PER_TASK = 500_000


def task_count(df: DataFrame) -> int:
    """How many partitions ``df`` needs for ROWS_PER_TASK rows in each, or as many as there are cores."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def distinct_positions(df: DataFrame, position: Sequence[str] = SENSOR_POSITION) -> DataFrame:
    """Keep one row per message position (copies are identical, so any one)."""
    return df.dropDuplicates(list(position))


def distinct_positions_within(
    df: DataFrame, group_cols: Sequence[str], position: Sequence[str] = SENSOR_POSITION, tasks: int | None = None
) -> DataFrame:
    """Drop copies when every copy falls in the same group of ``group_cols``.

    Hash-partitioning on the group columns first lets the copy removal and a
    following ``groupBy(group_cols)`` share a single exchange instead of
    shuffling once by position and again by group. A task keeps all positions
    of its rows, so the number of ``tasks`` follows that of the rows.
    """
    return df.repartition(tasks or task_count(df), *group_cols).dropDuplicates([*group_cols, *position])


def first_by_order(
    df: DataFrame, key: str, order: Sequence[Column], payload: Sequence[str], largest: bool = False
) -> DataFrame:
    """One row per ``key``: the row with the smallest (or largest) ``order`` tuple.

    Uses ``min``/``max`` over a struct, which aggregates partially on the map
    side, so a hot key does not pile its rows into one task.
    """
    pick = F.max if largest else F.min
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, names)], *[F.col(p) for p in payload])
    chosen = df.groupBy(key).agg(pick(packed).alias("_row"))
    return chosen.select(key, *[F.col(f"_row.{p}").alias(p) for p in payload])
