"""Session windows over epoch-millisecond times: runs of rows without a longer pause.

Rows are first combined within cells as long as the allowed pause, as the rows
of a cell always belong to one session. Cells are joined to runs within blocks
of BLOCK_CELLS cells. Only runs that reach the edge of a block can go on in
another one, so these few are all that is put in order over a key's whole time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.time import floor_to

BLOCK_CELLS = 64


def block_of(time_ms: str, pause_ms: int):
    """Start of the block of cells that ``time_ms`` falls in."""
    return floor_to(time_ms, BLOCK_CELLS * pause_ms)


def _join_runs(parts: DataFrame, group: Sequence[str], pause_ms: int) -> DataFrame:
    """Join the ``parts`` (first, last, sum, n) of each ``group`` that follow each other without a longer pause."""
    in_order = Window.partitionBy(*group).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause_ms, F.lit(True))
    numbered = parts.withColumn("starts", starts.cast("long")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy(*group, "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("sum").alias("sum"), F.sum("n").alias("n"))


def session_average(
    df: DataFrame, key: str, time_ms: str, value: str, pause_ms: int, tasks: int | None = None
) -> DataFrame:
    """Per key and session: ``first_ms``, ``last_ms``, ``average`` of ``value`` and ``count``.

    A row more than ``pause_ms`` after the one before it starts a new session.
    A ``block`` column already present (see :func:`block_of`) is used as is.
    The order of the rows does not matter. ``tasks`` sets how many tasks share
    the runs; by default the session's settings do.
    """
    if "block" not in df.columns:
        df = df.withColumn("block", block_of(time_ms, pause_ms))
    cells = df.groupBy(key, "block", floor_to(time_ms, pause_ms).alias("cell")).agg(
        F.min(time_ms).alias("first"), F.max(time_ms).alias("last"), F.sum(value).alias("sum"), F.count(value).alias("n"))
    runs = _join_runs(cells, [key, "block"], pause_ms)
    inside = (F.col("first") >= F.col("block") + pause_ms) & (
        F.col("last") < F.col("block") + (BLOCK_CELLS - 1) * pause_ms)
    # Runs at the edges of blocks have no home, and so come together.
    homed = runs.select(key, F.when(inside, F.col("block")).alias("home"), "first", "last", "sum", "n")
    if tasks:
        homed = homed.repartition(tasks, key, "home")
    return _join_runs(homed, [key, "home"], pause_ms).select(
        key, F.col("first").alias("first_ms"), F.col("last").alias("last_ms"),
        (F.col("sum") / F.col("n")).alias("average"), F.col("n").alias("count"))
