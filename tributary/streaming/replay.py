"""Delivering a stored table to a file-stream inbox in ordered slices.

Backfills and reprocessing feed a streaming job from history: each slice of
the table (an arrival hour, a range of sequence numbers) is written as new
files into the job's inbox, and the job runs once per slice. Every slice is a
distributed write of the rows that fall in it, filtered at the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame


def deliver(df: DataFrame, inbox: str, name: str) -> None:
    """Write ``df`` as a new slice ``name`` of the inbox (visible once the write commits)."""
    df.write.mode("errorifexists").parquet(f"{inbox}/{name}")


def replay(
    df: DataFrame,
    inbox: str,
    slices: Iterable[tuple[str, Column]],
    after_each: Callable[[str], None],
) -> None:
    """For each ``(name, condition)`` in order: deliver the matching rows, then call ``after_each(name)``."""
    for name, condition in slices:
        deliver(df.where(condition), inbox, name)
        after_each(name)
