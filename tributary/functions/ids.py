"""Identifier expressions: random and repeatable version-4 UUID text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase canonical UUID text: 8-4-4-4-12 hex digits, nothing else.
UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def random_uuid() -> Column:
    """A fresh random version-4 UUID per row (Spark's ``uuid()``)."""
    return F.expr("uuid()")


def hashed_uuid(salt: str, key: Column) -> Column:
    """A repeatable version-4-shaped UUID from ``md5('<salt>:<key>')``.

    The same key always gives the same id, so reruns and replays produce the
    same output, unlike :func:`random_uuid`.
    """
    h = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def is_canonical_uuid(c: Column) -> Column:
    """True when ``c`` is lowercase canonical UUID text; false for null."""
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def processing_time_ms() -> Column:
    """The processing clock in epoch milliseconds (fixed for one query or micro-batch)."""
    return F.unix_millis(F.current_timestamp())
