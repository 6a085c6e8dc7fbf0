"""Event-time arithmetic on epoch-millisecond columns.

Times stay ``BIGINT`` milliseconds, as producers write them. Everything here
is integer arithmetic, so results do not depend on the session time zone and
round down correctly before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
MINUTE_MS = 60_000
DAY_MS = 86_400_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms`` (floor, also below 0)."""
    ms = col_(ms)
    return ms - F.pmod(ms, F.lit(size_ms))


def window_bounds(ms: Column | str, size_ms: int) -> tuple[Column, Column]:
    """Half-open tumbling window ``[start, end)`` of ``size_ms`` holding ``ms``."""
    start = floor_to(ms, size_ms)
    return start, start + F.lit(size_ms)


def hour_bucket(ms: Column | str) -> Column:
    """UTC hour of ``ms`` formatted ``yyyy-MM-dd--HH``, the landing folder name."""
    ms = col_(ms)
    day = F.date_from_unix_date(((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))
    hour = (F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")
    return F.concat(day.cast("string"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))


def hour_bucket_start(bucket: Column | str) -> Column:
    """Epoch ms of the start of a ``yyyy-MM-dd--HH`` bucket (inverse of :func:`hour_bucket`)."""
    b = col_(bucket)
    day = F.unix_date(F.to_date(F.substring(b, 1, 10), "yyyy-MM-dd")).cast("long")
    hour = F.substring(b, 13, 2).cast("long")
    return day * F.lit(DAY_MS) + hour * F.lit(HOUR_MS)


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated toward the past."""
    return F.unix_millis(col_(ts))


def millis_to_timestamp(ms: Column | str) -> Column:
    """TIMESTAMP of an epoch-millisecond column, for watermarks and Spark windows."""
    return F.timestamp_millis(col_(ms))
