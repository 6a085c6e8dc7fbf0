"""Wrapping events in new SuperBizEvent records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.ids import processing_time_ms, random_uuid


def super_event_fields(id_col: str, time_col: str, link: bool = False, publish_ms: Column | None = None) -> dict[str, Column]:
    """The four SuperBizEvent fields for each row.

    By default nothing is copied: both ids are fresh random UUIDs and both
    times are the processing clock. With ``link=True`` the record keeps the
    source id (``eventEventId``) and time (``eventTimestamp``), so it can be
    traced back; ``publish_ms`` then sets ``eventPublishTimestamp``.
    """
    now = processing_time_ms()
    if not link:
        return {"eventId": random_uuid(), "eventEventId": random_uuid(), "eventTimestamp": now,
                "eventPublishTimestamp": now}
    return {"eventId": random_uuid(), "eventEventId": F.col(id_col), "eventTimestamp": F.col(time_col).cast("long"),
            "eventPublishTimestamp": now if publish_ms is None else publish_ms}


def wrap_events(df: DataFrame, id_col: str, time_col: str, link: bool = False,
                publish_ms: Column | None = None) -> DataFrame:
    """One SuperBizEvent row per input row (see :func:`super_event_fields`)."""
    fields = super_event_fields(id_col, time_col, link, publish_ms)
    return df.select(*[c.alias(name) for name, c in fields.items()])
