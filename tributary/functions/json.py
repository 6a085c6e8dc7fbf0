"""Rendering records as one-line JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_json(fields: Sequence[tuple[str, Column | str]]) -> Column:
    """Compact JSON object of ``(name, value)`` pairs, in order.

    No spaces; strings are JSON-escaped with non-ASCII kept as characters;
    null fields are omitted, so an all-null record renders ``{}``.
    """
    cols = [(F.col(v) if isinstance(v, str) else v).alias(name) for name, v in fields]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
