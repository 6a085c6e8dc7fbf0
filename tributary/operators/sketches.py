"""Heavy hitters in bounded memory (Misra-Gries summaries, merged across partitions).

Each partition keeps at most ``capacity`` counters. When a batch of rows
pushes it over, every counter is lowered by the (capacity+1)-th largest
count and non-positive counters are dropped. Estimates never exceed the true
count and fall short of it by at most N / (capacity + 1) over N rows; summing
the summaries of all partitions keeps that bound (they are mergeable). Only
``capacity`` rows per partition are shuffled, however many keys there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _summaries(key: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch[key].value_counts(dropna=True), fill_value=0)
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({key: counts.index.astype(object), "_n": counts.values.astype("int64")})

    return run


def heavy_hitters(df: DataFrame, key: str, capacity: int = 2000) -> DataFrame:
    """Candidate frequent values of ``key`` with under-estimated counts ``updates``.

    Nulls are ignored. Error per estimate is at most N / (capacity + 1).
    """
    schema = StructType([df.schema[key], StructField("_n", LongType())])
    partial = df.select(key).where(F.col(key).isNotNull()).mapInPandas(_summaries(key, capacity), schema)
    return partial.groupBy(key).agg(F.sum("_n").alias("updates"))
