"""Point-in-time joins: what was the latest version of a key when it was asked for?

Which version is latest is decided by its rank, not by its arrival: versions
may arrive out of order. So the answer is a running maximum of the rank over
time. Rows are cut into ranges of (key, time) of about equal size, and a
range starts with the maximum of those before it. A busy key is thus shared
out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import new_run_dir


def latest_as_of(
    versions: DataFrame, requests: DataFrame, key: str, rank: str, arrived: str, asked: str, ranges: int | None = None,
) -> DataFrame:
    """``requests`` with ``rank``: the largest one among the versions of the same key that had arrived by then.

    ``versions`` has the columns ``key``, ``rank`` and ``arrived``; a version
    that arrives at the very time of a request counts. Keys compare exactly.
    ``rank`` is null if no version had arrived, or if the key is null.
    ``ranges`` defaults to the session's number of shuffle partitions.
    """
    spark = versions.sparkSession
    details = [F.col(f"`{c}`") for c in requests.columns]
    timeline = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(arrived).alias("at"), F.lit(0).alias("turn"), F.col(rank).alias("rank"),
        F.lit(None).cast(requests.select(F.struct(*details)).schema[0].dataType).alias("request"),
    ).union(requests.where(F.col(key).isNotNull()).select(
        F.col(key), F.col(asked), F.lit(1), F.lit(None).cast("long"), F.struct(*details)))
    order = ["key", "at", "turn"]
    cut = timeline.repartitionByRange(ranges, *order) if ranges else timeline.repartitionByRange(*order)
    # Written once: ranges are drawn from a sample, and both readers below must see the same ones.
    folder = new_run_dir(spark, "as-of")
    cut.withColumn("range", F.spark_partition_id()).write.parquet(folder)
    timeline = spark.read.parquet(folder)

    so_far = Window.partitionBy("range", "key").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    answered = timeline.withColumn("known", F.max("rank").over(so_far)).where("turn = 1")
    # One row per key and range: a key has several only if it fills whole ranges.
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = timeline.groupBy("key", "range").agg(F.max("rank").alias("top")).select(
        "key", "range", F.max("top").over(earlier).alias("before")).where("before is not null")
    found = answered.join(before, ["key", "range"], "left").select(
        "request.*", F.greatest("known", "before").alias(rank))
    keyless = requests.where(F.col(key).isNull()).select(*details, F.lit(None).cast("long").alias(rank))
    return found.union(keyless)
