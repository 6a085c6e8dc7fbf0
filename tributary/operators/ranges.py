"""Work on ordered keys in ranges of about equal size, so that a busy key is shared out over many tasks.

Rows are sorted into ranges of (key, order). A quiet key lies in one range, a
busy one fills several that follow each other. Each range is then worked on
alone, and what it needs of the other ranges of a key is added from one small
row per key and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import new_run_dir


def in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """``df`` with ``range``, the number of its range in ``order``; rows equal in ``order`` share one.

    Written once: ranges are drawn from a sample, and every later step must see
    the same ones. ``ranges`` defaults to the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    cut = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    folder = new_run_dir(spark, "ranges")
    cut.withColumn("range", F.spark_partition_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def current_spans(versions: DataFrame, key: str, rank: str, arrived: str, ranges: int | None = None) -> DataFrame:
    """The versions that were ever current, with ``valid_to``: when a version of a higher rank took over.

    The current version of a key is the one of the highest rank that has
    arrived. Versions may arrive out of order; one that arrives no sooner than
    a higher rank is never current and has no row. ``valid_to`` is null for a
    key's last version. ``rank`` must be unique within a key.
    """
    cut = in_ranges(versions, [key, rank], ranges)
    higher = Window.partitionBy("range", key).orderBy(F.col(rank).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = cut.groupBy(key, "range").agg(F.min(arrived).alias("_first")).select(
        key, "range", F.min("_first").over(later).alias("_after")).where("_after is not null")
    spans = cut.withColumn("_next", F.min(arrived).over(higher)).join(after, [key, "range"], "left")
    spans = spans.withColumn("valid_to", F.least("_next", "_after"))
    return spans.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col(arrived))).select(
        *versions.columns, "valid_to")


def with_neighbours(
    df: DataFrame, key: str, order: Sequence[str], value: str, reach: int,
    ranges: int | None = None, block: int = 10_000,
) -> DataFrame:
    """``df`` with ``neighbours``: the sorted values of a row, the ``reach`` before and the ``reach`` after it.

    Neighbours are those of the same key in ``order``; there are fewer at its
    ends. Rows equal in ``key`` and ``order`` are copies and count once. Keys
    are cut into blocks of ``block`` rows, and rows near a cut go to both sides.
    """
    cut = in_ranges(df, [key, *order], ranges)
    in_range = Window.partitionBy("range", key).orderBy(*order)
    place = F.struct(*order)
    # Copies have equal ranks and follow each other.
    ranked = cut.withColumn("_rank", F.dense_rank().over(in_range)).withColumn("_before", F.lag(place).over(in_range))
    ranked = ranked.where(~place.eqNullSafe(F.col("_before"))).drop("_before")
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranked.groupBy(key, "range").agg(F.max("_rank").alias("_n")).select(
        key, "range", F.sum("_n").over(earlier).alias("_start")).where("_start is not null")
    at = ranked.join(starts, [key, "range"], "left").withColumn(
        "_at", F.col("_rank") + F.coalesce("_start", F.lit(0)) - 1)

    own = F.floor(F.col("_at") / block)
    sides = F.array_distinct(F.array(
        own, F.floor((F.col("_at") - reach) / block), F.floor((F.col("_at") + reach) / block)))
    dealt = at.withColumn("_own", own).withColumn("_block", F.explode(sides))
    around = Window.partitionBy(key, "_block").orderBy("_at").rowsBetween(-reach, reach)
    found = dealt.withColumn("neighbours", F.sort_array(F.collect_list(value).over(around)))
    return found.where("_block = _own").select(*df.columns, "neighbours")


def middle(values: str) -> Column:
    """Median of a sorted array: the middle element, or the mean of the middle two."""
    size = F.size(values)
    low, high = F.floor((size + 1) / 2).cast("int"), F.floor(size / 2).cast("int") + 1
    return (F.element_at(values, low) + F.element_at(values, high)) / 2
