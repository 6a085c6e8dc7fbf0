"""Comparing each row with its predecessor in the same key, with hot keys split.

A plain window partitioned by key sends every row of a key to one task; a
key holding a large share of the rows would then stall the whole stage.
Keys holding at least ``hot_share`` of the rows are cut into ``splits``
contiguous ranges of the order column; each range is windowed on its own,
and the first row of every range takes its predecessor from the last row of
the range before, looked up in a table of at most ``splits / hot_share`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def with_previous(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    hot_share: float = 0.01,
    splits: int = 32,
) -> DataFrame:
    """Add ``previous_value`` and ``is_first`` (no earlier row of the key) to every row.

    ``order`` must be unique within a key. Rows of a key are compared in
    increasing ``order``.
    """
    counts = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi")
    )
    total = df.select(F.count(F.lit(1))).scalar()
    hot = counts.where(F.col("_n") >= F.lit(hot_share) * total).select(key, "_lo", "_hi")
    # At most 1 / hot_share keys can hold hot_share of the rows each.
    width = (F.col("_hi") - F.col("_lo") + 1).cast("double")
    part = F.least(
        F.floor((F.col(order) - F.col("_lo")).cast("double") * splits / width), F.lit(splits - 1)
    )
    tagged = df.join(F.broadcast(hot), key, "left").withColumn(
        "_part", F.coalesce(part.cast("int"), F.lit(0))
    ).withColumn("_hot", F.col("_lo").isNotNull()).drop("_lo", "_hi")

    w = Window.partitionBy(key, "_part").orderBy(order)
    local = tagged.withColumn("_prev", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))

    # Last row of every range of a hot key (at most splits / hot_share rows), and that of the range before it.
    ends = (
        tagged.where("_hot")
        .groupBy(key, "_part")
        .agg(F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("_last"))
    )
    ends = ends.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_part")))
    ends = ends.select(key, "_part", F.col("_before.v").alias("_carry"), F.col("_before").isNotNull().alias("_has"))

    fixed = local.join(F.broadcast(ends), [key, "_part"], "left")
    range_first = F.col("_rn") == 1
    return fixed.select(
        *[c for c in df.columns],
        F.when(range_first & F.coalesce(F.col("_has"), F.lit(False)), F.col("_carry"))
        .otherwise(F.col("_prev"))
        .alias("previous_value"),
        (range_first & ~F.coalesce(F.col("_has"), F.lit(False))).alias("is_first"),
    )
