"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (columns ``a``, ``b``); the smallest node names a component.

    Each round every node takes the smallest label among its neighbours' and
    then that label's own label, so long chains shorten geometrically. Rounds
    are written to shared storage, which cuts the lineage and survives the
    loss of executors.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")), "labels-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        hooked = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        jumped = saved(hooked.join(onward, "next", "left").select(
            "node", F.least("next", F.coalesce("further", "next")).alias("component"),
            (F.col("component") > F.least("next", F.coalesce("further", "next"))).alias("moved")), f"labels-{turn}")
        labels = jumped.select("node", "component")
        if jumped.where("moved").isEmpty():
            return labels
