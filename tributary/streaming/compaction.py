"""Merging the small files of a landed table, while landing goes on.

The landed files and their commit log are never touched. Merged files are
written beside them, and a catalogue says which landed files they replace.
Each version of the catalogue is one file, so a switch happens at once or not
at all: what a failed run leaves behind is in no catalogue. Files that landed
since the last run are read as they are. One compaction may run at a time.
"""

from __future__ import annotations

import math
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.schemas import EVENT_LOG
from tributary.session import new_run_dir
from tributary.sources.tables import read_table
from tributary.streaming.landing import land
from tributary.streaming.replay import deliver

TARGET_BYTES = 134_217_728
CATALOGUE = "version long, file string, bucket string, bytes long, row_count long, replaced boolean"
#: Deliveries that the event log is landed in.
DELIVERIES = 3


def data_files(table: DataFrame) -> DataFrame:
    """The files behind ``table`` (``file``, ``bucket``, ``bytes``, ``row_count``), known from their footers."""
    files = table.select(
        F.col("_metadata.file_path").alias("file"), F.regexp_extract("_metadata.file_path", "bucket=([^/]+)/", 1).alias("bucket"),
        F.col("_metadata.file_size").alias("bytes"))
    return files.groupBy("file", "bucket", "bytes").agg(F.count(F.lit(1)).alias("row_count"))


class CompactedTable:
    """A landed table (``landed``) together with the merged files and catalogue kept in ``store``."""

    def __init__(self, spark: SparkSession, landed: str, store: str, schema: StructType):
        self.spark, self.landed, self.store, self.schema = spark, landed, store, schema
        # An empty first version, unless there is a catalogue.
        self._empty().write.mode("ignore").parquet(f"{store}/catalogue/first")

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], CATALOGUE)

    def catalogue(self) -> DataFrame:
        """The entries of the newest version."""
        every = self.spark.read.schema(CATALOGUE).option("recursiveFileLookup", "true").parquet(f"{self.store}/catalogue")
        newest = every.agg(F.max("version")).first()[0]
        return every.where(F.col("version") == (newest or 0))

    def files(self) -> DataFrame:
        """The files that make up the table now: merged ones, and landed ones that none replaces."""
        known = self.catalogue()
        landed = data_files(self.spark.read.parquet(self.landed))
        return landed.join(known.where("replaced"), "file", "left_anti").select(
            "file", "bucket", "bytes", "row_count").union(
            known.where("not replaced").select("file", "bucket", "bytes", "row_count"))

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema).withColumn("bucket", F.lit(""))
        rows = self.spark.read.schema(self.schema).parquet(*[unquote(f) for f in files])
        return rows.withColumn("bucket", F.regexp_extract("_metadata.file_path", "bucket=([^/]+)/", 1))

    def read(self) -> DataFrame:
        """All rows of the table, with their ``bucket``. Only the list of files passes through the driver."""
        return self._read([r.file for r in self.files().select("file").collect()])

    def commit(self, entries: DataFrame) -> None:
        """Publish ``entries`` as the newest version, in one file."""
        entries.coalesce(1).write.parquet(f"{self.store}/catalogue/{uuid.uuid4().hex}")

    def compact(self, target_bytes: int = TARGET_BYTES) -> None:
        """Rewrite every bucket that has more files than files of ``target_bytes`` would be.

        Rows, repeated ones included, stay as they are. After a failure at
        any moment the table reads as before, and the next run starts anew.
        """
        files = self.files().collect()
        sizes: dict[str, list[int]] = {}
        for f in files:
            sizes.setdefault(f.bucket, []).append(f.bytes)
        # One entry per hour.
        pieces = {b: max(1, math.ceil(sum(s) / target_bytes)) for b, s in sizes.items()}
        pieces = {b: n for b, n in pieces.items() if n < len(sizes[b])}
        if not pieces:
            return
        old = [f for f in files if f.bucket in pieces]
        plan = F.broadcast(self.spark.createDataFrame(list(pieces.items()), "bucket string, pieces int"))
        rows = self._read([f.file for f in old]).join(plan, "bucket")
        columns = self.schema.fieldNames()
        rows = rows.withColumn("piece", F.pmod(F.xxhash64(*columns), F.col("pieces")))
        folder = f"{self.store}/data/{uuid.uuid4().hex}"
        rows.repartition(sum(pieces.values()), "bucket", "piece").select(*columns, "bucket").write.partitionBy(
            "bucket").parquet(folder)

        known = self.catalogue()
        version = (known.agg(F.max("version")).first()[0] or 0) + 1
        gone = self.spark.createDataFrame([(f.file,) for f in old], "file string")
        merged = data_files(self.spark.read.parquet(folder)).withColumn("replaced", F.lit(False))
        kept = known.where("not replaced").join(gone, "file", "left_anti")
        landed = data_files(self.spark.read.parquet(self.landed))
        replaced = landed.join(gone, "file", "left_semi").withColumn("replaced", F.lit(True))
        names = ["file", "bucket", "bytes", "row_count", "replaced"]
        entries = merged.select(names).union(kept.select(names)).union(replaced.select(names)).union(
            known.where("replaced").select(names))
        self.commit(entries.select(F.lit(version).cast("long").alias("version"), *names))


def event_log_compaction_job(spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Land the event log in several commits, merge the files of each hour, and report what became of them.

    Landing then runs once more on its checkpoint, which the merging has not touched.
    """
    run = new_run_dir(spark, "event-log-compaction")
    inbox, landed, checkpoint = f"{run}/inbox", f"{run}/landed", f"{run}/checkpoint"
    events = read_table(spark, tables_dir, "event_log")
    for k in range(DELIVERIES):
        deliver(events.where(F.pmod("producer_task", F.lit(DELIVERIES)) == k), inbox, f"part-{k}")
        land(spark, inbox, EVENT_LOG, landed, checkpoint)
    table = CompactedTable(spark, landed, f"{run}/compacted", EVENT_LOG)
    before = table.files().groupBy("bucket").agg(F.count(F.lit(1)).alias("files_before"))
    before.write.parquet(f"{run}/before")
    table.compact(target_bytes)
    land(spark, inbox, EVENT_LOG, landed, checkpoint)
    after = table.files().groupBy("bucket").agg(F.count(F.lit(1)).alias("files_after"))
    rows = table.read().groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(spark.read.schema(before.schema).parquet(f"{run}/before"), "bucket").join(after, "bucket").select(
        "bucket", "rows", "files_before", "files_after")
