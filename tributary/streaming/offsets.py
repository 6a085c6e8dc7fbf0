"""A compact record of the message offsets that a job has consumed.

One bit per offset, 32,768 offsets to a bitmap. Redelivered messages are
recognised however late they come, without an entry per message in the state
of the stream. Each batch adds bitmaps in a folder of its own and is judged by
those of earlier batches, so a batch that is run again gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.dedup import TOPIC_POSITION
from tributary.schemas import TOPIC_MESSAGES
from tributary.session import new_run_dir
from tributary.streaming.fan_out import write_batch
from tributary.streaming.runner import read_table_stream, run_available_now

BLOCK_OFFSETS = 32_768
BITMAPS = "topic string, partition int, block long, bits binary, batch_id int"
COPIES = "topic string, partition int, offset long, copies long, batch_id int"


def _with_block(df: DataFrame) -> DataFrame:
    # Spark numbers bits from 1.
    return df.withColumn("block", F.bitmap_bucket_number(F.col("offset") + 1)).withColumn(
        "bit", F.bitmap_bit_position(F.col("offset") + 1))


def _is_set(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0, F.lit(False))


class OffsetRecord:
    """The record kept in ``folder``, which belongs to one job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        for name, schema in (("bitmaps", BITMAPS), ("copies", COPIES)):
            spark.createDataFrame([], schema).drop("batch_id").write.mode("ignore").parquet(f"{folder}/{name}/batch_id=-1")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def bitmaps(self, before: int | None = None) -> DataFrame:
        """One bitmap per topic partition and block, of all batches or those ``before`` one."""
        bits = self._read("bitmaps", BITMAPS)
        bits = bits if before is None else bits.where(F.col("batch_id") < before)
        return bits.groupBy("topic", "partition", "block").agg(F.bitmap_or_agg("bits").alias("bits"))

    def with_seen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add ``seen``: whether an earlier batch has consumed the row's position."""
        joined = _with_block(df).join(self.bitmaps(batch_id), ["topic", "partition", "block"], "left")
        return joined.select(*df.columns, _is_set(F.col("bits"), F.col("bit")).alias("seen"))

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row of ``batch`` for each position that no earlier batch has consumed."""
        return self.with_seen(batch.dropDuplicates(list(TOPIC_POSITION)), batch_id).where("not seen").drop("seen")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Record the positions of ``batch``, and which of them were copies."""
        counted = batch.groupBy(*TOPIC_POSITION).agg(F.count(F.lit(1)).alias("rows"))
        copies = self.with_seen(counted, batch_id).select(
            *TOPIC_POSITION, (F.col("rows") - F.when(F.col("seen"), 0).otherwise(1)).alias("copies"))
        write_batch(copies.where("copies > 0"), self.folder, "copies", batch_id, "parquet")
        bitmaps = _with_block(batch).groupBy("topic", "partition", "block").agg(F.bitmap_construct_agg("bit").alias("bits"))
        write_batch(bitmaps, self.folder, "bitmaps", batch_id, "parquet")

    def runs(self) -> DataFrame:
        """Unbroken runs of consumed offsets: ``first_offset``, ``last_offset``, and the ``copies`` dropped within."""

        def in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, first, last = [], [], []
                for k, (block, bits) in enumerate(zip(batch.column("block").to_pylist(), batch.column("bits").to_pylist())):
                    edges = np.diff(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(np.int8),
                                    prepend=0, append=0)
                    start = (block - 1) * BLOCK_OFFSETS
                    first.append(np.flatnonzero(edges == 1) + start)
                    last.append(np.flatnonzero(edges == -1) + start - 1)
                    rows.append(np.full(len(first[-1]), k))
                if rows:
                    taken = batch.select(["topic", "partition"]).take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays(
                        [*taken.columns, pa.array(np.concatenate(first)), pa.array(np.concatenate(last))],
                        ["topic", "partition", "first_offset", "last_offset"])

        pieces = self.bitmaps().mapInArrow(in_block, "topic string, partition int, first_offset long, last_offset long")
        copies = self._read("copies", COPIES).groupBy(*TOPIC_POSITION).agg(F.sum("copies").alias("copies"))
        # Copies are put between the runs, right after the one they belong to. A run ends where the next offset is missing.
        marks = pieces.withColumn("copies", F.lit(0).cast("long")).union(copies.select(
            "topic", "partition", "offset", F.lit(None).cast("long"), "copies"))
        in_order = Window.partitionBy("topic", "partition").orderBy("first_offset", F.desc_nulls_last("last_offset"))
        last_before = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.col("last_offset").isNotNull() & F.coalesce(F.col("first_offset") > last_before + 1, F.lit(True))
        numbered = marks.withColumn("starts", starts.cast("long")).withColumn("run", F.sum("starts").over(in_order))
        return numbered.groupBy("topic", "partition", "run").agg(
            F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
            F.sum("copies").alias("copies")).drop("run")


def consume(messages: DataFrame, record: OffsetRecord, out: str, checkpoint: str) -> None:
    """Write every message of the stream to ``out`` once, then stop."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(record.fresh(batch, batch_id), out, "messages", batch_id, "parquet")
        record.add(batch.select(*TOPIC_POSITION), batch_id)

    run_available_now(messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint))


def biz_consumed_offsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume all biz topics, stopping and resuming once; return the runs of offsets that were consumed."""
    run = new_run_dir(spark, "consumed-offsets")
    record = OffsetRecord(spark, f"{run}/record")
    messages = read_table_stream(spark, tables_dir, "biz_messages", TOPIC_MESSAGES)
    for _ in range(2):
        consume(messages, record, f"{run}/out", f"{run}/checkpoint")
    return record.runs()


BIZ_CONSUMED_OFFSETS_SQL = """
WITH o AS (SELECT topic, partition, "offset", count(*) - 1 AS copies FROM biz_messages GROUP BY ALL),
r AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS run FROM o)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, sum(copies)::BIGINT AS copies
FROM r GROUP BY topic, partition, run
"""
