"""Latest-value state per key, kept by a streaming aggregate and read back as a table.

The state job keeps ``max(struct(seq, value))`` per key, so the state is
one row per key and its update is a partial aggregate (a hot key does not
gather its rows in one task). The state store itself is the queryable table:
it is read with Spark's ``statestore`` source, for the latest committed
batch or any earlier one, without running or changing the job. The state
lives in RocksDB on the executors' disks, so it may outgrow their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.schemas import KEY_VALUES, SENSOR_READINGS
from tributary.session import new_run_dir
from tributary.sources.tables import read_table
from tributary.streaming.fan_out import write_batch
from tributary.streaming.replay import deliver
from tributary.streaming.runner import read_parquet_stream, run_available_now, stream_settings
from tributary.streaming.windows import run_window_average

# Sequence ranges the key/value history is replayed in, one batch each.
REPLAY_SLICES = 4
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def latest_value_stream(updates: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """Per non-null key, the update with the largest ``order`` (null and odd values included)."""
    latest = F.max(F.struct(F.col(order).alias("seq"), F.col("value").alias("value"))).alias("latest")
    return updates.where(F.col(key).isNotNull()).groupBy(key).agg(latest)


def run_state_job(spark: SparkSession, inbox: str, out: str, checkpoint: str, partitions: int | None = None) -> int:
    """One incremental run of the latest-value job; returns the id of the last committed batch.

    Changed keys of each batch are also written to ``out`` (one folder per
    batch, replaced on retry) as a changelog of the state. ``partitions``
    (default: the session's) counts only in the first run on a checkpoint.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("key", "latest.value", "latest.seq"), out, "changes", batch_id, "parquet")

    stream = latest_value_stream(read_parquet_stream(spark, inbox, KEY_VALUES))
    writer = stream.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    width = str(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    with stream_settings(spark, streaming__stateStore__providerClass=DISK_STATE, shuffle__partitions=width):
        query = run_available_now(writer)
    progress = query.lastProgress
    return int(progress["batchId"]) if progress else -1


def read_latest_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The job's state as ``(key, value, seq)``, after ``batch_id`` (default: the last committed batch)."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", str(batch_id))
    state = reader.load(checkpoint)
    buffer = state.schema["value"].dataType.fieldNames()[0]
    latest = F.col("value").getField(buffer)
    return state.select(F.col("key.key").alias("key"), latest.getField("value").alias("value"),
                        latest.getField("seq").alias("seq"))


def list_operators(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stateful operators of a checkpoint: id, name, state store, partitions, committed batch range."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    return meta.select(
        F.col("operatorId").alias("operator_id"),
        F.col("operatorName").alias("operator_name"),
        F.col("stateStoreName").alias("state_store_name"),
        F.col("numPartitions").alias("num_partitions"),
        F.col("minBatchId").alias("min_batch_id"),
        F.col("maxBatchId").alias("max_batch_id"),
    )


def replay_key_values(
    spark: SparkSession, tables_dir: str, run: str, stop_after: int | None = None
) -> list[tuple[int, int]]:
    """Replay ``key_values`` in increasing ``seq`` through the state job, one seq range per run.

    Returns ``(batch id, last seq of the batch)`` per committed batch; with
    ``stop_after``, the job stops after so many and leaves the rest unread.
    """
    kv = read_table(spark, tables_dir, "key_values")
    lo, hi = kv.agg(F.min("seq"), F.max("seq")).first()
    inbox, out, checkpoint = f"{run}/inbox", f"{run}/out", f"{run}/checkpoint"
    ledger = []
    if lo is None:
        return ledger
    bounds = sorted({lo - 1, *[lo + (hi - lo) * i // REPLAY_SLICES for i in range(1, REPLAY_SLICES)], hi})
    for i in range(1, len(bounds))[:stop_after]:
        part = kv.where((F.col("seq") > bounds[i - 1]) & (F.col("seq") <= bounds[i]))
        deliver(part, inbox, f"seq-{i:04d}")
        batch_id = run_state_job(spark, inbox, out, checkpoint)
        last = kv.where(F.col("seq") <= bounds[i]).agg(F.max("seq")).first()[0]
        ledger.append((batch_id, last))
    return ledger


def key_value_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the latest-value job over the whole key/value history, restarting between ranges; read its state."""
    run = new_run_dir(spark, "key-value-state")
    replay_key_values(spark, tables_dir, run)
    return read_latest_state(spark, f"{run}/checkpoint")


def hand_over_state(spark: SparkSession, checkpoint: str, inbox: str, batch_id: int | None = None) -> None:
    """Deliver a stopped job's state to the inbox of its successor, as that one's first input.

    The state is one update per key, and the latest update wins. A successor
    with any number of partitions thus starts where the old job stopped: it
    needs the updates that come afterwards, but none that the old job has
    read. The old checkpoint is only read.
    """
    deliver(read_latest_state(spark, checkpoint, batch_id), inbox, "handed-over")


def key_value_state_migration_job(
    spark: SparkSession, tables_dir: str, stop_after: int = 2, partitions: int = 5
) -> DataFrame:
    """Stop the latest-value job after ``stop_after`` batches and go on with another number of state partitions.

    Returns the successor's state after the rest of the table. The successor
    stops once itself, right after taking over.
    """
    run = new_run_dir(spark, "key-value-migration")
    ledger = replay_key_values(spark, tables_dir, f"{run}/old", stop_after)
    inbox, out, checkpoint = f"{run}/new/inbox", f"{run}/new/out", f"{run}/new/checkpoint"
    rest = read_table(spark, tables_dir, "key_values")
    if ledger:
        hand_over_state(spark, f"{run}/old/checkpoint", inbox)
        run_state_job(spark, inbox, out, checkpoint, partitions)
        rest = rest.where(F.col("seq") > ledger[-1][1])
    deliver(rest, inbox, "rest")
    run_state_job(spark, inbox, out, checkpoint, partitions)
    return read_latest_state(spark, checkpoint)


def state_lookup(state: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each request whose key is in the state (exact match) with the current value and seq."""
    found = state.join(requests.where(F.col("key").isNotNull()), "key")
    return found.select("request_id", "key", "value", "seq")


def key_state_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up a batch of requests in the state of the key/value job (not in the raw updates)."""
    run = new_run_dir(spark, "key-state-lookup")
    replay_key_values(spark, tables_dir, run)
    state = read_latest_state(spark, f"{run}/checkpoint")
    return state_lookup(state, read_table(spark, tables_dir, "lookup_keys"))


def state_as_of(spark: SparkSession, checkpoint: str, ledger: list[tuple[int, int]], as_of_seq: int) -> DataFrame:
    """State after the last committed batch whose rows all have ``seq <= as_of_seq``."""
    batches = [b for b, last in ledger if last is not None and last <= as_of_seq]
    if not batches:
        return spark.createDataFrame([], "key string, value string, seq long")
    return read_latest_state(spark, checkpoint, max(batches))


def checkpoint_state_reader_job(spark: SparkSession, tables_dir: str, as_of_seq: int | None = None) -> DataFrame:
    """Read the stopped key/value job's state as of an earlier committed batch (by default the second).

    The checkpoint is only read: its files are the same before and after.
    """
    run = new_run_dir(spark, "checkpoint-state-reader")
    ledger = replay_key_values(spark, tables_dir, run)
    if as_of_seq is None:
        as_of_seq = ledger[min(1, len(ledger) - 1)][1] if ledger else -1
    return state_as_of(spark, f"{run}/checkpoint", ledger, as_of_seq)


def checkpoint_operator_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stateful operators of the key/value state job and the sensor window job, from their checkpoints."""
    run = new_run_dir(spark, "operator-listing")
    replay_key_values(spark, tables_dir, f"{run}/kv")
    deliver(read_table(spark, tables_dir, "sensor_readings").select(*SENSOR_READINGS.fieldNames()),
            f"{run}/sensors/inbox", "all")
    run_window_average(spark, f"{run}/sensors/inbox", f"{run}/sensors/out", f"{run}/sensors/checkpoint")
    kv = list_operators(spark, f"{run}/kv/checkpoint").withColumn("job", F.lit("key_value_state"))
    sensors = list_operators(spark, f"{run}/sensors/checkpoint").withColumn("job", F.lit("sensor_window_average"))
    return kv.unionByName(sensors).select("job", *kv.columns[:-1])
