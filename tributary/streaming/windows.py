"""Streaming tumbling-window averages with an event-time watermark.

The job processes each arrival slice (an hour of arrivals) in one batch. The
watermark in force when a slice starts is the largest event time of all
earlier slices minus the delay: a row whose window ends at or before it is
dropped as late, and every window is emitted once, when it closes (append
mode). A replay keeps one query running and delivers the next slice while a
batch is written. After the last slice follows a batch without data, which
closes the windows that its watermark passed. Windows still open after that
are not emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import hour_bucket
from tributary.operators.windows import all_present
from tributary.schemas import SENSOR_READINGS
from tributary.session import new_run_dir
from tributary.sources.tables import read_table
from tributary.streaming.fan_out import write_batch
from tributary.streaming.replay import deliver
from tributary.streaming.runner import read_parquet_stream, run_available_now, run_until_idle, stream_settings

WINDOW_MS = 5_000
DELAY_MS = 5_000


def event_time_watermark(df: DataFrame, time_ms: str, delay_ms: int, name: str = "event_time") -> DataFrame:
    """Derive a TIMESTAMP event time from epoch ms and allow ``delay_ms`` of disorder."""
    return df.withColumn(name, F.timestamp_millis(F.col(time_ms))).withWatermark(name, f"{delay_ms} milliseconds")


def windowed_average_stream(
    readings: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS
) -> DataFrame:
    """Per sensor and window: mean temperature and count, emitted once the window closes.

    Copies of a message (equal ``src_partition, src_offset``) count once.
    They share their window, so a window's state is the set of its readings:
    the few that one sensor sends in ``size_ms``, until the window closes.
    """
    usable = readings.where(all_present("sensor_id", "reading_ts", "temperature"))
    timed = event_time_watermark(usable, "reading_ts", delay_ms)
    window = F.window("event_time", f"{size_ms} milliseconds").alias("window")
    distinct = F.collect_set(F.struct("src_partition", "src_offset", "temperature"))
    agg = timed.groupBy("sensor_id", window).agg(distinct.alias("readings"))
    total = F.aggregate("readings.temperature", F.lit(0.0), lambda total, one: total + one)
    count = F.size("readings").cast("long")
    return agg.select(
        "sensor_id", F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        (total / count).alias("temperature"), count.alias("reading_count"),
    )


def window_line() -> F.Column:
    """One text line per emitted window: sensor, window end, mean and count."""
    return F.concat_ws(
        " ", F.col("sensor_id"), F.col("window_end_ms").cast("string"),
        F.col("temperature").cast("string"), F.col("reading_count").cast("string"),
    )


#: Judge a batch's rows by the watermark at its start. By default Spark takes the one before, so that one windowed
#: aggregate can feed another; no query here does. A batch without data follows when the watermark has moved.
WATERMARK_AT_START = {
    "streaming__statefulOperator__allowMultiple": "false", "streaming__noDataMicroBatches__enabled": "true"}


def run_window_average(
    spark: SparkSession, inbox: str, out: str, checkpoint: str, slices: Iterable[Callable[[], None]] = ()
) -> None:
    """One incremental run: new files of ``inbox`` in, closed windows out (Parquet and text lines).

    Each of ``slices`` adds files to ``inbox``. It is called during the batch before, and its files are the next batch.
    """
    to_come = iter(slices)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            with ThreadPoolExecutor(1) as beside:
                coming = beside.submit(next(to_come, lambda: None))
                write_batch(batch, out, "windows", batch_id, "parquet")
                write_batch(batch.select(window_line().alias("value")), out, "lines", batch_id, "text")
                coming.result()
        finally:
            batch.unpersist()

    stream = windowed_average_stream(read_parquet_stream(spark, inbox, SENSOR_READINGS))
    writer = stream.writeStream.outputMode("append").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    with stream_settings(spark, **WATERMARK_AT_START):
        run_until_idle(writer) if slices else run_available_now(writer)


def arrival_hours(df: DataFrame) -> list[str]:
    """The arrival-hour buckets present in ``df``, in order (one per hour of the span: a small list)."""
    return [r.bucket for r in df.select(hour_bucket("arrival_ms").alias("bucket")).distinct().orderBy("bucket").collect()]


def sensor_window_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay sensor readings hour by hour of arrival through the streaming average; return emitted windows."""
    readings = read_table(spark, tables_dir, "sensor_readings")
    run = new_run_dir(spark, "sensor-window-average")
    inbox, out, checkpoint = f"{run}/inbox", f"{run}/out", f"{run}/checkpoint"
    # One pass sorts the table into a folder per hour, which is then all that is read for that hour.
    hours = f"{run}/hours"
    readings.withColumn("bucket", hour_bucket("arrival_ms")).write.partitionBy("bucket").parquet(hours)
    emitted = windowed_average_stream(readings).schema
    write_batch(spark.createDataFrame([], emitted), out, "windows", -1, "parquet")
    buckets = arrival_hours(readings)

    def deliver_hour(bucket: str) -> None:
        deliver(spark.read.schema(SENSOR_READINGS).parquet(f"{hours}/bucket={bucket}"), inbox, bucket)

    if buckets:
        deliver_hour(buckets[0])
        run_window_average(spark, inbox, out, checkpoint, [partial(deliver_hour, bucket) for bucket in buckets[1:]])
    return spark.read.schema(emitted).parquet(f"{out}/windows").select(*emitted.names)


SENSOR_WINDOW_AVERAGE_JOB_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, reading_ts, temperature, src_partition, src_offset, arrival_ms,
         strftime(epoch_ms(arrival_ms), '%Y-%m-%d--%H') AS bucket,
         reading_ts - ((reading_ts % 5000) + 5000) % 5000 + 5000 AS window_end_ms
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL AND temperature IS NOT NULL),
b AS (SELECT bucket, max(reading_ts) AS mx FROM r GROUP BY 1),
w AS (SELECT bucket,
             greatest(0, max(mx - 5000) OVER (ORDER BY bucket ROWS UNBOUNDED PRECEDING)) AS wm_after FROM b),
wb AS (SELECT bucket, wm_after, coalesce(lag(wm_after) OVER (ORDER BY bucket), 0) AS wm_before FROM w)
SELECT sensor_id, window_end_ms, avg(temperature) AS temperature, count(*) AS reading_count
FROM r JOIN wb USING (bucket)
WHERE window_end_ms > wm_before AND window_end_ms <= (SELECT max(wm_after) FROM wb)
GROUP BY 1, 2
"""
