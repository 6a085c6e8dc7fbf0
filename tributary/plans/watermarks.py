"""What the streaming window average drops and closes, computed over the stored table.

The stream takes one batch per UTC arrival hour. The watermark in force
when a batch starts is the largest reading time of all earlier batches minus
the delay (0 before the first); a reading whose window ends at or before it
is late. These reports recompute that replay in one pass: per-batch maxima
(one row per hour) give each batch's watermark, which is joined back to the
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.time import floor_to, hour_bucket
from tributary.operators.dedup import distinct_positions
from tributary.operators.windows import all_present, window_average
from tributary.session import new_run_dir
from tributary.sources.tables import read_table

WINDOW_MS = 5_000
DELAY_MS = 5_000


def replayed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable distinct readings with their batch (arrival hour) and window end."""
    r = read_table(spark, tables_dir, "sensor_readings").where(all_present("sensor_id", "reading_ts", "temperature"))
    r = distinct_positions(r).withColumn("bucket", hour_bucket("arrival_ms"))
    return r.withColumn("window_end_ms", floor_to("reading_ts", WINDOW_MS) + WINDOW_MS)


def batch_watermarks(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Per batch: considered rows and the watermark before and after it (one row per arrival hour in ``hours``)."""
    counted = readings.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.max("reading_ts").alias("_max"))
    per_batch = hours.join(counted, "bucket", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    upto = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.greatest(F.lit(0).cast("long"), F.max(F.col("_max") - DELAY_MS).over(upto))
    with_after = per_batch.withColumn("watermark_after", after)
    before = F.coalesce(F.lag("watermark_after").over(Window.orderBy("bucket")), F.lit(0).cast("long"))
    return with_after.withColumn("watermark_before", before).drop("_max")


def _flagged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    readings = replayed_readings(spark, tables_dir)
    hours = read_table(spark, tables_dir, "sensor_readings").select(hour_bucket("arrival_ms").alias("bucket")).distinct()
    batches = batch_watermarks(readings, hours)
    # One row per arrival hour.
    marked = readings.join(F.broadcast(batches.select("bucket", "watermark_before")), "bucket")
    return marked.withColumn("late", F.col("window_end_ms") <= F.col("watermark_before")), batches


def sensor_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the streaming average drops as late, with the watermark that rejected each."""
    marked, _ = _flagged(spark, tables_dir)
    return marked.where("late").select(
        "src_partition", "src_offset", "sensor_id", "reading_ts", "window_end_ms",
        F.col("watermark_before").alias("watermark_ms"),
    )


def closed_windows(windows: DataFrame, batches: DataFrame) -> DataFrame:
    """How many of ``windows`` each batch closes: those that end in its watermark interval (before, after].

    Windows are counted by end time first. Watermarks only rise, so the batch
    that closes a window is found among the sorted watermarks (one per arrival
    hour), wherever they jump to.
    """
    ends = windows.groupBy("window_end_ms").agg(F.count(F.lit(1)).alias("windows"))
    moves = batches.where(F.col("watermark_after") > F.col("watermark_before"))
    steps = moves.agg(F.sort_array(F.collect_list(F.struct("watermark_after", "bucket")))).scalar()
    first = F.get(F.filter("steps", lambda s: s["watermark_after"] >= F.col("window_end_ms")), F.lit(0))
    closed = ends.where("window_end_ms > 0").withColumn("steps", steps).select(first["bucket"].alias("bucket"), "windows")
    return closed.where("bucket is not null").groupBy("bucket").agg(
        F.sum("windows").alias("windows_closed"))


def sensor_watermark_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows, late rows dropped, watermark before and after, and windows it closed."""
    marked, batches = _flagged(spark, tables_dir)
    batches = batches.cache()
    dropped = marked.groupBy("bucket").agg(F.count_if("late").alias("dropped"))
    closed = closed_windows(marked.where(~F.col("late")).select("sensor_id", "window_end_ms").distinct(), batches)
    out = batches.join(dropped, "bucket", "left").join(closed, "bucket", "left")
    return out.select(
        "bucket", "rows",
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
        "watermark_before", "watermark_after",
        F.coalesce("windows_closed", F.lit(0)).cast("long").alias("windows_closed"),
    )


def sensor_window_correction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose streamed average lost late readings: what was emitted, and the average over all readings.

    A reading is late only after its window has closed, so the readings that
    came in time are those that the stream has averaged. Both averages come
    from one pass of partial sums. The corrected windows get a table of their own.
    """
    marked, _ = _flagged(spark, tables_dir)
    in_time = F.when(~F.col("late"), F.col("temperature"))
    windows = marked.groupBy("sensor_id", "window_end_ms").agg(
        F.avg(in_time).alias("emitted_temperature"), F.count(in_time).alias("emitted_count"),
        F.avg("temperature").alias("temperature"), F.count(F.lit(1)).alias("reading_count"),
        F.count_if("late").alias("late_count"))
    corrected = windows.where("late_count > 0")
    folder = new_run_dir(spark, "corrected-windows")
    corrected.write.parquet(folder)
    return spark.read.schema(corrected.schema).parquet(folder)


def partition_watermarks(readings: DataFrame) -> DataFrame:
    """Per batch and source partition with readings: both watermarks, where the job waits for its slowest partition.

    A partition's watermark trails its largest reading time so far by the
    delay. The job's becomes the smallest among the partitions that the batch
    has readings of, so an idle partition holds nothing up; it never falls.
    """
    seen = readings.groupBy("bucket", "src_partition").agg(F.max("reading_ts").alias("_max"))
    # From here on there is one row per arrival hour and partition.
    own = Window.partitionBy("src_partition").orderBy("bucket")
    seen = seen.select("bucket", "src_partition", (F.max("_max").over(own) - DELAY_MS).alias("partition_watermark_ms"))
    upto = Window.orderBy("bucket")
    job = seen.groupBy("bucket").agg(F.min("partition_watermark_ms").alias("_slowest")).select(
        "bucket", F.greatest(F.lit(0).cast("long"), F.max("_slowest").over(upto)).alias("watermark_after_ms"))
    before = F.coalesce(F.lag("watermark_after_ms").over(upto), F.lit(0).cast("long"))
    return seen.join(job.withColumn("watermark_before_ms", before), "bucket")


def sensor_partition_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the window average under a watermark that waits for the slowest active partition; report what was late.

    The averages of the closed windows are written to a table beside the report.
    """
    readings = replayed_readings(spark, tables_dir)
    folder = new_run_dir(spark, "partition-watermarks")
    partition_watermarks(readings).write.parquet(f"{folder}/watermarks")
    marks = spark.read.parquet(f"{folder}/watermarks")
    # One row per arrival hour and partition.
    judged = readings.join(F.broadcast(marks), ["bucket", "src_partition"]).withColumn(
        "late", F.col("window_end_ms") <= F.col("watermark_before_ms"))
    closed = judged.where(~F.col("late") & (F.col("window_end_ms") <= marks.agg(F.max("watermark_after_ms")).scalar()))
    window_average(closed, "sensor_id", "reading_ts", "temperature").write.parquet(f"{folder}/windows")
    counts = judged.groupBy("bucket", "src_partition").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("late").alias("late"))
    return counts.join(marks, ["bucket", "src_partition"]).select(
        "bucket", "src_partition", "readings", "late", "partition_watermark_ms", "watermark_before_ms", "watermark_after_ms")


SENSOR_LATE_ROWS_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, reading_ts, temperature, src_partition, src_offset, arrival_ms,
         strftime(epoch_ms(arrival_ms), '%Y-%m-%d--%H') AS bucket,
         reading_ts - ((reading_ts % 5000) + 5000) % 5000 + 5000 AS window_end_ms
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL AND temperature IS NOT NULL),
b AS (SELECT bucket, max(reading_ts) AS mx FROM r GROUP BY 1),
w AS (SELECT bucket,
             greatest(0, max(mx - 5000) OVER (ORDER BY bucket ROWS UNBOUNDED PRECEDING)) AS wm_after FROM b),
wb AS (SELECT bucket, coalesce(lag(wm_after) OVER (ORDER BY bucket), 0) AS wm_before FROM w)
SELECT src_partition, src_offset, sensor_id, reading_ts, window_end_ms, wm_before AS watermark_ms
FROM r JOIN wb USING (bucket) WHERE window_end_ms <= wm_before
"""

SENSOR_WATERMARK_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, reading_ts, temperature, src_partition, src_offset, arrival_ms,
         strftime(epoch_ms(arrival_ms), '%Y-%m-%d--%H') AS bucket,
         reading_ts - ((reading_ts % 5000) + 5000) % 5000 + 5000 AS window_end_ms
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL AND temperature IS NOT NULL),
b AS (SELECT bucket, count(*) AS rows, max(reading_ts) AS mx FROM r GROUP BY 1),
w AS (SELECT bucket, rows,
             greatest(0, max(mx - 5000) OVER (ORDER BY bucket ROWS UNBOUNDED PRECEDING)) AS wm_after FROM b),
wb AS (SELECT *, coalesce(lag(wm_after) OVER (ORDER BY bucket), 0) AS wm_before FROM w),
m AS (SELECT r.*, wb.wm_before, r.window_end_ms <= wb.wm_before AS late FROM r JOIN wb USING (bucket)),
kept AS (SELECT DISTINCT sensor_id, window_end_ms FROM m WHERE NOT late)
SELECT wb.bucket, wb.rows,
       (SELECT count(*) FROM m WHERE m.bucket = wb.bucket AND late) AS dropped,
       wb.wm_before AS watermark_before, wb.wm_after AS watermark_after,
       (SELECT count(*) FROM kept WHERE window_end_ms > wb.wm_before AND window_end_ms <= wb.wm_after)
         AS windows_closed
FROM wb
"""

SENSOR_WINDOW_CORRECTION_SQL = SENSOR_LATE_ROWS_SQL[:SENSOR_LATE_ROWS_SQL.rindex("SELECT src_partition")] + """
SELECT sensor_id, window_end_ms,
       avg(temperature) FILTER (window_end_ms > wm_before) AS emitted_temperature,
       count(*) FILTER (window_end_ms > wm_before) AS emitted_count,
       avg(temperature) AS temperature, count(*) AS reading_count,
       count(*) FILTER (window_end_ms <= wm_before) AS late_count
FROM r JOIN wb USING (bucket) GROUP BY 1, 2 HAVING late_count > 0
"""
