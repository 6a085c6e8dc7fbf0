"""Batch reports over ``sensor_readings``: windowed averages, skew, quality and sketches.

Every report drops redelivered copies (equal ``src_partition, src_offset``)
where the result depends on them, and compares ``sensor_id`` exactly, so
text variants such as ``ID:7`` count as separate sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.time import HOUR_MS, MINUTE_MS, floor_to
from tributary.operators.dedup import (
    SENSOR_POSITION, distinct_positions, distinct_positions_within, first_by_order, task_count,
)
from tributary.operators.ranges import middle, with_neighbours
from tributary.operators.sessions import block_of, session_average
from tributary.operators.windows import all_present, assign_tumbling_window, window_average
from tributary.operators.quality import flag_required
from tributary.session import new_run_dir
from tributary.sources.tables import read_table
from tributary.streaming.sinks import read_split, write_split

# Relative rank error of approximate percentiles (1 / accuracy): well inside a 1% budget.
PERCENTILE_ACCURACY = 500
# Relative standard deviation of approximate distinct counts: well inside a 5% budget.
DISTINCT_RSD = 0.01
# Offsets of a source partition whose readings of one short window are worked on together.
RUN_OFFSETS = 100_000


def usable_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a sensor, a time and a temperature."""
    r = read_table(spark, tables_dir, "sensor_readings")
    return r.where(all_present("sensor_id", "reading_ts", "temperature"))


def _window_figures(r: DataFrame, group: list[str]) -> DataFrame:
    """Per short window (``group``), each message once: readings, temperatures among them, their sum, least and largest.

    Readings are dealt out by runs of offsets within a window. A window mostly
    lies in one run, but one that a stopped clock fills with readings of many
    days has many, so no task gathers it.
    """
    tasks = task_count(r)
    part = [*group, "src_partition", "run"]
    r = distinct_positions_within(r.withColumn("run", F.expr(f"src_offset div {RUN_OFFSETS}")), part, tasks=tasks)
    parts = r.groupBy(*part).agg(
        F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("temperatures"),
        F.sum("temperature").alias("total"), F.min("temperature").alias("least"), F.max("temperature").alias("largest"))
    return parts.repartition(tasks, *group).groupBy(*group).agg(
        *[F.sum(c).alias(c) for c in ("readings", "temperatures", "total")],
        F.min("least").alias("least"), F.max("largest").alias("largest"))


def _windowed_average(spark: SparkSession, tables_dir: str, size_ms: int) -> DataFrame:
    r = usable_readings(spark, tables_dir).withColumn("window_end_ms", floor_to("reading_ts", size_ms) + size_ms)
    group = ["sensor_id", "window_end_ms"]
    if size_ms <= MINUTE_MS:
        return _window_figures(r, group).select(
            *group, (F.col("total") / F.col("readings")).alias("temperature"), F.col("readings").alias("reading_count"))
    # A busy sensor's long window may hold much of the table, so its rows are spread by position.
    r = distinct_positions(r, [*group, *SENSOR_POSITION])
    return window_average(r, "sensor_id", "reading_ts", "temperature", size_ms)


def sensor_window_average_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor mean temperature over 5-second tumbling windows; nothing is dropped as late."""
    return _windowed_average(spark, tables_dir, 5_000)


def sensor_hourly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor mean temperature over one-hour tumbling windows."""
    return _windowed_average(spark, tables_dir, HOUR_MS)


SENSOR_WINDOW_AVERAGE_BATCH_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, reading_ts, temperature, src_partition, src_offset
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL AND temperature IS NOT NULL)
SELECT sensor_id,
       reading_ts - ((reading_ts % 5000) + 5000) % 5000 + 5000 AS window_end_ms,
       avg(temperature) AS temperature,
       count(*) AS reading_count
FROM r GROUP BY 1, 2
"""

SENSOR_HOURLY_AVERAGE_SQL = SENSOR_WINDOW_AVERAGE_BATCH_SQL.replace("5000", "3600000")


def sensor_window_average_session(spark: SparkSession, tables_dir: str, pause_ms: int = 5_000) -> DataFrame:
    """Per-sensor mean temperature over sessions: readings without a pause of more than ``pause_ms`` between them.

    A session ends ``pause_ms`` after its last reading, so it covers the fixed windows of that length it touches.
    """
    r = usable_readings(spark, tables_dir).withColumn("block", block_of("reading_ts", pause_ms))
    tasks = task_count(r)
    sessions = session_average(
        distinct_positions_within(r, ["sensor_id", "block"], tasks=tasks),
        "sensor_id", "reading_ts", "temperature", pause_ms, tasks)
    return sessions.select(
        "sensor_id", F.col("first_ms").alias("session_start_ms"), (F.col("last_ms") + pause_ms).alias("session_end_ms"),
        F.col("average").alias("temperature"), F.col("count").alias("reading_count"))


SENSOR_WINDOW_AVERAGE_SESSION_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, reading_ts, temperature, src_partition, src_offset
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL AND temperature IS NOT NULL),
p AS (SELECT *, coalesce(reading_ts - lag(reading_ts) OVER w > 5000, true) AS starts FROM r
      WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_ts, src_partition, src_offset)),
s AS (SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY sensor_id ORDER BY reading_ts, src_partition, src_offset ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT sensor_id, min(reading_ts) AS session_start_ms, max(reading_ts) + 5000 AS session_end_ms,
       avg(temperature) AS temperature, count(*) AS reading_count
FROM s GROUP BY sensor_id, session
"""


def sensor_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor one-minute windows: readings, missing temperatures, min, max and mean."""
    r = read_table(spark, tables_dir, "sensor_readings").where(all_present("sensor_id", "reading_ts"))
    r = r.withColumn("window_start_ms", floor_to("reading_ts", MINUTE_MS))
    return _window_figures(r, ["sensor_id", "window_start_ms"]).select(
        "sensor_id", "window_start_ms", "readings",
        (F.col("readings") - F.col("temperatures")).alias("null_temperature"),
        F.col("least").alias("min_temp"), F.col("largest").alias("max_temp"),
        F.try_divide("total", "temperatures").alias("avg_temp"),
    )


SENSOR_WINDOW_STATS_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, reading_ts, temperature, src_partition, src_offset
  FROM sensor_readings WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL)
SELECT sensor_id,
       reading_ts - ((reading_ts % 60000) + 60000) % 60000 AS window_start_ms,
       count(*) AS readings,
       count(*) - count(temperature) AS null_temperature,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM r GROUP BY 1, 2
"""


def sensor_window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reading with a time, tagged with its 5-second window bounds."""
    r = read_table(spark, tables_dir, "sensor_readings").where(F.col("reading_ts").isNotNull())
    r = distinct_positions(r.select(*SENSOR_POSITION, "sensor_id", "reading_ts"))
    return assign_tumbling_window(r, "reading_ts", 5_000)


SENSOR_WINDOW_ASSIGN_SQL = """
SELECT DISTINCT src_partition, src_offset, sensor_id, reading_ts,
       reading_ts - ((reading_ts % 5000) + 5000) % 5000 AS window_start_ms,
       reading_ts - ((reading_ts % 5000) + 5000) % 5000 + 5000 AS window_end_ms
FROM sensor_readings WHERE reading_ts IS NOT NULL
"""


def sensor_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's reading with the largest event time (ties: later arrival, then position)."""
    r = usable_readings(spark, tables_dir)
    order = [F.col("reading_ts"), F.col("arrival_ms"), F.col("src_partition"), F.col("src_offset")]
    payload = ["reading_ts", "temperature", "src_partition", "src_offset", "arrival_ms"]
    return first_by_order(r, "sensor_id", order, payload, largest=True)


SENSOR_LATEST_READING_SQL = """
SELECT sensor_id, reading_ts, temperature, src_partition, src_offset, arrival_ms
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL AND temperature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id
  ORDER BY reading_ts DESC, arrival_ms DESC, src_partition DESC, src_offset DESC) = 1
"""


def top_by_count(counts: DataFrame, key: str, count_col: str, total, n: int = 10) -> DataFrame:
    """Ranks 1..n by ``count_col`` descending, ties by ``key`` ascending, with each row's share of ``total``.

    ``orderBy().limit()`` plans a bounded top-n per partition, so only n rows
    per task reach the final sort.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(key).asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        key,
        count_col,
        (F.col(count_col) / total).cast("double").alias("share"),
    )


def sensor_top_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sensors with the most distinct readings and their share of all readings."""
    r = read_table(spark, tables_dir, "sensor_readings").where(F.col("sensor_id").isNotNull())
    r = distinct_positions(r.select("sensor_id", *SENSOR_POSITION))
    counts = r.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"))
    total = counts.agg(F.sum("readings")).scalar()
    return top_by_count(counts, "sensor_id", "readings", total)


SENSOR_TOP_SENSORS_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, src_partition, src_offset FROM sensor_readings
           WHERE sensor_id IS NOT NULL),
c AS (SELECT sensor_id, count(*) AS readings FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, sensor_id ASC) AS INTEGER) AS rank,
       sensor_id, readings, readings / (SELECT sum(readings) FROM c) AS share
FROM c ORDER BY readings DESC, sensor_id ASC LIMIT 10
"""


def sensor_partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source partition: rows, distinct messages, copies, offset range, gaps and sensors."""
    r = read_table(spark, tables_dir, "sensor_readings")
    agg = r.groupBy("src_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("src_offset").alias("messages"),
        F.min("src_offset").alias("min_offset"),
        F.max("src_offset").alias("max_offset"),
        F.count_distinct("sensor_id").alias("sensors"),
    )
    return agg.select(
        "src_partition",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("copies"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        "sensors",
    )


SENSOR_PARTITION_LOAD_SQL = """
SELECT src_partition, count(*) AS rows, count(DISTINCT src_offset) AS messages,
       count(*) - count(DISTINCT src_offset) AS copies,
       min(src_offset) AS min_offset, max(src_offset) AS max_offset,
       max(src_offset) - min(src_offset) + 1 - count(DISTINCT src_offset) AS gaps,
       count(DISTINCT sensor_id) AS sensors
FROM sensor_readings GROUP BY 1
"""


def sensor_readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic message once: one row per distinct (src_partition, src_offset)."""
    return distinct_positions(read_table(spark, tables_dir, "sensor_readings"))


SENSOR_READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM sensor_readings"


def sensor_temperature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 temperature per sensor and hour (rank error well under 1%)."""
    r = usable_readings(spark, tables_dir).withColumn("hour_start_ms", floor_to("reading_ts", HOUR_MS))
    r = distinct_positions(r, ["sensor_id", "hour_start_ms", *SENSOR_POSITION])
    q = F.percentile_approx("temperature", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    agg = r.groupBy("sensor_id", "hour_start_ms").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return agg.select(
        "sensor_id", "hour_start_ms", "readings",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
    )


def sensor_arrival_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p99 arrival delay per source partition, for choosing a watermark delay."""
    r = read_table(spark, tables_dir, "sensor_readings").where(F.col("reading_ts").isNotNull())
    r = distinct_positions(r.select(*SENSOR_POSITION, "reading_ts", "arrival_ms"))
    r = r.withColumn("delay_ms", F.col("arrival_ms") - F.col("reading_ts"))
    q = F.percentile_approx("delay_ms", [0.5, 0.99], PERCENTILE_ACCURACY)
    agg = r.groupBy("src_partition").agg(
        F.count(F.lit(1)).alias("readings"), F.max("delay_ms").alias("max_delay_ms"), q.alias("q")
    )
    return agg.select(
        "src_partition", "readings", "max_delay_ms",
        F.col("q")[0].alias("p50_delay_ms"), F.col("q")[1].alias("p99_delay_ms"),
    )


def sensor_distinct_per_hour_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per event-time hour and an approximate count of distinct reporting sensors."""
    r = read_table(spark, tables_dir, "sensor_readings").where(all_present("sensor_id", "reading_ts"))
    r = r.withColumn("hour_start_ms", floor_to("reading_ts", HOUR_MS))
    return r.groupBy("hour_start_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("sensor_id", DISTINCT_RSD).alias("sensors"),
    )


# Reported names of the columns a usable reading needs, in report order.
REQUIRED_READING_FIELDS = (("sensor_id", "sensor_id"), ("reading_ts", "reading_ts"), ("temperature", "temperature"))


def sensor_reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split readings into usable rows and a quarantine of rows lacking a sensor, time or temperature."""
    flagged = flag_required(
        read_table(spark, tables_dir, "sensor_readings"), REQUIRED_READING_FIELDS, ok="valid", bad="quarantined"
    )
    out = new_run_dir(spark, "sensor-quarantine")
    write_split(flagged, "status", out)
    return read_split(spark, out, flagged.schema).select("src_partition", "src_offset", "status", "reason")


def observed_sensor_stream(readings: DataFrame, observation: Observation) -> DataFrame:
    """Pass readings through unchanged while counting rows, nulls and the event-time range."""
    return readings.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sensor_id").isNull()).alias("null_sensor"),
        F.count_if(F.col("reading_ts").isNull()).alias("null_ts"),
        F.count_if(F.col("temperature").isNull()).alias("null_temperature"),
        F.min("reading_ts").alias("min_reading_ts"),
        F.max("reading_ts").alias("max_reading_ts"),
    )


def sensor_stream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics observed while the readings pass on, unchanged, to the landed copy.

    Distinct messages cannot be observed in flight (observed metrics take no
    DISTINCT), so they are counted on the landed copy's position columns.
    """
    observation = Observation("sensor_stream")
    out = new_run_dir(spark, "sensor-metrics")
    observed_sensor_stream(read_table(spark, tables_dir, "sensor_readings"), observation).write.parquet(out)
    m = observation.get
    messages = spark.read.parquet(out).select(*SENSOR_POSITION).distinct().count()
    row = (m["rows"], messages, m["null_sensor"], m["null_ts"], m["null_temperature"],
           m["min_reading_ts"], m["max_reading_ts"])
    schema = ("rows bigint, messages bigint, null_sensor bigint, null_ts bigint, null_temperature bigint, "
              "min_reading_ts bigint, max_reading_ts bigint")
    return spark.createDataFrame([row], schema)


SENSOR_STREAM_METRICS_SQL = """
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT src_partition, src_offset FROM sensor_readings)) AS messages,
       count(*) FILTER (WHERE sensor_id IS NULL) AS null_sensor,
       count(*) FILTER (WHERE reading_ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       min(reading_ts) AS min_reading_ts, max(reading_ts) AS max_reading_ts
FROM sensor_readings
"""


# Readings before and after a reading that it is compared with, and how far it may be off their median.
SPIKE_REACH = 5
MAX_DEVIATION = 10.0


def mark_spikes(readings: DataFrame, max_deviation: float = MAX_DEVIATION) -> DataFrame:
    """Each usable reading once, with ``median_temperature`` of its surroundings and whether it is a ``spike``.

    Surroundings are the five readings of the same sensor before it, itself
    and the five after it, by event time. Readings that lack a sensor, a time
    or a finite temperature are left out.
    """
    finite = ~F.isnan("temperature") & (F.abs("temperature") < float("inf"))
    usable = readings.where(all_present("sensor_id", "reading_ts", "temperature") & finite)
    near = with_neighbours(usable, "sensor_id", ["reading_ts", *SENSOR_POSITION], "temperature", SPIKE_REACH)
    median = near.withColumn("median_temperature", middle("neighbours")).drop("neighbours")
    return median.withColumn("spike", F.abs(F.col("temperature") - F.col("median_temperature")) > max_deviation)


def sensor_spike_job(spark: SparkSession, tables_dir: str, max_deviation: float = MAX_DEVIATION) -> DataFrame:
    """Keep temperature spikes apart from the other readings, so that faulty values don't distort averages.

    Both tables are written in one pass, under ``spike=true`` and
    ``spike=false``; the spikes are returned.
    """
    marked = mark_spikes(read_table(spark, tables_dir, "sensor_readings"), max_deviation)
    out = new_run_dir(spark, "sensor-spikes")
    write_split(marked, "spike", out)
    return read_split(spark, out, marked.schema).where("spike").select(
        *SENSOR_POSITION, "sensor_id", "reading_ts", "temperature", "median_temperature")


SENSOR_SPIKE_SQL = """
WITH r AS (
  SELECT DISTINCT src_partition, src_offset, sensor_id, reading_ts, temperature FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL AND isfinite(temperature)),
m AS (
  SELECT *, median(temperature) OVER (
    PARTITION BY sensor_id ORDER BY reading_ts, src_partition, src_offset
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS median_temperature FROM r)
SELECT * FROM m WHERE abs(temperature - median_temperature) > 10.0
"""
