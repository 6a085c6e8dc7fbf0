"""Batch reports and checks over ``event_log``: lag, lateness, copies, contracts and JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tributary.functions.ids import is_canonical_uuid, processing_time_ms, random_uuid
from tributary.functions.json import render_json
from tributary.functions.time import hour_bucket
from tributary.operators.dedup import first_by_order
from tributary.operators.quality import check_columns, flag_required
from tributary.session import new_run_dir
from tributary.sources.tables import read_table, table_path
from tributary.streaming.sinks import read_split, write_split

# Arrivals trailing the producer clock by more than this are late.
LATE_AFTER_MS = 60_000
DISTINCT_RSD = 0.01
# Columns of event_log checked by the EventLog record contract, with their contract names.
EVENT_LOG_CONTRACT = (("event_id", "eventId", StringType()), ("event_ts", "eventTimestamp", LongType()))

EVENT_COLUMNS = ["event_id", "event_ts", "producer_task", "arrival_ms"]


def lag_ms() -> Column:
    return F.col("arrival_ms") - F.col("event_ts")


def is_late() -> Column:
    """Arrived more than a minute after the producer clock; never true for a null time."""
    return F.coalesce(lag_ms() > LATE_AFTER_MS, F.lit(False))


def event_log_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer task: rows, timed rows, mean and maximum arrival lag, and late rows."""
    e = read_table(spark, tables_dir, "event_log")
    return e.groupBy("producer_task").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("event_ts").alias("timed"),
        F.avg(lag_ms()).alias("avg_lag_ms"),
        F.max(lag_ms()).alias("max_lag_ms"),
        F.count_if(is_late()).alias("late"),
    )


EVENT_LOG_ARRIVAL_LAG_SQL = """
SELECT producer_task, count(*) AS rows, count(event_ts) AS timed,
       avg(arrival_ms - event_ts) AS avg_lag_ms, max(arrival_ms - event_ts) AS max_lag_ms,
       count(*) FILTER (WHERE arrival_ms - event_ts > 60000) AS late
FROM event_log GROUP BY 1
"""


def event_log_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that arrived more than one minute after its producer timestamp, with its lag."""
    e = read_table(spark, tables_dir, "event_log")
    return e.where(is_late()).withColumn("lag_ms", lag_ms())


EVENT_LOG_LATE_ARRIVALS_SQL = """
SELECT event_id, event_ts, producer_task, arrival_ms, arrival_ms - event_ts AS lag_ms
FROM event_log WHERE event_ts IS NOT NULL AND arrival_ms - event_ts > 60000
"""


def event_log_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hourly arrival bucket, with late rows and rows lacking a producer time."""
    e = read_table(spark, tables_dir, "event_log").withColumn("bucket", hour_bucket("arrival_ms"))
    return e.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late()).alias("late"),
        F.count_if(F.col("event_ts").isNull()).alias("null_ts"),
    )


EVENT_LOG_HOURLY_COUNTS_SQL = """
SELECT strftime(epoch_ms(arrival_ms), '%Y-%m-%d--%H') AS bucket, count(*) AS rows,
       count(*) FILTER (WHERE arrival_ms - event_ts > 60000) AS late,
       count(*) FILTER (WHERE event_ts IS NULL) AS null_ts
FROM event_log GROUP BY 1
"""


def event_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exact event id: its earliest arrival, and how many rows carried the id."""
    e = read_table(spark, tables_dir, "event_log").where(F.col("event_id").isNotNull())
    order = [F.col("arrival_ms"), F.col("event_ts").isNull(), F.col("event_ts"), F.col("producer_task")]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in EVENT_COLUMNS[1:]])
    chosen = e.groupBy("event_id").agg(F.min(packed).alias("_row"), F.count(F.lit(1)).alias("copies"))
    return chosen.select("event_id", *[F.col(f"_row.{c}").alias(c) for c in EVENT_COLUMNS[1:]], "copies")


EVENT_LOG_DEDUP_SQL = """
SELECT event_id, event_ts, producer_task, arrival_ms,
       count(*) OVER (PARTITION BY event_id) AS copies
FROM event_log WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id
  ORDER BY arrival_ms, event_ts NULLS LAST, producer_task) = 1
"""


def event_log_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids seen in two or more rows: occurrences, distinct row contents and arrival span.

    Counted in two partial aggregates (per distinct row, then per id), so an
    id repeated in a large share of rows never lands whole in one task.
    """
    e = read_table(spark, tables_dir, "event_log").where(F.col("event_id").isNotNull())
    per_row = e.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("event_id").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
    )
    return per_id.where(F.col("occurrences") >= 2).select(
        "event_id",
        "occurrences",
        "distinct_rows",
        (F.col("distinct_rows") == 1).alias("exact_copies"),
        "first_arrival_ms",
        "last_arrival_ms",
    )


EVENT_LOG_DUPLICATE_REPORT_SQL = """
WITH per_row AS (
  SELECT event_id, event_ts, producer_task, arrival_ms, count(*) AS n
  FROM event_log WHERE event_id IS NOT NULL GROUP BY ALL)
SELECT event_id, sum(n)::BIGINT AS occurrences, count(*) AS distinct_rows,
       count(*) = 1 AS exact_copies,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM per_row GROUP BY 1 HAVING sum(n) >= 2
"""


def event_log_distinct_ids_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct event ids per event-time hour."""
    e = read_table(spark, tables_dir, "event_log")
    e = e.where(F.col("event_id").isNotNull() & F.col("event_ts").isNotNull())
    return e.groupBy(hour_bucket("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("event_id", DISTINCT_RSD).alias("distinct_ids"),
    )


def event_json(id_col: str = "event_id", time_col: str = "event_ts") -> Column:
    """The EventLog record as compact JSON: ``{"eventId":...,"eventTimestamp":...}``."""
    return render_json([("eventId", id_col), ("eventTimestamp", time_col)])


def render_event_log_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event log row with its one-line JSON text."""
    e = read_table(spark, tables_dir, "event_log")
    return e.select("event_id", "event_ts", event_json().alias("json"))


def check_event_log_contract(df: DataFrame) -> DataFrame:
    """Flag each row ``valid`` or ``rejected`` against the EventLog contract.

    Fails before anything runs if ``event_id`` or ``event_ts`` is missing or
    mistyped. ``reason`` names the null fields by their contract names.
    """
    check_columns(df, [(c, t) for c, _, t in EVENT_LOG_CONTRACT])
    return flag_required(df, [(c, name) for c, name, _ in EVENT_LOG_CONTRACT], ok="valid", bad="rejected")


def event_log_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every row against the EventLog contract; valid rows and the quarantine are two tables."""
    stored = spark.read.parquet(table_path(tables_dir, "event_log"))
    checked = check_event_log_contract(stored)
    out = new_run_dir(spark, "event-log-contract")
    write_split(checked, "status", out)
    return read_split(spark, out, checked.schema).select(*EVENT_COLUMNS, "status", "reason")


def route_with_audit(df: DataFrame, predicate: Column, audit_id: Column | None = None) -> DataFrame:
    """Tag passing rows ``kept`` and replace each failing row with a fresh audit event.

    An audit row has a new random id, the processing time and null for every
    other column. A null predicate fails, so kept plus audit rows equal the input.
    """
    ok = F.coalesce(predicate, F.lit(False))
    audit_id = random_uuid() if audit_id is None else audit_id
    return df.select(
        F.when(ok, F.lit("kept")).otherwise(F.lit("audit")).alias("route"),
        F.when(ok, F.col("event_id")).otherwise(audit_id).alias("event_id"),
        F.when(ok, F.col("event_ts")).otherwise(processing_time_ms()).alias("event_ts"),
        F.when(ok, F.col("producer_task")).alias("producer_task"),
        F.when(ok, F.col("arrival_ms")).alias("arrival_ms"),
    )


def event_audit_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rows whose id is canonical UUID text; write an audit event per rejected row to a side output."""
    routed = route_with_audit(read_table(spark, tables_dir, "event_log"), is_canonical_uuid(F.col("event_id")))
    out = new_run_dir(spark, "event-audit")
    write_split(routed, "route", out)
    return read_split(spark, out, routed.schema).select("route", *EVENT_COLUMNS)
