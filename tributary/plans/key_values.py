"""Batch reports over ``key_values`` and ``lookup_keys``: latest values, changes, counts and misses.

Keys compare exactly (no trimming, case folding or normalization). Rows with
equal ``seq`` are identical redeliveries and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.as_of import latest_as_of
from tributary.operators.dedup import first_by_order
from tributary.operators.ranges import current_spans
from tributary.operators.sequences import with_previous
from tributary.operators.sketches import heavy_hitters
from tributary.plans.sensors import top_by_count
from tributary.session import new_run_dir
from tributary.sources.tables import read_table


def keyed_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates with a key, each ``seq`` once."""
    kv = read_table(spark, tables_dir, "key_values").where(F.col("key").isNotNull())
    return kv.dropDuplicates(["seq"])


def latest_by_key(df: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """One row per key: the row with the largest ``order`` (its value kept as is, null included)."""
    payload = [c for c in df.columns if c != key]
    return first_by_order(df, key, [F.col(order)], payload, largest=True)


def key_value_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent value of every key (batch form of latest-value state)."""
    kv = read_table(spark, tables_dir, "key_values").where(F.col("key").isNotNull())
    return latest_by_key(kv).select("key", "value", "seq")


KEY_VALUE_LATEST_SQL = """
SELECT key, value, seq FROM key_values WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
"""


def key_value_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First appearance of each key and every update that changes its value, in seq order."""
    prev = with_previous(keyed_updates(spark, tables_dir), "key", "seq", "value")
    changed = F.col("is_first") | ~F.col("value").eqNullSafe(F.col("previous_value"))
    return prev.where(changed).select("key", "seq", "value", "previous_value", "is_first")


KEY_VALUE_CHANGELOG_SQL = """
WITH d AS (SELECT DISTINCT key, value, seq FROM key_values WHERE key IS NOT NULL),
p AS (SELECT key, seq, value, lag(value) OVER (PARTITION BY key ORDER BY seq) AS previous_value,
             row_number() OVER (PARTITION BY key ORDER BY seq) = 1 AS is_first FROM d)
SELECT key, seq, value, previous_value, is_first FROM p
WHERE is_first OR value IS DISTINCT FROM previous_value
"""


def key_value_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: updates, first and last seq, distinct non-null values and null updates.

    Two partial aggregates (per key and value, then per key) keep a hot key
    from gathering its rows in one task.
    """
    per_value = keyed_updates(spark, tables_dir).groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
    )
    return per_value.groupBy("key").agg(
        F.sum("n").alias("updates"),
        F.min("lo").alias("first_seq"),
        F.max("hi").alias("last_seq"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_values"),
    )


KEY_VALUE_UPDATE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT key, value, seq FROM key_values WHERE key IS NOT NULL)
SELECT key, count(*) AS updates, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT value) AS distinct_values, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM d GROUP BY 1
"""


def key_value_top_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most updated keys, with their share of all keyed updates."""
    counts = keyed_updates(spark, tables_dir).groupBy("key").agg(F.count(F.lit(1)).alias("updates"))
    total = counts.agg(F.sum("updates")).scalar()
    return top_by_count(counts, "key", "updates", total)


KEY_VALUE_TOP_KEYS_SQL = """
WITH d AS (SELECT DISTINCT key, seq FROM key_values WHERE key IS NOT NULL),
c AS (SELECT key, count(*) AS updates FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY updates DESC, key ASC) AS INTEGER) AS rank,
       key, updates, updates / (SELECT sum(updates) FROM c) AS share
FROM c ORDER BY updates DESC, key ASC LIMIT 10
"""


def key_value_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten most updated keys with estimated counts, from bounded-size summaries."""
    hh = heavy_hitters(keyed_updates(spark, tables_dir).select("key"), "key")
    return hh.orderBy(F.col("updates").desc(), F.col("key").asc()).limit(10)


def lookup_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup requests that find no current value: null keys and keys never updated."""
    requests = read_table(spark, tables_dir, "lookup_keys")
    asked = requests.where(F.col("key").isNotNull()).select("key").distinct()
    # Repeats go first, within each task, so a hot key meets the joins as one row.
    known = read_table(spark, tables_dir, "key_values").select("key").where(F.col("key").isNotNull()).distinct()
    found = known.join(asked, "key", "left_semi")
    missed = requests.join(found, "key", "left_anti")
    return missed.select(
        "request_id",
        "key",
        "asked_ms",
        F.when(F.col("key").isNull(), F.lit("null_key")).otherwise(F.lit("unknown")).alias("reason"),
    )


LOOKUP_MISS_REPORT_SQL = """
SELECT request_id, key, asked_ms, CASE WHEN key IS NULL THEN 'null_key' ELSE 'unknown' END AS reason
FROM lookup_keys l
WHERE key IS NULL OR NOT EXISTS (SELECT 1 FROM key_values k WHERE k.key = l.key)
"""


def key_state_as_of_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each lookup with the value its key had when it was asked, as a running state job would have.

    Only keys, sequence numbers and times are put in order; the values of the
    answers are looked up last. Updates without an arrival time are ignored.
    """
    updates = read_table(spark, tables_dir, "key_values").where(F.col("key").isNotNull())
    arrivals = updates.select("key", "seq").join(read_table(spark, tables_dir, "key_value_times"), "seq")
    requests = read_table(spark, tables_dir, "lookup_keys").select("request_id", "key", "asked_ms")
    answers = latest_as_of(arrivals, requests, "key", "seq", "arrival_ms", "asked_ms")
    values = updates.select("seq", "value").dropDuplicates(["seq"])
    return answers.join(values, "seq", "left").select("request_id", "key", "asked_ms", "value", "seq")


KEY_STATE_AS_OF_LOOKUP_SQL = """
WITH u AS (
  SELECT DISTINCT k.key, k.value, k.seq, t.arrival_ms
  FROM key_values k JOIN key_value_times t USING (seq) WHERE k.key IS NOT NULL)
SELECT l.request_id, l.key, l.asked_ms, u.value, u.seq
FROM lookup_keys l LEFT JOIN u ON u.key = l.key AND u.arrival_ms <= l.asked_ms
QUALIFY row_number() OVER (PARTITION BY l.request_id ORDER BY u.seq DESC NULLS LAST) = 1
"""


def key_value_history(updates: DataFrame, times: DataFrame) -> DataFrame:
    """Every value that was ever a key's current one, and from when to when it was (end excluded).

    ``updates`` has ``key``, ``value`` and ``seq``, ``times`` the ``arrival_ms``
    of each ``seq``. Updates without a key or an arrival time are ignored.
    """
    known = updates.where(F.col("key").isNotNull()).dropDuplicates(["seq"]).join(times, "seq")
    spans = current_spans(known.select("key", "seq", "value", "arrival_ms"), "key", "seq", "arrival_ms")
    return spans.withColumnsRenamed({"arrival_ms": "valid_from_ms", "valid_to": "valid_to_ms"})


def key_value_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history of all keys as a table, which answers what any key held at any past moment.

    The value at time ``t`` is that of the row with ``valid_from_ms <= t`` and
    ``valid_to_ms`` later than ``t`` or null.
    """
    updates = read_table(spark, tables_dir, "key_values")
    history = key_value_history(updates, read_table(spark, tables_dir, "key_value_times"))
    out = new_run_dir(spark, "key-value-history")
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


KEY_VALUE_HISTORY_SQL = """
WITH u AS (
  SELECT DISTINCT k.key, k.value, k.seq, t.arrival_ms
  FROM key_values k JOIN key_value_times t USING (seq) WHERE k.key IS NOT NULL),
n AS (
  SELECT *, min(arrival_ms) OVER (
    PARTITION BY key ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS valid_to_ms FROM u)
SELECT key, seq, value, arrival_ms AS valid_from_ms, valid_to_ms
FROM n WHERE valid_to_ms IS NULL OR valid_to_ms > arrival_ms
"""
