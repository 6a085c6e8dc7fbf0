import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tributary.operators import dedup
from tributary.operators.ranges import middle, with_neighbours
from tributary.operators.sessions import session_average
from tributary.plans import sensors
from tributary.schemas import TABLES
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (sensors.sensor_window_average_batch, sensors.SENSOR_WINDOW_AVERAGE_BATCH_SQL),
    (sensors.sensor_window_average_session, sensors.SENSOR_WINDOW_AVERAGE_SESSION_SQL),
    (sensors.sensor_hourly_average, sensors.SENSOR_HOURLY_AVERAGE_SQL),
    (sensors.sensor_window_stats, sensors.SENSOR_WINDOW_STATS_SQL),
    (sensors.sensor_window_assign, sensors.SENSOR_WINDOW_ASSIGN_SQL),
    (sensors.sensor_latest_reading, sensors.SENSOR_LATEST_READING_SQL),
    (sensors.sensor_top_sensors, sensors.SENSOR_TOP_SENSORS_SQL),
    (sensors.sensor_partition_load, sensors.SENSOR_PARTITION_LOAD_SQL),
    (sensors.sensor_spike_job, sensors.SENSOR_SPIKE_SQL),
    (sensors.sensor_readings_dedup, sensors.SENSOR_READINGS_DEDUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    assert_same_rows(query(spark, tables_dir(scale)), duck(scale), sql)


@pytest.mark.parametrize("query", [sensors.sensor_hourly_average, sensors.sensor_temperature_quantiles_approx])
def test_busy_sensor_hour_is_not_gathered_in_one_task(spark, query):
    plan = query(spark, tables_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Raw rows are dealt by position too; only partial aggregates meet by sensor and hour.
    assert "REPARTITION" not in plan
    assert "src_offset" in exchanges[-1]


@pytest.mark.parametrize("query", [sensors.sensor_window_average_batch, sensors.sensor_window_stats,
                                   sensors.sensor_window_average_session])
def test_tasks_grow_in_number_not_in_size(spark, tmp_path, monkeypatch, query):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100, raising=False)
    rows = [(f"id:{k % 7}", 60_000 * k, 20.0, 0, k, 0) for k in range(3000)]
    spark.createDataFrame(
        rows, "sensor_id string, reading_ts long, temperature double, src_partition int, src_offset long, arrival_ms long"
    ).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    held = query(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 20 and max(r["count"] for r in held) < 200


@pytest.mark.parametrize("query", [sensors.sensor_window_average_batch, sensors.sensor_window_stats])
def test_stopped_clock_does_not_fill_one_task(spark, tmp_path, monkeypatch, query):
    monkeypatch.setattr(sensors, "RUN_OFFSETS", 50, raising=False)
    # Made up: a sensor whose clock stands still, each of its messages delivered twice.
    rows = [("id:0", 1000, float(k), 3, k, 0) for k in range(3000)] * 2
    spark.createDataFrame(
        rows, "sensor_id string, reading_ts long, temperature double, src_partition int, src_offset long, arrival_ms long"
    ).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    df = query(spark, str(tmp_path))
    (row,) = df.collect()
    assert {3000, 1499.5} <= set(row)
    plan = df._jdf.queryExecution().executedPlan().toString()
    raw = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line][-1]
    assert "src_partition" in raw and "run" in raw


def test_sessions_end_after_a_longer_pause_only(spark):
    times = [-7000, -2000, 3000, 8001, 20_000, 24_999, 25_000, 30_001]
    df = spark.createDataFrame([("a", t, float(t)) for t in times] + [("b", 8000, 1.0)], "k string, t long, v double")
    got = sorted(tuple(r) for r in session_average(df.repartition(3), "k", "t", "v", 5000).collect())
    assert got == [("a", -7000, 3000, -2000.0, 3), ("a", 8001, 8001, 8001.0, 1), ("a", 20_000, 25_000, 69_999 / 3, 3),
                   ("a", 30_001, 30_001, 30_001.0, 1), ("b", 8000, 8000, 1.0, 1)]


def test_sessions_of_any_length_are_whole(spark):
    rng, at, rows, want = random.Random(5), -2_000_000, [], []
    for _ in range(60):
        at += rng.randrange(5001, 40_000)
        start, n = at, rng.choice([1, 2, 30, 400])
        for k in range(n):
            at += rng.randrange(5001) if k else 0
            rows.append(("a", at, 1.0))
        want.append(("a", start, at, 1.0, n))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, v double")
    assert sorted(tuple(r) for r in session_average(df, "k", "t", "v", 5000).collect()) == want


def test_neighbours_reach_across_ranges_and_blocks(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "a"]), rng.randrange(200), k, round(rng.uniform(0, 50), 2)) for k in range(400)]
    rows.append(("single", 7, 999, 1.5))
    df = spark.createDataFrame(rows + rows[::9], "k string, at long, id long, v double")
    near = with_neighbours(df, "k", ["at", "id"], "v", 3, ranges=10, block=7).withColumn("m", middle("neighbours"))
    want = {}
    for key in ("hot", "a", "single"):
        line = sorted((at, i, v) for k, at, i, v in rows if k == key)
        for n, (_, i, _) in enumerate(line):
            want[i] = median(v for *_, v in line[max(n - 3, 0):n + 4])
    got = near.collect()
    assert len(got) == len(rows)
    assert {r.id: r.m for r in got} == pytest.approx(want)


def test_other_readings_go_on_without_the_spikes(spark):
    rows = [("s", t, 85.0 if t == 4 else 20.0 + t / 10, 0, t, t) for t in range(9)]
    rows += [("s", 9, float("nan"), 0, 9, 9), ("s", 10, float("inf"), 0, 10, 10), ("lone", 1, 99.0, 1, 0, 1)]
    df = spark.createDataFrame(rows, TABLES["sensor_readings"])
    marked = sensors.mark_spikes(df)
    assert marked.columns[:6] == df.columns
    assert sorted((r.sensor_id, r.reading_ts, r.spike) for r in marked.collect()) == [
        ("lone", 1, False), *[("s", t, t == 4) for t in range(9)]]
