import pytest

from tributary.plans import labels, sensors, watermarks
from tributary.schemas import TABLES
from tributary.streaming import windows
from tests.conftest import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_rows(spark, scale):
    got = watermarks.sensor_late_rows(spark, tables_dir(scale))
    assert_same_rows(got, duck(scale), watermarks.SENSOR_LATE_ROWS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_watermark_history(spark, scale):
    got = watermarks.sensor_watermark_history(spark, tables_dir(scale))
    assert_same_rows(got, duck(scale), watermarks.SENSOR_WATERMARK_HISTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrected_windows(spark, scale):
    got = watermarks.sensor_window_correction_job(spark, tables_dir(scale))
    assert_same_rows(got, duck(scale), watermarks.SENSOR_WINDOW_CORRECTION_SQL)
    assert got.where("emitted_count + late_count <> reading_count").count() == 0
    assert got.agg({"late_count": "sum"}).first()[0] == watermarks.sensor_late_rows(spark, tables_dir(scale)).count()


def replayed_by_partition(rows):
    """Brute force: batch by batch, with a watermark per partition."""
    readings = {(r[3], r[4]): r for r in rows if None not in r[:3]}
    job, marks, found = 0, {}, []
    for hour in sorted({r[5] // 3_600_000 for r in readings.values()}):
        batch = [r for r in readings.values() if r[5] // 3_600_000 == hour]
        active = sorted({r[3] for r in batch})
        for p in active:
            marks[p] = max([marks.get(p, -10**18), *[r[1] - 5000 for r in batch if r[3] == p]])
        after = max(job, min(marks[p] for p in active))
        for p in active:
            own = [r for r in batch if r[3] == p]
            late = sum(r[1] // 5000 * 5000 + 5000 <= job for r in own)
            found.append((p, len(own), late, marks[p], job, after))
        job = after
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_watermark_of_the_slowest_active_partition(spark, scale):
    rows = duck(scale).execute(
        "select sensor_id, reading_ts, temperature, src_partition, src_offset, arrival_ms from sensor_readings").fetchall()
    got = watermarks.sensor_partition_watermark_job(spark, tables_dir(scale)).orderBy("bucket", "src_partition").collect()
    assert [tuple(r)[1:] for r in got] == replayed_by_partition(rows)


def test_history_survives_a_time_in_microseconds(spark, tmp_path):
    hour = 1_772_409_600_000
    rows = [("id:1", hour, 20.0, 0, 0, hour), ("id:1", hour * 1000, 21.0, 0, 1, hour + 3_600_000),
            ("id:1", hour + 7_200_000, 22.0, 0, 2, hour + 7_200_000)]
    spark.createDataFrame(rows, TABLES["sensor_readings"]).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    found = watermarks.sensor_watermark_history(spark, str(tmp_path)).orderBy("bucket").collect()
    after = [hour - 5000, hour * 1000 - 5000, hour * 1000 - 5000]
    assert [(r.dropped, r.watermark_after, r.windows_closed) for r in found] == list(zip([0, 0, 1], after, [0, 1, 0]))


def test_streaming_average_matches_replay(spark):
    got = windows.sensor_window_average_job(spark, tables_dir("odd"))
    assert_same_rows(got, duck("odd"), windows.SENSOR_WINDOW_AVERAGE_JOB_SQL)


def test_labels_and_fizzbuzz(spark):
    got = {r.n: r.label for r in labels.label_by_rules(spark, tables_dir("sf0.01")).collect()}
    assert len(got) == 100
    counts = {}
    for v in got.values():
        counts[v] = counts.get(v, 0) + 1
    assert counts == {"fizzbuzz": 6, "fizz": 27, "buzz": 14, "": 53}
    assert sorted(r.n for r in labels.fizzbuzz_job(spark, tables_dir("sf0.01")).collect()) == [15, 30, 45, 60, 75, 90]


def test_labels_do_not_depend_on_partitioning(spark):
    rules = spark.read.parquet(tables_dir("sf0.01") + "/label_rules.parquet")
    nums = labels.sequence_source(spark, 1, 1000)
    a = sorted(nums.repartition(7).select("n", labels.rule_label(nums.n, rules).alias("l")).collect())
    b = sorted(nums.coalesce(1).select("n", labels.rule_label(nums.n, rules).alias("l")).collect())
    assert a == b


@pytest.mark.parametrize("scale", ["odd"])
def test_quarantine_and_metrics(spark, scale):
    con = duck(scale)
    sql = ("select src_partition, src_offset, case when sensor_id is null or reading_ts is null or temperature is null "
           "then 'quarantined' else 'valid' end, nullif(concat_ws(',', case when sensor_id is null then 'sensor_id' end, "
           "case when reading_ts is null then 'reading_ts' end, case when temperature is null then 'temperature' end), '') "
           "from sensor_readings")
    assert_same_rows(sensors.sensor_reading_quarantine(spark, tables_dir(scale)), con, sql)
    assert_same_rows(sensors.sensor_stream_metrics(spark, tables_dir(scale)), con, sensors.SENSOR_STREAM_METRICS_SQL)
