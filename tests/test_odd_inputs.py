"""Inputs that jobs must survive: broken messages, missing columns, empty tables, tables as files or folders."""

import pytest
from pyspark.sql import functions as F

from tributary.functions.avro import RecordSchema, decode_frames
from tributary.operators.metrics import tap_metrics
from tributary.operators.quality import ContractViolation
from tributary.plans import event_log, labels, sensors, watermarks
from tributary.schemas import TABLES
from tributary.streaming import windows
from tributary.streaming.runner import read_table_stream, run_available_now

BIZ = RecordSchema.parse(
    '{"type":"record","name":"BizEvent","fields":[{"name":"eventId","type":"string"},'
    '{"name":"eventTimestamp","type":"long"}]}')


@pytest.mark.parametrize("body", ["FEFFFFFF7F6102", "FFFFFFFFFFFFFFFFFF01", "FEFFFFFFFFFFFFFFFF016102", "04", "0161", ""])
def test_broken_lengths_are_reported_not_raised(spark, body):
    # Made-up messages whose string length is far too large, negative, or beyond the end.
    df = spark.createDataFrame([(bytes.fromhex("0000000001" + body),)], "value binary")
    row = decode_frames(df, "value", {1: BIZ}, [("eventId", "string", "id"), ("eventTimestamp", "long", "ts")]).first()
    assert (row.reason, row.id, row.ts) == ("bad_body", None, None)


def write_table(spark, folder, name, rows, schema=None):
    spark.createDataFrame(rows, schema or TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("schema", ["event_ts long, producer_task int", "event_id string, event_ts int",
                                    "event_id string, event_ts string"])
def test_contract_check_fails_on_wrong_columns(spark, tmp_path, schema):
    write_table(spark, tmp_path, "event_log", [], schema)
    with pytest.raises(ContractViolation):
        event_log.event_log_contract_check(spark, str(tmp_path))


def test_empty_tables_give_empty_results(spark, tmp_path):
    write_table(spark, tmp_path, "event_log", [])
    write_table(spark, tmp_path, "sensor_readings", [])
    for job in (event_log.event_log_contract_check, event_log.event_audit_filter_job, sensors.sensor_reading_quarantine,
                windows.sensor_window_average_job, watermarks.sensor_watermark_history):
        assert job(spark, str(tmp_path)).count() == 0


def test_no_closed_window_and_hours_without_usable_readings(spark, tmp_path):
    hour = 1_772_409_600_000
    names = TABLES["sensor_readings"].names
    reading = dict(sensor_id="id:1", reading_ts=hour, temperature=20.0, src_partition=0, src_offset=0, arrival_ms=hour)
    unusable = reading | dict(temperature=None, src_offset=1, arrival_ms=hour + 3_600_000)
    write_table(spark, tmp_path, "sensor_readings", [tuple(r[n] for n in names) for r in (reading, unusable)])
    assert windows.sensor_window_average_job(spark, str(tmp_path)).count() == 0
    history = watermarks.sensor_watermark_history(spark, str(tmp_path)).orderBy("bucket").collect()
    assert [(r.rows, r.watermark_after, r.windows_closed) for r in history] == [(1, hour - 5000, 0), (0, hour - 5000, 0)]


def test_streams_read_files_and_folders_by_path_or_uri(spark, tmp_path):
    rows = [("a", 1, 0, 1), ("b", 2, 0, 2)]
    write_table(spark, tmp_path, "event_log", rows)
    part = next((tmp_path / "event_log.parquet").glob("part-*.parquet"))
    (tmp_path / "single").mkdir()
    (tmp_path / "single" / "event_log.parquet").write_bytes(part.read_bytes())
    for k, folder in enumerate((tmp_path, f"file://{tmp_path}", tmp_path / "single", f"file://{tmp_path}/single")):
        stream, observation = tap_metrics(
            read_table_stream(spark, str(folder), "event_log", TABLES["event_log"]), "seen", F.count("*").alias("n"))
        assert observation is None
        run_available_now(stream.writeStream.format("parquet").option("path", f"{tmp_path}/out{k}").option(
            "checkpointLocation", f"{tmp_path}/checkpoint{k}"))
        found = spark.read.parquet(f"{tmp_path}/out{k}").count()
        assert found == (spark.read.parquet(str(part)).count() if k > 1 else 2)


def test_rules_apply_by_number(spark):
    rules = spark.createDataFrame([(2, [3], "b"), (1, [3, 5], "a"), (3, [0], "never"), (4, [7], "c")],
                                  "rule_no int, divisors array<long>, label string")
    found = spark.range(1, 22).select("id", labels.rule_label(F.col("id"), rules).alias("label")).collect()
    assert {r.id: r.label for r in found if r.label} == {3: "b", 6: "b", 7: "c", 9: "b", 12: "b", 14: "c", 15: "a", 18: "b", 21: "b"}
