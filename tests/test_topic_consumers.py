"""Jobs that read topics in batches: however the messages are split and repeated, the result is that of the whole."""

import pytest
from pyspark.sql import functions as F

from tributary.schemas import TOPIC_MESSAGES
from tributary.streaming import events, offsets, topics
from tributary.streaming.runner import read_parquet_stream
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, tables_dir
from tests.test_messages import brute_force

PARTS = 3


def deliveries(spark, inbox, scale="odd"):
    """Deliver the stored messages in parts that each repeat some of an earlier one; yields after each part."""
    table = spark.read.schema(TOPIC_MESSAGES).parquet(f"{tables_dir(scale)}/biz_messages.parquet")
    for k in range(PARTS):
        part = table.where(F.pmod("offset", F.lit(PARTS)) == k)
        repeated = table.where((F.pmod("offset", F.lit(PARTS)) == k - 1) & (F.pmod("offset", F.lit(7)) == 0))
        part.union(repeated).write.parquet(f"{inbox}/{k}")
        yield read_parquet_stream(spark, inbox, TOPIC_MESSAGES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_consumed_offsets(spark, scale):
    assert_same_rows(offsets.biz_consumed_offsets_job(spark, tables_dir(scale)), duck(scale), offsets.BIZ_CONSUMED_OFFSETS_SQL)


def test_offsets_over_several_blocks_and_batches(spark, tmp_path):
    inbox, record = str(tmp_path / "inbox"), offsets.OffsetRecord(spark, str(tmp_path / "record"))
    batches = [[0, 1, 2, 32_766, 32_767], [2, 3, 32_768, 32_768, 70_000], [0, 0, 69_999, 200_000], []]
    for k, numbers in enumerate(batches):
        spark.createDataFrame([("t", 4, n, None, None, b"x") for n in numbers], TOPIC_MESSAGES).write.parquet(f"{inbox}/{k}")
        offsets.consume(read_parquet_stream(spark, inbox, TOPIC_MESSAGES), record, str(tmp_path / "out"), str(tmp_path / "ck"))
    written = spark.read.parquet(str(tmp_path / "out/messages"))
    assert sorted(r.offset for r in written.select("offset").collect()) == sorted({n for b in batches for n in b})
    assert sorted(tuple(r)[2:] for r in record.runs().collect()) == [
        (0, 3, 3), (32_766, 32_768, 1), (69_999, 70_000, 0), (200_000, 200_000, 0)]
    assert record.bitmaps().count() == 4


def test_events_land_once(spark, tmp_path):
    con = brute_force("odd")
    sql = "select distinct event_id, event_ts from decoded where reason is null and not null_value"
    whole = events.biz_event_landing_job(spark, tables_dir("odd"))
    assert_same_rows(whole.select("event_id", "event_ts"), con, sql)
    registry = f"{tables_dir('odd')}/schema_registry.parquet"
    for stream in deliveries(spark, str(tmp_path / "inbox")):
        events.land_events(stream, registry, str(tmp_path / "run"))
    landed = events.EventTable(spark, str(tmp_path / "run/table")).read()
    assert_same_rows(landed.select("event_id", "event_ts"), con, sql)
    assert landed.where("bucket <> date_format(publish_time, 'yyyy-MM-dd--HH')").count() == 0
    carried = rows_of_duck(con, "select distinct event_id, event_ts, topic, publish_time from decoded where reason is null")
    assert set(rows_of_spark(landed.select("event_id", "event_ts", "topic", "publish_time"))) <= set(carried)
    quarantine = spark.read.parquet(str(tmp_path / "run/quarantine")).select("topic", "partition", "offset", "reason")
    assert_same_rows(quarantine, con, 'select topic, partition, "offset", reason from decoded where reason is not null')


@pytest.mark.parametrize("steps", [((1,), (2, 4, 6)), ((), (3,), (5, 1))])
def test_messages_wait_for_their_schema(spark, steps):
    sql = """select topic, partition, "offset", header_id,
                    case when reason is null then 'decoded' when reason = 'unknown_schema' then 'waiting' else 'rejected' end,
                    event_id, event_ts
             from decoded where not null_value"""
    assert_same_rows(events.biz_schema_rollout_job(spark, tables_dir("odd"), steps), brute_force("odd"), sql)


def test_relay_resumes_between_batches(spark, tmp_path):
    run, registry = str(tmp_path / "run"), f"{tables_dir('odd')}/schema_registry.parquet"
    for stream in deliveries(spark, str(tmp_path / "inbox")):
        topics.run_topic_job(stream, registry, run, "copy", "biz", "copy", lambda ok: ok.select(
            F.col("event_id").alias("key"), F.col("event_ts").alias("value")))
    con = brute_force("odd")
    sent = topics.read_topic_batches(spark, f"{run}/topics", "copy").select("key", "value")
    assert_same_rows(sent, con, "select event_id, event_ts from decoded where reason is null and not null_value")
    ledger = topics.lineage_summary(spark, f"{run}/ledger/batches").select("rows_in", "rows_out")
    assert_same_rows(ledger, con, "select count(*), count(*) filter (reason is null and not null_value) from decoded")
