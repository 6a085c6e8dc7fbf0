import pandas as pd
import pytest
from pyspark.sql import functions as F

from tributary.functions.ids import UUID_PATTERN
from tributary.plans import messages as m
from tests.conftest import assert_same_rows, duck, rows_of_spark, tables_dir
from tests.brute_force_decoder import decoded_table, registry_writers

COLUMNS = ["topic", "partition", "offset", "publish_time", "header_id", "schema_id", "reason",
           "event_id", "event_ts", "value_len", "null_value"]


def brute_force(scale, writers=None):
    con = duck(scale)
    writers = registry_writers(con) if writers is None else writers
    df = pd.DataFrame(decoded_table(con, writers), columns=COLUMNS)
    for c in ("header_id", "schema_id", "event_ts", "value_len"):
        df[c] = df[c].astype("Int64")
    con.register("decoded", df)
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_mixed_versions(spark, scale):
    con = brute_force(scale)
    sql = 'select topic, partition, "offset", schema_id, event_id, event_ts from decoded where reason is null and not null_value'
    assert_same_rows(m.decode_mixed_versions(spark, tables_dir(scale)), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_schema_one_only(spark, scale):
    con = brute_force(scale, {1: [("eventId", "string"), ("eventTimestamp", "long")]})
    sql = 'select topic, partition, "offset", event_id, event_ts from decoded where reason is null and not null_value'
    assert_same_rows(m.decode_biz_messages(spark, tables_dir(scale)), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine(spark, scale):
    con = brute_force(scale)
    sql = ('select topic, partition, "offset", header_id, value_len::INTEGER, reason from decoded '
           'where reason is not null and not null_value')
    got = m.biz_message_quarantine(spark, tables_dir(scale))
    assert got.count() > 0
    assert_same_rows(got, con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_mix(spark, scale):
    con = brute_force(scale)
    sql = ("select topic, schema_id, count(*) as messages, "
           "count(*) filter (where reason is null and not null_value) as decodable from decoded group by all")
    assert_same_rows(m.biz_message_schema_mix(spark, tables_dir(scale)), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_latency(spark, scale):
    con = brute_force(scale)
    lat = "(epoch_us(publish_time) // 1000 - event_ts)"
    sql = (f"select topic, schema_id, count(*), min({lat}), max({lat}), avg({lat}) from decoded "
           "where reason is null and not null_value group by all")
    assert_same_rows(m.biz_publish_latency(spark, tables_dir(scale)), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_minute_counts(spark, scale):
    con = brute_force(scale)
    w = "(event_ts - ((event_ts % 60000) + 60000) % 60000)"
    sql = (f"select topic, {w}, count(*), count(distinct (event_id, event_ts)) from decoded "
           "where reason is null and not null_value group by all")
    assert_same_rows(m.biz_event_minute_counts(spark, tables_dir(scale)), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_dedup(spark, scale):
    con = brute_force(scale)
    sql = ("select event_id, event_ts, count(*), min(publish_time), count(distinct topic) from decoded "
           "where reason is null and not null_value group by all")
    assert_same_rows(m.biz_event_dedup(spark, tables_dir(scale)), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partition_summary(spark, scale):
    assert_same_rows(m.biz_message_partition_summary(spark, tables_dir(scale)), duck(scale),
                     m.BIZ_MESSAGE_PARTITION_SUMMARY_SQL)


def test_wrap_linked(spark):
    con = brute_force("sf0.01")
    got = m.wrap_events_linked(spark, tables_dir("sf0.01")).cache()
    sql = ('select topic, partition, "offset", event_id, event_ts, epoch_us(publish_time) // 1000 from decoded '
           'where reason is null and not null_value')
    assert_same_rows(got.drop("event_id"), con, sql)
    assert got.select("event_id").distinct().count() == got.count()
    assert got.where(~F.col("event_id").rlike(UUID_PATTERN)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encode_event_log(spark, scale, tmp_path):
    got = m.encode_event_log_messages(spark, tables_dir(scale))
    con = duck(scale)
    n = con.execute("select count(*) from event_log where event_id is not null and event_ts is not null").fetchone()[0]
    assert got.count() == n
    for r in got.limit(50).collect():
        assert bytes(r.value)[:5] == b"\x00\x00\x00\x00\x06"
