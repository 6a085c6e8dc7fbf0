import os

import pytest
from pyspark.sql import functions as F

from tributary.functions.avro import RecordSchema, decode_frames
from tributary.plans.key_values import KEY_VALUE_LATEST_SQL
from tributary.schemas import EVENT_LOG
from tributary.streaming import fan_out, landing, state, topics
from tributary.streaming.runner import read_table_stream
from tests.conftest import assert_same_rows, duck, rows_of_spark, tables_dir

SCALE = "odd"


def test_event_log_landing_keeps_every_row_once(spark):
    got = landing.event_log_landing_job(spark, tables_dir(SCALE))
    sql = ("select event_id, event_ts, producer_task, arrival_ms, strftime(epoch_ms(arrival_ms), '%Y-%m-%d--%H') "
           "from event_log")
    assert_same_rows(got, duck(SCALE), sql)


def test_sensor_landing_keeps_every_row_once(spark):
    got = landing.sensor_readings_landing(spark, tables_dir(SCALE))
    sql = "select *, strftime(epoch_ms(arrival_ms), '%Y-%m-%d--%H') from sensor_readings"
    assert_same_rows(got, duck(SCALE), sql)


def test_manifest_lists_committed_files(spark):
    m = landing.event_log_commit_manifest_job(spark, tables_dir(SCALE)).collect()
    con = duck(SCALE)
    want = dict(con.execute(
        "select strftime(epoch_ms(arrival_ms), '%Y-%m-%d--%H'), count(*) from event_log group by 1").fetchall())
    per_bucket = {}
    for r in m:
        per_bucket[r.bucket] = per_bucket.get(r.bucket, 0) + r.row_count
        assert os.path.isfile(r.file_path) and os.path.getsize(r.file_path) == r.file_size
    assert per_bucket == want
    assert len({r.file_path for r in m}) == len(m)


def test_fan_out_reaches_every_zone(spark):
    got = fan_out.event_log_fan_out_job(spark, tables_dir(SCALE))
    n = duck(SCALE).execute("select count(*) from event_log").fetchone()[0]
    assert dict(got.groupBy("route").count().collect()) == {"validated": n, "raw": n, "text": n}


def test_fan_out_survives_failure_between_routes(spark, tmp_path):
    routes, root, checkpoint = fan_out.event_routes(), str(tmp_path / "zones"), str(tmp_path / "checkpoint")

    def broken(batch):
        raise RuntimeError("this zone is down")

    def stream():
        return read_table_stream(spark, tables_dir(SCALE), "event_log", EVENT_LOG)

    with pytest.raises(Exception, match="this zone is down"):
        fan_out.fan_out(stream(), routes | {"raw": (broken, "parquet")}, root, checkpoint)
    assert os.path.isdir(f"{root}/validated") and not os.path.exists(f"{root}/raw")
    fan_out.fan_out(stream(), routes, root, checkpoint)
    got = fan_out.read_routes(spark, root).cache()
    n = duck(SCALE).execute("select count(*) from event_log").fetchone()[0]
    counts = dict(got.groupBy("route").count().collect())
    assert counts == {"validated": n, "raw": n, "text": n}
    raw = rows_of_spark(got.where("route = 'raw'").select("event_id", "event_ts"))
    text = rows_of_spark(got.where("route = 'text'").select("event_id", "event_ts"))
    assert raw == text


def test_state_job_final_state_and_lookup(spark):
    con = duck(SCALE)
    latest = ("select key, value, seq from key_values where key is not null "
              "qualify row_number() over (partition by key order by seq desc) = 1")
    assert_same_rows(state.key_value_state_job(spark, tables_dir(SCALE)), con, latest)
    lookups = f"select l.request_id, l.key, s.value, s.seq from lookup_keys l join ({latest}) s on l.key = s.key"
    assert_same_rows(state.key_state_lookup_job(spark, tables_dir(SCALE)), con, lookups)


def test_state_as_of_earlier_batch_leaves_checkpoint_unchanged(spark, tmp_path):
    run = str(tmp_path / "kv")
    ledger = state.replay_key_values(spark, tables_dir(SCALE), run)
    before = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
              for d, _, fs in os.walk(f"{run}/checkpoint") for f in fs}
    as_of = ledger[1][1]
    got = state.state_as_of(spark, f"{run}/checkpoint", ledger, as_of)
    sql = (f"select key, value, seq from key_values where key is not null and seq <= {as_of} "
           "qualify row_number() over (partition by key order by seq desc) = 1")
    assert_same_rows(got, duck(SCALE), sql)
    after = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
             for d, _, fs in os.walk(f"{run}/checkpoint") for f in fs}
    assert before == after
    ops = state.list_operators(spark, f"{run}/checkpoint").collect()
    assert len(ops) == 1 and ops[0].max_batch_id == ledger[-1][0]


def files_below(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs}


@pytest.mark.parametrize("stop_after,partitions", [(1, 3), (3, 11)])
def test_state_moves_to_another_number_of_partitions(spark, tmp_path, stop_after, partitions):
    con, latest = duck(SCALE), KEY_VALUE_LATEST_SQL
    assert_same_rows(state.key_value_state_migration_job(spark, tables_dir(SCALE), stop_after, partitions), con, latest)
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    ledger = state.replay_key_values(spark, tables_dir(SCALE), old, stop_after)
    before = files_below(f"{old}/checkpoint")
    state.hand_over_state(spark, f"{old}/checkpoint", f"{new}/inbox")
    state.run_state_job(spark, f"{new}/inbox", f"{new}/out", f"{new}/checkpoint", partitions)
    assert files_below(f"{old}/checkpoint") == before
    assert {r.num_partitions for r in state.list_operators(spark, f"{new}/checkpoint").collect()} == {partitions}
    read = latest.replace("WHERE", f"WHERE seq <= {ledger[-1][1]} AND")
    assert_same_rows(state.read_latest_state(spark, f"{new}/checkpoint"), con, read)
    # The old job can still go on by itself.
    table = state.read_table(spark, tables_dir(SCALE), "key_values")
    state.deliver(table.where(F.col("seq") > ledger[-1][1]), f"{old}/inbox", "rest")
    state.run_state_job(spark, f"{old}/inbox", f"{old}/out", f"{old}/checkpoint")
    assert_same_rows(state.read_latest_state(spark, f"{old}/checkpoint"), con, latest)


def test_topic_read_and_write_round_trip(spark):
    con = duck(SCALE)
    got = topics.biz_topic_read(spark, tables_dir(SCALE))
    assert_same_rows(got, con, "select * from biz_messages")
    kv = topics.topic_write(spark, tables_dir(SCALE))
    back = kv.select(F.col("key").cast("string"), F.col("value").cast("string"))
    assert_same_rows(back, con, "select key, value from key_values")


def test_relay_and_lineage(spark):
    from tests.brute_force_decoder import decoded_table, registry_writers
    con = duck(SCALE)
    ref = [r for r in decoded_table(con, registry_writers(con)) if r[0] == "biz"]
    decodable = [r for r in ref if r[6] is None and not r[10]]
    relay = topics.biz_topic_relay_job(spark, tables_dir(SCALE))
    v1 = RecordSchema("BizEvent", (("eventId", "string"), ("eventTimestamp", "long")))
    reader = [("eventId", "string", "event_id"), ("eventTimestamp", "long", "event_ts")]
    frames = relay.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    back = decode_frames(frames, "value", {1: v1}, reader)
    assert back.where("reason is not null").count() == 0
    assert sorted((r.event_id, r.event_ts) for r in back.collect()) == sorted((r[7], r[8]) for r in decodable)
    ledger = topics.lineage_ledger(spark, tables_dir(SCALE)).collect()
    assert len(ledger) == 1
    row = ledger[0]
    assert (row.input_dataset, row.output_dataset) == ("biz", "sink-super-biz")
    assert row.rows_in == len(ref) and row.rows_out == len(decodable)
