import json

import pytest
from pyspark.sql import functions as F

from tributary.functions.ids import UUID_PATTERN
from tributary.operators.quality import ContractViolation
from tributary.plans import event_log as ev
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (ev.event_log_arrival_lag, ev.EVENT_LOG_ARRIVAL_LAG_SQL),
    (ev.event_log_late_arrivals, ev.EVENT_LOG_LATE_ARRIVALS_SQL),
    (ev.event_log_hourly_counts, ev.EVENT_LOG_HOURLY_COUNTS_SQL),
    (ev.event_log_dedup, ev.EVENT_LOG_DEDUP_SQL),
    (ev.event_log_duplicate_report, ev.EVENT_LOG_DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    assert_same_rows(query(spark, tables_dir(scale)), duck(scale), sql)


def test_json_rendering(spark):
    df = spark.createDataFrame(
        [("a", 1), (None, None), ("é\"\n", -5), ("", None)], "event_id string, event_ts long"
    )
    got = [r.j for r in df.select(ev.event_json().alias("j")).collect()]
    assert got == ['{"eventId":"a","eventTimestamp":1}', "{}", '{"eventId":"é\\"\\n","eventTimestamp":-5}', '{"eventId":""}']


def test_json_parses_back(spark):
    rows = ev.render_event_log_json(spark, tables_dir("odd")).collect()
    assert len(rows) == duck("odd").execute("select count(*) from event_log").fetchone()[0]
    for r in rows:
        parsed = json.loads(r.json)
        assert parsed.get("eventId") == r.event_id and parsed.get("eventTimestamp") == r.event_ts


def test_contract_check_laws(spark):
    out = ev.event_log_contract_check(spark, tables_dir("odd"))
    con = duck("odd")
    total, missing_id, missing_ts, both = con.execute(
        "select count(*), count(*) filter (where event_id is null and event_ts is not null),"
        " count(*) filter (where event_ts is null and event_id is not null),"
        " count(*) filter (where event_id is null and event_ts is null) from event_log"
    ).fetchone()
    counts = {(r.status, r.reason): r["count"] for r in out.groupBy("status", "reason").count().collect()}
    assert sum(counts.values()) == total
    assert counts.get(("rejected", "eventId"), 0) == missing_id
    assert counts.get(("rejected", "eventTimestamp"), 0) == missing_ts
    assert counts.get(("rejected", "eventId,eventTimestamp"), 0) == both


def test_contract_fails_on_missing_or_mistyped_column(spark):
    df = spark.createDataFrame([("a", 1)], "event_id string, other long")
    with pytest.raises(ContractViolation):
        ev.check_event_log_contract(df)
    df = spark.createDataFrame([("a", 1)], "event_id string, event_ts int")
    with pytest.raises(ContractViolation):
        ev.check_event_log_contract(df)


def test_audit_filter_laws(spark):
    out = ev.event_audit_filter_job(spark, tables_dir("odd")).cache()
    con = duck("odd")
    total = con.execute("select count(*) from event_log").fetchone()[0]
    passing = con.execute(
        "select count(*) from event_log where regexp_full_match(event_id, "
        "'[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')"
    ).fetchone()[0]
    assert out.count() == total
    assert out.where("route = 'kept'").count() == passing
    audit = out.where("route = 'audit'")
    assert audit.count() == total - passing > 0
    assert audit.select("event_id").distinct().count() == audit.count()
    assert audit.where(~F.col("event_id").rlike(UUID_PATTERN)).count() == 0
    assert audit.where("producer_task is not null or arrival_ms is not null or event_ts is null").count() == 0
