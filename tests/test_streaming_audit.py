import re

import pytest

from tributary.functions.ids import UUID_PATTERN
from tributary.schemas import EVENT_LOG
from tributary.streaming import audit
from tributary.streaming.fan_out import fan_out
from tributary.streaming.runner import read_table_stream
from tests.conftest import duck, rows_of_duck, rows_of_spark, tables_dir

CANONICAL = "event_id SIMILAR TO '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'"


def check_outputs(got):
    con = duck("odd")
    kept = rows_of_spark(got.where("route = 'kept'").drop("route"))
    assert kept == rows_of_duck(con, f"select * from event_log where {CANONICAL}")
    rejected = con.execute(f"select count(*) from event_log where not coalesce({CANONICAL}, false)").fetchone()[0]
    events = got.where("route = 'audit'").collect()
    assert rejected > 0 and len(events) == len({r.event_id for r in events}) == rejected
    for r in events:
        assert re.match(UUID_PATTERN.replace(r"\z", r"\Z"), r.event_id) and r.event_id[14] == "4"
        assert r.event_ts > 0 and r.producer_task is None and r.arrival_ms is None


def test_every_row_is_kept_or_audited(spark):
    check_outputs(audit.event_audit_filter_stream_job(spark, tables_dir("odd")).cache())


@pytest.mark.parametrize("failing", ["kept", "audit"])
def test_restart_after_writing_one_output(spark, tmp_path, failing):
    root, checkpoint, routes = str(tmp_path / "out"), str(tmp_path / "checkpoint"), audit.audit_routes()

    def broken(batch):
        raise RuntimeError("this output is down")

    def run(routes):
        fan_out(read_table_stream(spark, tables_dir("odd"), "event_log", EVENT_LOG), routes, root, checkpoint)

    with pytest.raises(Exception, match="this output is down"):
        run(routes | {failing: (broken, "parquet")})
    run(routes)
    run(routes)
    check_outputs(audit.read_audited(spark, root).cache())
