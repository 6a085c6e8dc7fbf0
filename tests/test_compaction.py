"""Merging landed files: no row is lost, repeated or changed, whatever fails and whatever lands meanwhile."""

import pytest

from tributary.schemas import EVENT_LOG
from tributary.streaming.compaction import CompactedTable, event_log_compaction_job
from tributary.streaming.landing import land
from tests.conftest import duck, rows_of_duck, rows_of_spark, tables_dir

HOUR = 1_772_409_600_000


def test_every_hour_ends_as_one_file(spark):
    counts = dict(duck("odd").execute(
        "select strftime(epoch_ms(arrival_ms), '%Y-%m-%d--%H'), count(*) from event_log group by 1").fetchall())
    found = event_log_compaction_job(spark, tables_dir("odd")).collect()
    assert {r.bucket: r.rows for r in found} == counts
    assert all(r.files_after == 1 <= r.files_before for r in found) and any(r.files_before > 1 for r in found)


def test_table_survives_failures_and_further_landing(spark, tmp_path, monkeypatch):
    inbox, landed, checkpoint = (str(tmp_path / n) for n in ("inbox", "landed", "checkpoint"))
    expected = []

    def deliver(name):
        rows = [(f"{name}-{k}", None if k == 3 else k, k % 2, HOUR + k % 3 * 3_600_000) for k in range(40)]
        rows += rows[:5] + [(None, None, 0, HOUR)] * 2
        expected.extend((*r, f"2026-03-02--0{(r[3] - HOUR) // 3_600_000}") for r in rows)
        spark.createDataFrame(rows, EVENT_LOG).repartition(3).write.parquet(f"{inbox}/{name}")
        land(spark, inbox, EVENT_LOG, landed, checkpoint)

    def check(files=None):
        assert sorted(map(str, (tuple(r) for r in table.read().collect()))) == sorted(map(str, expected))
        if files:
            assert table.files().count() == files

    deliver("a")
    deliver("b")
    table = CompactedTable(spark, landed, str(tmp_path / "merged files"), EVENT_LOG)
    check()
    with monkeypatch.context() as patch:
        def fail(entries):
            raise RuntimeError("stopped before the switch")

        patch.setattr(table, "commit", fail)
        with pytest.raises(RuntimeError, match="before the switch"):
            table.compact()
    check()
    table.compact()
    check(files=3)
    table.compact()
    check(files=3)
    deliver("c")
    check()
    # Buckets larger than the target keep several files, never more than before.
    before = table.files().count()
    table.compact(target_bytes=2000)
    check()
    assert 3 <= table.files().count() <= before
    table = CompactedTable(spark, landed, str(tmp_path / "merged files"), EVENT_LOG)
    table.compact()
    check(files=3)


def test_landing_resumes_with_new_files(spark, tmp_path):
    table = spark.read.schema(EVENT_LOG).parquet(f"{tables_dir('odd')}/event_log.parquet")
    inbox, landed, checkpoint = (str(tmp_path / n) for n in ("inbox", "landed", "checkpoint"))
    for k in range(2):
        table.where(f"pmod(producer_task, 2) = {k}").write.parquet(f"{inbox}/{k}")
        land(spark, inbox, EVENT_LOG, landed, checkpoint)
    got = spark.read.parquet(landed).select(*EVENT_LOG.fieldNames())
    assert rows_of_spark(got) == rows_of_duck(duck("odd"), "select * from event_log")
