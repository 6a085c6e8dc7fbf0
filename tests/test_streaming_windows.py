import os
import tempfile
from functools import partial

from tributary.streaming.windows import run_window_average

BATCHES = [
    [("a", 1000, 1.0), ("a", 4999, 3.0), ("a", 5000, 10.0), ("b", 2000, 7.0)],
    [("a", 9999, 20.0)],
    [("b", 9000, 1.0)],
    [("a", 2000, 5.0)],
    [("a", 10000, 4.0)],
    [("a", 3000, 11.0)],
    [("a", 3500, 100.0), ("a", 3600, 100.0)],
]


def test_late_rows_dropped_by_watermark_at_batch_start(spark):
    run = tempfile.mkdtemp(prefix="win-", dir=os.environ.get("TMPDIR", "/tmp"))
    inbox, out, ck = f"{run}/inbox", f"{run}/out", f"{run}/ck"
    offset = 0
    for i, rows in enumerate(BATCHES):
        # A copy of the first reading is redelivered with the second batch.
        extra = [("a", 1000, 1.0, 0, 1, 0)] if i == 1 else []
        data = [(s, t, v, 0, offset + j + 1, 0) for j, (s, t, v) in enumerate(rows)] + extra
        offset += len(rows)
        spark.createDataFrame(
            data, "sensor_id string, reading_ts long, temperature double, src_partition int, src_offset long, arrival_ms long"
        ).write.parquet(f"{inbox}/b{i}")
        run_window_average(spark, inbox, out, ck)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/windows").select(
        "sensor_id", "window_end_ms", "temperature", "reading_count").collect())
    # Watermark after the last batch is 5000: only windows ending by then are emitted.
    # Batch 5's row (window end 5000, watermark 5000 at its start) is late and dropped.
    assert got == [("a", 5000, 3.0, 3), ("b", 5000, 7.0, 1)]
    lines = sorted(r.value for r in spark.read.text(f"{out}/lines").collect())
    assert lines == ["a 5000 3.0 3", "b 5000 7.0 1"]


def test_each_slice_delivered_during_a_run_is_one_batch(spark, tmp_path):
    inbox, out, ck = (str(tmp_path / name) for name in ("inbox", "out", "ck"))

    def deliver(i):
        rows = [(s, t, v, i, k, 0) for k, (s, t, v) in enumerate(BATCHES[i])]
        spark.createDataFrame(
            rows, "sensor_id string, reading_ts long, temperature double, src_partition int, src_offset long, arrival_ms long"
        ).write.parquet(f"{inbox}/b{i}")

    deliver(0)
    run_window_average(spark, inbox, out, ck, [partial(deliver, i) for i in range(1, len(BATCHES))])
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/windows").select(
        "sensor_id", "window_end_ms", "temperature", "reading_count").collect())
    assert got == [("a", 5000, 3.0, 3), ("b", 5000, 7.0, 1)]
    batches = [name for name in os.listdir(f"{ck}/commits") if name.isdigit()]
    assert len(BATCHES) <= len(batches) <= len(BATCHES) + 1
