from pyspark.sql import functions as F

from tributary.functions.ids import UUID_PATTERN
from tributary.operators.metrics import tap_metrics
from tributary.sources import generators as g
from tributary.plans.labels import sequence_source


def test_events_are_repeatable_bursts(spark):
    idx = spark.range(0, 1000, numPartitions=4)
    a = g.generate_events(idx, "s", 1_000).collect()
    b = g.generate_events(spark.range(0, 1000, numPartitions=1), "s", 1_000).collect()
    assert sorted(a) == sorted(b)
    assert len({r.event_id for r in a}) == 1000
    assert {r.event_ts for r in a} == {1_000 + 100 * k for k in range(10)}
    assert g.generate_events(idx, "s", 0).where(~F.col("event_id").rlike(UUID_PATTERN)).count() == 0


def test_key_values_and_readings(spark):
    kv = g.generate_key_values(spark.range(50), "s", "session").collect()
    assert all(r.value.startswith("session:") for r in kv) and len({r.key for r in kv}) == 50
    rd = g.generate_readings(spark.range(2000), "s", 0).collect()
    assert {r.id for r in rd} == {f"id:{k}" for k in range(10)}
    assert all(0 <= r.temperature < 1 for r in rd)
    assert [r.id for r in rd[:101:100]] == ["id:0", "id:1"]


def test_tap_metrics_passes_rows_unchanged(spark):
    df = sequence_source(spark, 1, 100)
    tapped, obs = tap_metrics(df, "numbers", F.count(F.lit(1)).alias("n"), F.sum("n").alias("total"))
    assert sorted(r.n for r in tapped.collect()) == list(range(1, 101))
    assert obs.get == {"n": 100, "total": 5050}


def test_wrap_events_copies_nothing_unless_linked(spark):
    from tributary.operators.wrap import wrap_events
    df = spark.createDataFrame([("a", 1), ("b", 2)], "event_id string, event_ts long")
    plain = wrap_events(df, "event_id", "event_ts").collect()
    assert all(r.eventId != r.eventEventId and r.eventEventId not in ("a", "b") for r in plain)
    assert all(r.eventTimestamp == r.eventPublishTimestamp > 1_600_000_000_000 for r in plain)
    linked = sorted((r.eventEventId, r.eventTimestamp) for r in wrap_events(df, "event_id", "event_ts", link=True).collect())
    assert linked == [("a", 1), ("b", 2)]
