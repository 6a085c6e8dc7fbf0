import random

import pytest
from pyspark.sql import functions as F

from tributary.operators.as_of import latest_as_of
from tributary.operators.ranges import current_spans
from tributary.operators.sequences import with_previous
from tributary.plans import key_values as kv
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (kv.key_value_latest, kv.KEY_VALUE_LATEST_SQL),
    (kv.key_value_changelog, kv.KEY_VALUE_CHANGELOG_SQL),
    (kv.key_value_update_counts, kv.KEY_VALUE_UPDATE_COUNTS_SQL),
    (kv.key_value_top_keys, kv.KEY_VALUE_TOP_KEYS_SQL),
    (kv.key_state_as_of_lookup, kv.KEY_STATE_AS_OF_LOOKUP_SQL),
    (kv.key_value_history_job, kv.KEY_VALUE_HISTORY_SQL),
    (kv.lookup_miss_report, kv.LOOKUP_MISS_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    assert_same_rows(query(spark, tables_dir(scale)), duck(scale), sql)


def test_previous_value_across_hot_key_ranges(spark):
    # One key holds most rows, so it is cut into several ranges.
    rows = [("hot", str(i % 3), i) for i in range(1, 200)] + [("cold", "x", 500), ("cold", None, 501)]
    df = spark.createDataFrame(rows, "key string, value string, seq long")
    got = {r.seq: (r.previous_value, r.is_first) for r in with_previous(df, "key", "seq", "value", 0.1, 8).collect()}
    assert got[1] == (None, True)
    for i in range(2, 200):
        assert got[i] == (str((i - 1) % 3), False)
    assert got[500] == (None, True) and got[501] == ("x", False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    con = duck(scale)
    exact = dict(con.execute(
        "select key, count(distinct seq) from key_values where key is not null group by 1").fetchall())
    n = sum(exact.values())
    got = {r.key: r.updates for r in kv.key_value_heavy_hitters_approx(spark, tables_dir(scale)).collect()}
    assert len(got) <= 10
    for k, e in got.items():
        assert exact[k] - 0.001 * n <= e <= exact[k] + 0.001 * n
    for k, c in exact.items():
        if c >= 0.02 * n:
            assert k in got


def test_heavy_hitters_small_capacity_bound(spark):
    from tributary.operators.sketches import heavy_hitters
    rows = [(f"k{i % 50}",) for i in range(5000)] + [("hot",)] * 3000
    df = spark.createDataFrame(rows, "key string").repartition(4)
    got = {r.key: r.updates for r in heavy_hitters(df, "key", capacity=20).collect()}
    assert 3000 - 8000 / 21 <= got["hot"] <= 3000


def test_as_of_join_with_busy_keys_and_late_versions(spark):
    rng = random.Random(5)
    # Versions arrive out of order, at equal times too; one key fills several ranges.
    versions = [(rng.choice(["hot", "hot", "hot", "a", "A", None]), k, rng.randrange(300)) for k in range(800)]
    requests = [(k, rng.choice(["hot", "a", "A", "a ", None]), rng.randrange(-5, 310)) for k in range(300)]
    got = latest_as_of(
        spark.createDataFrame(versions, "key string, seq long, arrived long"),
        spark.createDataFrame(requests, "id long, key string, asked long"), "key", "seq", "arrived", "asked", ranges=12)
    want = {
        i: max((s for k, s, at in versions if k == key and k is not None and at <= asked), default=None)
        for i, key, asked in requests}
    assert got.columns == ["id", "key", "asked", "seq"]
    assert {r.id: r.seq for r in got.collect()} == want


def test_spans_of_busy_keys_answer_like_lookups(spark):
    rng = random.Random(8)
    versions = [(rng.choice(["hot", "hot", "hot", "a", "A"]), k, rng.randrange(400)) for k in range(700)]
    df = spark.createDataFrame(versions, "key string, seq long, arrived long")
    spans = {}
    for r in current_spans(df, "key", "seq", "arrived", ranges=9).collect():
        spans.setdefault(r.key, []).append((r.arrived, r.valid_to, r.seq))
    for key in ("hot", "a", "A"):
        for t in range(-1, 402):
            current = [s for start, end, s in spans[key] if start <= t and (end is None or t < end)]
            arrived = [s for k, s, at in versions if k == key and at <= t]
            assert current == ([max(arrived)] if arrived else [])
