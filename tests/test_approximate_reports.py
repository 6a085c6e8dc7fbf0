"""Approximate reports against exact figures of the same tables."""

import numpy as np
import pytest

from tributary.plans import event_log, sensors
from tests.conftest import duck, tables_dir

READINGS = "(SELECT DISTINCT ON (src_partition, src_offset) * FROM sensor_readings)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrival_delay_quantiles_have_the_right_rank(spark, scale):
    exact = duck(scale).execute(
        f"SELECT src_partition, list_sort(list(arrival_ms - reading_ts)) FROM {READINGS} "
        "WHERE reading_ts IS NOT NULL GROUP BY 1").fetchall()
    found = {r.src_partition: r for r in sensors.sensor_arrival_delay_quantiles_approx(spark, tables_dir(scale)).collect()}
    assert len(found) == len(exact)
    for partition, delays in exact:
        row, delays = found[partition], np.array(delays)
        assert (row.readings, row.max_delay_ms) == (len(delays), delays[-1])
        for share, value in ((0.5, row.p50_delay_ms), (0.99, row.p99_delay_ms)):
            below, up_to = (np.searchsorted(delays, value, side) for side in ("left", "right"))
            slack = 1 + 0.01 * len(delays)
            assert below - slack <= share * len(delays) <= up_to + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,table,item,time", [
    (sensors.sensor_distinct_per_hour_approx, "sensor_readings", "sensor_id", "reading_ts"),
    (event_log.event_log_distinct_ids_approx, "event_log", "event_id", "event_ts"),
], ids=["sensors", "events"])
def test_distinct_counts_are_close(spark, scale, query, table, item, time):
    hour = f"{time} - ({time} % 3600000 + 3600000) % 3600000"
    exact = duck(scale).execute(
        f"SELECT {hour} AS hour, count(*), count(DISTINCT {item}) FROM {table} "
        f"WHERE {item} IS NOT NULL AND {time} IS NOT NULL GROUP BY 1 ORDER BY 1").fetchall()
    found = query(spark, tables_dir(scale))
    found = found.orderBy(found.columns[0]).collect()
    assert [r[1] for r in found] == [rows for _, rows, _ in exact]
    for row, (_, _, distinct) in zip(found, exact):
        assert abs(row[2] - distinct) <= max(1, 0.1 * distinct)
