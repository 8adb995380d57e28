"""Joins of parsed messages: only tables that are small get broadcast."""

from __future__ import annotations

import json
import random

import pytest

from supplygrid.operators import history
from supplygrid.plans import behaviour, core, reports
from supplygrid.sources import feeds

#: Jobs that join what they parsed, and the broadcasts that each asks for itself (the ratio table).
JOBS = [
    (behaviour.nearest_free_driver_for_unserved_opens, 0),
    (reports.supply_demand_by_adaptive_area, 0),
    (core.history_scan_for_feed_keys, 0),
    (core.metrics_history_revisions, 1),
    (core.metrics_latest_after_replay, 1),
    (behaviour.rider_conversion_by_cell, 0),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up status reports of 3,000 drivers, with as many stored rows and a few ratios."""
    rng, folder = random.Random(4), str(tmp_path_factory.mktemp("tables"))
    messages, stored = [], []
    for i in range(3000):
        lat, lng, minute = 6.9 + rng.random(), 79.8 + rng.random(), rng.randrange(60)
        body = {"driver": {"id": i}, "lastUpdatedAt": f"2025-06-02T04:{minute:02d}:00Z", "location": {"lat": lat, "lng": lng},
                "status": "F", "shiftIn": True, "vehicleModel": 1}
        messages.append((i, "driver", json.dumps({"id": f"made-up-{i}", "type": "DriverStatusChanged", "body": body})))
        stored.append((rng.getrandbits(40), f"02-06-2025 04:{minute // 5 * 5:02d}:00", str(rng.getrandbits(60)), "1", *[rng.randrange(99) for _ in range(4)], rng.random(), 1))
    spark.createDataFrame(messages, "msg_id long, feed string, value string").selectExpr(
        "msg_id", "feed", "timestamp'2025-06-02 04:30:00' as arrival_ts", "value").coalesce(1).write.parquet(f"{folder}/ride_messages.parquet")
    spark.createDataFrame(stored, feeds.HISTORY_SCHEMA).coalesce(1).write.parquet(f"{folder}/metrics_history.parquet")
    spark.createDataFrame([(1, "1", 0.5)], feeds.RATIO_SCHEMA).write.parquet(f"{folder}/cell_ratios.parquet")
    return folder


@pytest.mark.parametrize("job, asked", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_large_parsed_tables_are_not_broadcast(spark, tables, job, asked):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10k")  # far less than any of the large tables here
    try:
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin" in plan
    assert plan.count("BroadcastHashJoin") == asked


def test_keys_are_not_broadcast_even_if_they_look_few(spark, tables):
    """Spark takes the rows of a streaming micro-batch for few, however many they are."""
    stored = feeds.read_table(spark, tables, "metrics_history")
    deltas = stored.selectExpr("timestamp'2025-06-02 04:30:00' as arrival_window_start", *history.KEY_COLUMNS, *history.COUNT_COLUMNS)
    revised = history.revisions(deltas, feeds.read_table(spark, tables, "cell_ratios"), stored)
    plan = revised._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2
    assert plan.count("BroadcastHashJoin") == 1  # the ratio table
