"""Jobs over the stored tables against their expected-result SQL (run in DuckDB), and
the write paths: archive round trip, JSON files, idempotent history appends and
atomic publishing."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import urllib.parse

import duckdb
import pytest
from supplygrid.plans import core, reports
from supplygrid.sources import storage
from supplygrid.sources.feeds import read_table, table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _duck(folder):
    con = duckdb.connect()
    for name in ("metrics_history", "cell_ratios", "ride_messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_stored_history_is_pruned_in_the_scan(spark, small_dir, scratch_dir):
    stored = read_table(spark, small_dir, "metrics_history")
    table = storage.HistoryTable(spark, os.path.join(scratch_dir, "history"), stored)
    rows = table.rows(bucket_dates=[dt.date(2025, 6, 2), dt.date(2025, 6, 3)])
    assert "StringStartsWith(TIMESTAMP,02-06-2025 )" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == sum(r.TIMESTAMP[:10] in ("02-06-2025", "03-06-2025") for r in stored.collect() if r.TIMESTAMP)
    assert table.rows(bucket_dates=[]).isEmpty()


def test_history_batches_belong_to_one_writer(spark, data_root, scratch_dir):
    rows = core.metrics_history_revisions(spark, os.path.join(data_root, "sf0.001")).limit(3)
    table = storage.HistoryTable(spark, os.path.join(scratch_dir, "history"))
    assert table.append(rows, 0, "stream-a")
    assert not table.append(rows, 0, "stream-a")
    # A stream with a new checkpoint starts at batch 0 again; its rows must not vanish.
    with pytest.raises(ValueError):
        table.append(rows, 0, "stream-b")
    # A write that stopped before its commit leaves files that nobody reads.
    rows.write.parquet(f"{table.root}/attempts/batch-000000001-stopped")
    assert table.appended().count() == 3 and list(table.committed()) == [0]
    assert table.append(rows, 1, "stream-a") and table.appended().count() == 6


def test_publish_swaps_whole_versions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    first = storage.publish(spark.range(3), root)
    assert storage.current_version(spark, root) == first
    second = storage.publish(spark.range(5), root)
    assert storage.current_version(spark, root) == second and os.path.isdir(first)
    assert storage.read_current(spark, root).count() == 5


def test_one_parse_and_broadcast_ratio(spark, small_dir):
    plan = core.supply_demand_snapshot(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    ratios = core.ratio_lookup(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<CELL_ID:string,RATIO:double>" in ratios


def test_snapshot_plan_is_lean(spark, small_dir):
    df = core.supply_demand_snapshot(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The scan reads only the columns the counts need.
    assert "ReadSchema: struct<feed:string,value:string>" in plan
    # One shuffle for the four counts and one for the (broadcast) ratio lookup.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("from_json") == 1


def test_revisions_parse_the_feed_once(spark, small_dir):
    # The deltas are checkpointed before the merge, so the merge plan reads them
    # back instead of parsing the feed again for the history look-up.
    df = core.metrics_history_revisions(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan
    assert "BroadcastHashJoin" in plan
