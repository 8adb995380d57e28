"""The demand forecast on made-up demand with a known pattern, and on the feed."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from supplygrid.operators import forecast
from supplygrid.plans import behaviour

DAY = date(2025, 3, 10)


def _hourly(spark, rows):
    return spark.createDataFrame(rows, "hour_start timestamp_ntz, CELL_ID string, DEMAND double")


def _learned(spark, rows, root):
    forecast.learn(_hourly(spark, rows), DAY, root)
    return {(r.hour_start, r.CELL_ID): r.forecast for r in forecast.predict(spark, root, DAY).collect()}


def test_steady_cells_keep_their_own_hours(spark, scratch_dir):
    at = [datetime(2025, 3, 10) - timedelta(hours=h) for h in range(1, 72 + 1)]
    rows = [(t, "early", 30.0 if t.hour < 6 else 0.0) for t in at] + [(t, "late", 50.0 if t.hour >= 18 else 0.0) for t in at]
    rows += [(datetime(2025, 3, 2), "early", 1.0), (datetime(2025, 1, 1), "old", 9.0), (at[0], "odd", float("nan"))]
    got = _learned(spark, rows, scratch_dir)
    assert len(got) == 24 * 4
    for (t, cell), value in got.items():
        want = {"early": 30.0 * (t.hour < 6), "late": 50.0 * (t.hour >= 18)}.get(cell, 0.0)
        assert t.date() == DAY and value == pytest.approx(want, abs=1e-6)


def test_chance_is_spread_over_the_shared_profile(spark, scratch_dir):
    rng = random.Random(6)
    at = [datetime(2025, 3, 10) - timedelta(hours=h) for h in range(1, 48 + 1)]
    counts = {(t, f"c{c}"): float(sum(rng.random() < 0.02 * (1 + (t.hour > 11)) for _ in range(20))) for t in at for c in range(300)}
    got = _learned(spark, [(t, c, n) for (t, c), n in counts.items() if n], scratch_dir)
    truth = {k: 0.4 * (1 + (k[0].hour > 11)) for k in got}
    yesterday = {(t, c): counts[t - timedelta(days=1), c] for t, c in got}
    assert sum((got[k] - truth[k]) ** 2 for k in got) < 0.1 * sum((yesterday[k] - truth[k]) ** 2 for k in got)


def test_without_usable_days_nothing_is_expected(spark, scratch_dir):
    assert set(_learned(spark, [(datetime(2025, 3, 10, 5), "x", 4.0)], scratch_dir + "/a").values()) == {0.0}
    assert _learned(spark, [], scratch_dir + "/b") == {}


def test_forecast_of_the_feed_beats_the_day_before(spark, small_dir, scratch_dir):
    rows = behaviour.demand_forecast_by_cell_hour(spark, small_dir).collect()
    assert len(rows) == len({(r.hour_start, r.CELL_ID) for r in rows}) == 24 * len({r.CELL_ID for r in rows})
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    assert error <= 0.6 * sum((r.baseline - r.actual) ** 2 for r in rows)
    # Later arrivals change no forecast.
    spark.read.parquet(f"{small_dir}/ride_messages.parquet").where("arrival_ts < '2025-06-03 18:30:00'").write.parquet(f"{scratch_dir}/ride_messages.parquet")
    spark.read.parquet(f"{small_dir}/cell_ratios.parquet").write.parquet(f"{scratch_dir}/cell_ratios.parquet")
    again = {(r.hour_start, r.CELL_ID): r.forecast for r in behaviour.demand_forecast_by_cell_hour(spark, scratch_dir).collect()}
    assert again == pytest.approx({(r.hour_start, r.CELL_ID): r.forecast for r in rows})
