"""Normalized events, the snapshot and the per-window deltas against the
row-at-a-time versions in ``bruteforce``."""

from __future__ import annotations

import datetime as dt
import json

import math
import os

import pytest
from supplygrid.plans import core
from supplygrid.settings import JobSettings
from supplygrid.sources.feeds import read_table

from . import bruteforce as bf


def _messages(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "ride_messages").collect()]


def _ratios(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "cell_ratios").collect()]


def _history(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "metrics_history").collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_ride_events_match(spark, folder):
    messages = _messages(spark, folder)
    expected = {}
    copies = {}
    for m in messages:
        e = bf.normalize(*m)
        if e is not None:
            expected[m[0]] = e
            copies[m[0]] = copies.get(m[0], 0) + 1
    got = {r.msg_id: r for r in core.ride_events(spark, folder).collect()}
    assert set(got) == set(expected)
    for msg_id, e in expected.items():
        r = got[msg_id]
        assert r.copies == copies[msg_id]
        assert r.family == e["family"] and r.event_id == e["event_id"]
        assert r.event_time == e["event_time"] and r.bucket == e["bucket"], msg_id
        assert r.vehicle_model == e["vehicle_model"], msg_id
        assert _close(r.lat, e["lat"]) and _close(r.lng, e["lng"]), msg_id
        assert r.cell_id == e["cell_id"], msg_id
        assert r.is_free == e["is_free"] and r.n_drivers == e["n_drivers"], msg_id


@pytest.mark.parametrize("window", [300, 420])
def test_snapshot_matches(spark, folder, window):
    expected = bf.snapshot(_messages(spark, folder), _ratios(spark, folder), window)
    df = core.supply_demand_snapshot(spark, folder, JobSettings(window_seconds=window))
    got = {(r.TIMESTAMP, r.CELL_ID, r.VEHICLE_MODEL): r for r in df.collect()}
    assert set(got) == set(expected)
    for key, (free, zero, nonzero, trips, demand, supply) in expected.items():
        r = got[key]
        assert (r.FREE_DRIVER_COUNT, r.APP_OPEN_COUNT_ZERO_VEHICLES, r.APP_OPEN_COUNT_NONZERO_VEHICLES,
                r.TRIP_REQUEST_COUNT, r.SUPPLY) == (free, zero, nonzero, trips, supply)
        assert _close(r.DEMAND, demand)


def test_window_counts_sum_to_snapshot(spark, folder):
    expected = bf.window_counts(_messages(spark, folder))
    got = {(r.arrival_window_start.replace(tzinfo=None), r.TIMESTAMP, r.CELL_ID, r.VEHICLE_MODEL):
           (r.FREE_DRIVER_COUNT, r.APP_OPEN_COUNT_ZERO_VEHICLES, r.APP_OPEN_COUNT_NONZERO_VEHICLES, r.TRIP_REQUEST_COUNT)
           for r in core.arrival_window_counts(spark, folder).collect()}
    expected = {(k[0].replace(tzinfo=None), *k[1:]): v for k, v in expected.items()}
    assert got == expected


def test_revisions_match(spark, folder):
    expected = bf.revisions(_messages(spark, folder), _ratios(spark, folder), _history(spark, folder))
    rows = core.metrics_history_revisions(spark, folder).collect()
    got = {(r.arrival_window_start.replace(tzinfo=None), r.TIMESTAMP, r.CELL_ID, r.VEHICLE_MODEL): r for r in rows}
    expected = {(k[0].replace(tzinfo=None), *k[1:]): v for k, v in expected.items()}
    assert set(got) == set(expected)
    for key, (free, zero, nonzero, trips, demand, supply) in expected.items():
        r = got[key]
        assert (r.FREE_DRIVER_COUNT, r.APP_OPEN_COUNT_ZERO_VEHICLES, r.APP_OPEN_COUNT_NONZERO_VEHICLES,
                r.TRIP_REQUEST_COUNT, r.SUPPLY) == (free, zero, nonzero, trips, supply)
        assert _close(r.DEMAND, demand)
    stored = bf.latest_history(_history(spark, folder))
    by_key = {}
    for key, r in got.items():
        by_key.setdefault(key[1:], []).append((key[0], r.INSERTION_TIME))
    for key, seq in by_key.items():
        times = [t for _, t in sorted(seq)]
        assert all(a < b for a, b in zip(times, times[1:]))
        if key in stored:
            assert times[0] > stored[key][0]
