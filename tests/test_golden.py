"""A hand-worked scenario: sixteen messages, their history rows and archive files.

The messages are made up for this test.  Times are on a UTC service clock, the
window is five minutes, place A has ratio 0.5 and place B has none.  Messages
1-14 arrive in the 10:00 arrival window and 15-16 in the 10:05 one.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from supplygrid.operators import events as ev
from supplygrid.operators import history as hist
from supplygrid.operators import metrics
from supplygrid.settings import JobSettings

from . import bruteforce as bf

SETTINGS = JobSettings(utc_offset_minutes=0)
A = {"lat": 6.90, "lng": 79.85}
B = {"lat": 40.7128, "lng": -74.006}
DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _ns(h, m, s, ms=0):
    return int((DAY + timedelta(hours=h, minutes=m, seconds=s, milliseconds=ms)).timestamp()) * 10**9 + ms * 10**6


def _ms(h, m, s, ms=0):
    return int((DAY + timedelta(hours=h, minutes=m, seconds=s)).timestamp()) * 1000 + ms


def driver(at, place, model, status="F", shift=True):
    body = {"lastUpdatedAt": at, "location": place, "status": status, "shiftIn": shift, "driver": {"id": 7}}
    if model is not None:
        body["vehicleModel"] = model
    return json.dumps({"id": "d", "type": "DriverStatusChanged", "body": body})


def passenger(ns, place, model, drivers="omit"):
    body = {"passengerLocation": place, "vehicleModel": model}
    if drivers != "omit":
        body["availableDrivers"] = drivers
    return json.dumps({"id": "p", "type": "driver_requested", "createdAt": str(ns), "body": body})


def trip(ms, points, model):
    body = {"vehicle_type": model}
    if points is not None:
        body["pickup"] = {"address": "x", "location": points}
    return json.dumps({"id": "t", "type": "trip_created", "created_at": ms, "body": body})


MESSAGES = [
    (1, "driver", driver("2024-01-01T10:00:05Z", A, 1)),
    (2, "driver", driver("2024-01-01T10:02:00Z", A, 1)),
    (3, "driver", driver("2024-01-01T10:01:00Z", A, 1, shift=False)),
    (4, "driver", driver("2024-01-01T10:01:00Z", A, 1, status="B")),
    (5, "passenger", passenger(_ns(10, 1, 10), A, 1, [])),
    (6, "passenger", passenger(_ns(10, 1, 20), A, 1)),
    (7, "passenger", passenger(_ns(10, 1, 30), A, 1, ["a", "b"])),
    (8, "trip", trip(_ms(10, 4, 59, 999), [A, B], 1)),
    (9, "passenger", passenger(_ns(10, 3, 0), B, 2, [])),
    (10, "trip", trip(_ms(10, 3, 0), None, 1)),
    (11, "driver", driver("2024-01-01T10:03:00Z", A, None)),
    (12, "driver", '{"id": "d", "type": "DriverStatusChanged", "bo'),
    (13, "driver", "[" + driver("2024-01-01T10:03:00Z", A, 1) + "]"),
    (14, "driver", trip(_ms(10, 3, 0), [A], 1)),
    (15, "trip", trip(_ms(10, 5, 0, 0), [A], 1)),
    (16, "passenger", passenger(_ns(10, 2, 0), A, 1, [])),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = []
    for msg_id, feed, value in MESSAGES:
        arrival = DAY + timedelta(hours=10, seconds=30 + msg_id) if msg_id <= 14 else DAY + timedelta(hours=10, minutes=6)
        rows.append((msg_id, feed, arrival, value))
    return spark.createDataFrame(rows, "msg_id bigint, feed string, arrival_ts timestamp, value string")


@pytest.fixture(scope="module")
def cells():
    return str(bf.s2_cell(A["lat"], A["lng"])), str(bf.s2_cell(B["lat"], B["lng"]))


def test_place_a_cell(cells):
    assert cells[0] == "4243052066714419200"


def test_history_rows(spark, messages, cells):
    cell_a, cell_b = cells
    ratios = spark.createDataFrame([(1, cell_a, 0.5)], "entity_id bigint, CELL_ID string, RATIO double")
    deltas = metrics.window_counts(ev.counted_events(messages, SETTINGS), SETTINGS)
    rows = hist.revisions(deltas, ratios, None, SETTINGS).collect()
    got = sorted(
        (r.arrival_window_start.astimezone(timezone.utc).strftime("%H:%M"), r.TIMESTAMP, r.CELL_ID, r.VEHICLE_MODEL,
         r.FREE_DRIVER_COUNT, r.APP_OPEN_COUNT_ZERO_VEHICLES, r.APP_OPEN_COUNT_NONZERO_VEHICLES,
         r.TRIP_REQUEST_COUNT, r.DEMAND, r.SUPPLY)
        for r in rows
    )
    assert got == sorted([
        ("10:00", "01-01-2024 10:00:00", cell_a, "1", 2, 2, 1, 1, 2.0, 2),
        ("10:00", "01-01-2024 10:00:00", cell_b, "2", 0, 1, 0, 0, 1.0, 0),
        ("10:05", "01-01-2024 10:00:00", cell_a, "1", 2, 3, 1, 1, 2.5, 2),
        ("10:05", "01-01-2024 10:05:00", cell_a, "1", 0, 0, 0, 1, 1.0, 0),
    ])


def _events(texts):
    return sorted(json.dumps(json.loads(t), sort_keys=True) for t in texts)
