"""Row-at-a-time Python versions of the job's rules, used only to check the Spark
jobs on small tables.  Each follows the written rule directly, with no attempt at
speed, so that the two implementations share no code.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

EVENT_TYPES = {"driver": "DriverStatusChanged", "passenger": "driver_requested", "trip": "trip_created"}
FOLDERS = {"driver": "driver-events", "passenger": "passenger-events", "trip": "trip-events"}
OFFSET = timedelta(hours=5, minutes=30)
EPOCH = datetime(1970, 1, 1)


def s2_cell(lat: float, lng: float, level: int = 15) -> int:
    """Unsigned S2 cell id, straight from the public definition (bit by bit)."""
    phi, theta = math.radians(lat), math.radians(lng)
    x, y, z = math.cos(theta) * math.cos(phi), math.sin(theta) * math.cos(phi), math.sin(phi)
    ax, ay, az = abs(x), abs(y), abs(z)
    if ax > ay:
        axis = 0 if ax > az else 2
    else:
        axis = 1 if ay > az else 2
    face = axis + (3 if (x, y, z)[axis] < 0 else 0)
    u, v = [
        lambda: (y / x, z / x), lambda: (-x / y, z / y), lambda: (-x / z, -y / z),
        lambda: (z / x, y / x), lambda: (z / y, -x / y), lambda: (-y / z, -x / z),
    ][face]()

    def ij(t):
        s = 0.5 * math.sqrt(1 + 3 * t) if t >= 0 else 1 - 0.5 * math.sqrt(1 - 3 * t)
        return max(0, min((1 << 30) - 1, int(math.floor((1 << 30) * s))))

    i, j = ij(u), ij(v)
    ij_to_pos = [[0, 1, 3, 2], [0, 3, 1, 2], [2, 3, 1, 0], [2, 1, 3, 0]]
    pos_to_orientation = [1, 0, 0, 3]
    pos, orientation = face, face & 1
    for k in range(29, 29 - level, -1):
        quad = ij_to_pos[orientation][(((i >> k) & 1) << 1) | ((j >> k) & 1)]
        pos = pos * 4 + quad
        orientation ^= pos_to_orientation[quad]
    return ((pos << 1) + 1) << (60 - 2 * level)


def _truthy(v) -> bool:
    return bool(v)


def _num_text(v):
    """A JSON leaf as text: string content or JSON text of other values."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _int_or_none(v):
    text = _num_text(v)
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    return int(text)


def _float_or_none(v):
    text = _num_text(v)
    if text is None:
        return None
    try:
        x = float(text)
    except ValueError:
        return None
    return x if math.isfinite(x) else None


def parse_object(value: str):
    try:
        o = json.loads(value)
    except (ValueError, TypeError):
        return None
    return o if isinstance(o, dict) else None


def normalize(msg_id, feed, arrival_ts, value, window=300):
    """The typed event of one message, or None if it is not an accepted event."""
    o = parse_object(value)
    if o is None or o.get("type") != EVENT_TYPES.get(feed):
        return None
    body = o.get("body") if isinstance(o.get("body"), dict) else {}
    event_time = None
    if feed == "driver":
        t = body.get("lastUpdatedAt")
        if isinstance(t, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", t):
            try:
                event_time = datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ")
            except ValueError:
                event_time = None
        point = body.get("location")
        model = body.get("vehicleModel")
    else:
        raw = o.get("createdAt") if feed == "passenger" else o.get("created_at")
        n = _int_or_none(raw) if not isinstance(raw, bool) else None
        if n is not None:
            per = 10**9 if feed == "passenger" else 10**3
            event_time = EPOCH + timedelta(seconds=n // per) + OFFSET
        if feed == "passenger":
            point = body.get("passengerLocation")
            model = body.get("vehicleModel")
        else:
            pickup = body.get("pickup")
            points = pickup.get("location") if isinstance(pickup, dict) else None
            point = points[0] if isinstance(points, list) and points else None
            model = body.get("vehicle_type")
    lat = lng = None
    if isinstance(point, dict):
        lat, lng = _float_or_none(point.get("lat")), _float_or_none(point.get("lng"))
    bucket = None
    if event_time is not None:
        midnight = event_time.replace(hour=0, minute=0, second=0, microsecond=0)
        s = int((event_time - midnight).total_seconds())
        bucket = midnight + timedelta(seconds=(s // window) * window)
    drivers = body.get("availableDrivers")
    driver = body.get("driver") if isinstance(body.get("driver"), dict) else {}
    passenger = body.get("passenger") if isinstance(body.get("passenger"), dict) else {}
    return {
        "msg_id": msg_id,
        "family": feed,
        "event_id": _num_text(o.get("id")),
        "arrival_ts": arrival_ts,
        "event_time": event_time,
        "bucket": bucket,
        "vehicle_model": _num_text(model),
        "lat": lat,
        "lng": lng,
        "cell_id": str(s2_cell(lat, lng)) if lat is not None and lng is not None else None,
        "is_free": (body.get("status") == "F" and _truthy(body.get("shiftIn"))) if feed == "driver" else None,
        "n_drivers": (len(drivers) if isinstance(drivers, list) else 0) if feed == "passenger" else None,
        "driver_id": _num_text(driver.get("id")) if feed == "driver" else None,
        "passenger_id": _num_text(passenger.get("id")) if feed == "passenger" else None,
        "value": value,
    }


def is_counted(e) -> bool:
    return (
        e is not None
        and e["event_time"] is not None
        and e["cell_id"] is not None
        and e["vehicle_model"] is not None
        and (e["family"] in ("trip", "passenger") or e["is_free"])
    )


def label(bucket: datetime) -> str:
    return bucket.strftime("%d-%m-%Y %H:%M:%S")


def ratio_table(ratio_rows):
    best = {}
    for _, cell, ratio in ratio_rows:
        if cell is None or ratio is None:
            continue
        best[cell] = min(best.get(cell, ratio), ratio)
    return best


def snapshot(messages, ratio_rows, window=300):
    """Snapshot rows keyed by (TIMESTAMP, CELL_ID, VEHICLE_MODEL)."""
    ratios = ratio_table(ratio_rows)
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for msg_id, feed, arrival_ts, value in messages:
        e = normalize(msg_id, feed, arrival_ts, value, window)
        if not is_counted(e):
            continue
        c = counts[(label(e["bucket"]), e["cell_id"], e["vehicle_model"])]
        if feed == "driver":
            c[0] += 1
        elif feed == "passenger":
            c[1 if e["n_drivers"] == 0 else 2] += 1
        else:
            c[3] += 1
    out = {}
    for key, (free, zero, nonzero, trips) in counts.items():
        r = ratios.get(key[1], 1.0)
        out[key] = (free, zero, nonzero, trips, trips + r * zero, free)
    return out


def arrival_window(ts: datetime, window=300) -> datetime:
    epoch = datetime(1970, 1, 1, tzinfo=ts.tzinfo) if ts.tzinfo else EPOCH
    us = (ts - epoch) // timedelta(microseconds=1)
    return epoch + timedelta(microseconds=us - us % (window * 1_000_000))


def window_counts(messages, window=300):
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for msg_id, feed, arrival_ts, value in messages:
        e = normalize(msg_id, feed, arrival_ts, value, window)
        if not is_counted(e):
            continue
        c = counts[(arrival_window(arrival_ts, window), label(e["bucket"]), e["cell_id"], e["vehicle_model"])]
        if feed == "driver":
            c[0] += 1
        elif feed == "passenger":
            c[1 if e["n_drivers"] == 0 else 2] += 1
        else:
            c[3] += 1
    return {k: tuple(v) for k, v in counts.items()}


def latest_history(history_rows):
    """Current row per text key: newest INSERTION_TIME, ties merged by column max."""
    by_key = defaultdict(list)
    for row in history_rows:
        by_key[(row[1], row[2], row[3])].append(row)
    out = {}
    for key, rows in by_key.items():
        newest = max(r[0] for r in rows)
        tied = [r for r in rows if r[0] == newest]
        merged = [newest, *key]
        for col in range(4, 10):
            values = [r[col] for r in tied if r[col] is not None]
            merged.append(max(values) if values else None)
        out[key] = tuple(merged)
    return out


def revisions(messages, ratio_rows, history_rows, window=300):
    """Cumulative rows per (arrival window, key), counts as (free, zero, nonzero, trips)."""
    ratios = ratio_table(ratio_rows)
    deltas = window_counts(messages, window)
    prior = latest_history(history_rows)
    by_key = defaultdict(list)
    for (w, *key), c in deltas.items():
        by_key[tuple(key)].append((w, c))
    out = {}
    for key, items in by_key.items():
        p = prior.get(key)
        total = [0 if p is None or p[4 + i] is None else p[4 + i] for i in range(4)]
        for w, c in sorted(items):
            total = [a + b for a, b in zip(total, c)]
            free, zero, nonzero, trips = total
            r = ratios.get(key[1], 1.0)
            out[(w, *key)] = (free, zero, nonzero, trips, trips + r * zero, free)
    return out


def json_state(value):
    try:
        o = json.loads(value)
    except (ValueError, TypeError):
        return "invalid_json"
    return "object" if isinstance(o, dict) else "not_object"


def quarantine_reason(msg_id, feed, arrival_ts, value, window=300):
    state = json_state(value)
    if state != "object":
        return state
    e = normalize(msg_id, feed, arrival_ts, value, window)
    if e is None:
        return "wrong_type"
    if e["event_time"] is None:
        return "bad_time"
    if e["vehicle_model"] is None:
        return "no_model"
    return None


def local_arrival(ts: datetime) -> datetime:
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts + OFFSET


def bucket_up(t: datetime, window=300) -> datetime:
    midnight = t.replace(hour=0, minute=0, second=0, microsecond=0)
    s = int((t - midnight).total_seconds())
    return midnight + timedelta(seconds=s if s % window == 0 else (s // window + 1) * window)


def bucket_nearest(t: datetime, window=300) -> datetime:
    midnight = t.replace(hour=0, minute=0, second=0, microsecond=0)
    s = int((t - midnight).total_seconds())
    return midnight + timedelta(seconds=((s + window // 2) // window) * window)
