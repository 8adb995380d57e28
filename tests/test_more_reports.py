"""More reports against row-at-a-time versions, and independence of the session
time zone."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from supplygrid.plans import core, reports
from supplygrid.sources.feeds import read_table

from . import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def events(spark, folder):
    return [(tuple(m), bf.normalize(*m)) for m in read_table(spark, folder, "ride_messages").collect()]


def _counted(events):
    return [(m, e) for m, e in events if bf.is_counted(e)]


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_late_share(spark, folder, events):
    rows = defaultdict(lambda: [0, 0])
    for m, e in _counted(events):
        key = (e["family"], e["bucket"].date())
        rows[key][0] += 1
        rows[key][1] += (bf.local_arrival(m[2]) - e["bucket"]).total_seconds() >= 600
    got = {(r.family, r.local_date): [r.counted, r.late] for r in reports.late_event_share(spark, folder).collect()}
    assert got == dict(rows)


def test_available_drivers_and_free_share(spark, folder, events):
    def klass(n):
        return "0" if n == 0 else "1" if n == 1 else "2" if n == 2 else "3_5" if n <= 5 else "6_10" if n <= 10 else "gt_10"
    want = Counter((e["vehicle_model"], klass(e["n_drivers"])) for _, e in events
                   if e is not None and e["family"] == "passenger" and e["event_time"] and e["vehicle_model"] is not None)
    rows = reports.available_drivers_distribution(spark, folder).collect()
    assert {(r.vehicle_model, r.drivers_class): r.n for r in rows} == dict(want)
    totals = Counter()
    for (model, _), n in want.items():
        totals[model] += n
    assert all(_close(r.share, r.n / totals[r.vehicle_model]) for r in rows)
    free = defaultdict(lambda: [0, 0])
    for _, e in events:
        if e is not None and e["family"] == "driver" and e["event_time"] and e["vehicle_model"] is not None:
            free[(e["vehicle_model"], e["event_time"].hour)][0] += 1
            free[(e["vehicle_model"], e["event_time"].hour)][1] += bool(e["is_free"])
    got = {(r.vehicle_model, r.hour_of_day): [r.reports, r.free] for r in reports.free_driver_share_by_model_hour(spark, folder).collect()}
    assert got == dict(free)


def test_cell_day_reports(spark, folder, events):
    zero = defaultdict(lambda: [0, 0])
    mix = Counter()
    cells = Counter()
    for _, e in _counted(events):
        mix[(e["cell_id"], e["vehicle_model"])] += 1
        cells[e["cell_id"]] += 1
        if e["family"] == "passenger":
            zero[(e["cell_id"], e["bucket"].date())][0] += e["n_drivers"] == 0
            zero[(e["cell_id"], e["bucket"].date())][1] += 1
    got = {(r.CELL_ID, r.local_date): [r.zero, r.total] for r in reports.zero_vehicle_share_by_cell_day(spark, folder).collect()}
    assert got == dict(zero)
    rows = reports.model_mix_by_cell(spark, folder).collect()
    assert {(r.CELL_ID, r.VEHICLE_MODEL): r.n_events for r in rows} == dict(mix)
    assert all(_close(r.share, r.n_events / cells[r.CELL_ID]) for r in rows)
    total = sum(cells.values())
    hot = {c: n / total for c, n in cells.items() if n / total >= 0.01}
    got = {r.cell_id: r.share for r in reports.heavy_hitter_cells_approx(spark, folder).collect()}
    assert set(got) == set(hot) and all(_close(got[c], hot[c]) for c in hot)


def test_daily_citywide_coverage(spark, folder):
    snap = core.supply_demand_snapshot(spark, folder).collect()
    ratios = bf.ratio_table([tuple(r) for r in read_table(spark, folder, "cell_ratios").collect()])
    daily = defaultdict(lambda: [0, 0.0, set()])
    city = defaultdict(lambda: [0, 0.0, 0])
    cover = defaultdict(lambda: [0, 0])
    for r in snap:
        day = r.TIMESTAMP[:10]
        daily[(day, r.VEHICLE_MODEL)][0] += r.SUPPLY
        daily[(day, r.VEHICLE_MODEL)][1] += r.DEMAND
        daily[(day, r.VEHICLE_MODEL)][2].add(r.CELL_ID)
        city[(r.TIMESTAMP, r.VEHICLE_MODEL)][0] += r.SUPPLY
        city[(r.TIMESTAMP, r.VEHICLE_MODEL)][1] += r.DEMAND
        city[(r.TIMESTAMP, r.VEHICLE_MODEL)][2] += 1
        cover[day][0] += 1
        cover[day][1] += r.CELL_ID in ratios
    got = {(r.local_date.strftime("%d-%m-%Y"), r.VEHICLE_MODEL): r for r in reports.daily_supply_demand_by_model(spark, folder).collect()}
    assert set(got) == set(daily)
    for k, (supply, demand, cells) in daily.items():
        assert got[k].SUPPLY == supply and got[k].n_cells == len(cells) and _close(got[k].DEMAND, demand)
    got = {(r.bucket_start.strftime("%d-%m-%Y %H:%M:%S"), r.VEHICLE_MODEL): r for r in reports.citywide_supply_demand_series(spark, folder).collect()}
    assert set(got) == set(city)
    for k, (supply, demand, n) in city.items():
        assert got[k].SUPPLY == supply and got[k].n_cells == n and _close(got[k].DEMAND, demand)
    got = {r.local_date.strftime("%d-%m-%Y"): [r.n_keys, r.with_ratio] for r in reports.ratio_coverage_by_day(spark, folder).collect()}
    assert got == dict(cover)


def test_feed_audits(spark, folder, events):
    import json
    wrong = Counter()
    unloc = defaultdict(lambda: [0, 0])
    rejects = {}
    for m, e in events:
        o = bf.parse_object(m[3])
        if o is not None and o.get("type") in bf.EVENT_TYPES.values() and o.get("type") != bf.EVENT_TYPES[m[1]]:
            wrong[(m[1], o["type"])] += 1
        if e is not None and e["event_time"] is not None and e["vehicle_model"] is not None:
            unloc[(e["family"], e["bucket"].date())][0] += 1
            unloc[(e["family"], e["bucket"].date())][1] += e["lat"] is None or e["lng"] is None
        if e is not None and e["family"] == "driver" and e["event_time"] is None:
            body = o.get("body") if isinstance(o.get("body"), dict) else {}
            t = body.get("lastUpdatedAt")
            rejects[m[0]] = t if isinstance(t, str) or t is None else json.dumps(t)
    assert {(r.feed, r.event_type): r.n for r in reports.wrong_feed_messages(spark, folder).collect()} == dict(wrong)
    assert {(r.family, r.local_date): [r.archived, r.unlocated] for r in reports.unlocated_events(spark, folder).collect()} == dict(unloc)
    assert {r.msg_id: r.raw_time for r in reports.driver_time_rejects(spark, folder).collect()} == rejects


def test_dedup_snapshot(spark, folder):
    messages = [tuple(r) for r in read_table(spark, folder, "ride_messages").collect()]
    seen, once = set(), []
    for m in messages:
        if m[0] not in seen:
            seen.add(m[0])
            once.append(m)
    ratios = [tuple(r) for r in read_table(spark, folder, "cell_ratios").collect()]
    want = bf.snapshot(once, ratios)
    got = {(r.TIMESTAMP, r.CELL_ID, r.VEHICLE_MODEL): (r.FREE_DRIVER_COUNT, r.APP_OPEN_COUNT_ZERO_VEHICLES,
           r.APP_OPEN_COUNT_NONZERO_VEHICLES, r.TRIP_REQUEST_COUNT, r.DEMAND, r.SUPPLY)
           for r in core.supply_demand_dedup_messages(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][:4] == v[:4] and got[k][5] == v[5] and _close(got[k][4], v[4])


def test_history_scan_and_latest_after_replay(spark, folder):
    history = [tuple(r) for r in read_table(spark, folder, "metrics_history").collect()]
    keys = {(r.TIMESTAMP, r.CELL_ID, r.VEHICLE_MODEL) for r in core.supply_demand_snapshot(spark, folder).collect()}
    want = sorted((h for h in history if (h[1], h[2], h[3]) in keys), key=repr)
    got = sorted((tuple(r) for r in core.history_scan_for_feed_keys(spark, folder).collect()), key=repr)
    assert got == want
    revised = core.metrics_history_revisions(spark, folder).collect()
    newest = {}
    for r in revised:
        k = (r.TIMESTAMP, r.CELL_ID, r.VEHICLE_MODEL)
        if k not in newest or r.arrival_window_start > newest[k].arrival_window_start:
            newest[k] = r
    stored = bf.latest_history(history)
    got = {(r.TIMESTAMP, r.CELL_ID, r.VEHICLE_MODEL): r for r in core.metrics_latest_after_replay(spark, folder).collect()}
    assert set(got) == set(newest) | set(stored)
    for k, r in got.items():
        if k in newest:
            assert r.SUPPLY == newest[k].SUPPLY and _close(r.DEMAND, newest[k].DEMAND)
        else:
            assert (r.SUPPLY, r.DEMAND) == (stored[k][9], stored[k][8])
    summary = {(r.TIMESTAMP, r.CELL_ID, r.VEHICLE_MODEL): r for r in reports.revisions_per_key(spark, folder).collect()}
    assert set(summary) == set(newest)
    stored_keys = {(h[1], h[2], h[3]) for h in history}
    for k, r in summary.items():
        assert r.had_prior == (k in stored_keys)
        assert r.revisions == sum(1 for x in revised if (x.TIMESTAMP, x.CELL_ID, x.VEHICLE_MODEL) == k)


def test_hour_of_day_profile(spark, folder):
    snap = core.supply_demand_snapshot(spark, folder).collect()
    want = defaultdict(lambda: [set(), 0, 0.0])
    for r in snap:
        key = (r.CELL_ID, int(r.TIMESTAMP[11:13]))
        want[key][0].add(r.TIMESTAMP[:10])
        want[key][1] += r.SUPPLY
        want[key][2] += r.DEMAND
    got = {(r.CELL_ID, r.hour_of_day): r for r in reports.supply_demand_by_hour_of_day(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (days, supply, demand) in want.items():
        r = got[k]
        assert r.days == len(days) and r.SUPPLY == supply and _close(r.DEMAND, demand)
        assert _close(r.mean_supply, supply / len(days)) and _close(r.mean_demand, demand / len(days))


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "Asia/Kathmandu"])
def test_session_time_zone_does_not_matter(spark, small_dir, zone):
    def run():
        return (sorted(tuple(r) for r in core.supply_demand_snapshot(spark, small_dir).collect()),
                sorted(tuple(r) for r in core.ride_events(spark, small_dir).drop("arrival_ts").collect()),
                sorted(tuple(r) for r in reports.junk_rate_by_feed_hour(spark, small_dir).select("feed", "n_rows", "quarantined").collect()))
    base = run()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
