"""Nearest free drivers against a comparison with every driver."""

from __future__ import annotations

import math
import os
import random

import pytest

from supplygrid.operators import proximity
from supplygrid.sources.feeds import read_table

from . import bruteforce as bf


def _metres(a, b):
    (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_equals_all_pairs(spark):
    rng = random.Random(12)
    hub = [(6.9 + rng.gauss(0, 1e-5), 79.85 + rng.gauss(0, 1e-5)) for _ in range(300)]
    world = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(60)]
    edges = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (45.0, 45.0), (0.0, 0.0)]
    points = [(i, g, *at) for g, places in (("hub", hub + hub[:9]), ("world", world + edges), ("one", [(-33.9, 151.2)])) for i, at in enumerate(places)]
    spots = hub[:20] + world[:20] + edges + [(6.9 + rng.gauss(0, 0.05), 79.85 + rng.gauss(0, 0.05)) for _ in range(40)]
    queries = [(n, g, *at) for n, (g, at) in enumerate((g, at) for g in ("hub", "world", "one", "none") for at in spots)]
    schema = "id long, kind string, lat double, lng double"
    got = {r.id: r for r in proximity.nearest(spark.createDataFrame(queries, schema), spark.createDataFrame(points, schema), ["kind"]).collect()}
    for n, group, *at in queries:
        every = {i: _metres(at, p) for i, g, *p in points if g == group}
        if not every:
            assert n not in got
            continue
        assert got[n].m == pytest.approx(min(every.values()), abs=1e-3)
        assert every[got[n].nearest_id] == pytest.approx(min(every.values()), abs=1e-3)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_nearest_free_drivers_of_the_feed(spark, data_root, name):
    messages = read_table(spark, os.path.join(data_root, name), "ride_messages")
    opens, drivers = {}, {}
    for m in messages.collect():
        e = bf.normalize(*m)
        if e is None or e["event_time"] is None or e["cell_id"] is None or e["vehicle_model"] is None:
            continue
        key, at = (e["bucket"], e["vehicle_model"]), (e["lat"], e["lng"])
        if m.feed == "driver" and e["is_free"]:
            drivers.setdefault(key, {})[m.msg_id] = at
        if m.feed == "passenger" and e["n_drivers"] == 0:
            opens[m.msg_id] = key, at, str(e["cell_id"])
    rows = proximity.nearest_free_drivers(messages).collect()
    assert len(rows) == len(opens) and {r.msg_id for r in rows} == set(opens)
    assert 0 < sum(r.distance_m is None for r in rows) < len(rows)
    for r in rows:
        key, at, cell = opens[r.msg_id]
        assert ((r.bucket, r.vehicle_model), r.cell_id) == (key, cell)
        near = {i: _metres(at, p) for i, p in drivers.get(key, {}).items()}
        if near:
            assert r.distance_m == pytest.approx(min(near.values()), abs=1e-3) == near[r.driver_msg_id]
        else:
            assert r.distance_m is None and r.driver_msg_id is None
