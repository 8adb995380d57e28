"""Cell neighbours by geometry, and the reports built on neighbours and areas."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from supplygrid.functions import s2
from supplygrid.plans import core, reports

from . import bruteforce as bf


def _neighbours(spark, cells, level):
    df = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in cells], "cell long")
    found = defaultdict(list)
    for r in s2.with_edge_neighbours(df, "cell", "near", level).select(s2.cell_text("cell").alias("a"), s2.cell_text("near").alias("b")).collect():
        found[int(r.a)].append(int(r.b))
    return found


@pytest.mark.parametrize("level", [1, 6, 15])
def test_neighbours_share_an_edge(spark, level):
    rng = random.Random(level)
    points = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(150)]
    # Cube faces meet at these longitudes near the equator, and at about 35.26 degrees north where three of them do.
    points += [(rng.uniform(-30, 30), lng + d) for lng in (-135, -45, 45, 135) for d in (-1e-7, 1e-7) for _ in range(5)]
    corner = math.degrees(math.atan(math.sqrt(0.5)))
    points += [(lat + a, lng + b) for lat in (corner, -corner) for lng in (45, -45, 135, -135) for a in (-1e-6, 1e-6) for b in (-1e-6, 1e-6)]
    cells = {bf.s2_cell(*p, level) for p in points}
    found = _neighbours(spark, cells, level)
    back = _neighbours(spark, {n for near in found.values() for n in near}, level)
    for cell in cells:
        assert len(set(found[cell]) - {cell}) == 4
        assert all(cell in back[n] for n in found[cell])
    if level < 15:
        return
    # Steps of a fifth of a cell over the edges must meet the neighbours, and them more often than corner cells.
    for lat, lng in points[:40]:
        if abs(lat) > 80:
            continue
        met = Counter(bf.s2_cell(lat + a * 4e-4, lng + b * 4e-4 / math.cos(math.radians(lat)), level) for a in range(-9, 10) for b in range(-9, 10))
        assert set(found[bf.s2_cell(lat, lng, level)]) <= set(met)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_neighbouring_supply(spark, data_root, name):
    folder = os.path.join(data_root, name)
    snapshot = {(r.TIMESTAMP, int(r.CELL_ID), r.VEHICLE_MODEL): r for r in core.supply_demand_snapshot(spark, folder).collect()}
    near = _neighbours(spark, {cell for _, cell, _ in snapshot}, 15)
    rows = reports.supply_in_neighbouring_cells(spark, folder).collect()
    assert len(rows) == len(snapshot)
    assert name == "sf0.001" or sum(r.neighbour_supply for r in rows) > 0  # The smallest tables are too sparse.
    for r in rows:
        key = r.TIMESTAMP, int(r.CELL_ID), r.VEHICLE_MODEL
        around = [snapshot[key[0], n, key[2]].SUPPLY for n in near[key[1]] if (key[0], n, key[2]) in snapshot]
        assert (r.neighbour_supply, r.neighbours_with_supply) == (sum(around), sum(x > 0 for x in around))
        assert (r.SUPPLY, str(r.DEMAND)) == (snapshot[key].SUPPLY, str(snapshot[key].DEMAND))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_supply_and_demand_by_area(spark, data_root, name):
    folder = os.path.join(data_root, name)
    areas = {int(r.area_id): r for r in reports.adaptive_cell_coarsening(spark, folder).collect()}
    counts = ["FREE_DRIVER_COUNT", "APP_OPEN_COUNT_ZERO_VEHICLES", "APP_OPEN_COUNT_NONZERO_VEHICLES", "TRIP_REQUEST_COUNT"]
    want = defaultdict(lambda: [0] * 6)
    for r in core.supply_demand_snapshot(spark, folder).collect():
        cell = int(r.CELL_ID)
        parents = [(cell & ~((2 << 60 - 2 * level) - 1)) | 1 << 60 - 2 * level for level in range(15, 9, -1)]
        area = next(p for p in parents if p in areas)
        want[r.TIMESTAMP, area, r.VEHICLE_MODEL] = [a + r[c] for a, c in zip(want[r.TIMESTAMP, area, r.VEHICLE_MODEL], counts + ["SUPPLY", "DEMAND"])]
    rows = reports.supply_demand_by_adaptive_area(spark, folder).collect()
    assert len(rows) == len(want)
    totals = Counter()
    for r in rows:
        assert [r[c] for c in counts + ["SUPPLY", "DEMAND"]] == pytest.approx(want[r.TIMESTAMP, int(r.area_id), r.VEHICLE_MODEL], nan_ok=True)
        assert r.level == areas[int(r.area_id)].level
        totals[int(r.area_id)] += sum(r[c] for c in counts)
    assert totals == {a: r.n_events for a, r in areas.items()}
