"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from supplygrid.functions import jsonvalues as J
from supplygrid.functions import s2
from supplygrid.functions import timebuckets as tb
from supplygrid.sources import feeds
from supplygrid.operators import events as ev

from . import bruteforce as bf


def _local_seconds(t: datetime) -> int:
    return int((t - datetime(1970, 1, 1)).total_seconds())


BUCKET_VECTORS = [
    # time, window, down, up, nearest
    (datetime(2019, 5, 27, 9, 39, 3), 10, datetime(2019, 5, 27, 9, 39, 0), datetime(2019, 5, 27, 9, 39, 10), datetime(2019, 5, 27, 9, 39, 0)),
    (datetime(2019, 5, 27, 9, 39, 3), 300, datetime(2019, 5, 27, 9, 35), datetime(2019, 5, 27, 9, 40), datetime(2019, 5, 27, 9, 40)),
    (datetime(2019, 5, 27, 9, 37, 30), 300, datetime(2019, 5, 27, 9, 35), datetime(2019, 5, 27, 9, 40), datetime(2019, 5, 27, 9, 40)),
    (datetime(2019, 5, 27, 9, 39, 3), 420, datetime(2019, 5, 27, 9, 34), datetime(2019, 5, 27, 9, 41), datetime(2019, 5, 27, 9, 41)),
    (datetime(2019, 5, 27, 23, 59, 59), 300, datetime(2019, 5, 27, 23, 55), datetime(2019, 5, 28, 0, 0), datetime(2019, 5, 28, 0, 0)),
    (datetime(2019, 5, 27, 23, 59, 59), 420, datetime(2019, 5, 27, 23, 55), datetime(2019, 5, 28, 0, 2), datetime(2019, 5, 28, 0, 2)),
    (datetime(1969, 12, 31, 23, 59, 59), 300, datetime(1969, 12, 31, 23, 55), datetime(1970, 1, 1), datetime(1970, 1, 1)),
]


@pytest.mark.parametrize("t,w,down,up,nearest", BUCKET_VECTORS)
def test_bucket_rules(spark, t, w, down, up, nearest):
    df = spark.createDataFrame([(_local_seconds(t),)], "s bigint")
    row = df.select(
        tb.to_ntz(tb.bucket_down(F.col("s"), w)).alias("down"),
        tb.to_ntz(tb.bucket_up(F.col("s"), w)).alias("up"),
        tb.to_ntz(tb.bucket_nearest(F.col("s"), w)).alias("nearest"),
        tb.table_label(tb.bucket_down(F.col("s"), w)).alias("label"),
        tb.path_label(tb.bucket_down(F.col("s"), w)).alias("path"),
    ).first()
    assert (row.down, row.up, row.nearest) == (down, up, nearest)
    assert row.label == down.strftime("%d-%m-%Y %H:%M:%S")
    assert row.path == down.strftime("%Y/%m/%d/%H-%M-%S")


def test_driver_time_only_padded_form(spark):
    texts = ["2025-06-02T09:03:07Z", "2025-6-2T9:03:07Z", "2025-06-02T09:03:07.123Z", "2025-06-02T09:03:07+05:30",
             "2025-02-30T09:03:07Z", "", None, "2025-06-02 09:03:07Z", "0000-01-01T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(tb.driver_local_seconds(F.col("t")).alias("s")).collect()]
    assert got == [_local_seconds(datetime(2025, 6, 2, 9, 3, 7))] + [None] * 8


def test_epoch_units_floor_exactly(spark):
    leaves = {  # JSON leaf -> whole seconds
        '"1748811717999999999"': 1748811717, '"1748811718000000000"': 1748811718, "-1": -1, '"1.5"': None, '"abc"': None,
        "null": None, "true": None, '" 1748811717000000000 "': 1748811717, "1748811717999999999.0": 1748811717,
        "1.748811717e18": 1748811717, "1e300": None, "99999999999999999999999999": None, "[1]": None,
    }
    df = spark.createDataFrame([(k,) for k in leaves], "v string").select("v", F.parse_json("v").alias("leaf"))
    got = {r.v: r.s for r in df.select("v", tb.epoch_units_to_local_seconds(F.col("leaf"), 10**9, 0).alias("s")).collect()}
    assert got == leaves


def test_message_ids_differ_between_feeds(spark):
    df = spark.createDataFrame([(p, o) for p in (0, 3) for o in (0, 7)], "partition int, offset long")
    ids = [r[0] for feed in feeds.FEED_NUMBERS for r in df.select(
        feeds.broker_message_id(feed, F.col("partition"), F.col("offset"))).collect()]
    assert len(set(ids)) == len(ids) == 12 and min(ids) >= 0


TRUTHY = {  # JSON leaf -> Python truthiness
    "true": True, "false": False, '"false"': True, '"true"': True, "0": False, "1": True, "0.0": False,
    '""': False, "[]": False, "{}": False, "null": False, "[0]": True, '{"a": 1}': True, "-2": True,
}


def test_truthiness_and_kinds(spark):
    rows = [(f'{{"v": {leaf}}}',) for leaf in TRUTHY] + [("{}",)]
    df = spark.createDataFrame(rows, "value string").select(F.from_json("value", "v variant").alias("j"))
    got = [(r.t, r.k) for r in df.select(J.truthy(F.col("j.v")).alias("t"), J.json_kind(F.col("j.v")).alias("k")).collect()]
    assert [t for t, _ in got] == list(TRUTHY.values()) + [False]
    assert got[-1][1] == "missing" and got[0][1] == "boolean" and got[2][1] == "string" and got[10][1] == "null"


def test_array_length_and_scalar_text(spark):
    leaves = ["[1, 2, 3]", "[]", '"none"', "null", "5", '"[1,2]"']
    df = spark.createDataFrame([(f'{{"v": {x}}}',) for x in leaves] + [("{}",)], "value string")
    df = df.select(F.from_json("value", "v variant").alias("j"))
    got = [(r.n, r.s) for r in df.select(J.array_length(F.col("j.v")).alias("n"), J.scalar_text(F.col("j.v")).alias("s")).collect()]
    assert [n for n, _ in got] == [3, 0, 0, 0, 0, 0, 0]
    assert [s for _, s in got][2:] == ["none", None, "5", "[1,2]", None]


def test_json_states(spark):
    # Made-up message bodies covering each way a body can fail.
    bodies = ['{"type": "x"}', ' {"type": "x"}\n', '{"type": "x"', "[1]", "null", "", "  ", "ping", '"text"',
              '{"type": "x"} junk', '{"type": "x", "body": {"location": "here"}}', '{"type": "x"}]', '{"type": "x"}],[1',
              '{"type": "x"},', '{"type": "x"},{"type": "y"}', '{"type": "x", "n": NaN}', '{"type": "x", "body": [NaN]}', "[1]]", "1],[2", "[[1], 2]",
              '{"type": "x"}]]', "NaN"]
    want = ["object", "object", "invalid_json", "not_object", "not_object", "invalid_json", "invalid_json",
            "invalid_json", "not_object", "invalid_json", "object"] + ["invalid_json"] * 8 + ["not_object", "invalid_json", "invalid_json"]
    df = spark.createDataFrame([(1, "driver", datetime(2025, 1, 1), b) for b in bodies],
                               "msg_id bigint, feed string, arrival_ts timestamp, value string")
    got = [r.json_state for r in ev.parse_messages(df).select("json_state").collect()]
    assert got == want
    assert [bf.json_state(b) for b in bodies[:9]] == want[:9]


def test_cells_and_parents(spark):
    points = [(40.7128, -74.006), (0.0, 0.0), (90.0, 0.0), (-24.694439215, -47.537363213), (6.9, 79.85), (None, 1.0)]
    df = spark.createDataFrame(points, "lat double, lng double")
    rows = s2.with_cell_id(df, "lat", "lng", "cell", 15).select(
        s2.cell_text(F.col("cell")).alias("id"),
        s2.cell_text(s2.parent_cell(F.col("cell"), 12)).alias("parent"),
        s2.cell_token(F.col("cell")).alias("token"),
    ).collect()
    for (lat, lng), r in zip(points, rows):
        if lat is None:
            assert r.id is None
            continue
        cell = bf.s2_cell(lat, lng, 15)
        assert int(r.id) == cell
        assert int(r.parent) == bf.s2_cell(lat, lng, 12)
        assert r.token == format(cell, "016x").rstrip("0")
