"""Properties over random inputs: S2 cells of random points and containment in
their parents; bucket rules for random times and windows."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplygrid.functions import s2
from supplygrid.functions import timebuckets as tb

from . import bruteforce as bf

POINTS = st.lists(
    st.tuples(st.floats(-89.999, 89.999), st.floats(-179.999, 179.999)), min_size=1, max_size=200
)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=POINTS)
def test_cells_match_walk_and_nest(spark, points):
    df = spark.createDataFrame(points, "lat double, lng double")
    rows = s2.with_cell_id(df, "lat", "lng", "cell", 15).select(
        "lat", "lng", s2.cell_text(F.col("cell")).alias("id"),
        s2.cell_text(s2.parent_cell(F.col("cell"), 12)).alias("parent"),
    ).collect()
    for r in rows:
        cell = int(r.id)
        assert cell == bf.s2_cell(r.lat, r.lng, 15)
        parent = int(r.parent)
        assert parent == bf.s2_cell(r.lat, r.lng, 12)
        lsb = 1 << (60 - 2 * 12)
        assert parent - lsb < cell < parent + lsb


TIMES = st.lists(st.integers(0, 4_000_000_000), min_size=1, max_size=100)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seconds=TIMES, window=st.sampled_from([10, 60, 300, 420, 900, 3600, 7000]))
def test_buckets_match_rules(spark, seconds, window):
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    rows = df.select(
        "s",
        tb.to_ntz(tb.bucket_down(F.col("s"), window)).alias("down"),
        tb.to_ntz(tb.bucket_up(F.col("s"), window)).alias("up"),
        tb.to_ntz(tb.bucket_nearest(F.col("s"), window)).alias("nearest"),
    ).collect()
    for r in rows:
        t = datetime(1970, 1, 1) + timedelta(seconds=r.s)
        midnight = t.replace(hour=0, minute=0, second=0)
        since = int((t - midnight).total_seconds())
        assert r.down == midnight + timedelta(seconds=since // window * window)
        assert r.up == bf.bucket_up(t, window)
        assert r.nearest == bf.bucket_nearest(t, window)
