"""Exact nearest neighbours on the map, by narrowing down S2 cells.

For every group (a time bucket and vehicle model, say) the points form a tree of occupied
cells, each with one of its points as a sample.  All points of a cell lie within the cell's
greatest diagonal of that sample, so the distance to the sample bounds the distance to the
nearest of them from both sides.  The search walks down a few levels at a time and keeps
only cells that can still hold the nearest point: usually two or three, however busy the
group is and however far away its points are.  No step compares all queries with all points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import s2
from ..functions import timebuckets as tb
from ..settings import DEFAULT_SETTINGS, JobSettings
from ..sources.storage import checkpoint_root
from . import events as ev

EARTH_RADIUS_M = 6_371_000.0

#: Longest diagonal of a cell at level 0 of the S2 geometry, in radians; it halves with each level.
MAX_DIAGONAL = 2.438654594434021

#: Levels of the search.  A cell has at most 4 to the power of the step's levels below it;
#: one of the last level is under two metres wide.
SEARCH_LEVELS = (4, 8, 11, 14, 17, 20, 23)


def distance_m(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance between two points in degrees, on a sphere."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))

    chord = half_sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(lng, other_lng)
    return F.asin(F.sqrt(F.least(F.greatest(chord, F.lit(0.0)), F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def _slack_m(level: int) -> float:
    """How far a cell's points can lie from its sample, rounded up."""
    return MAX_DIAGONAL / (1 << level) * EARTH_RADIUS_M * (1 + 1e-9) + 1e-3


def _measured(below: Column) -> Column:
    """Members of a cell with their distance from the query."""
    return F.transform(below, lambda b: F.struct(distance_m(F.col("lat"), F.col("lng"), b["lat"], b["lng"]).alias("m"), b["id"].alias("id")))


def _within(found: Column, least: Column, slack: float) -> Column:
    return F.filter(found, lambda x: x["m"] - F.lit(slack) <= least)


def nearest(queries: DataFrame, points: DataFrame, group: list[str], levels: tuple[int, ...] = SEARCH_LEVELS) -> DataFrame:
    """``id``, ``m`` (metres) and ``nearest_id`` for each of ``queries`` whose group has points.

    Both sides hold ``id`` (a number, unique among the queries), ``lat``, ``lng`` and the
    ``group`` columns, none of them null.  Of several nearest points the smallest id counts.
    """
    checkpoint_root(queries.sparkSession)
    # Points at the same place are one; both sides are read at every level.
    places = points.groupBy(*group, "lat", "lng").agg(F.min("id").alias("id"))
    places = s2.with_cell_id(places, "lat", "lng", "cell", levels[-1]).checkpoint()
    search = queries.select("id", *group, "lat", "lng").checkpoint()

    def members(level: int | None, parent: int | None) -> DataFrame:
        """For each cell of the ``parent`` level (or group), its cells of ``level`` or its places."""
        keys = group + ([] if parent is None else ["parent"])
        rows = places if parent is None else places.withColumn("parent", s2.parent_cell(F.col("cell"), parent))
        if level is not None:
            cells = rows.withColumn("id", s2.parent_cell(F.col("cell"), level)).groupBy(*keys, "id")
            rows = cells.agg(F.min(F.struct("lat", "lng")).alias("at")).select(*keys, "id", "at.lat", "at.lng")
        return rows.groupBy(*keys).agg(F.collect_list(F.struct("id", "lat", "lng")).alias("below"))

    found = _measured(F.col("below"))
    least = F.array_min(F.col("found"))["m"]
    first = search.join(members(levels[0], None), group).select("id", *group, "lat", "lng", found.alias("found"))
    cells = first.withColumn("cells", _within(F.col("found"), least, _slack_m(levels[0]))["id"]).drop("found")
    for parent, level in zip(levels, levels[1:]):
        one = cells.withColumn("parent", F.explode("cells")).join(members(level, parent), group + ["parent"]).select(
            "id", *group, "lat", "lng", found.alias("found"))
        kept = one.select("id", *group, "lat", "lng", least.alias("m"), _within(F.col("found"), least, _slack_m(level)).alias("found"))
        cells = kept.groupBy("id", *group, "lat", "lng").agg(F.min("m").alias("m"), F.flatten(F.collect_list("found")).alias("found")).select(
            "id", *group, "lat", "lng", _within(F.col("found"), F.col("m"), _slack_m(level))["id"].alias("cells"))
    last = cells.withColumn("parent", F.explode("cells")).join(members(None, levels[-1]), group + ["parent"])
    best = last.groupBy("id").agg(F.min(F.array_min(found)).alias("best"))
    return best.select("id", F.col("best.m").alias("m"), F.col("best.id").alias("nearest_id"))


def nearest_free_drivers(messages: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each app open that saw no vehicle, with the nearest free driver of its bucket and
    vehicle model: distance and message id, both null where there was none at all."""
    counted = ev.counted_events(messages, settings).select(
        F.col("msg_id").alias("id"), "feed", "n_drivers", "bucket_s", "vehicle_model", "lat", "lng", "cell")
    checkpoint_root(messages.sparkSession)
    # One parse of the feed serves both sides; only these two kinds of event are kept.
    events = counted.where((F.col("feed") == "driver") | ((F.col("feed") == "passenger") & (F.col("n_drivers") == 0))).checkpoint()
    opens = events.where("feed = 'passenger'").dropDuplicates(["id"])
    found = nearest(opens, events.where("feed = 'driver'"), ["bucket_s", "vehicle_model"])
    return opens.join(found, "id", "left").select(
        F.col("id").alias("msg_id"), tb.to_ntz(F.col("bucket_s")).alias("bucket"), s2.cell_text(F.col("cell")).alias("cell_id"),
        "vehicle_model", F.col("m").alias("distance_m"), F.col("nearest_id").alias("driver_msg_id"))
