"""What riders and drivers do from one event to the next.

Both jobs need, for every event of a person, the next one.  A window over the whole life of
a busy id would put all of it into one task, so ids are cut into days: events look ahead
within their day, and the last one of a day takes the first event of the id's next day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import s2
from ..functions import timebuckets as tb
from ..settings import DEFAULT_SETTINGS, JobSettings
from ..sources.storage import checkpoint_root
from . import events as ev


def with_next(events: DataFrame, key: str, *values: str) -> DataFrame:
    """Add ``next``: ``event_s`` and the given ``values`` of the next later event of the same
    ``key``, null for its last one.  A key must have one row per ``event_s``."""
    checkpoint_root(events.sparkSession)
    dated = events.withColumn("day", tb.local_date(F.col("event_s"))).checkpoint()
    one = F.struct("event_s", *values)
    firsts = dated.groupBy(key, "day").agg(F.min(one).alias("first"))
    following = firsts.select(key, "day", F.lead("first").over(Window.partitionBy(key).orderBy("day")).alias("next_day"))
    ahead = dated.withColumn("same_day", F.lead(one).over(Window.partitionBy(key, "day").orderBy("event_s")))
    return ahead.join(following, [key, "day"]).withColumn("next", F.coalesce("same_day", "next_day")).drop("day", "same_day", "next_day")


def rider_conversion(messages: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per cell, and by whether the rider saw a vehicle: app opens and how many led to a trip.

    An app open led to a trip if its rider's next event, in the same second or later, is a
    trip.  Opens of a rider in the same second share their outcome, and a trip of that
    second belongs to them.  Messages of one id count once.
    """
    events = ev.accepted_events(messages, settings).where("event_s is not null and rider_id is not null and feed <> 'driver'").select(
        "msg_id", "rider_id", "event_s", (F.col("feed") == "passenger").alias("is_open"), "cell", (F.col("n_drivers") > 0).alias("saw_vehicle"))
    checkpoint_root(messages.sparkSession)
    events = events.dropDuplicates(["msg_id"]).checkpoint()
    seconds = events.groupBy("rider_id", "event_s").agg(F.max("is_open").alias("has_open"), F.max(~F.col("is_open")).alias("has_trip"))
    outcomes = with_next(seconds, "rider_id", "has_open").where("has_open").select(
        "rider_id", "event_s", (F.col("has_trip") | F.coalesce(~F.col("next.has_open"), F.lit(False))).alias("led"))
    opens = events.where("is_open and cell is not null").join(outcomes, ["rider_id", "event_s"])
    totals = opens.groupBy("cell", "saw_vehicle").agg(F.count(F.lit(1)).alias("opens"), F.count_if("led").alias("converted"))
    return totals.select(s2.cell_text(F.col("cell")).alias("cell_id"), "saw_vehicle", "opens", "converted",
                         (F.col("converted") / F.col("opens")).alias("share"))


def driver_utilization(messages: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Seconds that each driver spent free, busy and off shift, by the local date on which
    the state began.

    A state lasts from its report to the driver's next later one; of several reports of the
    same second the one that arrived last counts.  The last report of a driver gives no
    time, so all seconds add up to the time between the first report and the last.
    """
    state = F.when(F.col("is_free"), "free").when(J.truthy(F.col("m.body.shiftIn")), "busy").otherwise("off")
    reports = ev.accepted_events(messages, settings).where("feed = 'driver' and event_s is not null and driver_id is not null").select(
        "driver_id", "event_s", "arrival_ts", "msg_id", state.alias("state"))
    standing = reports.groupBy("driver_id", "event_s").agg(F.max_by("state", F.struct("arrival_ts", "msg_id")).alias("state"))
    spent = with_next(standing, "driver_id").where("next is not null").withColumn("seconds", F.col("next.event_s") - F.col("event_s"))
    return spent.groupBy(F.col("driver_id").alias("driver"), tb.local_date(F.col("event_s")).alias("local_date")).agg(*[
        F.sum(F.when(F.col("state") == s, F.col("seconds")).otherwise(0)).alias(f"{s}_seconds") for s in ("free", "busy", "off")])
