"""Hourly demand of a coming day, per map cell.

The forecast of a cell and hour starts from the cell's mean demand a day, spread over the
day as the demand of all cells together is.  Single hours of single cells are mostly chance,
so the cell's own mean of that hour only corrects this as far as such deviations have proved
to last: how much of one day's deviations returned on the next is learned from the two latest
known days, and grows with the number of days averaged.

A model is two tables, published together: ``cells`` with each cell's mean demand by hour,
and ``city`` with the shared profile and the weight of the cells' own hours.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import storage

#: Days before the forecast that are learned from at most.
HISTORY_DAYS = 14
#: Share of the busiest day's demand from which on a day counts: late events of older days are no day.
LEAST_OF_BUSIEST = 0.5


def _finite(x: Column) -> Column:
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), 0.0).otherwise(F.coalesce(x, F.lit(0.0)))


def learn(hourly: DataFrame, day: date, root: str) -> None:
    """Learn from hourly demand (``hour_start``, ``CELL_ID``, ``DEMAND``) before ``day`` and
    publish the model under ``root``.  Cells without demand on the days used are learned
    with none; with no usable day, every forecast is 0."""
    spark = hourly.sparkSession
    known = hourly.select("CELL_ID", F.to_date("hour_start").alias("day"), F.hour("hour_start").alias("hour"), _finite(F.col("DEMAND")).alias("demand"))
    recent = F.col("day").between(F.lit(day - timedelta(days=HISTORY_DAYS)), F.lit(day - timedelta(days=1)))
    # At most one row per day, and then one per hour.
    sizes = {r["day"]: r["demand"] for r in known.where(recent).groupBy("day").agg(F.sum("demand").alias("demand")).collect()}
    days = sorted(d for d, size in sizes.items() if size > 0 and size >= LEAST_OF_BUSIEST * max(sizes.values()))
    used = F.col("day").isin(days) if days else F.lit(False)
    hours = {r["hour"]: r["demand"] for r in known.where(used).groupBy("hour").agg(F.sum("demand").alias("demand")).collect()}
    every = sum(hours.values()) or 1.0
    profile = F.array(*[F.lit(float(hours.get(h, 0.0) / every)) for h in range(24)])

    def on(*chosen: date) -> Column:
        return F.sum(F.when(F.col("day").isin(list(chosen)), F.col("demand")).otherwise(0.0)) if chosen else F.sum(F.lit(0.0))

    by_hour = known.groupBy("CELL_ID", "hour").agg(F.struct(
        (on(*days) / max(len(days), 1)).alias("mean"), on(*days[-2:-1]).alias("before"), on(*days[-1:]).alias("last")).alias("demand"))
    by_cell = by_hour.groupBy("CELL_ID").agg(F.map_from_entries(F.collect_list(F.struct("hour", "demand"))).alias("at"))

    def hourly_array(name: str) -> Column:
        hour_of_day = F.sequence(F.lit(0), F.lit(23))
        return F.transform(hour_of_day, lambda h: F.coalesce(F.try_element_at("at", h)[name], F.lit(0.0))).alias(name)

    spread = by_cell.select("CELL_ID", *map(hourly_array, ("mean", "before", "last")))
    storage.publish(spread, f"{root}/cells")
    cells = storage.read_current(spark, f"{root}/cells")

    def off(demand: str) -> Column:
        """Deviations of a day's hours from the shared profile at the level of the day before last."""
        level = F.aggregate("before", F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(demand, profile, lambda x, p: x - level * p)

    products = F.aggregate(F.zip_with(off("before"), off("last"), lambda a, b: F.struct((a * b).alias("both"), (a * a).alias("own"))),
                           F.struct(F.lit(0.0).alias("both"), F.lit(0.0).alias("own")),
                           lambda s, x: F.struct((s["both"] + x["both"]).alias("both"), (s["own"] + x["own"]).alias("own")))
    sums = cells.select(products.alias("p")).agg(F.sum("p.both").alias("both"), F.sum("p.own").alias("own")).first()
    lasting = min(max(sums["both"] / sums["own"], 0.0), 1.0) if len(days) > 1 and sums["own"] else 0.0
    weight = len(days) * lasting / (1 + (len(days) - 1) * lasting) if days else 0.0
    storage.publish(spark.range(1).select(profile.alias("profile"), F.lit(float(weight)).alias("weight")), f"{root}/city")


def predict(spark: SparkSession, root: str, day: date) -> DataFrame:
    """``hour_start``, ``CELL_ID`` and ``forecast`` for every hour of ``day`` and learned cell."""
    city = storage.read_current(spark, f"{root}/city").first()
    cells = storage.read_current(spark, f"{root}/cells")
    level = F.aggregate("mean", F.lit(0.0), lambda a, x: a + x)
    spread = F.zip_with("mean", F.array(*map(F.lit, city["profile"])), lambda own, share: level * share + city["weight"] * (own - level * share))
    start = F.expr(f"TIMESTAMP_NTZ'{day} 00:00:00'")
    return cells.select("CELL_ID", F.posexplode(spread).alias("hour", "forecast")).select(
        F.timestamp_add("HOUR", F.col("hour"), start).alias("hour_start"), "CELL_ID", F.greatest("forecast", F.lit(0.0)).alias("forecast"))
