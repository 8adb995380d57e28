"""Jobs on what riders and drivers did, each a function of a session and a data folder."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ev
from ..operators import forecast, journeys, proximity, rollups
from ..settings import DEFAULT_SETTINGS, JobSettings
from ..sources.feeds import read_table
from ..sources.storage import checkpoint_root, run_folder


def nearest_free_driver_for_unserved_opens(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How far the nearest free driver was from each app open that saw no vehicle."""
    return proximity.nearest_free_drivers(read_table(spark, data_dir, "ride_messages"), settings)


def rider_conversion_by_cell(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How often an app open led to a trip, per cell and by whether it saw a vehicle."""
    return journeys.rider_conversion(read_table(spark, data_dir, "ride_messages"), settings)


def driver_utilization_by_day(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Seconds that each driver spent free, busy and off shift, per day."""
    return journeys.driver_utilization(read_table(spark, data_dir, "ride_messages"), settings)


def demand_forecast_by_cell_hour(spark: SparkSession, data_dir: str, day: date = date(2025, 6, 4),
                                 settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The demand of each cell and hour of ``day`` as forecast from what had arrived when the
    day began, beside the same hour of the day before and what then happened."""
    checkpoint_root(spark)
    counted = ev.counted_events(read_table(spark, data_dir, "ride_messages"), settings).select(
        "arrival_ts", "feed", "n_drivers", "bucket_s", "cell", "vehicle_model").checkpoint()
    ratios = read_table(spark, data_dir, "cell_ratios")
    midnight = datetime(day.year, day.month, day.day, tzinfo=timezone(timedelta(minutes=settings.utc_offset_minutes)))
    known = rollups.hourly_by_cell(counted.where(F.col("arrival_ts") < F.timestamp_seconds(F.lit(int(midnight.timestamp())))), ratios, settings)
    model = run_folder(spark, "demand-model")
    forecast.learn(known, day, model)
    hours = forecast.predict(spark, model, day)
    before = known.select((F.col("hour_start") + F.expr("INTERVAL 1 DAY")).alias("hour_start"), "CELL_ID", F.col("DEMAND").alias("baseline"))
    after = rollups.hourly_by_cell(counted, ratios, settings).select("hour_start", "CELL_ID", F.col("DEMAND").alias("actual"))
    compared = hours.join(before, ["hour_start", "CELL_ID"], "left").join(after, ["hour_start", "CELL_ID"], "left")
    return compared.select("hour_start", "CELL_ID", "forecast", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("baseline", "actual")])
