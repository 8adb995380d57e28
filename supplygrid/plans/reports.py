"""Report, audit and rollup jobs, each a function of a session and a data folder
holding ``ride_messages``, ``cell_ratios`` and ``metrics_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import events as ev
from ..operators import history as hist
from ..operators import metrics, quality, reports, rollups
from ..settings import DEFAULT_SETTINGS, JobSettings
from ..sources.feeds import read_table
from .core import metrics_history_revisions


def _normalized(spark: SparkSession, data_dir: str, settings: JobSettings) -> DataFrame:
    return ev.normalize(read_table(spark, data_dir, "ride_messages"), settings)


def _accepted(spark: SparkSession, data_dir: str, settings: JobSettings) -> DataFrame:
    return ev.accepted_events(read_table(spark, data_dir, "ride_messages"), settings)


def _counted(spark: SparkSession, data_dir: str, settings: JobSettings) -> DataFrame:
    return ev.counted_events(read_table(spark, data_dir, "ride_messages"), settings)


def _snapshot_rows(spark: SparkSession, data_dir: str, settings: JobSettings) -> DataFrame:
    return metrics.snapshot_frame(_counted(spark, data_dir, settings), read_table(spark, data_dir, "cell_ratios"), settings)


# --- rollups of the snapshot ---------------------------------------------------

def supply_demand_hourly_by_cell(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Hourly supply and demand per cell across all vehicle models."""
    return rollups.hourly_by_cell(_counted(spark, data_dir, settings), read_table(spark, data_dir, "cell_ratios"), settings)


def daily_supply_demand_by_model(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Daily supply and demand per vehicle model over the whole area."""
    return rollups.daily_by_model(_snapshot_rows(spark, data_dir, settings))


def citywide_supply_demand_series(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Service-wide supply and demand per bucket and vehicle model."""
    return rollups.citywide_series(_snapshot_rows(spark, data_dir, settings))


def top_undersupplied_cells(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """The ten cells per day where demand most exceeds supply."""
    return rollups.top_undersupplied(_counted(spark, data_dir, settings), read_table(spark, data_dir, "cell_ratios"),
                                     10, settings)


def parent_cell_rollup(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Supply and demand summed to level-12 parent cells."""
    return rollups.parent_rollup(_snapshot_rows(spark, data_dir, settings), 12)


def zero_vehicle_share_by_cell_day(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Share of app opens that saw no vehicle, per cell and day."""
    return rollups.zero_vehicle_share(_counted(spark, data_dir, settings))


def unserved_demand_keys(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Keys with demand but no free driver."""
    return rollups.unserved_keys(_snapshot_rows(spark, data_dir, settings))


def ratio_coverage_by_day(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Share of snapshot keys whose cell has a stored ratio, per day."""
    return rollups.ratio_coverage(_counted(spark, data_dir, settings), read_table(spark, data_dir, "cell_ratios"))


def model_mix_by_cell(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Vehicle model mix of counted events per cell."""
    return rollups.model_mix(_counted(spark, data_dir, settings))


def supply_demand_by_hour_of_day(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Typical supply and demand per cell and local hour of day."""
    return rollups.hour_of_day_profile(_snapshot_rows(spark, data_dir, settings))


def adaptive_cell_coarsening(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Sparse cells merged into parents until each area has at least 50 events."""
    return rollups.coarsen_cells(_counted(spark, data_dir, settings), 50, settings.cell_level, 10)


def supply_demand_by_adaptive_area(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Supply and demand per area, small where traffic is dense and large where it is sparse."""
    return rollups.by_fitting_area(_snapshot_rows(spark, data_dir, settings), 50, settings.cell_level, 10)


def supply_in_neighbouring_cells(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """How much supply stands just across the borders of each cell."""
    return rollups.neighbouring_supply(_snapshot_rows(spark, data_dir, settings), settings.cell_level)


# --- event reports --------------------------------------------------------------

def arrival_delay_histogram(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Delivery delay classes per family."""
    return reports.delay_histogram(_accepted(spark, data_dir, settings), settings)


def arrival_delay_quantiles_approx(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Sketched delay percentiles per family."""
    return reports.delay_quantiles(_accepted(spark, data_dir, settings), settings)


def available_drivers_distribution(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Histogram of the drivers riders see, per model."""
    return reports.available_drivers(_accepted(spark, data_dir, settings))


def free_driver_share_by_model_hour(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Free on-shift share of driver reports per model and hour of day."""
    return reports.free_share_by_model_hour(_accepted(spark, data_dir, settings))


def busiest_cells_by_family(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Top twenty cells per event family."""
    return reports.busiest_cells(_accepted(spark, data_dir, settings), 20)


def late_event_share(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Share of counted events that arrived a full window after their bucket."""
    return reports.late_share(_counted(spark, data_dir, settings), settings)


def driver_report_activity(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Status reports per driver and day."""
    return reports.driver_activity(_accepted(spark, data_dir, settings))


def distinct_free_drivers_per_key(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Distinct free drivers per cell, bucket and model."""
    return reports.distinct_free_drivers(_counted(spark, data_dir, settings))


def distinct_free_drivers_approx(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Sketched distinct free drivers per cell, bucket and model."""
    return reports.distinct_free_drivers_sketch(_counted(spark, data_dir, settings))


def distinct_passengers_per_cell_day_approx(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Sketched distinct riders opening the app per cell and day."""
    return reports.distinct_passengers_sketch(_counted(spark, data_dir, settings))


def heavy_hitter_cells_approx(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Cells holding at least one percent of counted events."""
    return reports.heavy_hitter_cells(_counted(spark, data_dir, settings), 0.01)


def s2_cell_tokens(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Every cell the feed touches with its hex token."""
    return reports.cell_tokens(_accepted(spark, data_dir, settings))


def bucket_up_labels(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Event times rounded up to the next window boundary from midnight."""
    return reports.bucket_up_labels(_accepted(spark, data_dir, settings), settings.window_seconds)


def bucket_nearest_labels(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Event times rounded to the nearest window boundary from midnight."""
    return reports.bucket_nearest_labels(_accepted(spark, data_dir, settings), settings.window_seconds)


# --- feed quality ------------------------------------------------------------------

def feed_quarantine(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Messages that reach neither the archive nor the metrics, with a reason."""
    return quality.quarantine(_normalized(spark, data_dir, settings), settings)


def junk_rate_by_feed_hour(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Rows and quarantined rows per feed and arrival hour."""
    return quality.junk_rate(_normalized(spark, data_dir, settings), settings)


def redelivered_messages(spark, data_dir):
    """Message ids that arrive more than once."""
    return quality.redelivered(read_table(spark, data_dir, "ride_messages"))


def repeated_event_ids(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Events republished under several message ids."""
    return quality.repeated_event_ids(_accepted(spark, data_dir, settings))


def wrong_feed_messages(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Valid events published on another family's feed."""
    return quality.wrong_feed(_normalized(spark, data_dir, settings), settings)


def vehicle_model_tokens(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """JSON kind and text of the raw vehicle model field."""
    return quality.vehicle_model_tokens(_accepted(spark, data_dir, settings))


def driver_time_rejects(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Driver events dropped for an unpadded or malformed status time."""
    return quality.driver_time_rejects(_accepted(spark, data_dir, settings))


def pickup_point_profile(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Shapes of trip pickup data per day."""
    return quality.pickup_profile(_accepted(spark, data_dir, settings))


def unlocated_events(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Archived events that the metrics miss for lack of a location."""
    return quality.unlocated(_normalized(spark, data_dir, settings))


# --- history and ratio audits -----------------------------------------------------

def ratio_conflicts(spark, data_dir):
    """Cells with several ratio rows or null ratios."""
    return hist.ratio_conflicts(read_table(spark, data_dir, "cell_ratios"))


def history_non_monotonic(spark, data_dir):
    """Stored revisions whose counts go down."""
    return hist.non_monotonic(read_table(spark, data_dir, "metrics_history"))


def revisions_per_key(spark, data_dir, settings: JobSettings = DEFAULT_SETTINGS):
    """Appended revisions per key and whether stored history had the key."""
    revised = metrics_history_revisions(spark, data_dir, settings)
    return hist.revisions_summary(revised, read_table(spark, data_dir, "metrics_history"))
