"""Core jobs of the supply and demand pipeline, each a function of a session and a
data folder holding ``ride_messages``, ``cell_ratios`` and ``metrics_history``.

These are the batch forms of the pipeline: normalized events, the snapshot, the
per-window deltas and the cumulative history revisions merged onto stored history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ev
from ..operators import history as hist
from ..operators import metrics
from ..settings import DEFAULT_SETTINGS, HISTORY_COLUMNS, KEY_COLUMNS, JobSettings
from ..sources.feeds import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_messages")


def _ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_ratios")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metrics_history")


def ride_events(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One typed event per distinct accepted message id."""
    return ev.ride_events(_messages(spark, data_dir), settings)


def supply_demand_snapshot(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Supply and demand per cell, bucket and vehicle model over the whole feed."""
    counted = ev.counted_events(_messages(spark, data_dir), settings)
    return metrics.snapshot(counted, _ratios(spark, data_dir), settings)


def supply_demand_snapshot_w420(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with seven-minute buckets restarting at local midnight."""
    return supply_demand_snapshot(spark, data_dir, JobSettings(window_seconds=420))


def supply_demand_dedup_messages(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The snapshot counting each broker message id once.

    Copies of a message id are identical, so either all of them are counted or
    none is; dropping copies among the narrow counted rows is exact and shuffles no
    message bodies.  Events republished under a new message id still count again.
    """
    counted = ev.counted_events(_messages(spark, data_dir), settings)
    once = counted.select("msg_id", "feed", "n_drivers", "bucket_s", "cell", "vehicle_model").dropDuplicates(["msg_id"])
    return metrics.snapshot(once, _ratios(spark, data_dir), settings)


def arrival_window_counts(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The four counts of each key within each arrival window."""
    return metrics.window_counts(ev.counted_events(_messages(spark, data_dir), settings), settings)


def ratio_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One settled ratio per cell, with the number of entity rows of the cell."""
    return metrics.ratio_lookup(_ratios(spark, data_dir))


def metrics_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stored row of each key."""
    return hist.latest_rows(_history(spark, data_dir))


def history_scan_for_feed_keys(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored history rows of every key the feed touches."""
    counted = ev.counted_events(_messages(spark, data_dir), settings)
    keys = metrics.key_counts(counted).select(*KEY_COLUMNS)
    return hist.scan_for_keys(_history(spark, data_dir), keys).select(*HISTORY_COLUMNS)


def metrics_history_revisions(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cumulative revisions per key and arrival window, on top of stored history."""
    deltas = metrics.window_counts(ev.counted_events(_messages(spark, data_dir), settings), settings)
    return hist.revisions(deltas, _ratios(spark, data_dir), _history(spark, data_dir), settings)


def history_state_rebuild(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The revisions replayed from an empty history, as after a loss of the table."""
    deltas = metrics.window_counts(ev.counted_events(_messages(spark, data_dir), settings), settings)
    return hist.revisions(deltas, _ratios(spark, data_dir), None, settings)


def metrics_latest_after_replay(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current row per key after the replayed revisions are merged into history."""
    history = _history(spark, data_dir)
    revised = metrics_history_revisions(spark, data_dir, settings)
    return hist.latest_after_merge(revised, history)


def demand_recompute_latest(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current rows re-priced with the ratio table as it stands now."""
    latest = hist.latest_rows(_history(spark, data_dir))
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
              ["FREE_DRIVER_COUNT", "APP_OPEN_COUNT_ZERO_VEHICLES", "APP_OPEN_COUNT_NONZERO_VEHICLES", "TRIP_REQUEST_COUNT"]]
    rows = latest.select(*KEY_COLUMNS, *counts, F.col("DEMAND").alias("old_demand"))
    priced = metrics.with_demand(metrics.join_ratio(rows, _ratios(spark, data_dir), settings))
    return priced.select(
        *KEY_COLUMNS, "FREE_DRIVER_COUNT", "APP_OPEN_COUNT_ZERO_VEHICLES", "APP_OPEN_COUNT_NONZERO_VEHICLES",
        "TRIP_REQUEST_COUNT", "DEMAND", "SUPPLY", "RATIO", "old_demand",
    )
