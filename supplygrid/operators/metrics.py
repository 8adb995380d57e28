"""Supply and demand counts, the ratio lookup and the demand formula.

The four counts of a key (trips, app opens that saw no vehicle, app opens that saw
one, free on-shift drivers) are one aggregate with four conditional counts, not four
aggregates and a join: a single shuffle on the key, with map-side partial
aggregation.  Keys stay compact (bucket seconds, cell bits, model text) through the
shuffle and are rendered as text only on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import s2
from ..functions import timebuckets as tb
from ..settings import COUNT_COLUMNS, DEFAULT_SETTINGS, KEY_COLUMNS, SNAPSHOT_COLUMNS, JobSettings

# Ratio tables above this many rows are joined by shuffle instead of broadcast.
BROADCAST_RATIO_ROWS = 2_000_000


def count_columns() -> list[Column]:
    """The four per-key counts over counted events."""
    feed = F.col("feed")
    return [
        F.count_if(feed == "driver").alias("FREE_DRIVER_COUNT"),
        F.count_if((feed == "passenger") & (F.col("n_drivers") == 0)).alias("APP_OPEN_COUNT_ZERO_VEHICLES"),
        F.count_if((feed == "passenger") & (F.col("n_drivers") > 0)).alias("APP_OPEN_COUNT_NONZERO_VEHICLES"),
        F.count_if(feed == "trip").alias("TRIP_REQUEST_COUNT"),
    ]


def key_text(df: DataFrame) -> DataFrame:
    """Render the compact key (bucket_s, cell, vehicle_model) as the table's text key."""
    return df.withColumns({
        "TIMESTAMP": tb.table_label(F.col("bucket_s")),
        "CELL_ID": s2.cell_text(F.col("cell")),
        "VEHICLE_MODEL": F.col("vehicle_model"),
    })


def key_counts(counted: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Counts per (bucket_s, cell, vehicle_model) plus any extra grouping keys,
    with the text key columns added."""
    keys = (extra_keys or []) + ["bucket_s", "cell", "vehicle_model"]
    return key_text(counted.groupBy(*keys).agg(*count_columns()))


def ratio_lookup(ratios: DataFrame) -> DataFrame:
    """One ratio per cell: the smallest non-null RATIO of rows with that exact
    CELL_ID text; ``n_rows`` counts all its rows.  Cells with no non-null ratio are
    absent, so demand falls back to the default."""
    return (
        ratios.where(F.col("CELL_ID").isNotNull())
        .groupBy("CELL_ID")
        .agg(F.min("RATIO").alias("RATIO"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("RATIO").isNotNull())
    )


def join_ratio(keyed: DataFrame, ratios: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Left lookup of each row's cell ratio, as column ``RATIO`` (default if absent).

    The ratio table is a fixed-size entity table, so it is broadcast after a row
    count (answered from Parquet footers) proves it small; a larger one is joined by
    shuffle instead.
    """
    lookup = ratio_lookup(ratios).select("CELL_ID", F.col("RATIO").alias("__ratio"))
    if ratios.count() <= BROADCAST_RATIO_ROWS:
        lookup = F.broadcast(lookup)
    joined = keyed.join(lookup, on="CELL_ID", how="left")
    return joined.withColumn("RATIO", F.coalesce(F.col("__ratio"), F.lit(settings.default_ratio))).drop("__ratio")


def with_demand(df: DataFrame) -> DataFrame:
    """DEMAND from the trip and zero-vehicle counts and RATIO; SUPPLY = free drivers."""
    return df.withColumns({
        "DEMAND": F.col("TRIP_REQUEST_COUNT") + F.col("RATIO") * F.col("APP_OPEN_COUNT_ZERO_VEHICLES"),
        "SUPPLY": F.col("FREE_DRIVER_COUNT"),
    })


def snapshot_frame(counted: DataFrame, ratios: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Snapshot rows with their compact key columns (bucket_s, cell) still attached,
    for reports that regroup them."""
    return with_demand(join_ratio(key_counts(counted), ratios, settings))


def snapshot(counted: DataFrame, ratios: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Supply and demand per (TIMESTAMP, CELL_ID, VEHICLE_MODEL) over the given events."""
    return snapshot_frame(counted, ratios, settings).select(*SNAPSHOT_COLUMNS)


def window_counts(counted: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-arrival-window deltas: the four counts of each key within each window."""
    with_window = counted.withColumn(
        "arrival_window_start", tb.arrival_window_start(F.col("arrival_ts"), settings.window_seconds)
    )
    return key_counts(with_window, ["arrival_window_start"]).select(
        "arrival_window_start", *KEY_COLUMNS, *COUNT_COLUMNS
    )
