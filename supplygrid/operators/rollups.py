"""Regroupings of the supply and demand snapshot for dashboards and planning.

Demand is linear in the counts with one ratio per cell, so wherever a rollup keeps
the cell in its key it is aggregated straight from the counted events in one
shuffle; rollups across cells first build the per-cell snapshot so each cell keeps
its own ratio.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import s2
from ..functions import timebuckets as tb
from ..settings import COUNT_COLUMNS, DEFAULT_SETTINGS, SNAPSHOT_COLUMNS, JobSettings
from ..sources.storage import checkpoint_root
from . import metrics
from .ranking import top_k_per_group

_SUMS = COUNT_COLUMNS + ["DEMAND", "SUPPLY"]


def _summed() -> list:
    return [F.sum(c).alias(c) for c in _SUMS]


def _cell_counts(counted: DataFrame, ratios: DataFrame, time_key, settings: JobSettings) -> DataFrame:
    """Counts and demand per (time_key, cell) straight from events."""
    keyed = counted.withColumn("__t", time_key)
    grouped = keyed.groupBy("__t", "cell").agg(*metrics.count_columns())
    with_text = grouped.withColumn("CELL_ID", s2.cell_text(F.col("cell")))
    return metrics.with_demand(metrics.join_ratio(with_text, ratios, settings))


def hourly_by_cell(counted: DataFrame, ratios: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per cell and local hour, summed over that hour's buckets and all models."""
    hour = F.col("bucket_s") - F.pmod(F.col("bucket_s"), F.lit(3600))
    rows = _cell_counts(counted, ratios, hour, settings)
    return rows.select(tb.to_ntz(F.col("__t")).alias("hour_start"), "CELL_ID", *COUNT_COLUMNS, "DEMAND", "SUPPLY")


def daily_by_model(snapshot_rows: DataFrame) -> DataFrame:
    """Per local date and model, summed over cells and buckets; n_cells distinct."""
    return (
        snapshot_rows.withColumn("local_date", tb.local_date(F.col("bucket_s")))
        .groupBy("local_date", "VEHICLE_MODEL")
        .agg(*_summed(), F.count_distinct("cell").alias("n_cells"))
    )


def citywide_series(snapshot_rows: DataFrame) -> DataFrame:
    """Per bucket and model, summed over all cells; each snapshot row is one cell."""
    return (
        snapshot_rows.groupBy("bucket_s", "VEHICLE_MODEL")
        .agg(*_summed(), F.count(F.lit(1)).alias("n_cells"))
        .select(tb.to_ntz(F.col("bucket_s")).alias("bucket_start"), "VEHICLE_MODEL", *_SUMS, "n_cells")
    )


def top_undersupplied(counted: DataFrame, ratios: DataFrame, k: int = 10,
                      settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The k cells per local date with the largest demand minus supply."""
    day = tb.local_date(F.col("bucket_s"))
    rows = _cell_counts(counted, ratios, day, settings).withColumnRenamed("__t", "local_date")
    rows = rows.withColumn("gap", F.col("DEMAND") - F.col("SUPPLY"))
    order = [F.col("gap").desc(), s2.unsigned_order(F.col("CELL_ID")).asc()]
    ranked = top_k_per_group(rows, ["local_date"], order, k, F.col("cell"))
    return ranked.select("local_date", F.col("rank").cast("int"), "CELL_ID", "DEMAND", "SUPPLY", "gap")


def parent_rollup(snapshot_rows: DataFrame, parent_level: int = 12) -> DataFrame:
    """Snapshot summed from cells to their ancestors at ``parent_level``."""
    parent = s2.cell_text(s2.parent_cell(F.col("cell"), parent_level))
    return (
        snapshot_rows.withColumn("parent_cell_id", parent)
        .groupBy("TIMESTAMP", "parent_cell_id", "VEHICLE_MODEL")
        .agg(*_summed(), F.count(F.lit(1)).alias("n_children"))
    )


def zero_vehicle_share(counted: DataFrame) -> DataFrame:
    """Per cell and local date: app opens that saw no vehicle, all app opens, share."""
    opens = counted.where(F.col("feed") == "passenger")
    grouped = opens.groupBy(tb.local_date(F.col("bucket_s")).alias("local_date"), "cell").agg(
        F.count_if(F.col("n_drivers") == 0).alias("zero"),
        F.count(F.lit(1)).alias("total"),
    )
    return grouped.select(
        s2.cell_text(F.col("cell")).alias("CELL_ID"), "local_date", "zero", "total",
        (F.col("zero") / F.col("total")).alias("share"),
    )


def unserved_keys(snapshot_rows: DataFrame) -> DataFrame:
    """Snapshot keys with demand but no free driver report."""
    return snapshot_rows.where((F.col("SUPPLY") == 0) & (F.col("DEMAND") > 0)).select(*SNAPSHOT_COLUMNS)


def ratio_coverage(counted: DataFrame, ratios: DataFrame) -> DataFrame:
    """Per local date: snapshot keys, those whose cell has a stored ratio, share."""
    keys = metrics.key_counts(counted).select("bucket_s", "CELL_ID")
    lookup = metrics.ratio_lookup(ratios).select("CELL_ID", F.lit(True).alias("__has"))
    if ratios.count() <= metrics.BROADCAST_RATIO_ROWS:
        lookup = F.broadcast(lookup)
    flagged = keys.join(lookup, on="CELL_ID", how="left")
    grouped = flagged.groupBy(tb.local_date(F.col("bucket_s")).alias("local_date")).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("__has").isNotNull()).alias("with_ratio"),
    )
    return grouped.withColumn("share", F.col("with_ratio") / F.col("n_keys"))


def model_mix(counted: DataFrame) -> DataFrame:
    """Per cell and model: counted events and their share of the cell's events.
    The per-cell window sees one row per model of the cell, a bounded group."""
    per_model = counted.groupBy("cell", "vehicle_model").agg(F.count(F.lit(1)).alias("n_events"))
    cell_total = F.sum("n_events").over(Window.partitionBy("cell"))
    return per_model.select(
        s2.cell_text(F.col("cell")).alias("CELL_ID"),
        F.col("vehicle_model").alias("VEHICLE_MODEL"),
        "n_events",
        (F.col("n_events") / cell_total).alias("share"),
    )


def coarsen_cells(counted: DataFrame, min_events: int = 50, start_level: int = 15, stop_level: int = 10) -> DataFrame:
    """Move the events of sparse areas to their parent, level by level.

    At each level from ``start_level`` down to ``stop_level + 1``, areas of that
    level with fewer than ``min_events`` events hand their events to their parent
    and merge with what is there; areas reaching ``stop_level`` stay.  Each round
    is one aggregation over areas, which are far fewer than events.
    """
    areas = _fitting_areas(counted.groupBy("cell").agg(F.count(F.lit(1)).alias("n_events")), min_events, start_level, stop_level)
    return areas.select(s2.cell_text(F.col("area")).alias("area_id"), F.col("level").cast("int"), "n_events")


def _fitting_areas(cells: DataFrame, min_events: int, start_level: int, stop_level: int) -> DataFrame:
    """``area``, ``level`` and ``n_events`` of the areas that cells with ``n_events`` merge into."""
    areas = cells.select(F.col("cell").alias("area"), "n_events", F.lit(start_level).alias("level"))
    for level in range(start_level, stop_level, -1):
        sparse = (F.col("level") == level) & (F.col("n_events") < min_events)
        moved = areas.select(
            F.when(sparse, s2.parent_cell(F.col("area"), level - 1)).otherwise(F.col("area")).alias("area"),
            F.when(sparse, F.lit(level - 1)).otherwise(F.col("level")).alias("level"),
            "n_events",
        )
        areas = moved.groupBy("area", "level").agg(F.sum("n_events").alias("n_events"))
    return areas


def by_fitting_area(snapshot_rows: DataFrame, min_events: int = 50, start_level: int = 15, stop_level: int = 10) -> DataFrame:
    """Snapshot rows summed per bucket, model and area of fitting size.

    The areas are those of ``coarsen_cells``, which may lie in each other; a cell belongs to
    the smallest one around it.  To find it, every cell is looked up under its parents of all
    levels at once, among cells and areas only, which are far fewer than rows.
    """
    checkpoint_root(snapshot_rows.sparkSession)
    rows = snapshot_rows.checkpoint()  # Read for the areas and for the sums.
    cells = rows.groupBy("cell").agg(F.sum(reduce(Column.__add__, map(F.col, COUNT_COLUMNS))).alias("n_events"))
    areas = _fitting_areas(cells, min_events, start_level, stop_level).drop("n_events")
    around = F.explode(F.array(*[s2.parent_cell(F.col("cell"), level) for level in range(stop_level, start_level + 1)]))
    home = cells.select("cell", around.alias("area")).join(areas, "area").groupBy("cell").agg(
        F.max(F.struct("level", "area")).alias("home"))
    summed = rows.join(home, "cell").groupBy("bucket_s", "home", "VEHICLE_MODEL").agg(*_summed())
    return summed.select(
        tb.table_label(F.col("bucket_s")).alias("TIMESTAMP"), s2.cell_text(F.col("home.area")).alias("area_id"), "VEHICLE_MODEL",
        F.col("home.level").cast("int").alias("level"), *COUNT_COLUMNS, "DEMAND", "SUPPLY")


def neighbouring_supply(snapshot_rows: DataFrame, level: int = 15) -> DataFrame:
    """Each snapshot row with the supply in the four cells that share an edge with its own.

    Neighbours are mutual, so every row hands its supply to the keys of its neighbours and
    one aggregate gathers both; keys without a row of their own are left out.
    """
    key = ["bucket_s", "cell", "VEHICLE_MODEL"]
    own = snapshot_rows.select(*key, F.struct("DEMAND", "SUPPLY").alias("own"), F.lit(0).cast("long").alias("supply"))
    given = s2.with_edge_neighbours(snapshot_rows.where("SUPPLY > 0").select(*key, "SUPPLY"), "cell", "neighbour", level).select(
        "bucket_s", F.col("neighbour").alias("cell"), "VEHICLE_MODEL", F.lit(None).cast(own.schema["own"].dataType).alias("own"),
        F.col("SUPPLY").alias("supply"))
    gathered = own.unionByName(given).groupBy(*key).agg(
        F.max("own").alias("own"), F.sum("supply").alias("supply"), F.count_if(F.col("supply") > 0).alias("n"))
    return gathered.where("own is not null").select(
        tb.table_label(F.col("bucket_s")).alias("TIMESTAMP"), s2.cell_text(F.col("cell")).alias("CELL_ID"), "VEHICLE_MODEL", "own.DEMAND",
        "own.SUPPLY", F.col("supply").alias("neighbour_supply"), F.col("n").cast("int").alias("neighbours_with_supply"))


def hour_of_day_profile(snapshot_rows: DataFrame) -> DataFrame:
    """Per cell and local hour of day: days with snapshot rows in that hour, total
    supply and demand, and their means per such day, for planning driver shifts."""
    hour = (F.pmod(F.col("bucket_s"), F.lit(86400)) / 3600).cast("int")
    grouped = snapshot_rows.groupBy("CELL_ID", hour.alias("hour_of_day")).agg(
        F.count_distinct(tb.local_date(F.col("bucket_s"))).alias("days"),
        F.sum("SUPPLY").alias("SUPPLY"),
        F.sum("DEMAND").alias("DEMAND"),
    )
    return grouped.withColumns({
        "mean_supply": F.col("SUPPLY") / F.col("days"),
        "mean_demand": F.col("DEMAND") / F.col("days"),
    })
