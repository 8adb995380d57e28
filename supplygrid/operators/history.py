"""The append-only supply and demand history.

Every write appends one cumulative row per key and arrival window; stored rows are
never updated.  The newest row of a key (greatest ``INSERTION_TIME``) is current,
so history rows must never be summed without first taking the latest per key.

Revisions are computed set-wise: the per-window deltas of a key are cumulated with
a running-sum window, the key's newest stored counts are added, and demand is
recomputed from the totals.  A late event lands in its own bucket however late it
is, because keys follow event time while windows follow arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import COUNT_COLUMNS, DEFAULT_SETTINGS, HISTORY_COLUMNS, KEY_COLUMNS, JobSettings
from ..sources.storage import checkpoint_root
from . import metrics

REVISION_COLUMNS = ["arrival_window_start"] + KEY_COLUMNS + COUNT_COLUMNS + ["DEMAND", "SUPPLY", "INSERTION_TIME"]

_VALUE_COLUMNS = [c for c in HISTORY_COLUMNS if c not in KEY_COLUMNS and c != "INSERTION_TIME"]


def latest_rows(history: DataFrame) -> DataFrame:
    """The current row of each key: greatest INSERTION_TIME; when several rows
    share it, each other column takes its maximum over them (nulls ignored).

    One aggregate: per column, the maximum of (INSERTION_TIME, value) pairs
    picks the newest time first and, among rows of that time, the largest
    non-null value (nulls order first).  It combines map-side, so even a key with
    a large share of the history never lands whole in one task.
    """
    picked = history.groupBy(*KEY_COLUMNS).agg(
        F.max("INSERTION_TIME").alias("INSERTION_TIME"),
        *[F.max(F.struct(F.col("INSERTION_TIME").alias("t"), F.col(c).alias("v"))).alias(f"__{c}")
          for c in _VALUE_COLUMNS],
    )
    return picked.select(
        "INSERTION_TIME", *KEY_COLUMNS,
        *[F.col(f"__{c}")["v"].alias(c) for c in _VALUE_COLUMNS],
    ).select(*HISTORY_COLUMNS)


def scan_for_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows (repeats kept) whose text key equals some key in ``keys``.

    Keys grow with the feed, and Spark cannot tell how many a micro-batch holds, so the join
    is a sorted one: it never gathers them in the driver.
    """
    return history.join(keys.select(*KEY_COLUMNS).hint("merge"), on=KEY_COLUMNS, how="left_semi")


def prior_counts(history: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Newest stored counts per key (null read as 0) and the key's newest write time.

    When ``keys`` is given, only the stored rows of those keys are read back.
    """
    rows = history if keys is None else scan_for_keys(history, keys)
    latest = latest_rows(rows)
    return latest.select(
        *KEY_COLUMNS,
        F.col("INSERTION_TIME").alias("__prior_time"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(f"__prior_{c}") for c in COUNT_COLUMNS],
    )


def revisions(
    deltas: DataFrame,
    ratios: DataFrame,
    history: DataFrame | None,
    settings: JobSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cumulative history rows for per-window deltas.

    ``deltas`` has ``arrival_window_start``, the text key and the four counts of
    each key within each window.  Each output count is the prior stored count plus
    all deltas of the key up to and including the window.  ``INSERTION_TIME`` is
    the window's end in epoch microseconds, raised where needed so that within a key
    it grows with the window and exceeds every stored write time of the key.
    """
    if history is not None:
        # The deltas feed both the merge and the look-up of the keys' stored rows;
        # checkpointing them (small next to the raw feed) keeps the feed from being
        # parsed twice and cuts the lineage.
        checkpoint_root(deltas.sparkSession)
        deltas = deltas.checkpoint(eager=True)
    order = Window.partitionBy(*KEY_COLUMNS).orderBy("arrival_window_start")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = deltas.select(
        "arrival_window_start",
        *KEY_COLUMNS,
        *[F.sum(c).over(running).alias(c) for c in COUNT_COLUMNS],
        F.row_number().over(order).alias("__nth"),
    )
    window_end_us = F.unix_micros("arrival_window_start") + F.lit(settings.window_seconds * 1_000_000)
    if history is None:
        totals = cumulative.withColumn("INSERTION_TIME", window_end_us)
    else:
        prior = prior_counts(history, deltas)
        joined = cumulative.join(prior.hint("merge"), on=KEY_COLUMNS, how="left")
        totals = joined.select(
            "arrival_window_start",
            *KEY_COLUMNS,
            *[(F.col(c) + F.coalesce(F.col(f"__prior_{c}"), F.lit(0))).alias(c) for c in COUNT_COLUMNS],
            F.greatest(window_end_us, F.col("__prior_time") + F.col("__nth")).alias("INSERTION_TIME"),
        )
    priced = metrics.with_demand(metrics.join_ratio(totals, ratios, settings))
    return priced.select(*REVISION_COLUMNS)


def latest_after_merge(revised: DataFrame, history: DataFrame) -> DataFrame:
    """Current row per key once new revisions are merged into the stored history:
    the newest revision where a key has one, else its stored current row.

    Both candidate sets go into one aggregate that keeps, per key, the values of
    the candidate with the greatest (is revision, arrival window) rank.
    """
    values = KEY_COLUMNS + COUNT_COLUMNS + ["DEMAND", "SUPPLY"]
    new = revised.select(
        *values, F.struct(F.lit(1).alias("revised"), F.col("arrival_window_start").alias("window")).alias("__rank")
    )
    stored = latest_rows(history).select(
        *values, F.struct(F.lit(0).alias("revised"), F.lit(None).cast("timestamp").alias("window")).alias("__rank")
    )
    candidates = new.unionByName(stored)
    keep = [c for c in values if c not in KEY_COLUMNS]
    best = candidates.groupBy(*KEY_COLUMNS).agg(
        F.max_by(F.struct(*keep), F.col("__rank")).alias("__best")
    )
    return best.select(*KEY_COLUMNS, *[F.col("__best")[c].alias(c) for c in keep])


def compacted(history: DataFrame) -> DataFrame:
    """Distinct stored rows (all ten columns, nulls equal) with their copy count."""
    return history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def non_monotonic(history: DataFrame) -> DataFrame:
    """Revisions whose cumulative counts go down from the revision before them.

    Exact repeats are dropped and rows tied on INSERTION_TIME within a key are
    merged by each column's maximum; then each revision is compared with the one
    before it in the key.
    """
    merged = history.groupBy(*KEY_COLUMNS, "INSERTION_TIME").agg(
        *[F.max(c).alias(c) for c in COUNT_COLUMNS]
    )
    order = Window.partitionBy(*KEY_COLUMNS).orderBy("INSERTION_TIME")
    counts = [F.coalesce(F.col(c), F.lit(0)) for c in COUNT_COLUMNS]
    prev = merged.select(
        *KEY_COLUMNS,
        "INSERTION_TIME",
        F.lag("INSERTION_TIME").over(order).alias("prev_time"),
        *[c.alias(f"__now_{name}") for c, name in zip(counts, COUNT_COLUMNS)],
        *[F.lag(c).over(order).alias(f"__prev_{name}") for c, name in zip(counts, COUNT_COLUMNS)],
    )
    went_down = None
    for name in COUNT_COLUMNS:
        cond = F.col(f"__now_{name}") < F.col(f"__prev_{name}")
        went_down = cond if went_down is None else went_down | cond
    return prev.where(F.col("prev_time").isNotNull() & went_down).select(*KEY_COLUMNS, "INSERTION_TIME", "prev_time")


def revisions_summary(revised: DataFrame, history: DataFrame) -> DataFrame:
    """Per key: appended revisions, first and last window, and whether the stored
    history already held the key."""
    per_key = revised.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("arrival_window_start").alias("first_window"),
        F.max("arrival_window_start").alias("last_window"),
    )
    stored = history.select(*KEY_COLUMNS).distinct().withColumn("__stored", F.lit(True))
    joined = per_key.join(stored, on=KEY_COLUMNS, how="left")
    return joined.select(
        *KEY_COLUMNS, "revisions", "first_window", "last_window",
        F.col("__stored").isNotNull().alias("had_prior"),
    )


def conversion_ratios(history: DataFrame) -> DataFrame:
    """Per cell: trips per app open that saw a vehicle, over the current rows.
    Cells whose denominator is zero get no row, so lookups fall back to default."""
    latest = latest_rows(history)
    per_cell = latest.groupBy("CELL_ID").agg(
        F.sum(F.coalesce(F.col("TRIP_REQUEST_COUNT"), F.lit(0))).alias("__trips"),
        F.sum(F.coalesce(F.col("APP_OPEN_COUNT_NONZERO_VEHICLES"), F.lit(0))).alias("__opens"),
    )
    return per_cell.where(F.col("__opens") > 0).select(
        "CELL_ID", (F.col("__trips") / F.col("__opens")).alias("RATIO")
    )


def ratio_conflicts(ratios: DataFrame) -> DataFrame:
    """Cells (null CELL_ID as its own group) with several rows or a null ratio."""
    grouped = ratios.groupBy("CELL_ID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("RATIO").isNull()).alias("n_null"),
        F.min("RATIO").alias("min_ratio"),
        F.max("RATIO").alias("max_ratio"),
    )
    return grouped.where((F.col("n_rows") >= 2) | (F.col("n_null") > 0))
