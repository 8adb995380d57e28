"""A bounded, repeatable training sample with equal shares of each label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw(*columns, seed: int = 0):
    """A uniform number in [0, 1) fixed by the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / float(1 << 53)


def by_label(rows: DataFrame, label: str, limit: int, seed: int = 1) -> DataFrame:
    """About ``limit`` rows (never more), shared equally among the values of ``label``
    as far as each has rows; chosen by a hash of ``doc_id``.  Adds ``weight``: how many
    rows of its label each chosen row stands for, relative to the mean."""
    counts = rows.groupBy(label).count().agg(
        F.count(F.lit(1)).alias("labels"), F.sum("count").alias("rows"),
        F.map_from_entries(F.collect_list(F.struct(label, "count"))).alias("by")).first()
    if not counts["labels"]:
        return rows.withColumn("weight", F.lit(1.0)).limit(0)
    share = 0.95 * limit / counts["labels"]
    rates = {k: min(1.0, share / n) for k, n in counts["by"].items()}
    chosen = sum(rates[k] * n for k, n in counts["by"].items())
    rate = F.create_map(*[F.lit(x) for kv in rates.items() for x in kv])[F.col(label)]
    return rows.where(draw("doc_id", seed=seed) < rate).limit(limit).withColumn(
        "weight", chosen / counts["rows"] / rate)
