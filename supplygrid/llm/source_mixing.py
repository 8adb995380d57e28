"""Mixing sources to target weights by repeating and sampling whole documents.

Word totals per source and the sources' weights give each source a target; its rate
is target over size.  Every document is taken ``floor(rate)`` times, plus one more
time with the fraction as probability, decided by a hash of its id, so reruns agree.
A few long documents can make such a draw miss the target by much.  So each source makes
its draw with several seeds, all summed up in one pass, and keeps the one that comes nearest.

Defined results: null text has no words; null sources form one source, ordered last;
a source without words has target 0 and its documents are not taken; rows that repeat an
id within a source are taken equally often, each for itself; an empty table gives an empty
result.  Input columns keep their names, but for one named ``copy``, which the mix replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SPACE, small_or_shuffled, stored

#: Weights dealt to the sources in order, again and again.
WEIGHTS = (5, 2, 1)
#: Draws that each source may choose from.
DRAWS = 64
#: The most often that a source's words may be repeated.
MAX_REPEATS = 3


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``rank`` from 0 in order of name, null last.  Sorted by range
    over all tasks; only one row count per partition visits the driver."""
    ordered = (
        sources.repartitionByRange(F.col("source").asc_nulls_last())
        .sortWithinPartitions(F.col("source").asc_nulls_last())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ordered = stored(ordered, "ranked-sources")
    part = F.shiftright("_row", 33)
    before, starts = 0, []
    for row in ordered.groupBy(part.alias("p")).count().orderBy("p").collect():
        starts.append((row["p"], before))
        before += row["count"]
    offsets = ordered.sparkSession.createDataFrame(starts, "_part long, _start long")
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn("rank", F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_start", "_row")
    )


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Targets share the total by weight.  A target stops at ``max_repeats`` times its
    source's size and the excess is shared again, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = stored(_ranked(totals).withColumn("weight", weight.cast("double")), "source-weights")
    cap = F.col("source_size") * float(max_repeats)
    level, capped = None, -1
    while True:
        full = F.lit(False) if level is None else cap <= F.col("weight") * level
        row = ranked.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, cap)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
            F.count_if(full).alias("full"),
        ).first()
        if not row["weight"] or row["full"] == capped:
            break
        capped, level = row["full"], (row["total"] - (row["given"] or 0.0)) / row["weight"]
    return ranked.select("source", "source_size", F.least(cap, F.col("weight") * (level or 0.0)).alias("target"))


def planned_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of each document."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = small_or_shuffled(stored(source_targets(sizes).withColumnRenamed("source", "_source"), "source-targets"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("rate", rate)

    def copies(draw: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64("doc_id", draw), 11) / float(1 << 53)
        return F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")

    draws = range(seed, seed + DRAWS)
    taken = joined.groupBy("_source").agg(F.first("target").alias("target"), *[F.sum(F.col("size") * copies(F.lit(d))).alias(f"d{d}") for d in draws])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"d{d}") - F.col("target")).alias("off"), F.lit(d).alias("draw")) for d in draws]))
    chosen = small_or_shuffled(stored(taken.select(F.col("_source").alias("_drawn"), nearest["draw"].alias("draw")), "source-draws"))
    return joined.join(chosen, F.col("_source").eqNullSafe(F.col("_drawn"))).withColumn("copies", copies(F.col("draw"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def mixed(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix: every column of ``docs``, each document as often as it is taken, with
    ``copy`` numbering its repeats from 1."""
    plan = stored(planned_copies(docs, seed).where("copies > 0").select("doc_id", "source", "copies").distinct(), "mix-plan")
    # Held as one value, the columns of a document cannot clash with those of the plan.
    taken = docs.select(F.struct("*").alias("doc")).join(
        small_or_shuffled(plan), F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source")))
    columns = [F.col(f"doc.`{c}`") for c in docs.columns if c != "copy"]
    return taken.select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
