"""Quality rules judged by host.

Each text is measured with column expressions (words, symbols, repeated lines and
phrases).  Rule failures are counted per host, each host's failure rate is shrunk
towards the corpus by a beta prior fitted to all hosts, and hosts whose shrunk rate
stays above a limit lose all their documents.

Defined results: a null or empty text has no words and fails the length rule; null
hosts form one host of their own; an empty table gives an empty result; extra
columns of the input never reach the measurements.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SPACE, bound, small_or_shuffled, stored


@dataclass(frozen=True)
class HostRules:
    """Limits of the rules."""

    min_words: int = 50
    #: Percentage of words inside repeated three-word phrases.
    max_repeat_percent: int = 50
    #: Percentage of symbol characters to words.
    max_symbol_percent: int = 40
    #: Shrunk failure rate from which a host loses all its documents.
    max_host_rate: float = 0.5


def words_of(text: Column) -> Column:
    """Runs of characters other than whitespace; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def _covered(starts: Column, width: int) -> Column:
    """Positions covered by windows of ``width`` at the sorted ``starts``."""
    steps = F.transform(starts, lambda p, i: F.when(i == 0, width).otherwise(
        F.least(F.lit(width), p - F.get(starts, i - 1))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside ``width``-word phrases that occur at least twice in the array."""

    def phrases(hashes: Column) -> Column:
        each = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width))))
        return F.slice(each, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))

    def repeats(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda e, i: e["h"].eqNullSafe(F.get(ordered, i - 1)["h"])
                         | e["h"].eqNullSafe(F.get(ordered, i + 1)["h"]))
        return bound(F.sort_array(F.transform(twice, lambda e: e["i"])), lambda starts: _covered(starts, width))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bound(ordered, repeats))

    return bound(bound(F.transform(words, lambda w: F.xxhash64(w)), phrases), count)


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``host`` and the measured counts of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    word_counts = bound(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    line_counts = bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.select(
        "doc_id",
        F.col("source").alias("host"),
        word_counts.alias("w"),
        F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        line_counts.cast("long").alias("n_dup_lines"),
    ).select("doc_id", "host", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def host_rates(measured: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate per host.

    The beta prior is fitted by moments: its mean is the corpus rate and its
    strength follows from how much more the host rates vary than chance explains.
    """
    hosts = stored(
        measured.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"),
                                     F.sum(F.col("failed").cast("long")).alias("n_failed")),
        "host-rates")
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("n_docs").alias("docs"),
                      F.sum("n_failed").alias("failed")).first()
    docs = total["docs"] or 1
    mean = (total["failed"] or 0) / docs
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg((F.sum(F.col("n_docs") * (rate - mean) ** 2) / docs).alias("v")).first()["v"] or 0.0
    chance = mean * (1 - mean)
    excess = max(spread - chance * total["hosts"] / docs, 1e-6)
    strength = max(chance / excess - 1, 1.0)
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(docs: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """One row per document: its counts, rule failures, host rate and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the host).  A document is kept
    if it passes every rule and its host's shrunk failure rate is under the limit.
    """
    base = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    noisy = 100 * F.col("n_symbols") > rules.max_symbol_percent * F.col("n_words")
    measured = stored(measures(docs).withColumn("base_failed", base).withColumn("failed", base | noisy),
                      "document-measures")
    rates = small_or_shuffled(host_rates(measured).select(F.col("host").alias("_host"), "host_rate"))
    return (
        measured.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("failed") & (F.col("host_rate") < rules.max_host_rate))
        .drop("_host")
    )


def passing(docs: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    rejected = stored(judge(docs, rules).where(~F.col("kept")).select("doc_id"), "rejected-documents")
    return docs.join(small_or_shuffled(rejected), "doc_id", "left_anti").select(*docs.columns)
