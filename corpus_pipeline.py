"""Prepares a corpus for training: judges quality, removes repeated lines, near copies
and benchmark passages, and mixes the sources to their target weights.

``run(spark, data_dir)`` applies the stages to the ``documents`` table in ``data_dir``.
Each stage is written to the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.llm import host_rules, line_dedup, phrase_index, shingle_join, source_mixing
from supplygrid.llm.tables import documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the text rules and whose host passes as well."""
    return host_rules.passing(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without lines that repeat an earlier line; documents of which no word is
    left, as all their lines stand in earlier ones, go."""
    kept = line_dedup.dedup(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a phrase of any benchmark item."""
    return phrase_index.clean(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The weighted mix, with documents repeated or left out by their source's rate."""
    return source_mixing.mixed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("n-gram Jaccard join", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("source mix", source_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
