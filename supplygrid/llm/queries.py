"""The corpus jobs as functions of a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import run_folder
from . import (
    cross_entropy,
    host_rules,
    language_kernel,
    line_dedup,
    passage_attention,
    page_text,
    phrase_index,
    shingle_join,
    source_mixing,
    target_resampling,
    token_alignment,
    warc,
)
from .tables import documents, held_out


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, rule failures and the verdict of each document."""
    return host_rules.judge(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    plan = source_mixing.planned_copies(documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads the records back."""
    path = run_folder(spark, "web-archive")
    warc.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, f"{warc.RECORD_ID}(-?[0-9]+)", 1).try_cast("long")
    return warc.read_records(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    model = language_kernel.fit(docs.where(~held_out(F.col("doc_id"))))
    return language_kernel.predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str, least_score: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = passage_attention.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return passage_attention.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least_score).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word phrases of benchmark items."""
    found = phrase_index.contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus."""
    return line_dedup.dedup(documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document's shingle set and the group of near copies it belongs to."""
    return shingle_join.near_duplicates(documents(spark, data_dir))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like the good documents than like the rest."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return cross_entropy.score(documents(spark, data_dir), good)


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn by how much they read like the benchmark texts."""
    return target_resampling.ranked(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut each document, and how usual
    its links between their tokens are in the corpus.  The tokenizers' folder defaults to
    the one that ``TOKENIZER_DIR`` names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    cut = token_alignment.aligned(documents(spark, data_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    narrow = cut.withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.with_link_counts(narrow, token_alignment.piece_count(f"{folder}/piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without the page around it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return page_text.extracted(pages).withColumn("n_chars", F.length("text").cast("long"))
