"""Corpus preparation for language-model training: quality, language, overlap with
benchmarks, near duplicates, web archives and source mixing, as Spark jobs."""
