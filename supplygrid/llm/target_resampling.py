"""Resampling a corpus towards the distribution of target texts.

Every run of one to ``longest`` words is a feature, hashed into a fixed number of buckets.
Bucket counts over the whole corpus and over all target texts give each bucket a gain: the
log of how much likelier it is in the target.  A document's weight is the sum of the gains
of its features; adding Gumbel noise fixed by its id and keeping the highest sums draws
documents without replacement, with odds that follow the weights.

A block of texts is joined with a sign that no word contains, so one pass of one pattern
finds the words of all of them; the offsets at which the texts start tell each word's
document and mask the runs that would cross from one document into the next.

Defined results: null and empty texts have no features and a weight of 0; repeated rows
are scored alike and ranked one after the other; a null ``doc_id`` draws its noise from an
empty id; with no target texts, gains only follow how common a bucket is; an empty corpus
gives an empty result; other columns of the input are not read, whatever their names.  Long
texts are read whole, one at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import text_blocks
from .tables import stored

BUCKETS = 10_000
#: Runs of digits, letters and all bytes of non-ASCII characters, once A-Z are in lower case.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = b"\n"


def hashed_features(texts: list[bytes | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature of a block, and the words of each text."""
    texts = [t or b"" for t in texts]
    starts = np.cumsum([0] + [len(t) + len(_SEPARATOR) for t in texts[:-1]])
    found = [(m[0], m.start()) for m in _WORDS.finditer(_SEPARATOR.join(texts).lower())]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    words, places = zip(*found)
    owner = np.searchsorted(starts, places, side="right") - 1
    sums = [crc32(w) for w in words]
    owners, hashes = [owner], [np.array(sums, np.int64)]
    for run in range(1, longest):
        # A checksum goes on from that of the run one word shorter.
        sums = [crc32(w, crc32(b" ", s)) for w, s in zip(words[run:], sums)]
        inside = owner[run:] == owner[: len(sums)]
        owners.append(owner[: len(sums)][inside])
        hashes.append(np.array(sums, np.int64)[inside])
    return np.concatenate(owners), np.concatenate(hashes) % buckets, np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket.  Each task sums up its own
    rows, so what is shuffled and returned depends on the buckets, not on the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for block in text_blocks(batches, "text"):
            total += np.bincount(hashed_features(block.column("text").to_pylist(), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket int, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    every, wanted, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (every + buckets) / ((s + 1) * (wanted + buckets))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], float)


def weights(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    numbers = ["n_words", "n_features", "weight"]
    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(c, T.LongType()) for c in numbers])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            owner, bucket, n_words = hashed_features(block.column("text").to_pylist(), longest, len(gain))
            columns = [n_words, np.bincount(owner, minlength=len(n_words)), np.bincount(owner, gain[bucket], len(n_words))]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id")] + [pa.array(c.astype(np.int64), pa.int64()) for c in columns], ["doc_id"] + numbers)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(weigh, schema)


def _noise(seed: int):
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    head = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((head + 0.5) / 4294967296.0)))


def ranked(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
           buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``least_words`` or more, the ``percent`` with the highest scores
    are drawn and numbered from 1 (ties by ``doc_id``); ``rank`` is null for the others.
    The order comes from one range-partitioned sort of the narrow rows, whose partitions
    then only need to know how many rows lie before them.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stored(weights(docs, gain, longest).withColumn("score", F.col("weight") + _noise(seed)), "target-weights")
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    placed = stored(scored.orderBy(fit.desc(), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()),
                    "target-order").withColumn("part", part)
    # One row for each partition of the sort.
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.selectExpr("part", "coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")
    rank = F.col("before") + row + 1
    return placed.join(F.broadcast(before), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents with all their columns; takes the settings of ``ranked``.  Rows
    that repeat the id of a drawn document come along with it."""
    drawn = ranked(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(F.col("_drawn")), "left_semi")
