"""Scoring documents by cross-entropy difference between two language models.

A target and a background model, both of word pairs, are counted over the whole corpus
and share one vocabulary.  A document's score is its mean loss per word under the
target model minus that under the background model: the lower, the more it reads like
the target texts.  Each document's own words are taken out of the counts before it is
scored, so texts of the target set have no advantage.

All words and pairs count, however rare.  As such models outgrow any one machine, the
documents are dealt into blocks, and each block gets the counts of its own words and pairs
only, summed over the corpus.  Keys are sent sorted and packed; the counts come back in the
order of the block's keys, which need not be sent again.

Defined results: texts without words have null losses; with an empty target set both
models lack data in the same way and scores only reflect the background.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import mix, word_hashes
from .packing import pack, pack_sorted, unpack, unpack_sorted
from .tables import small_or_shuffled, stored

#: Bytes of text in a block of documents, on average.
BLOCK_BYTES = 8 << 20
#: Weight of the single-word estimate in the pair estimate, in words.
BACKOFF = 4.0
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words (even) and of the pairs (odd)."""
    return words & ~np.uint64(1), mix(words[:-1] * _PAIR + words[1:]) | np.uint64(1)


def _block_keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of a block's texts in rising order, the place of every occurrence
    among them, and how many occurrences each text has."""
    found = [np.concatenate(_keys(word_hashes(text.as_py()))) for text in texts]
    every, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True)
    return every, place, np.array([len(f) for f in found], np.int64)


def _block_counts(docs: DataFrame, blocks: int) -> DataFrame:
    """Per ``block`` of ``docs`` and ``slice`` of all keys, packed: how often the target texts
    (``target``) and the others (``background``) of the whole corpus have each of the block's
    keys, in their order.  ``sums`` are the distinct words of the slice and how many words both
    corpora have of it."""

    def count(table: pa.Table) -> pa.Table:
        every, place, sizes = _block_keys(table.column("text"))
        wanted = np.repeat(table.column("is_target").to_numpy().astype(bool), sizes)
        cuts = np.searchsorted((every >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), np.arange(1, blocks, dtype=np.uint64))
        column = lambda x, how: pa.array([how(p) for p in np.split(x, cuts)], pa.binary())
        times = [np.bincount(place[w], minlength=len(every)).astype(np.int64) for w in (wanted, ~wanted)]
        return pa.table([pa.array(range(blocks), pa.int32()), pa.array([table.column("block")[0].as_py()] * blocks, pa.int32()),
                         column(every, pack_sorted), *(column(t, pack) for t in times)], ["slice", "block", "keys", "target", "background"])

    def add(table: pa.Table) -> pa.Table:
        keys = [unpack_sorted(x.as_py(), np.uint64) for x in table.column("keys")]
        every, place = np.unique(np.concatenate(keys), return_inverse=True)
        cuts, single = np.cumsum([len(k) for k in keys])[:-1], every & np.uint64(1) == 0
        columns, sums = [], [int(single.sum())]
        for name in ("target", "background"):
            times = np.concatenate([unpack(x.as_py(), np.int64) for x in table.column(name)])
            total = np.bincount(place, times, len(every)).astype(np.int64)
            columns.append(pa.array([pack(p) for p in np.split(total[place], cuts)], pa.binary()))
            sums.append(int(total[single].sum()))
        return pa.table([table.column("block"), table.column("slice"), *columns, pa.array([sums] * len(keys), pa.list_(pa.int64()))],
                        ["block", "slice", "target", "background", "sums"])

    counted = docs.groupBy("block").applyInArrow(count, "slice int, block int, keys binary, target binary, background binary")
    return counted.groupBy("slice").applyInArrow(add, "block int, slice int, target binary, background binary, sums array<long>")


class PairModels:
    """Counts of words and pairs (``keys``, in rising order) in both corpora, for the documents
    of one block."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, vocabulary: int):
        self.keys, self.counts, self.totals, self.vocabulary = keys, counts, totals, vocabulary

    def _seen(self, keys: np.ndarray, own: int) -> np.ndarray:
        """Counts (rows: target, background) of ``keys`` without this document's share."""
        if not len(self.keys) or not len(keys):
            return np.zeros((2, len(keys)))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = np.where(self.keys[at] == keys, self.counts[at].T, 0).astype(float)
        _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
        found[own] = np.maximum(found[own] - times[place], 0)
        return found

    def losses(self, words: np.ndarray, is_target: bool) -> np.ndarray | None:
        """Mean loss per word under the target and the background model."""
        if not len(words):
            return None
        own = 0 if is_target else 1
        totals = self.totals.copy()
        totals[own] = max(totals[own] - len(words), 0)
        singles, doubles = _keys(words)
        alone = self._seen(singles, own)
        single = (alone + 1) / (totals + self.vocabulary + 1)[:, None]
        pairs = self._seen(doubles, own)
        chance = single.copy()
        chance[:, 1:] = (pairs + BACKOFF * single[:, 1:]) / (np.maximum(alone[:, :-1], pairs) + BACKOFF)
        return -np.log(chance).mean(axis=1)


def score(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and ``difference``.

    ``target_ids`` lists the ``doc_id`` of the documents that the target model learns."""
    marks = small_or_shuffled(stored(target_ids.select("doc_id").distinct(), "target-documents")).withColumn("_target", F.lit(True))
    marked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(marks, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("_target", F.lit(False)).alias("is_target"))
    size = marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = marked.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("target_loss", T.DoubleType()), T.StructField("background_loss", T.DoubleType())])

    def apply(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("slice")
        counts = np.stack([np.concatenate([unpack(x.as_py(), np.int64) for x in known.column(c)]) for c in ("target", "background")], 1)
        vocabulary, *totals = np.sum(known.column("sums").to_pylist(), axis=0)
        models = PairModels(_block_keys(texts.column("text"))[0], counts, np.array(totals, float), vocabulary)
        sizes, found = [], []
        for text, wanted in zip(texts.column("text"), texts.column("is_target").to_pylist()):
            words = word_hashes(text.as_py())
            sizes.append(len(words))
            loss = models.losses(words, wanted)
            found.append((None, None) if loss is None else (float(loss[0]), float(loss[1])))
        return pa.table([texts.column("doc_id"), pa.array(sizes, pa.int64())] + [pa.array([x[i] for x in found], pa.float64()) for i in (0, 1)],
                        schema.fieldNames())

    # Both uses of the dealt texts are in one plan, so that they are sent only once.
    scored = dealt.groupBy("block").cogroup(_block_counts(dealt, blocks).groupBy("block")).applyInArrow(apply, schema)
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
