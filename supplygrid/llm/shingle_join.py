"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Two documents link when they share at least 75% of all five-word shingles that either
has.  Equal sets are one class from the start.  A class is filed under the few shingles
of which any partner must share one (a quarter of its set, the corpus' most common
shingles last) and in tiles by size, since linked sets differ little in size.  Within a
tile, hashed bitmap signatures of about one bit a shingle bound the overlap from above by
their differing bits; pairs that pass are intersected exactly, as sorted arrays.

First every class meets the leader of each of its shingles, which joins most groups of
copies into one component each.  Only classes of different components are then paired,
so a large group never expands into all its pairs, and no link between components is lost.

Defined results: texts without words have an empty set and link with nothing; texts of
fewer than five words count as one shingle; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import components
from .hashing import windows, word_hashes
from .packing import squeezed, unsqueeze
from .repeats import level, marked, repeated_phrases
from .tables import small_or_shuffled, stored

SHINGLE_WORDS = 5
LEAST_BITS = 1024
_DOCS_AT_ONCE = 2000


def shingle_set(text: bytes | None) -> np.ndarray:
    return np.unique(windows(word_hashes(text), SHINGLE_WORDS))


def _signature(found: np.ndarray) -> np.ndarray:
    """Parity of the shingles hashed to each bit: every bit in which two signatures
    differ proves a shingle that only one of the sets has."""
    bits = max(LEAST_BITS, 1 << (len(found) - 1).bit_length())
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _most_shared(a: bytes, b: bytes, total: int) -> float:
    """Upper bound of the overlap of two sets with ``total`` shingles together."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):  # halving the bits of a signature adds up its halves
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return (total - int(np.bitwise_count(x ^ y).sum())) / 2


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
            yield batch.slice(at, _DOCS_AT_ONCE)


def _binary_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def describe(docs: DataFrame) -> DataFrame:
    """Size, digest and signature of each document's set."""
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.ArrayType(T.LongType())), T.StructField("signature", T.BinaryType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sets = [shingle_set(t.as_py()) for t in part.column("text")]
            rows = [{"n_shingles": len(s), "signature": _signature(s),
                     "digest": [int(np.bitwise_xor.reduce(s).view(np.int64)), int(np.add.reduce(s * (s | np.uint64(1))).view(np.int64))]}
                    if len(s) else {"n_shingles": 0, "signature": None, "digest": None} for s in sets]
            columns = [part.column("doc_id")] + [pa.array([r[f.name] for r in rows], t) for f, t in zip(
                schema.fields[1:], (pa.int64(), pa.list_(pa.int64()), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return _binary_text(docs).mapInArrow(apply, schema)


def _filed(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``n``, ``rest`` for the shingles under which each document is
    filed: the first quarter of its set, and one more, by how common they are.  ``rest``
    counts the set's shingles from this one on.  Shingles that no other document has are
    left out, as nothing can be found under them."""
    schema = T.StructType([T.StructField("key", T.LongType()), docs.schema["doc_id"], T.StructField("n", T.LongType()),
                           T.StructField("rest", T.LongType())])
    # Which shingles come last only decides how much there is to compare, not what is found.
    known = docs.sparkSession.sparkContext.broadcast(repeated_phrases(_binary_text(docs), shingle_set))

    def prefix(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks, levels = known.value
        order = np.argsort(level(levels, found), kind="stable")
        first = found[order[: len(found) - -(-3 * len(found) // 4) + 1]]
        places = np.flatnonzero(marked(marks, first))
        return first[places], places

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sets = [shingle_set(t.as_py()) for t in part.column("text")]
            keys, before = zip(*map(prefix, sets))
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            sizes = np.array([len(s) for s in sets], np.int64)[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), part.column("doc_id").take(pa.array(owner)),
                 pa.array(sizes), pa.array(sizes - np.concatenate(before))], schema.fieldNames())

    return _binary_text(docs).mapInArrow(apply, schema)


def _compatible(a: str, b: str):
    return 4 * F.least(a, b) >= 3 * F.greatest(a, b)


def _linked(pairs: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that really link: signatures first, then exact sets."""
    side = lambda c: described.select(F.col("doc_id").alias(c), F.col("signature").alias(f"s{c}"), F.col("n_shingles").alias(f"n{c}"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = zip(*(batch.column(c).to_pylist() for c in ("sa", "sb", "na", "nb")))
            keep = [7 * _most_shared(x, y, n + m) >= 3 * (n + m) for x, y, n, m in sizes]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb", "na", "nb").mapInArrow(
        close, pairs.select("a", "b").schema), "likely-pairs")
    needed = small_or_shuffled(stored(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct(), "paired-documents"))
    texts = squeezed(_binary_text(docs.join(needed, "doc_id", "left_semi")))
    both = likely.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("tb")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("ta")), "a")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for ta, tb in zip(batch.column("ta"), batch.column("tb")):
                if (text := ta.as_py()) != last:
                    last, known = text, shingle_set(unsqueeze(text))
                other = shingle_set(unsqueeze(tb.as_py()))
                shared = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * shared >= 75 * (len(known) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(both.select("a", "b", "ta", "tb").mapInArrow(apply, likely.schema), "linked-pairs")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` reachable
    over links) of every document."""
    described = stored(describe(docs), "shingle-sets")
    classes = described.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = stored(described.join(classes, ["digest", "n_shingles"]).where("doc_id <> first").select("doc_id", "first"), "equal-sets")
    unique = docs.join(small_or_shuffled(copies.select("doc_id")), "doc_id", "left_anti")

    filed = stored(_filed(unique), "filed-shingles")
    leaders = stored(filed.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.min_by("n", "doc_id").alias("leader_n"), F.max("doc_id").alias("last"))
        .where("leader <> last").drop("last"), "shingle-leaders")
    shared = stored(filed.join(small_or_shuffled(leaders), "key"), "shared-shingles")
    stars = shared.where((F.col("doc_id") != F.col("leader")) & _compatible("n", "leader_n")).select(
        F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _linked(stars, unique, described)
    joined = components(links)

    # What is left are pairs of classes from different components that share a tile.
    member = shared.select("key", "doc_id", "n", "rest").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    mixed = member.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
    member = stored(member.join(mixed, "key").withColumn("band", F.floor(F.log(F.col("n")) / F.log(F.lit(4 / 3)) + 1e-9)), "shingle-tiles")
    small = member.select("key", F.col("band").alias("tile"), F.col("doc_id").alias("a"), F.col("n").alias("na"), F.col("rest").alias("ra"), F.col("component").alias("ca"))
    large = member.select("key", F.explode(F.array(F.col("band") - 1, "band")).alias("tile"), F.col("doc_id").alias("b"),
                          F.col("n").alias("nb"), F.col("rest").alias("rb"), F.col("component").alias("cb"))
    ordered = (F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("a") < F.col("b")))
    # All that two sets share lies behind the first shingle they share, so that one leaves room for it.
    room = 7 * F.least("ra", "rb") >= 3 * (F.col("na") + F.col("nb"))
    pairs = small.join(large, ["key", "tile"]).where((F.col("ca") != F.col("cb")) & ordered & _compatible("na", "nb") & room).select("a", "b").distinct()
    links = links.union(_linked(pairs, unique, described)).union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    return described.select("doc_id", "n_shingles").join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each component."""
    gone = stored(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(small_or_shuffled(gone), "doc_id", "left_anti").select(*docs.columns)
