"""How two tokenizers cut the same texts.

Each text is encoded by a byte-level BPE and by a sentence-piece model.  The byte offsets at
which tokens of both end cut the two token lists into groups that cover the same bytes;
tokens whose bytes overlap are linked.  Corpus-wide counts of linked token pairs then tell
which piece usually stands for which token, for moving embeddings or scores from one
vocabulary to the other.

The offsets are found by galloping: every end in the shorter list starts from its expected
place in the longer one, doubles its stride until it has passed its value, and halves the
bracket.  The place found is the rank of that end, so the ranks of a token's own two ends
bound the range of tokens that it overlaps.  Texts of a block lie end to end, as both
tokenizers cover each of them exactly, and are searched together.

Defined results: a null or empty text has no tokens, and neither has one that a tokenizer
does not give back byte for byte (one with the character U+2581, for instance); repeated rows
are separate documents and count separately; an empty table gives an empty result; other
columns of the input are not read, whatever their names.  Long texts are encoded whole, one
at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import text_blocks
from .tables import BROADCAST_ROWS, stored


def _byte_signs() -> dict[str, int]:
    """The signs by which byte-level BPE vocabularies write the 256 bytes: printable ones
    as they are, the others as the characters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: How byte-level BPE vocabularies of this kind split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenizerPair:
    """A byte-level BPE (JSON) and a sentence-piece model, loaded from their files' contents.

    The BPE's vocabulary must number its tokens in the order of their merges, as ids then
    serve as ranks for a faster encoder; special tokens are left out of it, so that their
    strings are ordinary text.
    """

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        bpe, signs = json.loads(byte_bpe), _byte_signs()
        special = {t["content"] for t in bpe["added_tokens"]}
        ids = {t: i for t, i in bpe["model"]["vocab"].items() if t not in special}
        merged = [ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in bpe["model"]["merges"]]
        if merged != sorted(set(merged)) or bpe["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE whose ids follow its merges")
        ranks = {bytes(signs[c] for c in t): i for t, i in ids.items()}
        self.byte_bpe = Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        self.a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a[i] = token
        self.b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode("utf-8")
                  for i, p in enumerate(map(self.pieces.id_to_piece, range(len(self.pieces))))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64) for side in (self.a, self.b))
        # Every id as text with the sign that follows it: "," inside a group, "|" and ";" at its ends.
        self.signed = [f"{i}{sign}" for side, end in ((self.a, "|"), (self.b, ";")) for sign in (",", end) for i in range(len(side))]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Both token lists of each text; two empty ones where they miss its bytes."""
        out = []
        for text, b in zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1)):
            data = f" {text}".encode("utf-8") if text else b""
            a = self.byte_bpe.encode_ordinary(f" {text}") if b else []
            whole = data and b"".join(map(self.a.__getitem__, a)) == data == b"".join(map(self.b.__getitem__, b))
            out.append((a, b) if whole else ([], []))
        return out


def piece_count(piece_model_path: str) -> int:
    """Entries of a sentence-piece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    return len(SentencePieceProcessor(model_file=piece_model_path))


def gallop(values: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each of ``values``, the first place in the rising ``ends`` that holds no less, searched
    from ``guess`` on; the last end must be no less than any value."""
    low, high = guess.copy(), guess.copy()
    step, going = 1, np.flatnonzero(ends[high] < values)
    while len(going):  # Too low: up, and what was passed is the lower bound.
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, len(ends) - 1)
        step, going = 2 * step, going[ends[high[going]] < values[going]]
    step, going = 1, np.flatnonzero((low == guess) & (low > 0))
    while len(going := going[(low[going] > 0) & (ends[low[going] - 1] >= values[going])]):
        high[going] = low[going] - 1
        low[going] = np.maximum(low[going] - step, 0)
        step *= 2
    while len(going := np.flatnonzero(low < high)):
        middle = (low[going] + high[going]) // 2
        below = ends[middle] < values[going]
        low[going] = np.where(below, middle + 1, low[going])
        high[going] = np.where(below, high[going], middle)
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the common ends in both lists, and the places of all overlapping pairs.
    ``a_ends`` must be the shorter list; both end on the same value."""
    rank = gallop(a_ends, b_ends, guess)
    common = b_ends[rank] == a_ends
    first = np.concatenate([[0], (rank + common)[:-1]])
    many = rank - first + 1
    pair_a = np.repeat(np.arange(len(a_ends)), many)
    pair_b = np.arange(len(pair_a)) - np.repeat(np.cumsum(many) - many - first, many)
    return np.flatnonzero(common), rank[common], pair_a, pair_b


def _align(tokens: list[tuple[list[int], list[int]]], pair: TokenizerPair) -> dict[str, pa.Array]:
    """Counts, groups and linked pairs of each text of a block."""
    n_a, n_b = (np.array([len(t[side]) for t in tokens], np.int64) for side in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(t[side] for t in tokens), np.int64) for side in (0, 1))
    a_stops, b_stops = np.cumsum(n_a), np.cumsum(n_b)
    a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    if not len(a):
        a_cut = b_cut = link_a = link_b = np.zeros(0, np.int64)
    else:
        # Within a text, tokens of both lists advance at about the same pace.
        def guess(n, stops, m, others):
            own = np.arange(stops[-1]) - np.repeat(stops - n, n)
            return np.repeat(others - m, n) + own * np.repeat(m, n) // np.repeat(n, n)

        if len(a) <= len(b):
            a_cut, b_cut, link_a, link_b = overlaps(a_ends, b_ends, guess(n_a, a_stops, n_b, b_stops))
        else:
            b_cut, a_cut, link_b, link_a = overlaps(b_ends, a_ends, guess(n_b, b_stops, n_a, a_stops))
    # All ids in one line, group after group: a token stands behind all tokens of its own
    # list before it and those of the other list up to its group.
    a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_last[a_cut] = b_last[b_cut] = 1
    line = np.empty(len(a) + len(b), np.int64)
    line[np.arange(len(a)) + np.concatenate([[0], b_cut + 1])[np.cumsum(a_last) - a_last]] = a + a_last * len(pair.a)
    line[np.arange(len(b)) + (a_cut + 1)[np.cumsum(b_last) - b_last]] = 2 * len(pair.a) + b + b_last * len(pair.b)
    stops = (a_stops + b_stops).tolist()
    groups = ["".join(map(pair.signed.__getitem__, line[start:stop].tolist()))[:-1] for start, stop in zip([0] + stops, stops)]
    a_owner = np.repeat(np.arange(len(tokens)), n_a)
    owner = a_owner[link_a]
    kinds = len(pair.a) * len(pair.b)
    linked, times = np.unique(owner * kinds + a[link_a] * len(pair.b) + b[link_b], return_counts=True)
    lists = pa.array(np.concatenate([[0], np.cumsum(np.bincount(linked // kinds, minlength=len(tokens)))]).astype(np.int32))
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b),
        "n_groups": pa.array(np.bincount(a_owner[a_cut], minlength=len(tokens)).astype(np.int64)),
        "n_links": pa.array(np.bincount(owner, minlength=len(tokens)).astype(np.int64)),
        "groups": pa.array(groups, pa.string()),
        "pairs": pa.ListArray.from_arrays(lists, pa.array(linked % kinds)),
        "times": pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32))),
    }


def aligned(docs: DataFrame, byte_bpe_path: str, piece_model_path: str) -> DataFrame:
    """``doc_id``, token counts, groups and links of every document.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` numbers the
    distinct linked id pairs (first id times the size of the second vocabulary, plus second
    id) and ``times`` says how often each is linked.  The tokenizer files are read here and
    sent to the executors, which need no copy of them.
    """
    contents = []
    for path in (byte_bpe_path, piece_model_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(contents)
    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")] + [
        T.StructField("groups", T.StringType()), T.StructField("pairs", T.ArrayType(T.LongType())),
        T.StructField("times", T.ArrayType(T.IntegerType()))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*files.value)
        for block in text_blocks(batches, "text", 1 << 20):
            columns = _align(pair.encode(block.column("text").to_pylist()), pair)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns.values()], ["doc_id", *columns])

    return docs.select("doc_id", "text").mapInArrow(apply, schema)


def pair_counts(alignments: DataFrame, second_size: int) -> DataFrame:
    """``pair``, ``n`` (documents that link it) and ``best`` (whether no pair with the same
    first id has more).  An id has at most one row per entry of the other vocabulary."""
    counts = alignments.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    same_first = Window.partitionBy(F.floor(F.col("pair") / second_size))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_first))


def with_link_counts(alignments: DataFrame, second_size: int, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``alignments`` (any columns beside ``pairs`` and ``times``) with ``n_best``, the links whose
    pair is the commonest of its first id, and ``count_sum``, the counts of all links.

    Pair counts are sent to every task if they have ``broadcast_rows`` at most.  Of a larger
    table, the commonest pairs are sent, and only links of rarer pairs are shuffled.
    """
    rows = stored(alignments.withColumn("_row", F.monotonically_increasing_id()), "token-alignments")
    counts = stored(pair_counts(rows, second_size), "token-pair-counts")
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    if counts.count() <= broadcast_rows:
        known = links.join(F.broadcast(counts), "pair")
    else:
        common = stored(counts.orderBy(F.desc("n"), "pair").limit(broadcast_rows), "common-token-pairs")
        rare = links.join(F.broadcast(common), "pair", "left_anti").join(counts, "pair")
        known = links.join(F.broadcast(common), "pair").unionByName(rare)
    sums = known.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    kept = [c for c in rows.columns if c not in ("_row", "pairs", "times")]
    return rows.drop("pairs", "times").join(sums, "_row", "left").select(
        *kept, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))
