"""Which phrases stand in more than one text, so that jobs need not write out the others.

Most phrases of a corpus occur once.  One pass over the texts gathers the leading half of
every phrase's hash, sorted and packed, and leaves two tables of fixed size: a bit for the
hashes that occur again, and how common the hashes of each range are.  In a very large
corpus the bits rule out fewer phrases, which costs time and room but loses none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .blocks import text_blocks
from .packing import pack_sorted, unpack_sorted

#: Bits of the table of repeated phrases, and of the number of ranges that are counted.
MARK_BITS, RANGE_BITS = 28, 22
#: Bits of the number of slices in which the tables are made.
SLICE_BITS = 9
_BLOCK_BYTES = 32 << 20


def repeated_phrases(texts: DataFrame, phrases: Callable[[bytes | None], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The packed marks of repeated phrases and the level (a logarithm) of each range of
    hashes.  ``phrases`` gives the distinct phrase hashes of a value of ``text``."""
    slices = 1 << SLICE_BITS

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", _BLOCK_BYTES):
            found = [(phrases(text.as_py()) >> np.uint64(32)).astype(np.uint32) for text in block.column("text")]
            every = np.sort(np.concatenate(found))
            parts = np.split(every, np.searchsorted(every, np.arange(1, slices, dtype=np.uint64) << np.uint64(32 - SLICE_BITS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(slices), pa.int32()), pa.array([pack_sorted(p) for p in parts], pa.binary())], ["slice", "found"])

    def merge(table: pa.Table) -> pa.Table:
        every = np.sort(np.concatenate([unpack_sorted(p.as_py(), np.uint32) for p in table.column("found")]))
        bits = np.zeros((1 << MARK_BITS) // slices, bool)
        bits[(every[1:][every[1:] == every[:-1]] >> np.uint32(32 - MARK_BITS)) % len(bits)] = True
        ranges = (1 << RANGE_BITS) // slices
        counts = np.bincount((every >> np.uint32(32 - RANGE_BITS)) % ranges, minlength=ranges)
        levels = (4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
        return pa.table({"slice": table.column("slice")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                         "levels": pa.array([levels.tobytes()], pa.binary())})

    marks = np.zeros((slices, (1 << MARK_BITS) // slices // 8), np.uint8)
    levels = np.zeros((slices, (1 << RANGE_BITS) // slices), np.uint8)
    gathered = texts.select("text").mapInArrow(gather, "slice int, found binary")
    for row in gathered.groupBy("slice").applyInArrow(merge, "slice int, bits binary, levels binary").collect():
        marks[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
        levels[row["slice"]] = np.frombuffer(row["levels"], np.uint8)
    return marks.ravel(), levels.ravel()


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each phrase may stand in more than one text."""
    at = hashes >> np.uint64(64 - MARK_BITS)
    return (marks[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1


def level(levels: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How common the range of each phrase is."""
    return levels[hashes >> np.uint64(64 - RANGE_BITS)]
