"""Number arrays and texts as short byte strings, for tables that are shuffled.

The bytes of all numbers are grouped by their place before they are compressed, so small
numbers and small steps take little more room than they need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .blocks import text_blocks


def squeeze(data: bytes) -> bytes:
    """Compressed ``data``, with its size in front."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """``values`` (whole numbers) in their order."""
    if not len(values):
        return b""
    return squeeze(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    if not data:
        return np.zeros(0, kind)
    places = np.frombuffer(unsqueeze(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Unsigned ``values`` in rising order, kept as steps."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpack(data, kind), dtype=kind)


def squeezed(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (bytes, never null), each text compressed by itself, for texts that
    are sent to every document they are compared with."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([squeeze(t.as_py()) for t in block.column("text")], pa.binary())], ["doc_id", "text"])

    narrow = texts.select("doc_id", "text")
    return narrow.mapInArrow(apply, narrow.schema)
