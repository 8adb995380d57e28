"""Arrow batches cut into blocks of bounded text, so that one Python task never turns more
than a few megabytes of text (or a single longer text) into Python values at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows in their order, in blocks whose ``column`` holds about ``most_bytes`` at
    most; a longer text is a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
