"""Small helpers for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def text_chunks(batch: pa.RecordBatch, column: str, most_bytes: int = CHUNK_BYTES, most_rows: int = 65_000) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``most_bytes`` of text, so that memory follows the longest text and not the batch."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = int(ends[start - 1]) if start else 0
        stop = int(np.searchsorted(ends, before + most_bytes, "right"))
        stop = min(max(stop, start + 1), start + most_rows)
        yield batch.slice(start, stop - start)
        start = stop


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per count, cut from the bytes of ``values`` in order."""
    ends = np.concatenate(([0], np.cumsum(counts, dtype=np.int64))) * values.dtype.itemsize
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(pa.binary())
