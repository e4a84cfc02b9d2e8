"""Arrow helpers that work on whole text columns inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte tables for ``translate``. In UTF-8 every byte of a non-ASCII character is 0x80 or
# more, so changing ASCII bytes alone always leaves valid text.
LOWER_ASCII = bytes(range(256)).lower()
CHUNK_BYTES = 4 << 20


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string column holding about ``max_bytes`` of text each (one text at
    least), in order; an Arrow batch of very long texts then needs no more memory than
    one of short texts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def encoded(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null is an empty text."""
    return pc.fill_null(texts, "").cast(pa.binary()).to_pylist()


def list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Consecutive runs of ``values``, ``lengths[i]`` of them in row i."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
