"""The words of many texts as arrays, for operators that work on all texts of a batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of items into stretches whose sizes sum to ``limit`` at most, or that hold one item."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        end = max(int(np.searchsorted(ends, limit + (ends[start - 1] if start else 0), "right")), start + 1)
        yield start, end
        start = end


def text_bytes(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, end to end, and where each text's words begin and end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words, bounds = lists.values.slice(lists.offsets[0].as_py(), lists.offsets[-1].as_py() - lists.offsets[0].as_py()), lists.offsets.to_numpy()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    return words.filter(pa.array(filled)), np.r_[0, np.cumsum(filled)][bounds - bounds[0]]


def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``first`` to before ``last``, and which range each is from."""
    sizes = np.maximum(last - first, 0)
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) + (first - np.cumsum(sizes) + sizes)[which], which
