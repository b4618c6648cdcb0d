"""What encoders of texts share: results of known words, and Arrow results made in small slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents and bytes of text that a worker encodes before it hands over the results.
SLICE_ROWS, SLICE_BYTES = 500, 4_000_000


class KnownWords(dict):
    """Encoded words; :meth:`make_room` forgets all of them once they take about ``max_bytes``."""

    def __init__(self, max_bytes: int = 100_000_000):
        super().__init__()
        self.max_bytes, self.size = max_bytes, 0

    def make_room(self) -> None:
        if self.size > self.max_bytes:
            self.clear()
            self.size = 0

    def remember(self, word: str, ids: bytes) -> None:
        self.size += 2 * len(word) + len(ids) + 200  # what Python needs for an entry besides
        self[word] = ids


def small_slices(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into slices with a bounded amount of text (or one document) in column ``text``."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        for end, length in enumerate(lengths):
            if end > start and (end - start == SLICE_ROWS or size + length > SLICE_BYTES):
                yield batch.slice(start, end - start)
                start, size = end, 0
            size += length
        if start < len(lengths):
            yield batch.slice(start)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Lists of 32-bit ids, given as their bytes, without a Python object for each id."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
