"""Whole-column access to Arrow text arrays inside tasks.

A column of texts reaches a task as one byte buffer with offsets.  The
operators work on that buffer with array arithmetic, a few megabytes at a
time, so a batch of long texts never needs several times its own size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes worked on at once; a single longer text is still taken whole.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, memoryview]]:
    """Cut ``texts`` into runs of whole rows of about ``limit`` bytes.

    Yields the first row of the run, the byte offsets of its rows (one more
    than rows, starting at 0) and their UTF-8 bytes.  Null counts as empty.  Binary values are taken as they are.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end
