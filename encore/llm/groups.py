"""Arrow batches of a task, regrouped: whole groups of sorted rows, and slices of bounded text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tables of 64-bit integers, one row per column, in which no value of the first column is cut off.

    The batches' rows must be sorted by their first column. Only the last group of a batch is kept back.
    """
    kept: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])
        start = int(np.searchsorted(table[0], table[0][-1]))
        if start or kept and kept[-1][0, -1] != table[0, 0]:
            yield np.concatenate([*kept, table[:, :start]], axis=1)
            kept = []
        kept.append(table[:, start:])
    if kept:
        yield np.concatenate(kept, axis=1)


def text_slices(batch: pa.RecordBatch, column: int, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts have at most ``most`` bytes, or a single row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield batch.slice(start, end - start)
        start = end
