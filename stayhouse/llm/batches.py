"""Helpers for splitting a task's input into size-bounded batches and chunks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2**20
ROW_OVERHEAD_BYTES = 256


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most `max_bytes` of `text`. An oversized row gets its own batch.

    Each row counts for an extra `ROW_OVERHEAD_BYTES`, which also caps the number of rows per batch.
    """
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def split_at_boundaries(
    text: str, boundary: re.Pattern, chunk_size: int
) -> Iterator[str]:
    """Yield chunks that end at the first `boundary` match after `chunk_size` characters, dropping the match."""
    start = 0
    while len(text) - start > chunk_size and (
        match := boundary.search(text, start + chunk_size)
    ):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment sizes to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate `arange(start, start + size * step, step)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return (
        np.repeat(starts - offsets[:-1] * step, sizes) + np.arange(offsets[-1]) * step
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
