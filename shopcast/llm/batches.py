"""Bounded slices of the Arrow batches that reach Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_ROWS = 500


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``rows``, so only few texts are Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
