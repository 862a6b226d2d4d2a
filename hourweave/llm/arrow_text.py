"""Text columns of Arrow batches as bytes, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a slice may hold; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold at most ``limit`` bytes together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        first = total = 0
        for row, size in enumerate(sizes):
            if total + size > limit and row > first:
                yield batch.slice(first, row - first)
                first, total = row, 0
            total += size
        if first < batch.num_rows:
            yield batch.slice(first)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null reads as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()
