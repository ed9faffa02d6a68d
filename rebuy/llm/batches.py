"""Record batches of bounded size for Python stages that emit large values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

# A batch is handed on once it holds this many rows or about this many bytes.
BATCH_ROWS = 10_000
BATCH_BYTES = 16 << 20


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Groups tuples (in ``schema`` order) into record batches.

    Sizes are estimated from the text, bytes and list values, so a few very
    long rows make a small batch instead of a huge one.
    """
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes, list)))
        if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)
