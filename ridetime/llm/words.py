"""Words of UTF-8 texts in Arrow batches: runs of characters other than space, tab, newline,
vertical tab, form feed and carriage return (``bytes.split`` cuts at exactly these six)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: The same definition of a word as a regular expression for Spark SQL.
WORD = r"[^\x20\x09-\x0D]+"


def texts(column: pa.Array) -> Iterator[bytes]:
    """Each row's UTF-8 bytes; a null row gives an empty text. One row at a time is copied."""
    for value in column.cast(pa.binary() if column.type == pa.string() else pa.large_binary()):
        yield value.as_py() or b""


def blocks(rows: Iterator[bytes], most_bytes: int = 4_000_000) -> Iterator[list[bytes]]:
    """Consecutive rows together until they exceed ``most_bytes``; a longer row comes in a block of its own."""
    block, size = [], 0
    for row in rows:
        if block and size + len(row) > most_bytes:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row)
    if block:
        yield block
