"""Apply Python functions to a column in Arrow blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Number of text bytes or array elements that a task processes at a time.
BLOCK_SIZE = 1 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def iter_blocks(
    batches: Iterable[Rows], block_size: int = BLOCK_SIZE
) -> Iterator[Rows]:
    """Split arrays into blocks of at most `block_size` bytes or elements.

    An oversized row gets its own block. Record batches are sized by their `text` column.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            _value_lengths(
                batch["text"] if isinstance(batch, pa.RecordBatch) else batch
            )
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + block_size, "right")) - 1,
            )
            yield batch[start:stop]
            start = stop


def map_blocks(
    column: str | Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_size: int = BLOCK_SIZE,
) -> Column:
    """Apply `func` to each block of `column` in an Arrow UDF. Other columns never leave the JVM."""

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_blocks(batches, block_size))

    return F.arrow_udf(apply_to_blocks, return_type)(column)


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast text to binary, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def sanitize_utf8(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `texts`, and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _value_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(values.type):
        return np.full(len(values), values.type.byte_width)
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()
