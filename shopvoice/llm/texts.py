"""Helpers for text columns and for processing text as flat byte arrays within tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from shopvoice.functions.expressions import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def utf8_bytes(text: ColumnOrName) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array; the inverse of :func:`flatten_binary_array`. Offsets are in elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_batches(
    texts: pa.Array, batch_bytes: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, bytes and offsets of consecutive batches of about ``batch_bytes``. Texts are never split.

    Memory use per batch is bounded by ``batch_bytes`` or the longest text, regardless of the Arrow batch size.
    """
    if not len(texts):
        return
    data, offsets = flatten_binary_array(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_bytes, "right")) - 1,
        )
        yield slice(start, stop), data[offsets[start] : offsets[stop]], offsets[
            start : stop + 1
        ] - offsets[start]
        start = stop


def ragged_arange(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective mixing function on unsigned 64-bit integers."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
