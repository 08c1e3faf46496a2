"""Helpers for Arrow UDFs that process text in slices of about one megabyte.

Spark sizes Arrow batches for transfer, but processing text takes many times its size in memory.
Batches are therefore processed in slices, so a task's memory use depends only on the longest text.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def sanitize_utf8(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds ``limit`` by at most one row."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    split_points = np.flatnonzero(np.diff(starts // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*split_points.tolist(), len(sizes)]))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def apply_batch_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column
) -> Column:
    """Apply ``func`` to Arrow arrays of text, cleaned by `sanitize_utf8`, and any extra columns."""
    arrow_dtype = arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*[column[rows] for column in columns])
            for rows in text_slices(columns[0])
        ]
        return pa.chunked_array(
            [c.cast(arrow_dtype) for c in chunks], arrow_dtype
        ).combine_chunks()

    return F.arrow_udf(process_batch, return_type)(sanitize_utf8(text), *extra_columns)


def apply_row_udf(
    func: Callable[..., object], return_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Like `apply_batch_udf`, but ``func`` takes and returns Python values for a single row."""
    arrow_dtype = arrow_type(return_type)

    def process_slice(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_dtype
        )

    return apply_batch_udf(process_slice, return_type, text, *extra_columns)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the half-open ranges and each value's range index."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
        range_indices,
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at ``offsets``; return the distinct strings and each segment's index in them."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    encoded = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
