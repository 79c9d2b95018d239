"""Utilities for converting vectors between Arrow and NumPy and processing them in chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matrix products are computed in chunks of roughly this many values.
MAX_CHUNK_VALUES = 1 << 21


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(dtype, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array containing the raw bytes of each row."""
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1] * matrix.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())],
    )


def from_binary_array(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert the output of ``to_binary_array`` back to a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        len(rows), -1
    )


def replace_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    """Return a record batch with the given columns replaced."""
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.column_names}
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sum_by_row(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group ``values`` by ``row_ids`` and return the unique ids and the sum for each."""
    unique_ids, inverse = np.unique(row_ids, return_inverse=True)
    num_cols = values.shape[1]
    sums = np.bincount(
        (inverse[:, None] * num_cols + np.arange(num_cols)).ravel(),
        values.ravel(),
        len(unique_ids) * num_cols,
    )
    return unique_ids, sums.reshape(-1, num_cols).astype(values.dtype, copy=False)


def ceil_div(dividend: np.ndarray | int, divisor: int) -> np.ndarray | int:
    """Divide ``dividend`` by ``divisor``, rounding up."""
    return -(-dividend // divisor)


def iter_row_chunks(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices that limit a temporary matrix with ``num_cols`` columns to about ``MAX_CHUNK_VALUES`` values."""
    chunk_size = max(1, MAX_CHUNK_VALUES // max(num_cols, 1))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def map_rows(
    func: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Apply a row-wise ``func`` in double precision, in chunks to limit the memory used by intermediate results."""
    result = np.empty((len(matrix), func(matrix[:1].astype(float)).shape[1]))
    for chunk in iter_row_chunks(len(matrix), 16 * matrix.shape[1]):
        result[chunk] = func(matrix[chunk].astype(float))
    return result


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffered, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffered, batch[:remaining]])
            buffered, remaining, batch = [], batch_size, batch[remaining:]
        buffered = [*buffered, batch]
        remaining = remaining - len(batch)
    if remaining < batch_size:
        yield pa.Table.from_batches(buffered)


def iter_key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with the same integer ``key``, even across batch boundaries."""
    segments = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch[key].to_numpy())) + 1), len(batch)]
        )
    )
    return (
        pa.Table.from_batches(group)
        for _, group in groupby(segments, lambda segment: segment[key][0])
    )
