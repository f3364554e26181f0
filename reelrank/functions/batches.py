"""Conversions between Arrow batches and NumPy matrices inside Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

_EDGES_PER_TILE = 1024


def split_batch(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty slices of at most ``max_rows`` rows."""
    return (batch.slice(start, max_rows) for start in range(0, len(batch), max_rows))


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def flatten_lists(lists: pa.Array) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_matrix(lists: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Stack equal-length lists into a matrix."""
    return (
        flatten_lists(lists)
        .astype(dtype, copy=False)
        .reshape(len(lists), -1 if len(lists) else 0)
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | None = None
) -> pa.Array:
    """Build an Arrow list array from matrix rows, or from flat values split by ``lengths``."""
    if lengths is None:
        values, lengths = values.ravel(), np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def to_blobs(lists: pa.Array, dtype: type) -> pa.Array:
    """Serialize each numeric list to raw bytes, treating null lists as empty."""
    values = flatten_lists(lists).astype(dtype, copy=False)
    offsets = np.r_[0, np.cumsum(list_lengths(lists), dtype=np.int64)] * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def from_blobs(blobs: pa.Array, dtype: type) -> pa.Array:
    """Deserialize the output of ``to_blobs`` into numeric lists."""
    blobs = blobs.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, blobs.offset + len(blobs) + 1)[
        blobs.offset :
    ]
    return to_list_array(
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // itemsize,
    )


def search_sorted_ids(
    ids: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted, non-empty ``ids`` for ``query_ids``, returning indices and a mask of exact matches."""
    indices = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    return indices, ids[indices] == query_ids


def lookup_indices(ids: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
    """Return the indices of ``query_ids`` in the sorted item ``ids``, raising ``ValueError`` if any is missing."""
    indices, found = search_sorted_ids(ids, query_ids)
    if not found.all():
        raise ValueError(f"item_idx {query_ids[~found][0]} is outside the vocabulary.")
    return indices


def scatter_sum(vectors: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Accumulate ``vectors[i]`` into row ``targets[i]`` of a new matrix with ``size`` rows."""
    dim = vectors.shape[1]
    flat_indices = (targets[:, None] * dim + np.arange(dim)).ravel()
    return (
        np.bincount(flat_indices, vectors.ravel(), size * dim)
        .reshape(size, dim)
        .astype(vectors.dtype, copy=False)
    )


def weighted_scatter_sum(
    vectors: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    size: int,
) -> np.ndarray:
    """Accumulate ``weights[i] * vectors[sources[i]]`` into row ``targets[i]`` of a new matrix with ``size`` rows.

    Columns are processed one at a time, so memory use is a scalar per edge rather than a vector.
    """
    sums = np.empty((vectors.shape[1], size), np.result_type(vectors, weights))
    for output_column, column in zip(sums, np.ascontiguousarray(vectors.T)):
        output_column[:] = np.bincount(targets, column.take(sources) * weights, size)
    return np.ascontiguousarray(sums.T)


class EdgeAggregator:
    """A ``weighted_scatter_sum`` with a precomputed edge layout, for reuse across many matrices.

    Targets with the same in-degree are grouped into tiles. Each tile gathers whole rows, which is much faster
    than processing one column at a time. Tiles are small, so memory use is still a scalar per edge, not a vector.
    """

    def __init__(
        self, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, size: int
    ):
        degrees = np.bincount(targets, minlength=size)
        self._places = np.empty(size, np.min_scalar_type(size))
        self._places[np.argsort(degrees, kind="stable")] = np.arange(size)
        edges = np.argsort(self._places[targets], kind="stable")
        self._tiles = []
        offset = np.count_nonzero(degrees == 0)
        for degree, count in zip(
            *(
                array.tolist()
                for array in np.unique(degrees[degrees > 0], return_counts=True)
            )
        ):
            group = edges[: count * degree].reshape(count, degree)
            edges = edges[count * degree :]
            rows_per_tile = max(_EDGES_PER_TILE // degree, 1)
            for row_start, col_start in product(
                range(0, count, rows_per_tile), range(0, degree, _EDGES_PER_TILE)
            ):
                tile = group[
                    row_start : row_start + rows_per_tile,
                    col_start : col_start + _EDGES_PER_TILE,
                ]
                self._tiles.append(
                    (
                        slice(offset + row_start, offset + row_start + len(tile)),
                        sources[tile],
                        weights[tile],
                    )
                )
            offset += count

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        vectors = np.ascontiguousarray(vectors)
        sums = np.zeros((len(self._places), vectors.shape[1]), vectors.dtype)
        for rows, sources, weights in self._tiles:
            sums[rows] += np.einsum(
                "te,tev->tv", weights, vectors.take(sources, axis=0)
            )
        return sums.take(self._places, axis=0)


def to_bytes(tensor: np.ndarray) -> bytes:
    """Serialize a tensor in NumPy's ``.npy`` format, which preserves its shape and dtype."""
    buffer = io.BytesIO()
    np.save(buffer, tensor, allow_pickle=False)
    return buffer.getvalue()


def from_bytes(encoded: bytes) -> np.ndarray:
    return np.load(io.BytesIO(encoded), allow_pickle=False)
