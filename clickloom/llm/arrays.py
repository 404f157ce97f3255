"""Helpers for converting between Arrow batches and NumPy arrays in bounded chunks within a task.

A binary column is represented by `data`, its concatenated bytes, and `bounds`, an Arrow-style
offsets array containing the start of each value followed by the end of the last one.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard

_ENTRIES_AT_ONCE = 1 << 16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return is_start


def argmax_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum value in each run of equal `group_ids`."""
    starts = np.flatnonzero(run_start_mask(group_ids))
    group_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(group_ids))
    )
    max_indices = np.flatnonzero(values == group_max)
    return max_indices[run_start_mask(group_ids[max_indices])]


def positions_to_mask(size: int, positions: np.ndarray) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[positions] = True
    return mask


def find_true_runs(
    mask: np.ndarray, breaks: Sequence[int] = (0,)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of maximal runs of True, split at `breaks`."""
    is_boundary = np.append(run_start_mask(mask), True)
    is_boundary.put(breaks, True)
    boundaries = np.flatnonzero(is_boundary)
    is_true_run = mask[boundaries[:-1]]
    return boundaries[:-1][is_true_run], boundaries[1:][is_true_run]


def paired_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Compute the dot product of `left[rows[i]]` and `right[at[i]]` for each `i`."""
    products = np.empty(len(rows), left.dtype)
    chunk_size = max(1, _ENTRIES_AT_ONCE // left.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(rows[chunk], 0), right.take(at[chunk], 0)
        )
    return products


def get_binary_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `data` and `bounds` of a string or binary column. Nulls have zero length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = column.type in (pa.large_binary(), pa.large_string())
    _, offsets, data = column.buffers()
    offset_type = np.int64 if is_large_type else np.int32
    offsets = np.frombuffer(offsets, offset_type, len(column) + column.offset + 1)
    bounds = offsets[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data`, split at the element offsets `bounds`."""
    if data.nbytes >= 1 << 31:
        raise ValueError("a batch may hold at most 2 GB in one column")
    offsets = pa.py_buffer(bounds.astype(np.int32) * np.int32(data.itemsize))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), pa.array(values))


def to_object_array(column: pa.Array) -> np.ndarray:
    """Convert a column to a NumPy array of Python objects; much faster than `to_pylist`."""
    return column.to_numpy(zero_copy_only=False)


def iter_chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive values totalling at most `size` bytes.

    A value larger than `size` gets its own range.
    """
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield start, end
        start = end


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch has at most `size` bytes in `column`, or a single row.

    A small per-row overhead is added, which also limits the size of batches of empty values.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        if batch.num_rows == 0:
            continue
        cumulative_sizes = lengths_to_offsets(
            np.diff(get_binary_buffers(batch[column])[1]) + 8
        )
        *full_ranges, (tail_start, _) = iter_chunk_ranges(cumulative_sizes, size)
        for start, end in full_ranges:
            yield batch.slice(start, end - start)
        pending = batch.slice(tail_start)
    if pending is not None:
        yield pending


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by `key`."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        if batch.num_rows == 0:
            continue
        last_group_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = batch.slice(last_group_start)
    if pending is not None:
        yield pending


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator]]:
    """Yield each key value with an iterator over its batches. The input must be sorted by `key`."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(run_start_mask(to_object_array(batch[key])))
            yield from map(batch.slice, starts, np.diff(starts, append=batch.num_rows))

    return groupby(split_by_key(), lambda chunk: chunk[key][0].as_py())


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict of Arrow scalars, which avoids copying large values."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield {name: batch[name][row_index] for name in batch.schema.names}


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(buffer: pa.Buffer) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(buffer, options=options).read_next_batch()


def compress_ints(values: np.ndarray) -> bytes:
    """Compress unsigned integers below 2**32, byte-shuffling them first for a better ratio."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<u4").ravel().astype(np.int64)


def compress_strings(column: pa.Array) -> bytes:
    data, bounds = get_binary_buffers(column)
    compressed_lengths = compress_ints(np.diff(bounds))
    return (
        len(compressed_lengths).to_bytes(4, "little")
        + compressed_lengths
        + zstandard.compress(data, 1)
    )


def decompress_strings(compressed: bytes) -> pa.Array:
    data_start = 4 + int.from_bytes(compressed[:4], "little")
    data = np.frombuffer(zstandard.decompress(compressed[data_start:]), np.uint8)
    return to_binary_array(
        data, lengths_to_offsets(decompress_ints(compressed[4:data_start]))
    )
