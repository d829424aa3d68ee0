"""Task-side helpers for ragged arrays, stored as flat values with offsets or lengths."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SINGLE_UNIT_CODE_LIMIT = 1 << 15


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flat value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with their offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of `values` in an Arrow binary array, split at the given element offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flat_values(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary array. Inverse of `binary_array`."""
    data, offsets = flat_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_codes(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack sequences of codes < 2^30 as 16-bit units. Codes >= 2^15 get a flagged prefix unit."""
    large_indices = np.flatnonzero(codes >= _SINGLE_UNIT_CODE_LIMIT)
    prefixes = _SINGLE_UNIT_CODE_LIMIT + codes[large_indices] // _SINGLE_UNIT_CODE_LIMIT
    units = np.insert(
        (codes & (_SINGLE_UNIT_CODE_LIMIT - 1)).astype(np.uint16),
        large_indices,
        prefixes,
    )
    return binary_array(units, offsets + np.searchsorted(large_indices, offsets))


def unpack_codes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into codes and offsets. Inverse of `pack_codes`."""
    units, offsets = flat_values(packed, np.uint16)
    prefix_indices = np.flatnonzero(units >= _SINGLE_UNIT_CODE_LIMIT)
    codes = np.delete(units, prefix_indices).astype(np.intp)
    high_bits = units[prefix_indices].astype(np.intp) - _SINGLE_UNIT_CODE_LIMIT
    codes[prefix_indices - np.arange(len(prefix_indices))] += (
        high_bits * _SINGLE_UNIT_CODE_LIMIT
    )
    return codes, offsets - np.searchsorted(prefix_indices, offsets)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that `column` holds at most `n_bytes` plus one value.

    If `column` has an integer type, its values are used as the row sizes.
    """
    for batch in batches:
        values = batch[column]
        sizes = values if pa.types.is_integer(values.type) else pc.binary_length(values)
        sizes = sizes.fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // n_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` to about `n_rows` rows, never splitting a key's rows."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            combined = pa.concat_batches([*pending, batch.slice(start, n_rows)])
            last_group_start = run_starts(combined[key].to_numpy())[-1]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from pending


def rebatch_fixed_size(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that every batch except the last has exactly `n_rows` rows."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= n_rows:
            combined = pa.concat_batches(pending)
            n_to_emit = len(combined) - len(combined) % n_rows
            yield from (
                combined.slice(start, n_rows) for start in range(0, n_to_emit, n_rows)
            )
            pending = [combined.slice(n_to_emit)]
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def arrays_to_row(**arrays: np.ndarray) -> dict[str, pa.Array]:
    """Flatten each array into a list column of a single row."""
    return {
        name: pa.ListArray.from_arrays([0, values.size], values.ravel())
        for name, values in arrays.items()
    }


def row_to_arrays(row: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Extract the flattened arrays from a row built by `arrays_to_row`."""
    return {name: row[name].flatten().to_numpy() for name in row.column_names}
