"""Task-local, column-wise construction of the Burrows-Wheeler transform of a string collection.

This is the BCR algorithm with its LCP extension (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
Construction for Next-Generation Sequencing Datasets", 2012). The strings are right-aligned, and
each pass reads one more symbol of every string and inserts the suffix that starts there. The BWT,
longest common prefix (LCP) array and suffix array are stored in files accessed only sequentially.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa

from seqlake.llm.arrays import lengths_to_offsets
from seqlake.storage import resolve

_N_SYMBOLS = 256
_SYMBOLS = np.arange(_N_SYMBOLS, dtype=np.uint8)


class DiskBackedArray:
    """A growable file-backed array. Each pass streams to a new file, so any file system works."""

    def __init__(self, folder: str, dtype: np.dtype, block_length: int):
        self._file_system, self._stem = resolve(f"{folder}/{uuid.uuid4().hex}")
        self._dtype = np.dtype(dtype)
        self._block_length = block_length
        self._length, self._path = 0, None

    def blocks(self) -> Iterator[np.ndarray]:
        with self._open() as file:
            for start in range(0, self._length, self._block_length):
                yield self._read(file, min(self._block_length, self._length - start))

    def rewrite(
        self, insert_positions: np.ndarray, *updates: tuple[np.ndarray, np.ndarray]
    ) -> None:
        """Insert slots at `insert_positions`, then apply the `(positions, values)` updates.

        All positions must be sorted and refer to the array after insertion.
        """
        self._length += len(insert_positions)
        path = f"{self._stem}-{self._length}"
        with self._open() as source, self._file_system.open_output_stream(
            path, None
        ) as sink:
            for start in range(0, self._length, self._block_length):
                end = min(start + self._block_length, self._length)
                new_slots = (
                    insert_positions[_range_slice(insert_positions, start, end)] - start
                )
                block, is_old = np.empty(end - start, self._dtype), np.ones(
                    end - start, bool
                )
                is_old[new_slots] = False
                block[is_old] = self._read(source, len(block) - len(new_slots))
                for positions, values in updates:
                    in_block = _range_slice(positions, start, end)
                    block[positions[in_block] - start] = values[in_block]
                sink.write(block)
        self.discard()
        self._path = path

    def discard(self) -> None:
        """Delete the file written by the latest pass."""
        if self._path:
            self._file_system.delete_file(self._path)

    def _open(self) -> pa.NativeFile:
        if self._path is None:
            return pa.BufferReader(b"")
        return self._file_system.open_input_stream(self._path, None)

    def _read(self, file: pa.NativeFile, n_values: int) -> np.ndarray:
        return np.frombuffer(file.read(n_values * self._dtype.itemsize), self._dtype)


class CollectionIndex(ExitStack):
    """A suffix index of a string collection. Its files are deleted when the `with` block exits.

    For each suffix in sorted order, `suffixes` holds its offset into the data, `bwt` the preceding
    symbol, and `lcp` the length of its common prefix with the previous suffix. Empty suffixes sort
    first, and common prefixes never extend past the end of a string.
    """

    def __init__(self, folder: str, block_length: int = 1 << 17):
        super().__init__()
        self._folder = folder
        self._block_length = block_length

    def build(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Index the strings delimited by `offsets` in the byte array `data`."""
        lengths = np.diff(offsets)
        max_length = lengths.max(initial=0)
        self.bwt = self._tape(np.uint8)
        self.lcp = self._tape(np.min_scalar_type(max_length))
        self.suffixes = self._tape(np.min_scalar_type(len(data)))
        # The offset of each string's latest suffix, and its position among all suffixes so far.
        suffix_offsets, positions = np.empty((2, 0), np.int64)
        symbols = np.empty(0, np.uint8)
        for n_remaining in range(max_length, -1, -1):
            rank, prev_lcp, next_lcp = _extend_suffixes(
                self.bwt, self.lcp, positions, symbols
            )
            order = np.argsort(symbols, kind="stable")
            # Shorter strings start later, from their empty suffix, so all finish in the same pass.
            new_offsets = offsets[1:][lengths == n_remaining]
            n_strings, zeros = len(suffix_offsets) + len(new_offsets), np.zeros(
                len(new_offsets), np.int64
            )
            positions = np.concatenate(
                [np.arange(len(suffix_offsets), n_strings), n_strings + rank[order]]
            )
            suffix_offsets = np.concatenate([new_offsets, suffix_offsets[order] - 1])
            symbols = (
                data[suffix_offsets - 1]
                if n_remaining
                else np.zeros(n_strings, np.uint8)
            )
            prev_lcp, next_lcp = (
                np.concatenate([zeros, lcp[order]]) for lcp in (prev_lcp, next_lcp)
            )
            self.bwt.rewrite(positions, (positions, symbols))
            self.lcp.rewrite(
                positions, (positions + 1, next_lcp), (positions, prev_lcp)
            )
            self.suffixes.rewrite(positions, (positions, suffix_offsets))

    def repeated_suffixes(self, length: int) -> Iterator[np.ndarray]:
        """Yield the offsets of suffixes that share their first `length` symbols with another."""
        prev_suffix = np.zeros(1, np.int64)
        for lcp, suffixes in zip(self.lcp.blocks(), self.suffixes.blocks()):
            matches = np.flatnonzero(lcp >= length)
            yield suffixes[matches]
            yield np.concatenate([prev_suffix, suffixes])[matches]
            prev_suffix = suffixes[-1:]

    def _tape(self, dtype: np.dtype) -> DiskBackedArray:
        array = DiskBackedArray(self._folder, dtype, self._block_length)
        self.callback(array.discard)
        return array


def _extend_suffixes(
    bwt: DiskBackedArray,
    lcp: DiskBackedArray,
    positions: np.ndarray,
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank the suffixes formed by prepending `symbols` to those at `positions`, in a single scan.

    Returns each new suffix's rank among the non-empty suffixes, and its LCP with the previous and
    next suffix. Those neighbours come from the nearest entries with the same symbol, and the new
    LCP is one more than the minimum `lcp` in between.

    Only the last occurrence of each symbol in earlier blocks is needed. These entries are prepended
    to the next block, along with the minimum `lcp` between them.
    """
    rank, prev_lcp, next_lcp = np.zeros((3, len(positions)), np.int64)
    n_dropped = np.zeros(_N_SYMBOLS, np.int64)
    is_present = np.zeros(_N_SYMBOLS, bool)
    bwt_buffer = lcp_buffer = np.empty(0, np.uint8)
    pos = string_ids = np.empty(0, np.int64)
    start = 0
    for block, block_lcp in zip(bwt.blocks(), lcp.blocks()):
        in_block = _range_slice(positions, start, start + len(block))
        pos = np.concatenate([pos, positions[in_block] + (len(bwt_buffer) - start)])
        string_ids = np.concatenate(
            [string_ids, np.arange(in_block.start, in_block.stop)]
        )
        bwt_buffer = np.concatenate([bwt_buffer, block])
        lcp_buffer = np.concatenate([lcp_buffer, block_lcp, block_lcp[-1:]])
        start += len(block)

        order = np.argsort(bwt_buffer, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(bwt_buffer, _SYMBOLS, sorter=order), len(bwt_buffer)
        )
        is_active = np.zeros(len(bwt_buffer), bool)
        is_active[pos] = True
        active_symbols = bwt_buffer[pos]
        sorted_pos = np.empty(len(pos), np.int64)
        sorted_pos[np.argsort(active_symbols, kind="stable")] = np.flatnonzero(
            is_active[order]
        )
        bucket_start = bucket_offsets[:-1][active_symbols]
        bucket_end = bucket_offsets[1:][active_symbols]
        prev_pos = order[np.maximum(sorted_pos - 1, bucket_start)]
        next_pos = order[np.minimum(sorted_pos + 1, bucket_end - 1)]
        # Reverse the ranges so that `reduceat` does not scan the gaps between them.
        bounds = np.stack([prev_pos, pos, next_pos], axis=1)[::-1].ravel() + 1
        minima = (
            np.minimum.reduceat(lcp_buffer, bounds)
            .reshape(-1, 3)[::-1]
            .astype(np.int64)
        )
        rank[string_ids] = n_dropped[active_symbols] + sorted_pos - bucket_start
        prev_lcp[string_ids] += (minima[:, 0] + 1) * (prev_pos < pos)
        next_lcp[string_ids] = (minima[:, 1] + 1) * (next_pos > pos)

        counts = np.diff(bucket_offsets)
        is_present = counts > 0
        n_dropped += counts - is_present
        last_pos = np.sort(order[bucket_offsets[1:][is_present] - 1])
        bwt_buffer = bwt_buffer[last_pos]
        lcp_buffer = np.minimum.reduceat(lcp_buffer, np.append(0, last_pos[:-1] + 1))
        pos, string_ids = (
            np.searchsorted(last_pos, pos[next_pos == pos]),
            string_ids[next_pos == pos],
        )
    return (
        lengths_to_offsets(n_dropped + is_present)[symbols] + rank,
        prev_lcp,
        next_lcp,
    )


def _range_slice(positions: np.ndarray, start: int, end: int) -> slice:
    return slice(positions.searchsorted(start), positions.searchsorted(end))
