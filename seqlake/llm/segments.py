"""Executor-side text segmentation that lets identical windows be grouped together.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash (Schleimer et
al., "Winnowing", 2003). Identical windows have identical anchors. Consecutive windows usually share
an anchor, and the span of text they cover is a segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from seqlake.llm.arrays import concat_ranges, run_starts

_POSITION_BITS = 28
_WINDOWS_PER_CHUNK = 1 << 16


class Segments(NamedTuple):
    """Per-segment text index, byte range, anchor offset, anchor and content hashes, and count."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor_offset: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    copies: np.ndarray


class Ranges(NamedTuple):
    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> tuple[Segments, Ranges]:
    """Return segments that cover each window exactly once, and the ranges of duplicate segments.

    In periodic text, nearly every window is its own segment but few are distinct. Identical
    segments within the same text and chunk are therefore deduplicated and counted as `copies` of
    the first. All of their bytes are repeated, so only the merged ranges they cover are needed.
    """
    raw_bytes = data.tobytes()
    distinct_segments = [np.empty((len(Segments._fields), 0), np.int64)]
    duplicate_ranges = [np.empty((len(Ranges._fields), 0), np.int64)]
    for start, end, anchor_start in _iter_segment_bounds(data, offsets, window, anchor):
        text_idx = np.searchsorted(offsets, start, side="right") - 1
        anchor_hashes = _hash_substrings(
            raw_bytes, anchor_start, anchor_start + anchor, seed=0
        )
        content_hashes = _hash_substrings(raw_bytes, start, end, seed=1)
        order = np.argsort(content_hashes, kind="stable")
        group_starts = run_starts(
            content_hashes[order], anchor_hashes[order], text_idx[order]
        )
        copies = np.diff(group_starts, append=len(order))
        locations = np.array([text_idx, start - offsets[text_idx], end - start])
        metadata = np.vstack(
            [locations, anchor_start - start, anchor_hashes, content_hashes]
        )
        distinct_segments.append(np.vstack([metadata[:, order[group_starts]], copies]))
        if len(duplicate_idx := np.sort(order[np.repeat(copies > 1, copies)])):
            duplicate_ranges.append(_merge_ranges(Ranges(*locations[:, duplicate_idx])))
    return Segments(*np.hstack(distinct_segments)), Ranges(*np.hstack(duplicate_ranges))


def _iter_segment_bounds(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> Iterator[np.ndarray]:
    """Yield the segment start, segment end and anchor start offsets for each chunk of windows."""
    n_partial_windows = np.minimum(np.diff(offsets), window - 1)
    crosses_text_end = np.zeros(len(data), bool)
    crosses_text_end[
        concat_ranges(offsets[1:] - n_partial_windows, n_partial_windows)
    ] = True
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        anchors = _find_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1],
            window,
            anchor,
        )
        anchors[crosses_text_end[chunk_start : chunk_start + len(anchors)]] = -1
        starts = run_starts(anchors)
        ends = np.append(starts[1:], len(anchors)) + window - 1
        yield chunk_start + np.array([starts, ends, anchors[starts]])[
            :, anchors[starts] >= 0
        ]


def _merge_ranges(sorted_ranges: Ranges) -> np.ndarray:
    text_idx = sorted_ranges.owner
    start = sorted_ranges.start
    end = sorted_ranges.start + sorted_ranges.length
    is_gap = (text_idx[1:] != text_idx[:-1]) | (start[1:] > end[:-1])
    is_first = np.append(True, is_gap)
    is_last = np.append(is_gap, True)
    return np.array(
        [text_idx[is_first], start[is_first], end[is_last] - start[is_first]]
    )


def _hash_substrings(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the 64-bit hash of each substring `data[start:end]`."""
    hash_fn = xxhash.xxh3_64_intdigest
    hashes = [
        hash_fn(data[start:end], seed)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _find_anchors(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the offset of each window's anchor, choosing the leftmost on ties."""
    hashes = data.astype(np.uint32)
    for shift in _doubling_shifts(anchor):
        mixed = hashes[:-shift] * np.uint32(0x9E3779B1)
        hashes = (mixed ^ (mixed >> 15)) + hashes[shift:]
    sort_keys = (hashes * np.uint32(0x85EBCA6B)).astype(np.int64) << _POSITION_BITS
    # View as floats to use the vectorized minimum. Positive floats sort like their bit patterns.
    sort_keys = (sort_keys + np.arange(1 << 61, (1 << 61) + len(sort_keys))).view(
        np.float64
    )
    for shift in _doubling_shifts(window - anchor + 1):
        sort_keys = np.minimum(sort_keys[:-shift], sort_keys[shift:])
    return sort_keys.view(np.int64) & ((1 << _POSITION_BITS) - 1)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the array shifts that build a sliding-window aggregate of size `width` by doubling."""
    current_width = 1
    while shift := min(current_width, width - current_width):
        yield shift
        current_width += shift
