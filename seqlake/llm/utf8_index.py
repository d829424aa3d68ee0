"""Convert between byte offsets and code point offsets in UTF-8 data without decoding it."""

import numpy as np

from seqlake.llm.arrays import lengths_to_offsets


class MultibyteIndex:
    """Sparse index of multibyte character positions and cumulative continuation byte counts.

    All characters between two entries are ASCII, so byte and character offsets differ by a constant
    that a single binary search finds. Pure ASCII data needs no entries.
    """

    def __init__(self, data: np.ndarray):
        self._byte_starts = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[self._byte_starts]
        self._excess_before = lengths_to_offsets(
            1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        )
        self._char_starts = self._byte_starts - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._byte_starts)

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        return (
            char_offsets
            + self._excess_before[np.searchsorted(self._char_starts, char_offsets)]
        )

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return (
            byte_offsets
            - self._excess_before[np.searchsorted(self._byte_starts, byte_offsets)]
        )
