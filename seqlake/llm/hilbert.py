"""Task-local Hilbert curve encoding in any number of dimensions.

This follows Skilling, "Programming the Hilbert Curve" (2004).
"""

import numpy as np

MAX_BITS = 16


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below `2 ** bits` as big-endian bytes."""
    axes = np.array(coordinates.T, np.uint16, order="C")
    levels = range(bits - 1, -1, -1)
    for level in levels[:-1]:
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_masks = [
        (axes[-1] >> level & 1) * np.uint16((1 << level) - 1) for level in levels
    ]
    axes ^= np.bitwise_xor.reduce(flip_masks)
    interleaved_bits = np.concatenate([axes >> level & 1 for level in levels])
    return np.ascontiguousarray(np.packbits(interleaved_bits.T.astype(bool), axis=1))
