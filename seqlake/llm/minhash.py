"""Shingle sets, their b-bit MinHash signatures and the keys of a multi-index, inside tasks."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from seqlake.llm.arrays import flat_bytes, lengths_to_offsets

_SHINGLE_BATCH_SIZE = 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Similarity:
    """Texts are alike if their sets of `n_words` shingles have a Jaccard index of `percent`."""

    n_words: int = 5
    percent: int = 75

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted, distinct 64-bit hashes of a text's shingles, with A to Z in lower case."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.n_words, len(words))
        hashes = words[: len(words) - width + 1].copy()
        for place in range(1, width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += words[place : place + len(hashes)]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def comparison(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """The Jaccard distances of one text to others, where 1 is the most that is still alike.

        They are taken on the full sets, none of which may be empty.
        """
        sets = [self.shingles(text) for text in texts.to_pylist()]
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)

        def distances(one: int, others: np.ndarray) -> np.ndarray:
            is_own = np.zeros(len(distinct), bool)
            is_own[codes[offsets[one] : offsets[one + 1]]] = True
            common = np.add.reduceat(is_own[codes], offsets[:-1], dtype=np.int64)[
                others
            ]
            either = sizes[one] + sizes[others] - common
            return (
                100 * (either - common) / np.maximum((100 - self.percent) * either, 1)
            )

        return distances


class MultiIndex:
    """Finds all signatures within a Hamming distance (Norouzi et al., "Multi-Index Hashing", 2012).

    A signature has `n_chunks * chunk_length` MinHash values of `bits` bits each, and the distance
    counts the values that differ. Two signatures within `radius` have, by the pigeonhole principle,
    a chunk with at most `chunk_errors` differences. Each chunk is therefore indexed once for every
    choice of so many places to leave out, and such signatures are sure to share a key.

    With the defaults the radius is 63 of 160. Sets with a Jaccard index of exactly 0.75 lie beyond
    it with probability 2e-5, and at 0.8 with 1e-8. A lower threshold needs shorter chunks.
    """

    def __init__(
        self,
        n_chunks: int = 32,
        chunk_length: int = 5,
        chunk_errors: int = 1,
        bits: int = 12,
        seed: int = 0,
    ):
        if not (0 <= chunk_errors < chunk_length and 1 <= bits <= 16):
            raise ValueError(
                "A chunk must be longer than its errors, and a value 1 to 16 bits."
            )
        self.length = n_chunks * chunk_length
        self.bits = bits
        self.radius = n_chunks * (chunk_errors + 1) - 1
        random = np.random.default_rng(seed)
        self._permutations = (
            random.integers(2**32, size=(self.length, 1), dtype=np.uint32) | 1
        )
        self._weights = (
            random.integers(2**64, size=(n_chunks, chunk_length), dtype=np.uint64) | 1
        )
        places = range(chunk_length)
        kept = [
            [p not in errors for p in places]
            for errors in combinations(places, chunk_errors)
        ]
        self._kept_places = np.array(kept, np.uint64).T

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> 32).astype(np.uint32)
        minima = np.full(self.length, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._permutations * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(minima, permuted.min(axis=1), out=minima)
        return ((minima * _HASH_MULTIPLIER) >> (32 - self.bits)).astype(np.uint16)

    def keys(self, signatures: pa.Array) -> np.ndarray:
        """A row of keys for each signature."""
        chunks = (
            self._unpack(signatures).reshape(-1, *self._weights.shape).astype(np.uint64)
        )
        keys = ((chunks + 1) * self._weights) @ self._kept_places
        return keys.reshape(len(signatures), -1).view(np.int64)

    def comparison(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """The Hamming distances of one signature to others, below 1 just within the radius."""
        values = self._unpack(signatures)

        def distances(one: int, others: np.ndarray) -> np.ndarray:
            differs = np.packbits(values.take(others, axis=0) != values[one], axis=1)
            return np.bitwise_count(differs).sum(axis=1) / (self.radius + 0.5)

        return distances

    def _unpack(self, signatures: pa.Array) -> np.ndarray:
        return flat_bytes(signatures)[0].view(np.uint16).reshape(-1, self.length)
