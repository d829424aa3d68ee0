"""A Bloom filter for dropping unmatched rows before a join's shuffle."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_BITS_PER_KEY = 5


class KeyFilter:
    """A Bloom filter over the rows of `keys`, whose columns form a composite key.

    It allocates one 64-bit word per key, for a false positive rate of about 1 in 10,000. Its size
    is capped at `max_bytes`, beyond which more keys raise that rate. There are no false negatives,
    so the downstream join is exact at any size.

    `keys` is evaluated twice and should be cheap to compute.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = 32 << 20):
        self._n_words = max(1, min(keys.count(), max_bytes // 8))
        word_index, mask = self._probe(keys.columns)
        word_masks = (
            keys.groupBy(word_index.alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(self._n_words, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        words_table = pa.table(
            {"words": pa.ListArray.from_arrays([0, len(words)], words)}
        )
        self._words = keys.sparkSession.createDataFrame(words_table)

    def might_hold(self, *key_cols: str | Column) -> Column:
        """Test whether a key may be in the filter. Column types must match those of `keys`."""
        word_index, mask = self._probe(key_cols)
        return get(self._words.scalar(), word_index).bitwiseAND(mask) == mask

    def _probe(self, key_cols: Sequence[str | Column]) -> tuple[Column, Column]:
        """Hash a key to its word index and its bitmask within that word."""
        key_hash = xxhash64(*key_cols)
        word_index = (shiftrightunsigned(key_hash, 32) % self._n_words).cast("int")
        bit_offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
        )
        one = lit(1).cast("bigint")
        masks = (
            call_function("shiftleft", one, offset.cast("int"))
            for offset in bit_offsets
        )
        return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
