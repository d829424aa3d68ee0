"""Fill-in-the-middle (FIM) examples: split a text into three parts and move the middle to the end.

This is the transformation of Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle" (2022). Texts stay UTF-8 throughout. A task finds the cut points for a whole batch using a
sparse index of its multibyte characters and returns only their offsets; Spark splices the bytes.
There is no shuffle, and sampling depends only on the seed and id, so retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    posexplode,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from seqlake.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    slice_batches,
)
from seqlake.llm.texts import text_or_empty
from seqlake.llm.utf8_index import MultibyteIndex
from seqlake.operators.frames import unique_column_name

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
UNITS = ("character", "token", "line")

_CUT_FIELDS = ("n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars")
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class InfillingConfig:
    """Split granularity, sampling rates and sentinels for the FIM transformation.

    A `unit` is a code point, a line with its line feed, or a token: a run of ASCII letters, or any
    other single character. `percent` of the texts are transformed, and `suffix_first_percent` of
    those begin with their suffix. Changing the `seed` changes the cut points.
    """

    unit: str = "token"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"The unit must be one of {', '.join(UNITS)}.")
        is_nested = any(a in b for a, b in permutations(self.marks, 2))
        pairs = product(self.marks, repeat=2)
        if is_nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(
                "Marks that can overlap could not be told from the text around them."
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def split_contexts(
    documents: DataFrame, max_chars: int, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each `text` into chunks of at most `max_chars` code points, one row per chunk.

    `context` is the zero-based chunk index. Applying FIM to a whole long document spreads its three
    parts across training sequences. Applying it per chunk, with `doc_id` and `context` as the
    `key`, keeps each chunk's parts together.

    A chunk holds as many whole units as fit; a unit is split only if it exceeds `max_chars`.
    Concatenating the chunks restores the text. A null or empty text yields one empty chunk, and
    duplicate rows produce identical results.
    """
    if max_chars < 1:
        raise ValueError("A context must hold at least one character.")

    @arrow_udf("array<binary>")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.concat_arrays(
            [_chunk_texts(b["text"], max_chars, config.unit) for b in batches]
        )

    pos_col = unique_column_name("_place", documents)
    chunk_col = unique_column_name("_piece", documents)
    chunks = posexplode(split_into_chunks(text_or_empty().cast("binary"))).alias(
        pos_col, chunk_col
    )
    columns = {"text": col(chunk_col).cast("string"), "context": col(pos_col)}
    return documents.select("*", chunks).withColumns(columns).drop(pos_col, chunk_col)


def apply_fim(
    documents: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add the FIM `output`, its `form`, the unit count `n`, `prefix_chars` and `middle_chars`.

    Two cut points are sampled from the `n + 1` boundaries, so any part may be empty. The 'psm' form
    is prefix, suffix and middle, each preceded by its sentinel; 'spm' puts the suffix first. A text
    that is not sampled, is empty or contains a sentinel stays 'plain', with null lengths. Nulls in
    the text or in the `key` that seeds the sampling are treated as empty strings. Duplicate rows
    produce identical results.
    """
    text = text_or_empty()
    cuts_col = unique_column_name("_cuts", documents)
    data = text.cast("binary")
    first_draw, second_draw, sample_draw, order_draw = _random_draws(config.seed, key)
    is_plain = (text == "") | (sample_draw % 100 >= config.percent)
    for sentinel in config.marks:
        is_plain |= text.contains(sentinel)
    is_suffix_first = order_draw % 100 < config.suffix_first_percent
    form = (
        when(is_plain, PLAIN)
        .when(is_suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )

    @arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in _CUT_FIELDS)}>")
    def find_cuts(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "first": first_draws, "second": second_draws}
        )
        cuts = [
            _compute_cuts(part, config.unit)
            for part in slice_batches([batch], "text", _SLICE_BYTES)
        ]
        return pa.StructArray.from_arrays(list(np.hstack(cuts)), _CUT_FIELDS)

    with_cuts = documents.withColumns(
        {cuts_col: find_cuts(data, first_draw, second_draw), "form": form}
    )
    start = col(cuts_col)["prefix_bytes"]
    length = col(cuts_col)["middle_bytes"]
    suffix_start = start + length + 1
    parts = (
        left(data, start),
        substr(data, suffix_start),
        substr(data, start + 1, length),
    )
    prefix, suffix, middle = (
        concat(lit(sentinel), part.cast("string"))
        for sentinel, part in zip(config.marks, parts)
    )
    output = (
        when(col("form") == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(col("form") == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(text)
    )
    is_fim = col("form") != PLAIN
    lengths = {
        name: when(is_fim, col(cuts_col)[name])
        for name in ("prefix_chars", "middle_chars")
    }
    return with_cuts.withColumns(
        {"output": output, "n": col(cuts_col)["n"]} | lengths
    ).drop(cuts_col)


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the input text of `apply_fim` from the `output` and `form` columns alone."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.marks
    context = substring_index("output", middle_sentinel, 1)
    middle = substring_index("output", middle_sentinel, -1)

    def extract(sentinel: str, other_sentinel: str) -> Column:
        return substring_index(
            substring_index(context, sentinel, -1), other_sentinel, 1
        )

    restored = concat(
        extract(prefix_sentinel, suffix_sentinel),
        middle,
        extract(suffix_sentinel, prefix_sentinel),
    )
    return when(col("form") == PLAIN, col("output")).otherwise(restored)


def _random_draws(seed: int, key: Sequence[str]) -> list[Column]:
    """Derive four integers below 2^32 per row from the SHA-256 prefix of `<seed>:<key>:...`."""
    values = (coalesce(col(name).cast("string"), lit("")) for name in key)
    digest = sha2(concat_ws(":", lit(str(seed)), *values), 256)
    return [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    ]


def _compute_cuts(batch: pa.RecordBatch, unit: str) -> np.ndarray:
    """Return an array with one row per field in `_CUT_FIELDS` and one column per text."""
    data, offsets = flat_bytes(batch["text"])
    index = MultibyteIndex(data)
    if unit == "character":
        unit_offsets = index.to_chars(offsets)
        to_byte_offsets = index.to_bytes
    else:
        starts = _unit_starts(data, offsets, unit)
        unit_offsets = np.searchsorted(starts, offsets)
        to_byte_offsets = starts.take
    n = np.diff(unit_offsets)
    cuts = np.sort(
        [batch[name].to_numpy() % (n + 1) for name in ("first", "second")], axis=0
    )
    bounds = np.vstack([offsets[:-1], to_byte_offsets(unit_offsets[:-1] + cuts)])
    return np.vstack(
        [n, np.diff(bounds, axis=0), np.diff(index.to_chars(bounds), axis=0)]
    )


def _chunk_texts(texts: pa.Array, max_chars: int, unit: str) -> pa.Array:
    """Return each text's chunks. Each iteration splits one chunk off every text still too long."""
    data, offsets = flat_bytes(texts)
    index = MultibyteIndex(data)
    unit_starts = (
        None
        if unit == "character"
        else index.to_chars(_unit_starts(data, offsets, unit))
    )
    char_offsets = index.to_chars(offsets)
    cuts = [char_offsets]
    n_chunks = np.ones(len(texts), np.int64)
    text_indices = np.arange(len(texts))
    pos = char_offsets[:-1]
    while (is_too_long := char_offsets[text_indices + 1] - pos > max_chars).any():
        text_indices = text_indices[is_too_long]
        pos = pos[is_too_long]
        limit = pos + max_chars
        boundary = (
            limit
            if unit_starts is None
            else unit_starts[np.searchsorted(unit_starts, limit, "right") - 1]
        )
        pos = np.where(boundary > pos, boundary, limit)
        cuts.append(pos)
        n_chunks[text_indices] += 1
    chunks = binary_array(data, index.to_bytes(np.sort(np.concatenate(cuts))))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(n_chunks), chunks.cast(pa.binary())
    )


def _unit_starts(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Return the byte offset of each token or line, followed by the end offset of the last text."""
    is_start = np.zeros(len(data) + 1, bool)
    if unit == "line":
        is_start[1:] = data == ord("\n")
    else:
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_start[1:-1] = ((data[1:] & 0xC0) != 0x80) & ~(is_letter[1:] & is_letter[:-1])
    is_start[offsets] = True
    return np.flatnonzero(is_start)
