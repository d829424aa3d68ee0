"""Text helpers shared by the operators: word splitting, fold assignment and joins by text key."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from seqlake.operators.frames import unique_column_name, with_columns_once
from seqlake.operators.prefilter import KeyFilter
from seqlake.operators.skew import skew_safe_lookup

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<id: bigint, digest: bigint>"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts in order, and each text's word count. Runs on executors."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return words.filter(is_word).dictionary_encode(), np.diff(offsets - n_empty_before)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes (CRC-32) to `fold`. A null ID belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_key() -> Column:
    """Build a key that identifies a text in narrow tables, even with null or duplicate IDs."""
    non_null_id = coalesce(col("doc_id").cast("bigint"), lit(-1))
    return struct(non_null_id.alias("id"), xxhash64(text_or_empty()).alias("digest"))


def join_by_key(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner-join wide rows to a materialized table with one row per `key`, and deduplicate by key.

    A prefilter drops most non-matching rows before the shuffle.
    """
    may_match = KeyFilter(lookup.select("key")).might_hold("key")
    return skew_safe_lookup(
        texts.filter(may_match), lookup, ["key"], "inner"
    ).dropDuplicates(["key"])


def keyed_bytes(documents: DataFrame) -> DataFrame:
    """Return the `key` and UTF-8 `bytes` of each text."""
    keyed = with_columns_once(documents.select("doc_id", "text"), key=text_key())
    return keyed.select("key", text_or_empty().cast("binary").alias("bytes"))


def join_annotations(documents: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Add column `name` from a materialized (`key`, value) table, with null for unmatched rows.

    Documents that the prefilter rules out bypass the shuffle.
    """
    key = unique_column_name("key", documents)
    lookup = lookup.toDF(key, name)
    keyed = with_columns_once(documents.drop(name), **{key: text_key()})
    may_match = KeyFilter(lookup.select(key)).might_hold(key)
    unmatched = keyed.filter(~may_match).withColumn(
        name, lit(None).cast(lookup.schema[name].dataType)
    )
    return unmatched.unionByName(
        skew_safe_lookup(keyed.filter(may_match), lookup, [key])
    ).drop(key)
