"""Exact substring deduplication using suffix arrays built column by column.

A single index over the corpus would need one pass per byte of its longest text. Instead, the corpus
is partitioned into small collections of short strings, with identical windows co-located:

1. Split texts into segments by anchor. A segment with a unique anchor contains no repeats.
2. Deduplicate and count identical segments. A segment with duplicates is repeated in its entirety.
3. Group an anchor's distinct segments (variants) into one collection. Its Burrows-Wheeler transform
   and longest common prefixes give the exact byte positions of the shared windows.

If an anchor has too many variants for one collection, they are processed recursively with a longer
anchor, which splits them into smaller collections while keeping identical windows co-located.
Segments are identified by two 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from seqlake.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    slice_batches,
    rebatch_by_key,
)
from seqlake.llm.collection_bwt import CollectionIndex
from seqlake.llm.segments import split_segments
from seqlake.llm.shared_keys import MARKS_SCHEMA, mark_batch_keys, filter_shared_keys
from seqlake.llm.texts import (
    KEY_TYPE,
    join_annotations,
    join_by_key,
    keyed_bytes,
    text_or_empty,
)
from seqlake.operators.frames import let
from seqlake.operators.skew import skew_safe_lookup
from seqlake.storage import map_batches
from seqlake.workspace import Scratch, materialize, shuffle_cleanup

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OCCURRENCES_SCHEMA = (
    f"anchor bigint, digest bigint, length int, anchor_offset int, key {KEY_TYPE}, start int, "
    f"copies int, {MARKS_SCHEMA}"
)
_MATCHES_SCHEMA = "anchor bigint, digest bigint, start int, end int"
# For a skewed anchor, the padding (window length minus anchor length) is divided by this factor.
_PADDING_DIVISOR = 10
_MERGE_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class CollectionLayout:
    """Settings for partitioning the corpus into collections. They do not affect the result.

    A longer anchor produces more segments, but fewer and shorter strings to index. A collection
    holds about `collection_strings` strings, with up to `max_variants` per anchor. Its index is
    built in files under `spark.checkpoint.dir`. Each pass makes about ten storage requests, so use
    larger collections on an object store.
    """

    anchor_share: float = 0.48
    max_variants: int = 512
    collection_strings: int = 2048


def mark_repeats(
    documents: DataFrame,
    window: int = 200,
    layout: CollectionLayout = CollectionLayout(),
) -> DataFrame:
    """Add `repeats`, the maximal byte ranges `[start, end)` covered by repeated windows.

    A window is `window` consecutive UTF-8 bytes of one text. It is repeated if the same bytes occur
    at any other position, including an overlapping one. All occurrences are marked. Text that is
    null, empty or shorter than `window` has no ranges. Duplicate rows count as fully repeated.
    """
    strings = keyed_bytes(documents)
    anchor = max(1, round(window * layout.anchor_share))
    with Scratch(documents.sparkSession) as scratch, shuffle_cleanup(scratch.spark):
        spans = materialize(_repeated_spans(strings, window, anchor, layout, scratch))
    annotated = join_annotations(documents, spans, "repeats")
    return annotated.withColumn(
        "repeats", coalesce("repeats", array().cast(_SPANS_TYPE))
    )


def remaining_bytes(whole_characters: bool = False) -> Column:
    """Return the text bytes outside the `repeats` ranges added by `mark_repeats`.

    A range may split a multi-byte character. Set `whole_characters` to drop the entire character.
    """
    starts = concat(array(lit(0)), col("repeats.end"))

    def concat_gaps(data: Column) -> Column:
        def is_char_boundary(offset: Column) -> Column:
            return ~data.substr(offset + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))

        def align_to_boundary(offset: Column, step: int) -> Column:
            candidates = sequence(offset, offset + 3 * step)
            return coalesce(get(F.filter(candidates, is_char_boundary), 0), offset)

        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = align_to_boundary(start, 1)
                end = align_to_boundary(end, -1)
            return data.substr(start + 1, end - start).cast("string")

        ends = concat(col("repeats.start"), array(F.length(data)))
        return array_join(zip_with(starts, ends, extract_gap), "").cast("binary")

    return let(text_or_empty().cast("binary"), concat_gaps)


def remove_repeats(
    documents: DataFrame,
    window: int = 200,
    layout: CollectionLayout = CollectionLayout(),
) -> DataFrame:
    """Run `mark_repeats` and remove the marked ranges from `text`. Null text stays null."""
    remaining = remaining_bytes(whole_characters=True).cast("string")
    text = when(size("repeats") > 0, remaining).otherwise(col("text"))
    return mark_repeats(documents, window, layout).withColumn("text", text)


def _repeated_spans(
    strings: DataFrame,
    window: int,
    anchor: int,
    layout: CollectionLayout,
    scratch: Scratch,
) -> DataFrame:
    """Return the repeated `spans` in `bytes` for each `key`, omitting keys with no repeats."""
    segmented = map_batches(strings, _cut_strings, _OCCURRENCES_SCHEMA, window, anchor)
    shared = scratch.keep(filter_shared_keys(segmented, "anchor"))
    occurrences = shared.filter("anchor is not null")
    start = col("start")
    length = col("length")

    representative = struct("key", "start", "length", "anchor_offset")
    segments = scratch.keep(
        occurrences.groupBy("anchor", "digest")
        .agg(F.sum("copies").alias("copies"), F.min(representative).alias("example"))
        .select("anchor", "digest", "copies", "example.*")
    )
    full_span = array(_span(lit(0), length)).alias("spans")
    segment_spans = segments.filter("copies > 1").select("anchor", "digest", full_span)
    if anchor < window:
        variants = scratch.keep(_fetch_variants(segments, strings, scratch))
        matches = _match_variants(variants, window, anchor, layout, scratch)
        segment_spans = segment_spans.union(scratch.keep(matches))

    absolute_spans = transform(
        "spans", lambda span: _span(start + span["start"], start + span["end"])
    )
    matched_occurrences = skew_safe_lookup(
        occurrences, segment_spans, ["anchor", "digest"], "inner"
    )
    intra_text_ranges = shared.filter("anchor is null").select(
        "key", start, start + length
    )
    return _merge_by_key(
        matched_occurrences.select("key", inline(absolute_spans)).union(
            intra_text_ranges
        )
    )


def _fetch_variants(
    segments: DataFrame, strings: DataFrame, scratch: Scratch
) -> DataFrame:
    """Fetch the `bytes` of every segment whose anchor has at least one non-duplicated segment."""
    anchor_stats = segments.groupBy("anchor").agg(
        count("*").alias("n_variants"), F.min("copies").alias("fewest")
    )
    variants = skew_safe_lookup(
        segments, anchor_stats.filter("fewest = 1"), ["anchor"], "inner"
    )
    metadata_cols = ["anchor", "digest", "copies", "n_variants", "anchor_offset"]
    parts = collect_list(struct(*metadata_cols, "start", "length")).alias("parts")
    parts_by_key = scratch.keep(variants.groupBy("key").agg(parts))

    def with_bytes(part: Column) -> Column:
        return part.withField(
            "bytes", col("bytes").substr(part["start"] + 1, part["length"])
        )

    fetched = join_by_key(strings, parts_by_key).select(
        inline(transform("parts", with_bytes))
    )
    return fetched.select(*metadata_cols, "bytes")


def _match_variants(
    variants: DataFrame,
    window: int,
    anchor: int,
    layout: CollectionLayout,
    scratch: Scratch,
) -> DataFrame:
    """Find the `spans` each non-duplicated segment shares with other variants of its anchor."""
    padding = window - anchor
    # With at most one byte on either side of an anchor, the alphabet size bounds the variant count.
    fits_in_collection = (col("n_variants") <= layout.max_variants) | lit(padding == 1)
    # Indexing is expensive for its input size, so pin the partition count to prevent coalescing.
    n_partitions = int(scratch.spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        variants.filter(fits_in_collection)
        .repartition(n_partitions, "anchor")
        .sortWithinPartitions("anchor")
    )
    index_args = window, anchor, layout.collection_strings, scratch.folder
    matches = map_batches(partitioned, _index_collections, _MATCHES_SCHEMA, *index_args)
    spans = collect_list(_span(col("start"), col("end"))).alias("spans")
    matches = matches.groupBy("anchor", "digest").agg(spans)

    key = struct(col("anchor").alias("id"), "digest").alias("key")
    skewed = variants.filter(~fits_in_collection).select(key, "bytes", "copies")
    if skewed.isEmpty():
        return matches
    longer_anchor = window - max(1, padding // _PADDING_DIVISOR)
    skewed_matches = _repeated_spans(
        skewed.drop("copies"), window, longer_anchor, layout, scratch
    )
    skewed_matches = skew_safe_lookup(
        skewed_matches, skewed.filter("copies = 1").select("key"), ["key"], "inner"
    )
    return matches.union(skewed_matches.select("key.*", "spans"))


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_by_key(ranges: DataFrame) -> DataFrame:
    """Merge each key's ranges into `spans`, pre-aggregating by chunk to handle long texts."""
    chunk_id = floor(col("start") / _MERGE_CHUNK_BYTES).alias("stretch")
    chunk_spans = ranges.groupBy("key", chunk_id).agg(_union_ranges())
    return (
        chunk_spans.select("key", inline("spans")).groupBy("key").agg(_union_ranges())
    )


def _union_ranges() -> Column:
    """Aggregate ranges into their union, finding gaps by sorting starts and ends independently."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, _span)

    sorted_bounds = (
        sort_array(collect_list(bound)).alias(f"{bound}s") for bound in ("start", "end")
    )
    return let(struct(*sorted_bounds), merge_sorted_bounds).alias("spans")


def _cut_strings(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[dict]:
    """Emit one row per segment, plus a null-anchor row per range repeated within a string."""
    for batch in slice_batches(
        batches, "bytes", min(8 << 20, (window - anchor + 1) << 17)
    ):
        segments, ranges = split_segments(*flat_bytes(batch["bytes"]), window, anchor)
        marks = mark_batch_keys(segments.anchor)
        marks["is_shared"] |= segments.copies > 1
        yield segments._asdict() | marks | {"key": batch["key"].take(segments.owner)}

        n_ranges = len(ranges.owner)
        null_columns = dict.fromkeys(segments._fields, pa.nulls(n_ranges))
        marks = {
            "nth_in_batch": np.arange(n_ranges),
            "is_shared": np.ones(n_ranges, bool),
        }
        yield null_columns | ranges._asdict() | marks | {
            "key": batch["key"].take(ranges.owner)
        }


def _index_collections(
    batches: Iterator[pa.RecordBatch],
    window: int,
    anchor: int,
    n_strings: int,
    folder: str,
) -> Iterator[dict]:
    """Index each collection and yield the repeated ranges of its non-duplicated segments."""
    for batch in rebatch_by_key(batches, "anchor", n_strings):
        strings, tag_length = _replace_anchors_with_tags(batch, anchor)
        data = np.frombuffer(b"".join(strings), np.uint8)
        offsets = lengths_to_offsets([*map(len, strings)])
        is_repeated = np.zeros(len(data), bool)
        with CollectionIndex(folder) as index:
            index.build(data, offsets)
            for suffixes in index.repeated_suffixes(window - anchor + tag_length):
                is_repeated[suffixes] = True
        run_bounds = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        segment_idx = np.searchsorted(offsets, run_bounds[::2], side="right") - 1
        is_unique = batch["copies"].to_numpy()[segment_idx] == 1
        run_start, run_end = (run_bounds.reshape(-1, 2) - offsets[segment_idx, None])[
            is_unique
        ].T
        yield {
            "anchor": batch["anchor"].take(segment_idx[is_unique]),
            "digest": batch["digest"].take(segment_idx[is_unique]),
            "start": run_start,
            "end": run_end + window - 1,
        }


def _replace_anchors_with_tags(
    segments: pa.RecordBatch, anchor: int
) -> tuple[list[bytes], int]:
    """Replace each segment's anchor with a short tag, saving one indexing pass per byte removed.

    Every window in a segment contains the anchor, so window equality is unchanged. A tag is the
    byte 0xFF, which never occurs in UTF-8, followed by the anchor's index in the collection.
    """
    width = len(f"{len(segments):x}")
    tags = {}
    strings = []
    for segment, offset in zip(
        segments["bytes"].to_pylist(), segments["anchor_offset"].to_pylist()
    ):
        tag = tags.setdefault(
            segment[offset : offset + anchor], b"\xff%0*x" % (width, len(tags))
        )
        strings.append(segment[:offset] + tag + segment[offset + anchor :])
    return strings, 1 + width
