"""Pack tokenized documents into as few training sequences as possible, with minimal splitting."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from seqlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from seqlake.llm.packing_plan import Plan, plan_sequences
from seqlake.llm.tokenizing import Encoder, read_tokenizer
from seqlake.operators.frames import unique_column_name
from seqlake.operators.skew import skew_safe_lookup, with_preceding_aggregates
from seqlake.storage import map_batches
from seqlake.workspace import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = "row bigint, sequence_id bigint, offset bigint"


def tokenize_into_pieces(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split only documents that exceed `capacity`.

    Returns one row per `piece`, with its `start` offset in the document, its `length`, and its
    token `ids` as little-endian uint32. Only a document's first piece may be shorter than
    `capacity`. Null or empty text yields just `end_id`. Input rows are not deduplicated.
    """
    texts = documents.select("doc_id", "text")
    definition = read_tokenizer(tokenizer_path)
    return map_batches(texts, _cut_texts, _PIECES_SCHEMA, definition, capacity, end_id)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and a token `offset` based on its `length`.

    Only the length histogram is collected to the driver. The packing plan allocates slots for each
    length, and the n-th piece of that length gets the n-th slot. Equal-length pieces are ranked by
    hash to spread out duplicate documents. Sequence ids and offsets are contiguous from 0.
    Rows whose length is null or outside [1, `capacity`] are kept, with nulls in both columns.
    """
    row_id_col = unique_column_name("row", pieces)
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    indexed = materialize(indexed)
    lengths = indexed.select(col(row_id_col).alias("row"), "length").filter(
        col("length").between(1, capacity)
    )
    counts = lengths.groupBy("length").count().toArrow()
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()

    ranked = with_preceding_aggregates(
        lengths, "length", [xxhash64("row"), "row"], rank=(F.sum, lit(1))
    )
    slots = _build_slot_table(plan_sequences(histogram))
    placements = map_batches(
        ranked, _take_slots, _PLACEMENTS_SCHEMA, slots, lengths_to_offsets(histogram)
    )
    return skew_safe_lookup(
        indexed, placements.withColumnRenamed("row", row_id_col), [row_id_col]
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with `ids`, plus `doc_ids` and `offsets` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _cut_texts(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[dict]:
    encoder = None
    for batch in slice_batches(batches, "text", 4 << 20):
        encoder = encoder or Encoder(definition)
        ids, offsets = encoder.encode(batch["text"])
        n_full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
        doc_idx = parent_indices(n_full_pieces + 1)
        piece_idx = concat_ranges(0, n_full_pieces + 1)
        first_length = remainder[doc_idx] + 1
        length = np.where(piece_idx == 0, first_length, capacity)
        ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": first_length + piece_idx * capacity - length,
            "length": length,
            "ids": binary_array(ids_with_eos, lengths_to_offsets(length)),
        }


def _build_slot_table(plan: Plan) -> np.ndarray:
    """Return sorted (length, slot count, slots per sequence, first sequence, first offset) rows."""
    rows, first_sequence = [], 0
    for configuration, n_sequences in plan:
        offset = 0
        for length, multiplicity in configuration:
            rows.append(
                (
                    length,
                    multiplicity * n_sequences,
                    multiplicity,
                    first_sequence,
                    offset,
                )
            )
            offset += length * multiplicity
        first_sequence += n_sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _take_slots(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray, n_shorter: np.ndarray
) -> Iterator[dict]:
    slot_offsets = lengths_to_offsets(slots[:, 1])
    for batch in batches:
        slot_idx = (
            n_shorter[batch["length"].to_numpy()]
            + batch["rank"].fill_null(0).to_numpy()
        )
        entry_idx = np.searchsorted(slot_offsets, slot_idx, side="right") - 1
        length, _, multiplicity, first_sequence, first_offset = slots[entry_idx].T
        sequence_idx, position = np.divmod(
            slot_idx - slot_offsets[entry_idx], multiplicity
        )
        yield {
            "row": batch["row"],
            "sequence_id": first_sequence + sequence_idx,
            "offset": first_offset + position * length,
        }
