"""Token-level formatting of conversations for supervised fine-tuning.

A turn is `<turn>` role `<say>` text `</turn>`. Role and text are tokenized separately, and the
three markers are inserted as reserved token IDs. As a result, no token spans a boundary, the loss
mask is exact, and input text cannot inject a marker. Marker strings in the text are also escaped,
which keeps the decoded conversation unambiguous.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from seqlake.llm.arrays import lengths_to_offsets, concat_ranges, slice_batches
from seqlake.llm.tokenizing import Decoder, Encoder, read_tokenizer
from seqlake.operators.prefilter import KeyFilter
from seqlake.operators.skew import broadcast_lookup_if_small, with_preceding_aggregates
from seqlake.storage import map_batches, map_rows
from seqlake.workspace import materialize

MARKERS = ("<turn>", "<say>", "</turn>")

_MARKER_CHARS = len("".join(MARKERS))
_PART_KEY_COLUMNS = ["conv_id", "position", "is_short"]
_PART_KEY_SCHEMA = "conv_id bigint, position bigint, is_short boolean"
_PARTS_SCHEMA = f"{_PART_KEY_SCHEMA}, ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = f"{_PART_KEY_SCHEMA}, turns array<struct<role: string, text: string, loss_text: string>>"
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


class ChatTemplate:
    """Chat template that assigns `MARKERS` the first three IDs after a tokenizer's vocabulary.

    Loss is computed on the text of `trained_roles`, and on their closing marker if `trains_end`.
    Decoding a conversation requires a lossless tokenizer, such as a byte-level one.
    """

    def __init__(
        self,
        tokenizer_path: str | None = None,
        trained_roles: Sequence[str] = ("assistant",),
        trains_end: bool = False,
    ):
        self.definition = read_tokenizer(tokenizer_path)
        self.trained_roles = list(trained_roles)
        self.trains_end = trains_end
        next_id = max(Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        self.open_id, self.say_id, self.close_id = range(
            next_id, next_id + len(MARKERS)
        )
        added_tokens = json.loads(self.definition)["added_tokens"]
        self.control_strings = [
            *MARKERS,
            *(t["content"] for t in added_tokens if t["special"]),
        ]

    def escape(self, text: Column) -> Column:
        """Double each backslash, then insert one after each control string's first character."""
        text = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
        for control in self.control_strings:
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, part_bytes: int = 1 << 16
) -> DataFrame:
    """Build each conversation's `ids` and `loss_mask` from rows of `conv_id, turn, role, text`.

    A conversation under `part_bytes` becomes one row with `is_short` set and `position` 0. Longer
    ones are split at turn boundaries into rows of about `part_bytes`, so they never have to fit in
    one task; `position` is the number of preceding turns. Text is shuffled once, before
    tokenization. `turns_df` is scanned three times and should be materialized.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Null `turn` values sort last, ties are broken by a content hash, and duplicate rows are kept.
    """
    sizes = (coalesce(octet_length(name), lit(0)) for name in ("role", "text"))
    escaped_df = turns_df.select(
        "conv_id",
        struct(
            col("turn").isNull().alias("is_last"),
            "turn",
            xxhash64("role", "text").alias("tie"),
        ).alias("order"),
        template.escape(col("role")).alias("role"),
        template.escape(col("text")).alias("text"),
        col("role").isin(template.trained_roles).eqNullSafe(True).alias("is_trained"),
        (sum(sizes) + _MARKER_CHARS).alias("size"),
    )
    total_size = F.sum("size").alias("size")
    long_convs_df = (
        escaped_df.groupBy("conv_id").agg(total_size).filter(col("size") >= part_bytes)
    )
    # A short conversation that is a false positive of the filter still produces a single part.
    may_be_long = KeyFilter(materialize(long_convs_df.select("conv_id"))).might_hold(
        "conv_id"
    )
    sorted_turns = sort_array(
        collect_list(struct("order", "role", "text", "is_trained"))
    )
    parts_df = (
        _assign_parts(escaped_df.filter(may_be_long), part_bytes)
        .unionByName(escaped_df.filter(~may_be_long), allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            F.min("position").alias("position"), total_size, sorted_turns.alias("turns")
        )
        .fillna(0, ["position"])
        .withColumn("is_short", col("part").isNull() & (col("size") < part_bytes))
    )
    return map_batches(parts_df, _encode_parts, _PARTS_SCHEMA, template)


def read_turns(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode formatted conversations into one row per turn, with a zero-based `position`.

    `role`, `text` and `loss_text` (the text selected by the loss mask) are unescaped. The
    `formatted` column contains the turn as the model sees it.
    """
    turn, (open_marker, say_marker, close_marker) = col("turn"), map(lit, MARKERS)
    turns_df = _decode_conversations(formatted_df, template).select(
        *_PART_KEY_COLUMNS, posexplode("turns").alias("n", "turn")
    )
    return turns_df.select(
        "conv_id",
        (col("position") + col("n")).alias("position"),
        *(
            template.unescape(turn[name]).alias(name)
            for name in ("role", "text", "loss_text")
        ),
        concat(open_marker, turn["role"], say_marker, turn["text"], close_marker).alias(
            "formatted"
        ),
    )


def digest_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute counts and SHA-256 digests per decoded conversation, to reconcile with the source.

    `turns_sha256` covers each turn's role and text, both followed by a newline. Short conversations
    are hashed without a shuffle. SHA-256 is sequential, so the parts of a long conversation stream
    through a single task, which holds only one batch in memory at a time.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    n_chars = aggregate(
        "turns",
        lit(0).cast("bigint"),
        lambda acc, turn: acc + length(turn.role) + length(turn.text) + _MARKER_CHARS,
    )
    parts_df = _decode_conversations(formatted_df, template).select(
        *_PART_KEY_COLUMNS,
        size("turns").cast("bigint").alias("n_turns"),
        n_chars.alias("formatted_chars"),
        template.unescape(array_join(lines, "")).alias("transcript"),
        template.unescape(array_join("turns.loss_text", "")).alias("loss_text"),
    )
    digest_cols = {
        "turns_sha256": sha2("transcript", 256),
        "loss_sha256": sha2("loss_text", 256),
        "loss_chars": length("loss_text").cast("bigint"),
    }
    text_cols = {
        name: when(~col("is_short"), col(name)) for name in ("transcript", "loss_text")
    }
    parts_df = materialize(parts_df.withColumns(digest_cols | text_cols))
    long_convs_df = parts_df.filter("not is_short").repartition("conv_id")
    long_convs_df = map_rows(
        long_convs_df.sortWithinPartitions("conv_id", "position"),
        _compute_digests,
        _DIGESTS_SCHEMA,
    )
    return long_convs_df.union(
        parts_df.filter("is_short").select(long_convs_df.columns)
    )


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add `part` and `position` to turns after the first part, using prefix sums of turn sizes."""
    turns_df = materialize(turns_df.withColumn("row", monotonically_increasing_id()))
    prefix_sums_df = with_preceding_aggregates(
        turns_df.select("row", array("conv_id").alias("conversation"), "order", "size"),
        "conversation",
        ["order", "row"],
        position=(F.sum, lit(1)),
        bytes_before=(F.sum, col("size")),
    )
    part = floor(col("bytes_before") / part_bytes).alias("part")
    overflow_df = materialize(
        prefix_sums_df.select("row", "position", part).filter("part > 0")
    )
    return broadcast_lookup_if_small(turns_df, overflow_df, ["row"]).drop("row")


def _decode_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each part into an array of `turns`, without unescaping the text."""
    parts_df = formatted_df.select(
        *_PART_KEY_COLUMNS, "ids", "loss_mask", size("ids").alias("n_ids")
    )
    return map_batches(parts_df, _decode_parts, _DECODED_SCHEMA, template)


def _compute_digests(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for part in conv_parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            counts = {name: count + part[name] for name, count in counts.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id} | counts | digests


def _encode_parts(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[dict]:
    encoder = None
    for batch in slice_batches(batches, "size", 4 << 20):
        turns = batch["turns"].flatten()
        encoder = encoder or Encoder(template.definition)
        role_ids, role_offsets = encoder.encode(turns.field("role"))
        text_ids, text_offsets = encoder.encode(turns.field("text"))
        role_lengths = np.diff(role_offsets)
        text_lengths = np.diff(text_offsets)
        turn_offsets = lengths_to_offsets(role_lengths + text_lengths + len(MARKERS))
        open_pos = turn_offsets[:-1]
        close_pos = turn_offsets[1:] - 1
        say_pos = open_pos + 1 + role_lengths

        ids = np.empty(turn_offsets[-1], np.int32)
        ids[open_pos], ids[say_pos], ids[close_pos] = (
            template.open_id,
            template.say_id,
            template.close_id,
        )
        (
            ids[concat_ranges(open_pos + 1, role_lengths)],
            ids[concat_ranges(say_pos + 1, text_lengths)],
        ) = (role_ids, text_ids)
        # Build the loss mask as a prefix sum: +1 where a trained span starts, -1 where it ends.
        trained_indices = pc.indices_nonzero(turns.field("is_trained")).to_numpy()
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[say_pos[trained_indices] + 1] += 1
        mask_deltas[close_pos[trained_indices] + template.trains_end] -= 1
        part_offsets = turn_offsets[
            lengths_to_offsets(pc.list_value_length(batch["turns"]).to_numpy())
        ]
        yield {name: batch[name] for name in _PART_KEY_COLUMNS} | {
            "ids": pa.ListArray.from_arrays(part_offsets, ids),
            "loss_mask": pa.ListArray.from_arrays(
                part_offsets, np.cumsum(mask_deltas[:-1]) > 0
            ),
        }


def _decode_parts(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[dict]:
    decoder = None
    for batch in slice_batches(batches, "n_ids", 1 << 20):
        decoder = decoder or Decoder(template.definition)
        ids = batch["ids"].flatten().to_numpy()
        is_marker = ids >= template.open_id
        open_pos, say_pos, close_pos = (
            np.flatnonzero(is_marker).reshape(-1, len(MARKERS)).T
        )
        mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
        field_positions = {
            "role": concat_ranges(open_pos + 1, say_pos - open_pos - 1),
            "text": concat_ranges(say_pos + 1, close_pos - say_pos - 1),
            "loss_text": np.flatnonzero(mask & ~is_marker),
        }
        turn_offsets = np.append(open_pos, len(ids))
        fields = [
            decoder.decode(ids[pos], pos.searchsorted(turn_offsets))
            for pos in field_positions.values()
        ]
        part_offsets = open_pos.searchsorted(
            lengths_to_offsets(batch["n_ids"].to_numpy())
        )
        turns = pa.ListArray.from_arrays(
            part_offsets, pa.StructArray.from_arrays(fields, list(field_positions))
        )
        yield {name: batch[name] for name in _PART_KEY_COLUMNS} | {"turns": turns}
