"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Candidates are stored in Hilbert curve order, as blocks with zone maps. Each task processes a batch
of anchors that are adjacent in the same order and therefore need mostly the same blocks.

Positives are searched first, in blocks sorted by label and then by curve position, so a batch reads
only the blocks for its own labels. Each positive defines a window of scores below its own.
Negatives are searched in blocks sorted by curve position alone, and a batch skips blocks whose
bounds overlap none of its windows. Only the anchors are shuffled between the two searches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from seqlake.llm.arrays import rebatch_fixed_size, lengths_to_offsets, parent_indices
from seqlake.llm.vector_blocks import BlockStore, Space, ScoreWindows
from seqlake.llm.vectors import MAX_SCORE, null_if_overflow, filter_valid_vectors
from seqlake.storage import map_batches
from seqlake.workspace import Scratch, materialize

_PAIRS_SCHEMA = (
    "row bigint, vec_id bigint, label bigint, embedding array<double>, "
    "positive_ids array<bigint>, positive_scores array<bigint>"
)
_TRIPLES_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
    "negative_score bigint, n_blocks_read bigint"
)
_SORTED_BYTES_PER_TASK = 128 << 20
_MIN_ANCHORS_PER_TASK = 16


@dataclass(frozen=True)
class MiningConfig:
    """How many triples to mine, and the negative score range as percentages of a positive score."""

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100

    def window_of(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive lower and upper integer bounds on a negative's score."""
        exact_scores = positive_scores.astype(object)
        bounds = (
            -(-exact_scores * self.min_percent // 100),
            exact_scores * self.max_percent // 100,
        )
        return tuple(
            bound.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64) for bound in bounds
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    scale: int = 256,
    block_rows: int = 1024,
    batch_anchors: int = 512,
    sample_bytes: int = 8 << 20,
) -> DataFrame:
    """Mine training triples for `is_anchor` rows from `vec_id`, `embedding` and integer `label`.

    A score is the inner product with the anchor after quantizing components to `floor(scale * x)`.
    Rows rank by descending score, with ties broken by the smaller id. An anchor's positives are the
    top-ranked other rows with the same label. Each positive's negatives are the top-ranked rows
    with a different label within its score window. The result has `anchor_id`, `positive_id`, a
    one-based `rank`, `negative_id` and both scores. `n_blocks_read` reports the cost of searching
    the window; no other column depends on `block_rows`, `batch_anchors` or `sample_bytes`, the size
    of the vector sample used to fit the curve's axes.

    Rows are ignored if the id, label, vector or any component is null, or a component is not
    finite. Shorter vectors are zero-padded. Duplicate rows are separate anchors and each other's
    positives. A positive that scores below zero has an empty window and produces no rows. A score
    that overflows 64 bits is clamped to the largest value that fits, and is null in the result.
    """
    n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    with Scratch(embeddings.sparkSession) as scratch:
        labelled = embeddings.filter("label is not null")
        label = col("label").cast("bigint")
        vectors = scratch.keep(
            filter_valid_vectors(labelled, label=label, is_anchor=is_anchor)
        )
        n_rows, n_anchors = vectors.agg(count("*"), count_if("is_anchor")).first()
        space = Space.of(vectors, scale, sample_bytes)

        def get_task_count(n_items: int, min_per_task: int, max_per_task: int) -> int:
            return max(
                1, -(-n_items // max_per_task), min(n_cores, n_items // min_per_task)
            )

        n_sort_tasks = get_task_count(
            n_rows, block_rows, 1 + _SORTED_BYTES_PER_TASK // (4 * space.width)
        )
        n_search_tasks = get_task_count(n_anchors, _MIN_ANCHORS_PER_TASK, batch_anchors)

        def search(
            anchors: DataFrame, func: Callable, schema: str, by_label: bool
        ) -> DataFrame:
            store = BlockStore(scratch.new_path(), space)
            store.write(
                space.in_curve_order(vectors, n_sort_tasks, by_label), block_rows
            )
            sorted_anchors = space.in_curve_order(anchors, n_search_tasks, by_label)
            return map_batches(
                sorted_anchors, func, schema, store, mining, batch_anchors
            )

        pairs = search(
            vectors.filter("is_anchor"), _find_positives, _PAIRS_SCHEMA, by_label=True
        )
        triples = search(
            scratch.keep(pairs), _find_negatives, _TRIPLES_SCHEMA, by_label=False
        )
        scores = {
            name: null_if_overflow(name)
            for name in ("positive_score", "negative_score")
        }
        return materialize(triples.withColumns(scores))


def _find_positives(
    batches: Iterator[pa.RecordBatch],
    store: BlockStore,
    mining: MiningConfig,
    batch_anchors: int,
) -> Iterator[dict]:
    for batch in rebatch_fixed_size(batches, batch_anchors):
        anchors = store.space.vectors(batch)
        max_scores = np.full(len(batch), MAX_SCORE)
        unbounded = ScoreWindows(np.arange(len(batch)), -max_scores, max_scores)
        positives, _ = store.search(
            anchors, unbounded, mining.n_positives, same_label=True
        )

        matches = positives.found()
        offsets = lengths_to_offsets(np.bincount(matches[0], minlength=len(batch)))
        yield dict(zip(batch.column_names, batch.columns)) | {
            "positive_ids": pa.ListArray.from_arrays(offsets, positives.ids[matches]),
            "positive_scores": pa.ListArray.from_arrays(
                offsets, positives.scores[matches]
            ),
        }


def _find_negatives(
    batches: Iterator[pa.RecordBatch],
    store: BlockStore,
    mining: MiningConfig,
    batch_anchors: int,
) -> Iterator[dict]:
    for batch in rebatch_fixed_size(batches, batch_anchors):
        anchors = store.space.vectors(batch)
        anchor_indices = parent_indices(
            batch["positive_ids"].value_lengths().to_numpy()
        )
        ids, scores = (
            batch[f"positive_{name}"].flatten().to_numpy() for name in ("ids", "scores")
        )
        low, high = mining.window_of(scores)
        valid_pairs = np.flatnonzero(low <= high)
        windows = ScoreWindows(
            anchor_indices[valid_pairs], low[valid_pairs], high[valid_pairs]
        )
        negatives, n_blocks_read = store.search(
            anchors, windows, mining.n_negatives, same_label=False
        )

        window, rank = negatives.found()
        yield {
            "anchor_id": anchors.ids[windows.anchor[window]],
            "positive_id": ids[valid_pairs[window]],
            "rank": rank + 1,
            "negative_id": negatives.ids[window, rank],
            "positive_score": scores[valid_pairs[window]],
            "negative_score": negatives.scores[window, rank],
            "n_blocks_read": n_blocks_read[window],
        }
