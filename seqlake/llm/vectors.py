"""Shared vector search utilities: input filtering, exact scoring and top-k ranking.

Each component `x` is quantized to the integer `floor(scale * x)` and stored as a double. A score is
the exact inner product of two quantized vectors. Shorter vectors are zero-padded. A score that
overflows 64 bits is clamped for ranking and reported as null.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, monotonically_increasing_id, when

from seqlake.llm.arrays import parent_indices, concat_ranges

MAX_SCORE = 2**63 - 2
NO_SCORE = -MAX_SCORE - 1

# If the product of two norms is below this, no partial sum of their inner product is rounded.
_MAX_EXACT_DOUBLE = 2.0**52
# Well above the float32 range, but small enough that squared norms stay finite.
_MAX_COMPONENT = 2.0**400


def filter_valid_vectors(embeddings: DataFrame, **columns: Column) -> DataFrame:
    """Keep rows with a non-null `vec_id` and a finite `embedding`, and add a unique `row` ID.

    The IDs are only stable once the result is materialized.
    """
    # A null component makes the predicate null, and Spark orders NaN above infinity.
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("bigint"),
        "embedding",
        *(column.alias(name) for name, column in columns.items()),
    )


def null_if_overflow(score_column: str) -> Column:
    return when(F.abs(score_column) < MAX_SCORE, col(score_column)).alias(score_column)


def as_matrix(vectors: pa.Array, width: int, scale: int = 1) -> np.ndarray:
    """Convert an Arrow list array to a quantized matrix, one row per vector. Runs on executors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.floor(matrix.clip(-_MAX_COMPONENT, _MAX_COMPONENT) * scale)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products between the rows of `left` and `right`.

    Doubles are exact for nearly all pairs. Pairs that could lose precision are recomputed with
    arbitrary-precision integers.
    """
    products = left @ right.T
    left_norms = np.sqrt(squared_norms(left))
    right_norms = np.sqrt(squared_norms(right))
    rows_to_recompute = np.flatnonzero(
        left_norms * right_norms.max(initial=0) >= _MAX_EXACT_DOUBLE
    )
    if not len(rows_to_recompute):
        return products.astype(np.int64)
    scores = products.clip(-_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE).astype(np.int64)
    as_integers = np.frompyfunc(int, 1, 1)
    for row in rows_to_recompute:
        columns = np.flatnonzero(left_norms[row] * right_norms >= _MAX_EXACT_DOUBLE)
        exact_scores = as_integers(right[columns]) @ as_integers(left[row])
        scores[row, columns] = exact_scores.clip(-MAX_SCORE, MAX_SCORE)
    return scores


class TopKCandidates:
    """Track the `ids` and `scores` of the current top `k` candidates for each query.

    Candidates are sorted by descending score, then ascending ID. Empty slots hold `NO_SCORE`.
    """

    def __init__(self, n_queries: int, k: int):
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full_like(self.ids, NO_SCORE)

    @property
    def kth(self) -> np.ndarray:
        """The k-th best score per query, which is the threshold for new candidates."""
        return self.scores[:, -1]

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and slot indices of all populated entries."""
        return np.nonzero(self.scores > NO_SCORE)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top k.

        `ids` must be sorted ascending, and `scores` must have one row per query index.
        """
        can_improve = scores.max(axis=1) >= np.maximum(
            self.kth[query_indices], -MAX_SCORE
        )
        if not can_improve.any():
            return
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        k = self.ids.shape[1]
        all_ids = [self.ids[query_indices]]
        all_scores = [self.scores[query_indices]]
        for _ in range(min(k, len(ids))):
            best_indices = scores.argmax(axis=1, keepdims=True)
            all_ids.append(ids[best_indices])
            all_scores.append(np.take_along_axis(scores, best_indices, axis=1))
            np.put_along_axis(scores, best_indices, NO_SCORE, axis=1)
        all_ids = np.hstack(all_ids)
        all_scores = np.hstack(all_scores)
        top_indices = np.lexsort((all_ids, -all_scores))[:, :k]
        self.ids[query_indices] = np.take_along_axis(all_ids, top_indices, axis=1)
        self.scores[query_indices] = np.take_along_axis(all_scores, top_indices, axis=1)
