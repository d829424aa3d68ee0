"""Store labelled vectors in Hilbert-ordered Parquet blocks, each with a zone map.

Vectors that are close on the curve are close in space, so each block has a small bounding box. Its
zone map holds that box (the min and max of each dimension), the label range and the block's address.
Interval arithmetic on the box bounds every score in the block without reading it.

Embeddings often have a low intrinsic dimension, and a bounding box that is not aligned with their
directions of variance is mostly empty. The curve therefore follows the principal axes, and the zone
map holds a second box in that basis. The distance to that box and the range of vector norms give
another score bound, which is tight when the norms are similar. The tightest bound is used.

Consecutive blocks form a region, whose zone map encloses theirs. A search reads block-level zone
maps only for the regions it cannot prune.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count, size

from seqlake.llm.arrays import (
    arrays_to_row,
    binary_array,
    row_to_arrays,
    rebatch_fixed_size,
    run_starts,
)
from seqlake.llm.hilbert import MAX_BITS, hilbert_keys
from seqlake.llm.vectors import (
    MAX_SCORE,
    NO_SCORE,
    TopKCandidates,
    as_matrix,
    inner_products,
    squared_norms,
)
from seqlake.sources.row_groups import (
    TableFile,
    row_group_options,
    list_table_files,
    with_row_address,
)
from seqlake.storage import map_batches
from seqlake.workspace import write_table

_BOXES_SCHEMA = (
    "low array<double>, high array<double>, axes_low array<double>, axes_high array<double>, "
    "norm_low array<double>, norm_high array<double>, "
    "label_low array<bigint>, label_high array<bigint>"
)
_BLOCKS_SCHEMA = (
    "points array<double>, ids array<bigint>, rows array<bigint>, labels array<bigint>, "
    f"{_BOXES_SCHEMA}"
)
_REGIONS_SCHEMA = f"table_file string, table_rows array<bigint>, {_BOXES_SCHEMA}"
_BOUND_COLUMNS = ("low", "high", "axes_low", "axes_high", "norm_low", "norm_high")
_LABEL_BOUND_COLUMNS = ("label_low", "label_high")
_ZONE_MAP_COLUMNS = ["table_file", "table_rows", *_BOUND_COLUMNS, *_LABEL_BOUND_COLUMNS]
_KEY_BITS = 128
_MAX_AXES = 32
# Drop axes whose spread is less than this fraction of the largest spread.
_MIN_SPREAD = 1 / 8
_REGIONS_PER_BATCH = 1024
_FOOTER_CACHE_SIZE = 64
# Bounds are computed in double precision and padded by more than the worst-case rounding error.
_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """An executor-side batch of vectors. `rows` identifies each one, even with duplicate `ids`."""

    points: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    labels: np.ndarray


class ScoreWindows(NamedTuple):
    """Score ranges from `low` to `high`, each belonging to one `anchor`."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Space:
    """A `width`-dimensional space quantized at `scale`, with principal axes as columns of `axes`.

    In that basis, most vectors lie in the cube with minimum `corner` and edge length `side`, which
    the Hilbert curve fills. Outliers are clipped to the cube, which affects only the sort order.
    """

    width: int
    scale: int
    axes: np.ndarray
    corner: np.ndarray
    side: float

    @classmethod
    def of(cls, vectors: DataFrame, scale: int, sample_bytes: int = 8 << 20) -> "Space":
        """Fit the axes on a random sample of `sample_bytes`. Bounds are valid for any axes."""
        n_rows, width = vectors.agg(count("*"), F.max(size("embedding"))).first()
        width = width or 1
        n_samples = max(1, sample_bytes // (8 * width))
        sample = vectors.select("embedding").sample(
            n_samples / max(n_rows, n_samples), seed=0
        )
        points = as_matrix(
            sample.limit(n_samples).toArrow()[0].combine_chunks(), width, scale
        )
        return cls.around(points if len(points) else np.zeros((1, width)), scale)

    @classmethod
    def around(cls, points: np.ndarray, scale: int) -> "Space":
        directions = points / np.maximum(
            np.linalg.norm(points, axis=1, keepdims=True), 1
        )
        axes = np.linalg.svd(directions, full_matrices=False).Vh[:_MAX_AXES].T
        low, high = np.quantile(points @ axes, [0.01, 0.99], axis=0, method="nearest")
        max_spread = (high - low).max()
        keep_axis = high - low >= _MIN_SPREAD * max_spread
        return cls(
            points.shape[1], scale, axes[:, keep_axis], low[keep_axis], max_spread + 1
        )

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        """Project points onto the axes and append the residual norm as the last coordinate.

        The residuals of two points contribute at most the product of their norms to the score. Each
        residual norm is padded by a fraction of the full norm to cover rounding error.
        """
        projected = points @ self.axes
        residual_norm, norm = np.linalg.norm(
            [points - projected @ self.axes.T, points], axis=2
        )
        return np.column_stack([projected, residual_norm + np.sqrt(_TOLERANCE) * norm])

    def boxes(self, points: np.ndarray) -> dict[str, np.ndarray]:
        """Return the points' original and projected bounding boxes and their squared norm range."""
        matrices = points, self.coordinates(points), squared_norms(points)[:, None]
        extrema = (
            agg(matrix, axis=0) for matrix in matrices for agg in (np.min, np.max)
        )
        boxes = dict(zip(_BOUND_COLUMNS, extrema))
        boxes["axes_low"][-1] = -boxes["axes_high"][-1]
        return boxes

    def bounds(
        self, zones: pa.RecordBatch, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each point against each zone's `boxes`.

        The distance-based bound follows from `2 q.x = |q|^2 + |x|^2 - |q - x|^2`.
        """
        low, high, axes_low, axes_high, _, norm_high = (
            _lists_to_matrix(zones[name]) for name in _BOUND_COLUMNS
        )
        projected = self.coordinates(points)
        sq_norm_sum = squared_norms(points) + norm_high
        raw_bounds = _compute_score_bounds(low, high, points)
        axes_bounds = _compute_score_bounds(axes_low, axes_high, projected)
        per_axis = zip(
            projected.T[:-1], axes_low.T[:, :, None], axes_high.T[:, :, None]
        )
        sq_dist = sum(
            (coord - coord.clip(start, end)) ** 2 for coord, start, end in per_axis
        )
        dist_bound = np.maximum(
            (sq_norm_sum - sq_dist) / 2 + _TOLERANCE * sq_norm_sum, -MAX_SCORE
        )
        return np.maximum(raw_bounds[0], axes_bounds[0]), np.min(
            [raw_bounds[1], axes_bounds[1], dist_bound], axis=0
        )

    def in_curve_order(
        self, vectors: DataFrame, n_partitions: int, by_label: bool = False
    ) -> DataFrame:
        """Range-partition and sort vectors by Hilbert key, or by label and then key if `by_label`.

        A frequent label, or even duplicates of a single vector, may span several partitions.
        """

        @arrow_udf("binary")
        def curve_key(embeddings: pa.Array) -> pa.Array:
            bits = min(_KEY_BITS // len(self.corner), MAX_BITS)
            # Small integers sum exactly, so a retried task computes the same keys on any executor.
            points = as_matrix(embeddings, self.width, self.scale).clip(-(2**24), 2**24)
            projected = points @ np.rint(self.axes * 2**16) / 2**16
            cells = (projected - self.corner) / self.side * 2**bits
            keys = hilbert_keys(cells.clip(0, 2**bits - 1), bits)
            offsets = np.arange(len(keys) + 1) * keys.shape[1]
            return binary_array(keys.ravel(), offsets).cast(pa.binary())

        keyed = vectors.withColumn("key", curve_key("embedding"))
        sort_keys = ["label", "key", "row"] if by_label else ["key", "row"]
        return keyed.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )

    def vectors(self, batch: pa.RecordBatch) -> Vectors:
        metadata = (batch[name].to_numpy() for name in ("vec_id", "row", "label"))
        return Vectors(as_matrix(batch["embedding"], self.width, self.scale), *metadata)


@dataclass(frozen=True)
class BlockStore:
    """The `blocks`, `zones` and `regions` tables under `folder` on shared storage.

    Each `regions` row points to one row group of `zones`, and each `zones` row points to one row
    group of `blocks`.
    """

    folder: str
    space: Space
    region_blocks: int = 256

    def write(self, sorted_df: DataFrame, block_rows: int) -> None:
        """Write `row`, `vec_id`, `embedding` and `label` records sorted by `in_curve_order`."""

        def write_and_index(
            df: DataFrame, table: str, rows_per_group: int
        ) -> DataFrame:
            path = f"{self.folder}/{table}"
            options = row_group_options(rows_per_group)
            stored = write_table(df, path, "zstd", **options)
            addressed = with_row_address(stored).withColumn(
                "table_rows", array("table_row")
            )
            return addressed.select(_ZONE_MAP_COLUMNS)

        blocks = map_batches(
            sorted_df, _cut_blocks, _BLOCKS_SCHEMA, self.space, block_rows
        )
        zones = write_and_index(
            write_and_index(blocks, "blocks", 1), "zones", self.region_blocks
        )
        regions = map_batches(
            zones, _enclose_zones, _REGIONS_SCHEMA, self.region_blocks
        )
        # Rebalance to avoid small files, since every search opens all files of this small table.
        write_table(regions.hint("rebalance"), f"{self.folder}/regions", "zstd")

    def search(
        self, anchors: Vectors, windows: ScoreWindows, k: int, same_label: bool
    ) -> tuple[TopKCandidates, np.ndarray]:
        """Return the top `k` rows and the number of blocks read per window. Runs on executors.

        Candidates must have the anchor's label if `same_label` is true, and a different label
        otherwise. The anchor itself is always excluded.
        """
        state = _SearchState(self.space, anchors, windows, k, same_label)
        open_file = lru_cache(_FOOTER_CACHE_SIZE)(TableFile)

        def read_zone(zone: dict, columns: Sequence[str]) -> pa.RecordBatch:
            rows = open_file(zone["table_file"]).take(zone["table_rows"], list(columns))
            return pa.concat_batches(list(rows))

        files = map(TableFile, list_table_files(f"{self.folder}/regions"))
        batches = (
            batch for file in files for batch in file.batches(_REGIONS_PER_BATCH)
        )
        for regions in rebatch_fixed_size(batches, _REGIONS_PER_BATCH):
            zone_maps = (
                read_zone(region, _ZONE_MAP_COLUMNS)
                for region, _ in state.reached(regions)
            )
            # Rebatch so that blocks from small regions (e.g. at the end of a file) rank together.
            for zones in rebatch_fixed_size(zone_maps, self.region_blocks):
                for zone, window_ids in state.reached(zones):
                    flat_block = Vectors(
                        **row_to_arrays(read_zone(zone, Vectors._fields))
                    )
                    points = flat_block.points.reshape(-1, self.space.width)
                    state.scan(flat_block._replace(points=points), window_ids)
        return state.leaders, state.n_read


class _SearchState:
    """Tracks the running top-k candidates and the number of blocks read for each score window."""

    def __init__(
        self,
        space: Space,
        anchors: Vectors,
        windows: ScoreWindows,
        k: int,
        same_label: bool,
    ):
        self.space = space
        self.anchors = anchors
        self.windows = windows
        self.same_label = same_label
        self.leaders = TopKCandidates(len(windows.anchor), k)
        self.n_read = np.zeros(len(windows.anchor), np.int64)

    def reached(self, zones: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield each unpruned zone's address and the windows whose top k it could still improve.

        Zones are pruned lazily against the current top k. Each anchor's most promising zones come
        first, so its k-th best scores rise quickly and prune the rest.
        """
        lower, upper = self.space.bounds(zones, self.anchors.points)
        min_label, max_label = (
            _lists_to_matrix(zones[name]) for name in _LABEL_BOUND_COLUMNS
        )
        has_label = (min_label <= self.anchors.labels) & (
            self.anchors.labels <= max_label
        )
        has_candidates = (
            has_label if self.same_label else ~has_label | (min_label < max_label)
        )
        gap_to_best = (upper.max(axis=0) - upper).min(axis=1)
        addresses = zones.select(_ZONE_MAP_COLUMNS[:2]).to_pylist()
        anchor = self.windows.anchor
        for zone in np.argsort(gap_to_best, kind="stable"):
            overlaps = upper[zone][anchor] >= self._floors()
            overlaps &= lower[zone][anchor] <= self.windows.high
            if len(
                window_ids := np.flatnonzero(overlaps & has_candidates[zone][anchor])
            ):
                yield addresses[zone], window_ids

    def scan(self, block: Vectors, window_ids: np.ndarray) -> None:
        """Score a block's rows and update the top-k candidates of the windows in `window_ids`."""
        self.n_read[window_ids] += 1
        active, inverse = np.unique(
            self.windows.anchor[window_ids], return_inverse=True
        )
        scores = _compute_scores(
            Vectors(*(field[active] for field in self.anchors)), block, self.same_label
        )
        may_improve = scores.max(axis=1)[inverse] >= self._floors()[window_ids]
        window_ids = window_ids[may_improve]
        scores = scores[inverse[may_improve]]
        low = self.windows.low[window_ids, None]
        high = self.windows.high[window_ids, None]
        scores[(scores < low) | (scores > high)] = NO_SCORE
        self.leaders.offer(window_ids, block.ids, scores)

    def _floors(self) -> np.ndarray:
        return np.maximum(self.windows.low, self.leaders.kth)


def _cut_blocks(
    batches: Iterator[pa.RecordBatch], space: Space, n_rows: int
) -> Iterator[dict]:
    for batch in rebatch_fixed_size(batches, n_rows):
        block = space.vectors(batch.sort_by("vec_id"))
        label_bounds = dict(
            zip(_LABEL_BOUND_COLUMNS, (block.labels.min(), block.labels.max()))
        )
        yield arrays_to_row(
            **block._asdict(), **space.boxes(block.points), **label_bounds
        )


def _enclose_zones(batches: Iterator[pa.RecordBatch], n_zones: int) -> Iterator[dict]:
    """Merge each row group of zone maps into one region, or one per batch if it spans batches."""
    for batch in batches:
        file_ids = pc.dictionary_encode(batch["table_file"]).indices.to_numpy()
        rows = batch["table_rows"].flatten().to_numpy()
        starts = run_starts(file_ids, rows // n_zones)
        for start, end in pairwise([*starts, len(batch)]):
            zones, names = batch[start:end], (*_BOUND_COLUMNS, *_LABEL_BOUND_COLUMNS)
            lows = {
                name: _lists_to_matrix(zones[name]).min(axis=0) for name in names[::2]
            }
            highs = {
                name: _lists_to_matrix(zones[name]).max(axis=0) for name in names[1::2]
            }
            region = arrays_to_row(table_rows=rows[start:end], **lows, **highs)
            yield region | {"table_file": zones["table_file"][:1]}


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _compute_score_bounds(
    low: np.ndarray, high: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bound the inner product of each box with each point using interval arithmetic."""
    positive = np.maximum(points, 0).T
    negative = np.minimum(points, 0).T
    margin = _TOLERANCE * (np.maximum(high, -low) @ (positive - negative))
    lower = np.minimum(low @ positive + high @ negative - margin, MAX_SCORE)
    return lower, np.maximum(high @ positive + low @ negative + margin, -MAX_SCORE)


def _compute_scores(anchors: Vectors, block: Vectors, same_label: bool) -> np.ndarray:
    scores = inner_products(anchors.points, block.points)
    labels_match = anchors.labels[:, None] == block.labels
    scores[(labels_match != same_label) | (anchors.rows[:, None] == block.rows)] = (
        NO_SCORE
    )
    return scores
