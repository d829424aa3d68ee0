"""Connected components of similar members in groups of any size, without enumerating all pairs.

Members are compared in tiles of bounded size. Each tile produces a spanning forest and skips pairs
that are already connected. A group that spans several tiles takes up to three steps:

1. Compare the members within each block and pass one representative (`delegate`) per component to
   the next round, as long as that halves the member count. This connects near-duplicate clusters.
2. If the group still has several components, partition it into sides: one for each of the largest
   clusters and one for the remaining members. If the remainder is large, members that a candidate
   filter proves mutually dissimilar get a separate side. Compute the distance from every member to
   a pivot of each large cluster.
3. By the triangle inequality, similar members have similar distances to every pivot. A member is
   therefore a candidate for another side only if its distances are near that side's bounding box.
   Compare the candidate blocks pairwise so that no edge is missed.

The cost is linear in the size of the clusters. Only the candidates are compared block by block.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from seqlake.llm.arrays import run_starts, rebatch_by_key
from seqlake.operators.components import connected_components_from_materialized
from seqlake.operators.skew import skew_safe_lookup
from seqlake.storage import map_batches
from seqlake.workspace import Scratch, repartition_for_write

# Takes a tile's payloads and returns a function giving the distances from one member to others, by
# index. The distance must be a metric, scaled so that members are similar up to a distance of 1.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
# Takes a materialized table of distinct `node`s and keeps at least one node of every similar pair.
CandidateFilter = Callable[[DataFrame], DataFrame]
# Writes a narrow table to storage and reads it back.
_Materializer = Callable[[DataFrame], DataFrame]

_MAX_SIDES = 16
_SCREENED_OUT_SIDE = -1
# Up to this many blocks, pairwise comparison is faster than running the candidate filter.
_MAX_UNSCREENED_BLOCKS = 4
# Approximate minimum number of members per block in step 1, regardless of their size.
_MIN_BLOCK_MEMBERS = 4
_DISTANCE_THRESHOLD = 1 + 1e-9
_MEMBERS_SCHEMA = "group bigint, node bigint, load double, root bigint"
_FOREST_SCHEMA = f"{_MEMBERS_SCHEMA}, is_split boolean, delegate bigint"
_PLACED_SCHEMA = f"{_MEMBERS_SCHEMA}, side bigint, distances array<double>"


def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparison: Comparison,
    scratch: Scratch,
    candidate_filter: CandidateFilter = lambda nodes: nodes,
) -> DataFrame:
    """Return the `component` of each `node` that is similar to another member of one of its groups.

    `members` is a materialized table of `group`, `node` and `load`, the fraction of a block that
    the member occupies. `payloads` is a materialized table with the `payload` of each `node`.
    """
    n_members = members.count()

    def materialize(df: DataFrame) -> DataFrame:
        return scratch.keep(repartition_for_write(df, n_members))

    def map_tiles(
        assignments: DataFrame,
        func: Callable = _build_spanning_forests,
        schema: str = _FOREST_SCHEMA,
    ):
        return materialize(
            map_batches(
                _attach_tile_payloads(assignments, payloads), func, schema, comparison
            )
        )

    forests, representatives = [], members
    for seed in count():
        forests.append(map_tiles(_assign_blocks(representatives, seed, materialize)))
        if (split_members := forests[-1].filter("is_split")).isEmpty():
            break
        if (
            representatives := materialize(
                _get_halved_group_representatives(split_members)
            )
        ).isEmpty():
            break
    components = connected_components_from_materialized(
        _forest_edges(reduce(DataFrame.union, forests))
    )
    if (split_members := forests[0].filter("is_split")).isEmpty():
        return components

    with_sides = materialize(_assign_sides(split_members, components, materialize))
    if with_sides.isEmpty():
        return components
    if not (nodes_to_filter := with_sides.filter("in_crowd").select("node")).isEmpty():
        with_sides = materialize(
            _separate_screened_out(
                with_sides, candidate_filter(materialize(nodes_to_filter.distinct()))
            )
        )
    with_distances = map_tiles(
        _assign_blocks_with_pivots(with_sides), _compute_pivot_distances, _PLACED_SCHEMA
    )
    new_edges = _forest_edges(
        map_tiles(_assign_candidate_tiles(with_distances, materialize))
    )
    if new_edges.isEmpty():
        return components
    return connected_components_from_materialized(new_edges.union(components))


def _assign_blocks(
    members: DataFrame, seed: int, materialize: _Materializer
) -> DataFrame:
    n_blocks = ceil(F.sum(least("load", lit(1 / _MIN_BLOCK_MEMBERS))))
    groups = materialize(members.groupBy("group").agg(n_blocks.alias("n_blocks")))
    tile = _hash_to_block(col("n_blocks"), seed)
    columns = {"root": col("node"), "is_split": col("n_blocks") > 1, "tile": tile}
    return (
        skew_safe_lookup(members, groups, ["group"], "inner")
        .withColumns(columns)
        .drop("n_blocks")
    )


def _get_halved_group_representatives(forest: DataFrame) -> DataFrame:
    is_representative = col("node") == col("delegate")
    groups = forest.groupBy("group").agg(
        avg(is_representative.cast("int")).alias("share")
    )
    representatives = forest.filter(is_representative).select("group", "node", "load")
    return skew_safe_lookup(
        representatives, groups.filter("share <= 0.5"), ["group"], "semi"
    )


def _forest_edges(forest: DataFrame) -> DataFrame:
    return forest.filter("root != delegate").selectExpr("root as a", "delegate as b")


def _assign_sides(
    split_members: DataFrame, components: DataFrame, materialize: _Materializer
) -> DataFrame:
    """Assign a `side` to each member of a group with several components.

    Side 0 holds the members that are not in one of the largest clusters.
    """
    with_roots = materialize(
        skew_safe_lookup(split_members, components, ["node"]).select(
            "group", "node", "load", coalesce("component", "node").alias("root")
        )
    )
    clusters = with_roots.groupBy("group", "root").agg(
        F.sum("load").alias("load"), min_by("node", xxhash64("node")).alias("pivot")
    )
    large_clusters = collect_list(
        when(col("load") > 1, struct("load", "root", "pivot"))
    )
    groups = clusters.groupBy("group").agg(
        F.count("*").alias("n_families"),
        ceil(F.sum("load")).alias("n_blocks"),
        F.slice(sort_array(large_clusters, asc=False), 1, _MAX_SIDES).alias("sides"),
    )
    side = array_position("sides.root", col("root"))
    n_remaining_blocks = aggregate(
        "sides.load", col("n_blocks").cast("double"), lambda acc, load: acc - load
    )
    return skew_safe_lookup(
        with_roots, groups.filter("n_families > 1"), ["group"], "inner"
    ).select(
        *with_roots.columns,
        "n_blocks",
        side.alias("side"),
        array_contains("sides.pivot", col("node")).alias("is_pivot"),
        ((side == 0) & (n_remaining_blocks > _MAX_UNSCREENED_BLOCKS)).alias("in_crowd"),
    )


def _separate_screened_out(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Move filtered-out members to their own side, as they need no comparison with each other."""
    is_filtered_out = col("in_crowd") & col("has_passed").isNull()
    return (
        skew_safe_lookup(
            members, candidates.withColumn("has_passed", lit(True)), ["node"]
        )
        .withColumn(
            "side", when(is_filtered_out, _SCREENED_OUT_SIDE).otherwise(col("side"))
        )
        .drop("has_passed")
    )


def _assign_blocks_with_pivots(members: DataFrame) -> DataFrame:
    """Hash each member to a block and replicate each pivot to all other blocks of its group."""
    own_block = _hash_to_block(col("n_blocks"))
    blocks = when(col("is_pivot"), _block_indices(col("n_blocks"))).otherwise(
        array(own_block)
    )
    return members.withColumn("tile", explode(blocks)).withColumn(
        "is_home", col("tile") == own_block
    )


def _assign_candidate_tiles(
    members: DataFrame, materialize: _Materializer
) -> DataFrame:
    """Assign one tile to every pair of candidate blocks, for each pair of sides."""
    side = col("side")
    other_side = col("rival")
    distances = col("distances")

    def aggregate_distances(agg_func: Callable[[Column], Column]) -> Column:
        return array_compact(
            array(*(agg_func(get(distances, i)) for i in range(_MAX_SIDES)))
        )

    def is_candidate_side(box: Column) -> Column:
        def is_out_of_range(distance: Column, pivot: Column) -> Column:
            return ~distance.between(
                box["low"][pivot] - _DISTANCE_THRESHOLD,
                box["high"][pivot] + _DISTANCE_THRESHOLD,
            )

        is_near = ~array_contains(transform(distances, is_out_of_range), True)
        return ((box["side"] != side) | (side == 0)) & is_near

    bounding_boxes = (
        members.groupBy("group", "side")
        .agg(
            aggregate_distances(F.min).alias("low"),
            aggregate_distances(F.max).alias("high"),
        )
        .groupBy("group")
        .agg(collect_list(struct("side", "low", "high")).alias("boxes"))
    )
    candidate_sides = explode(F.filter("boxes", is_candidate_side)["side"])
    candidates = skew_safe_lookup(
        members, bounding_boxes, ["group"], "inner"
    ).withColumn("rival", candidate_sides)
    candidates = materialize(
        candidates.withColumn("bout", sort_array(array(side, other_side))).drop(
            "boxes", "distances"
        )
    )
    n_blocks = (ceil(F.sum(when(side == col("bout")[i], col("load")))) for i in (0, 1))
    side_pairs = candidates.groupBy("group", "bout").agg(
        array(*n_blocks).alias("n_blocks")
    )

    index_in_pair = (side > other_side).cast("int")
    n_own_blocks = get("n_blocks", index_in_pair)
    n_other_blocks = get("n_blocks", 1 - index_in_pair)
    own_block = array(side, "block")
    other_block = array(other_side, "partner")
    return (
        skew_safe_lookup(candidates, side_pairs, ["group", "bout"], "inner")
        .withColumns(
            {
                "block": _hash_to_block(n_own_blocks),
                "partner": explode(_block_indices(n_other_blocks)),
            }
        )
        .filter((own_block != other_block) | (n_own_blocks == 1))
        .withColumns(
            {"tile": sort_array(array(own_block, other_block)), "is_split": lit(True)}
        )
        .select("tile", "group", "node", "load", "root", "is_split")
    )


def _hash_to_block(n_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("node", lit(seed)), n_blocks)


def _block_indices(n_blocks: Column) -> Column:
    return sequence(lit(0), n_blocks - 1)


def _attach_tile_payloads(assignments: DataFrame, payloads: DataFrame) -> DataFrame:
    with_tile_keys = assignments.withColumn("tile", xxhash64("group", "tile"))
    with_payloads = skew_safe_lookup(with_tile_keys, payloads, ["node"], "inner")
    return with_payloads.repartition("tile").sortWithinPartitions("tile", "node")


def _iter_tile_slices(batch: pa.RecordBatch) -> Iterator[slice]:
    offsets = [*run_starts(batch["tile"].to_numpy()), len(batch)]
    return (slice(start, end) for start, end in pairwise(offsets))


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], comparison: Comparison
) -> Iterator[dict]:
    """Set `delegate` to the root of the member that found the most edges in each component."""
    for batch in rebatch_by_key(batches, "tile"):
        roots = batch["root"].to_numpy()
        tiles = batch["tile"].to_numpy()
        labels = roots.copy()
        edge_counts = np.zeros(len(batch), np.int64)
        for tile in _iter_tile_slices(batch):
            _merge(labels[tile], edge_counts[tile], comparison(batch["payload"][tile]))
        order = np.lexsort((-edge_counts, labels, tiles))
        representatives = np.empty_like(roots)
        starts = run_starts(tiles[order], labels[order])
        representatives[order] = np.repeat(
            roots[order[starts]], np.diff(starts, append=len(order))
        )
        yield dict(zip(batch.column_names, batch.columns), delegate=representatives)


def _merge(
    labels: np.ndarray, edge_counts: np.ndarray, distance_func: Callable
) -> None:
    """Merge the labels of connected members and count the edges each member finds, in place."""
    for member in range(len(labels) - 1):
        unconnected = (
            member + 1 + np.flatnonzero(labels[member + 1 :] != labels[member])
        )
        if not len(unconnected):
            return
        if len(matches := unconnected[distance_func(member, unconnected) <= 1]):
            labels[np.isin(labels, labels[matches])] = labels[member]
            edge_counts[member] = len(matches)


def _compute_pivot_distances(
    batches: Iterator[pa.RecordBatch], comparison: Comparison
) -> Iterator[dict]:
    """Compute the `distances` from each member to its group's pivots, ordered by side."""
    for batch in rebatch_by_key(batches, "tile"):
        is_pivot = batch["is_pivot"].to_numpy(zero_copy_only=False)
        sides = batch["side"].to_numpy()
        distances = [[]] * len(batch)
        for tile in _iter_tile_slices(batch):
            if len(pivots := np.flatnonzero(is_pivot[tile])):
                distance_func = comparison(batch["payload"][tile])
                member_indices = np.arange(tile.stop - tile.start)
                sorted_pivots = pivots[np.argsort(sides[tile][pivots])]
                distances[tile] = np.transpose(
                    [distance_func(pivot, member_indices) for pivot in sorted_pivots]
                ).tolist()
        with_distances = batch.append_column(
            "distances", pa.array(distances, pa.list_(pa.float64()))
        )
        without_replicas = with_distances.drop_columns(["payload"]).filter(
            batch["is_home"]
        )
        yield dict(zip(without_replicas.column_names, without_replicas.columns))
