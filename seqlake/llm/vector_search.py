"""Exact top-k inner product search, using one KD-tree per shard of vectors.

Each tree is built once, without repartitioning the vectors, and written to shared storage. Each
task searches the trees sequentially for a block of queries, using each query's current k-th best
score to prune the next tree from the root down. Only queries and their hits are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from seqlake.llm.arrays import arrays_to_row, row_to_arrays, rebatch_fixed_size
from seqlake.llm.kd_tree import KdTree
from seqlake.llm.vectors import (
    TopKCandidates,
    as_matrix,
    null_if_overflow,
    filter_valid_vectors,
)
from seqlake.sources.row_groups import TableFile, row_group_options, list_table_files
from seqlake.storage import map_batches
from seqlake.workspace import Scratch, materialize, write_table

_TREES_SCHEMA = (
    "points array<double>, ids array<bigint>, rows array<bigint>, "
    "low array<double>, high array<double>, norms array<double>"
)
_HITS_SCHEMA = "query_row bigint, query_id bigint, vec_id bigint, score bigint"


def top_inner_products(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    shard_bytes: int = 8 << 20,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top `k` other rows by inner product for each row matching `is_query`.

    Components are quantized to `floor(scale * x)`, so scores are exact integers. The result has
    `query_id`, a 1-based `rank`, `vec_id` and `score`; ties go to the smaller `vec_id`. Each task
    holds a tree over about `shard_bytes` of vectors and a block of at most `block_rows` queries.

    Rows with a null `vec_id` or `embedding`, or a null or non-finite component, are excluded.
    Magnitude never excludes a row: a score that overflows 64 bits ranks first or last and is
    returned as null. Shorter vectors are zero-padded. Duplicate rows are treated as separate
    queries and can match each other.
    """
    spark = embeddings.sparkSession
    with Scratch(spark) as scratch:
        vectors = scratch.keep(filter_valid_vectors(embeddings, is_query=is_query))
        max_width = greatest(F.max(size("embedding")), lit(1))
        n_queries, width = vectors.agg(count_if("is_query"), max_width).first()
        shard_rows = max(1, shard_bytes // (8 * width))
        forest = scratch.new_path()
        trees = map_batches(
            vectors, _build_trees, _TREES_SCHEMA, width, scale, shard_rows
        )
        write_table(trees, forest, "zstd", **row_group_options(1))

        # If there are too few blocks to use every core, also split the trees across tasks.
        n_blocks = max(1, -(-n_queries // block_rows))
        n_parts = -(-spark.sparkContext.defaultParallelism // n_blocks)
        partition_id = pmod(xxhash64("row"), lit(n_blocks)) * n_parts + col("part")
        queries = (
            vectors.filter("is_query")
            .withColumn("part", explode(sequence(lit(0), lit(n_parts - 1))))
            .repartitionById(n_blocks * n_parts, partition_id.cast("int"))
        )
        search_args = forest, n_parts, width, scale, block_rows, k
        hits = map_batches(queries, _search_forest, _HITS_SCHEMA, *search_args)
        by_score = Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
        top_k = hits.withColumn("rank", row_number().over(by_score)).filter(
            col("rank") <= k
        )
        return materialize(
            top_k.select("query_id", "rank", "vec_id", null_if_overflow("score"))
        )


def _build_trees(
    batches: Iterator[pa.RecordBatch], width: int, scale: int, shard_rows: int
) -> Iterator[dict]:
    for shard in rebatch_fixed_size(batches, shard_rows):
        points = as_matrix(shard["embedding"], width, scale)
        tree = KdTree.build(points, shard["vec_id"].to_numpy(), shard["row"].to_numpy())
        yield arrays_to_row(**vars(tree))


def _search_forest(
    batches: Iterator[pa.RecordBatch],
    forest: str,
    n_parts: int,
    width: int,
    scale: int,
    block_rows: int,
    k: int,
) -> Iterator[dict]:
    for block in rebatch_fixed_size(batches, block_rows):
        for part in block["part"].unique().to_pylist():
            batch = block.filter(pc.equal(block["part"], part))
            queries = as_matrix(batch["embedding"], width, scale)
            rows = batch["row"].to_numpy()
            top_k = TopKCandidates(len(batch), k)
            for location in list_table_files(forest)[part::n_parts]:
                for tree_row in TableFile(location).batches(1):
                    KdTree.from_flat(row_to_arrays(tree_row), width).search(
                        queries, rows, top_k
                    )
            query_indices, _ = hit_indices = top_k.found()
            yield {
                "query_row": rows[query_indices],
                "query_id": batch["vec_id"].take(query_indices),
                "vec_id": top_k.ids[hit_indices],
                "score": top_k.scores[hit_indices],
            }
