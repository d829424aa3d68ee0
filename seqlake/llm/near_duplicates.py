"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Collapse documents with identical shingle sets into one node with one signature.
2. Compare the signatures of nodes that share a multi-index key. Every pair within the radius is
   guaranteed to share one, and the connected components of these pairs form candidate clusters.
3. Verify matches within each cluster on the full shingle sets. Only these texts are shuffled.

Pages built from the same template create hot keys without being near-duplicates. In such oversized
groups, steps 2 and 3 skip pairs in which both nodes have too many unique shingles to match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from seqlake.llm.arrays import slice_batches
from seqlake.llm.group_links import CandidateFilter, connect_within_groups
from seqlake.llm.minhash import MultiIndex, Similarity
from seqlake.llm.shared_keys import MARKS_SCHEMA, mark_batch_keys, filter_shared_keys
from seqlake.llm.texts import (
    KEY_TYPE,
    join_annotations,
    join_by_key,
    keyed_bytes,
    text_key,
    text_or_empty,
)
from seqlake.operators.frames import unique_column_name
from seqlake.operators.skew import skew_safe_lookup
from seqlake.storage import map_batches
from seqlake.workspace import (
    Scratch,
    repartition_for_write,
    materialize,
    shuffle_cleanup,
)

_SKETCHES_SCHEMA = f"doc_id bigint, key {KEY_TYPE}, n_shingles bigint, set_digest binary, signature binary"
_KEYS_SCHEMA = f"bucket bigint, node bigint, {MARKS_SCHEMA}"
_SHINGLES_SCHEMA = f"shingle bigint, node bigint, n_shingles bigint, {MARKS_SCHEMA}"
# Minimum text size for load estimates, since comparing sets costs more than their size suggests.
_MIN_TEXT_BYTES = 2048


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    index: MultiIndex | None = None,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest `doc_id` in the row's connected component of near-duplicates, and
    is null only if all its ids are null. `kept` is true for every row with that id, including
    duplicate rows.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no
    shingles and matches nothing. Each task compares about `2 * block_bytes` of data at a time.
    """
    component_id = col("first.doc_id")
    return _assign_components(
        documents, similarity, index or MultiIndex(), block_bytes
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    index: MultiIndex | None = None,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per `find_near_duplicates` component."""
    components = _assign_components(
        documents, similarity, index or MultiIndex(), block_bytes
    )
    is_first = bool_or(col("key") == col("first.key")).alias("is_first")
    # Flag keys that have rows to drop: false drops all of them, true keeps exactly one.
    flags = materialize(
        components.filter("n_shingles > 0")
        .groupBy("key")
        .agg(is_first, count("*").alias("n_rows"))
        .filter("not is_first or n_rows > 1")
        .select("key", "is_first")
    )
    flag_col = unique_column_name("is_first", documents)
    unique = join_annotations(documents, flags, flag_col).filter(col(flag_col).isNull())
    duplicates = join_annotations(documents, flags.filter("is_first"), flag_col).filter(
        col(flag_col)
    )
    return unique.unionByName(duplicates.dropDuplicates(["doc_id", "text"])).drop(
        flag_col
    )


def _assign_components(
    documents: DataFrame, similarity: Similarity, index: MultiIndex, block_bytes: int
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `n_shingles` and component representative (`first`)."""
    texts = documents.select(
        "doc_id", text_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    doc_ref = struct(col("doc_id").isNull().alias("is_unnamed"), "doc_id", "key")
    with Scratch(documents.sparkSession) as scratch, shuffle_cleanup(scratch.spark):
        sketches = scratch.keep(
            map_batches(texts, _sketch, _SKETCHES_SCHEMA, similarity, index)
        )
        n_rows = sketches.count()
        distinct_sets = (
            sketches.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(F.min(doc_ref).alias("first"), any_value("signature").alias("payload"))
        )
        nodes = scratch.keep(
            repartition_for_write(distinct_sets, n_rows).withColumn(
                "node", monotonically_increasing_id()
            )
        )

        def with_texts(node_subset: DataFrame) -> DataFrame:
            text_keys = skew_safe_lookup(
                nodes.select("node", "first.key"), node_subset, ["node"], "inner"
            )
            return join_by_key(
                keyed_bytes(documents),
                scratch.keep(repartition_for_write(text_keys, n_rows)),
            )

        def prefilter(node_subset: DataFrame) -> DataFrame:
            return _filter_by_shingle_overlap(with_texts(node_subset), similarity)

        signatures = nodes.select("node", "payload")
        clusters = _hamming_clusters(
            signatures, n_rows, index, prefilter, block_bytes, scratch
        )
        components = _verify_candidates(
            scratch.keep(with_texts(clusters)), similarity, block_bytes, scratch
        )

        members = skew_safe_lookup(nodes.drop("payload"), components, ["node"])
        members = members.withColumn("component", coalesce("component", "node"))
        members = scratch.keep(repartition_for_write(members, n_rows))
        representatives = members.groupBy("component").agg(
            F.min("first").alias("first")
        )
        by_set = skew_safe_lookup(
            members.drop("first"), representatives, ["component"]
        ).select("set_digest", "first")
        rows = skew_safe_lookup(sketches.drop("signature"), by_set, ["set_digest"])
        representative = coalesce("first", doc_ref).alias("first")
        return materialize(
            repartition_for_write(
                rows.select("doc_id", "key", "n_shingles", representative), n_rows
            )
        )


def _hamming_clusters(
    signatures: DataFrame,
    n_rows: int,
    index: MultiIndex,
    prefilter: CandidateFilter,
    block_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the cluster (`group`) of each `node` with a candidate match within the radius."""
    keys = map_batches(signatures, _index_keys, _KEYS_SCHEMA, index)
    shared_keys = scratch.keep(
        repartition_for_write(filter_shared_keys(keys, "bucket"), n_rows)
    )
    # Near-duplicates collide in dozens of buckets, so deduplicate buckets with identical members.
    members_digest = (
        bit_xor(xxhash64("node", lit(i))).alias(f"half_{i}") for i in (0, 1)
    )
    buckets = shared_keys.groupBy("bucket").agg(*members_digest)
    unique_buckets = buckets.groupBy("half_0", "half_1").agg(
        F.min("bucket").alias("bucket")
    )
    load = lit(min(1.0, 2 * index.length / block_bytes)).alias("load")
    members = skew_safe_lookup(
        shared_keys, unique_buckets.select("bucket"), ["bucket"], "inner"
    )
    members = members.select(col("bucket").alias("group"), "node", load)
    members = scratch.keep(repartition_for_write(members, n_rows))
    clusters = connect_within_groups(
        members, signatures, index.comparison, scratch, prefilter
    )
    return clusters.withColumnRenamed("component", "group")


def _verify_candidates(
    candidates: DataFrame, similarity: Similarity, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the `component` of each `node` that matches another on its full shingle set."""
    n_bytes = greatest(octet_length("bytes"), lit(_MIN_TEXT_BYTES))
    load = least(n_bytes / block_bytes, lit(1.0)).alias("load")
    members = scratch.keep(candidates.select("group", "node", load))
    texts = candidates.select("node", col("bytes").alias("payload"))

    def prefilter(node_subset: DataFrame) -> DataFrame:
        return _filter_by_shingle_overlap(
            skew_safe_lookup(candidates, node_subset, ["node"], "semi"), similarity
        )

    return connect_within_groups(
        members, texts, similarity.comparison, scratch, prefilter
    )


def _filter_by_shingle_overlap(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each `node` that shares enough shingles with all others combined to allow a match.

    Two sets with Jaccard similarity `t` overlap by `2t / (1 + t)` of their mean size, so at least
    that fraction of the smaller set's shingles must appear in another text.
    """
    texts = texts.select("node", "bytes")
    percent = similarity.percent
    shingles = map_batches(texts, _list_shingles, _SHINGLES_SCHEMA, similarity)
    shared_counts = (
        filter_shared_keys(shingles, "shingle").groupBy("node", "n_shingles").count()
    )
    meets_threshold = (100 + percent) * col("count") >= 2 * percent * col("n_shingles")
    return shared_counts.filter(meets_threshold).select("node")


def _sketch(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, index: MultiIndex
) -> Iterator[dict]:
    for batch in slice_batches(batches, "bytes"):
        shingle_sets = [
            similarity.shingles(text) for text in batch["bytes"].to_pylist()
        ]
        yield {
            "doc_id": batch["doc_id"],
            "key": batch["key"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_digest": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "signature": [
                index.signature(shingles).tobytes() for shingles in shingle_sets
            ],
        }


def _list_shingles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[dict]:
    for batch in slice_batches(batches, "bytes"):
        shingle_sets = [
            similarity.shingles(text) for text in batch["bytes"].to_pylist()
        ]
        shingles = np.concatenate(shingle_sets).view(np.int64)
        sizes = [*map(len, shingle_sets)]
        nodes, n_shingles = np.repeat([batch["node"].to_numpy(), sizes], sizes, axis=1)
        yield {
            "shingle": shingles,
            "node": nodes,
            "n_shingles": n_shingles,
        } | mark_batch_keys(shingles)


def _index_keys(batches: Iterator[pa.RecordBatch], index: MultiIndex) -> Iterator[dict]:
    for batch in slice_batches(batches, "payload", 1 << 20):
        keys = index.keys(batch["payload"])
        nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
        yield {"bucket": keys.ravel(), "node": nodes} | mark_batch_keys(keys.ravel())
