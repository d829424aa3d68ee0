import math
import zlib
from collections import Counter, defaultdict
from struct import pack

import pytest

from seqlake.llm import queries
from seqlake.llm.sharding import assign_shards, rendezvous_shard
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_input_rows,
    spark_hash,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_match_weights_and_resharding_moves_minimal_keys(spark):
    layouts = [[1, 2, 5], [1, 2, 5, 2], [1, 0, 5], [1, 4, 5]]
    shard_table = (
        spark.range(40_000)
        .select(*(rendezvous_shard("id", weights) for weights in layouts))
        .toArrow()
    )
    base, added, removed, upweighted = assignments = [
        column.to_pylist() for column in shard_table.columns
    ]
    for weights, shards in zip(layouts, assignments):
        shares = [Counter(shards)[shard] / len(shards) for shard in range(len(weights))]
        assert shares == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert {new for old, new in zip(base, added) if old != new} == {3}
    assert {old for old, new in zip(base, removed) if old != new} == {1}
    assert {new for old, new in zip(base, upweighted) if old != new} == {1}


def test_selects_shard_with_highest_rendezvous_score(spark):
    def compute_score(key, shard):
        bits = (
            spark_hash(pack("<i", 7), pack("<q", key), pack("<i", shard)) % 2**64 >> 12
        )
        return weights[shard] / -math.log((bits + 0.5) / 2**52)

    weights = [1, 2.5, 0, 4]
    for key, shard in (
        spark.range(-500, 500)
        .select("id", rendezvous_shard("id", weights, 7))
        .collect()
    ):
        assert shard == max(
            range(len(weights)), key=lambda shard: compute_score(key, shard)
        )


def test_null_and_duplicate_keys_get_consistent_shards_and_unique_slots(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "x")] * 3,
        *[(99, "long " * 50_000)] * 20,
    ]
    assignments = assign_shards(make_documents_df(spark, rows), [1, 1, 1]).collect()
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(rows)
    assert (
        len({(row.doc_id, row.shard) for row in assignments})
        == len(EDGE_CASE_TEXTS) + 2
    )
    assert {row["_block"] for row in assignments} == {"extra"}
    assert_contiguous_slots(assignments)


def test_empty_table(spark):
    assert assign_shards(make_documents_df(spark, []), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)


def test_job_on_sample_corpus(spark, given_tables):
    assignments = queries.shard_documents(spark, given_tables).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(given_tables, "documents")
    }
    assert sorted(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {row.shard for row in assignments} == set(range(16))
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        16
    }
    assert_contiguous_slots(assignments)
