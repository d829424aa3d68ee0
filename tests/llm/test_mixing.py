import math
from collections import Counter, defaultdict
from struct import pack

import pytest
from pyspark.sql.functions import col, when

from seqlake.llm import queries
from seqlake.llm.mixing import explode_copies, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_input_rows,
    spark_hash,
    split_words,
)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: rank % 3 + 1 for rank, name in enumerate(names)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [name for name in weights if scale * weights[name] > 3 * sizes[name]]
        if not over_cap:
            return capped_targets | {
                name: scale * weight for name, weight in weights.items()
            }
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


def reference_copy_counts(source, sizes, target):
    """Yield (doc_id, size * copies) by systematic sampling of a source's size-sorted documents."""
    zero = pack("<i", 0)
    start = spark_hash(zero, zero, source.encode()) % 10**9 / 10**9
    for doc_id in sorted(
        sizes, key=lambda n: (sizes[n], spark_hash(zero, pack("<q", n)))
    ):
        end = start + target / sum(sizes.values())
        yield doc_id, sizes[doc_id] * (math.floor(end) - math.floor(start))
        start = end


def assert_mix_matches_targets(plan, sizes):
    by_source = defaultdict(list)
    targets = reference_targets(sizes)
    for row in plan:
        by_source[row.source].append(row)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        expected = row.target / max(row.source_size, 1)
        assert math.floor(expected) <= row.copies <= math.ceil(expected) <= 3
    for source, rows in by_source.items():
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - targets[source]) <= max(row.size for row in rows)


def test_edge_case_sources_meet_targets_regardless_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, "w " * (n % 37), None, "hot") for n in range(600)]
    rows += [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(7, "same row " * 9, None, "é")] * 60 + [
        (None, "no id " * 40, None, "Z")
    ] * 9
    rows += [
        (1, None, None, ""),
        (2, "long " * 3000, None, "😀"),
        (3, "a b", None, "￿"),
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    plan = plan_mix(make_documents_df(spark, rows), queries.cyclic_weight)
    plan_rows = plan.collect()
    assert len(plan_rows) == len(rows) and {row.row for row in plan_rows} == {"extra"}
    assert_mix_matches_targets(plan_rows, sizes)

    reordered_mix = explode_copies(
        plan_mix(make_documents_df(spark, rows[::-1]), queries.cyclic_weight)
    ).collect()
    assert Counter(
        (row.doc_id, row.source, row.copy) for row in reordered_mix
    ) == Counter(
        (row.doc_id, row.source, copy)
        for row in plan_rows
        for copy in range(row.copies)
    )


def test_named_weights_with_budget_exceeding_repeat_caps(spark):
    rows = [
        (1, None, None, "a", 10),
        (2, None, None, "b", 30),
        (3, None, None, "c", 60),
    ]
    rows += [(4, None, None, "a", None)]

    def weight(source, rank):
        return when(source == "a", 1).when(source == "b", 2)

    plan = plan_mix(
        make_documents_df(spark, rows),
        weight,
        col("n_chars"),
        budget_share=5,
        max_repeats=2,
    )
    assert sorted(plan.select("doc_id", "size", "target", "copies").collect()) == [
        (1, 10, 20, 2),
        (2, 30, 60, 2),
        (3, 60, 0, 0),
        (4, 0, 20, 2),
    ]


def test_empty_table(spark):
    assert explode_copies(
        plan_mix(make_documents_df(spark, []), queries.cyclic_weight)
    ).isEmpty()


def test_job_on_sample_corpus(spark, given_tables):
    by_source, expected_sizes = defaultdict(dict), {}
    for row in read_input_rows(given_tables, "documents"):
        by_source[row["source"]][row["doc_id"]] = len(split_words(row["text"]))
    sizes = {source: sum(doc_sizes.values()) for source, doc_sizes in by_source.items()}
    for source, target in reference_targets(sizes).items():
        expected_sizes.update(reference_copy_counts(source, by_source[source], target))
    plan = queries.mix_sources(spark, given_tables).collect()
    assert {row.doc_id: row.taken for row in plan} == expected_sizes
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_mix_matches_targets(plan, sizes)
