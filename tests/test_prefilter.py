import os

import pytest
from pyspark.sql.functions import col, count, count_if

from seqlake.operators.prefilter import KeyFilter
from seqlake.operators.skew import broadcast_lookup_if_small
from seqlake.storage import mounted_path
from seqlake.workspace import Scratch


@pytest.mark.parametrize(
    ("max_bytes", "most_passed"), [(1 << 20, 1020), (1000, 6000), (8, 50_000)]
)
def test_key_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most_passed):
    key_filter = KeyFilter(spark.range(1000), max_bytes)
    filtered_df = spark.range(50_000).filter(key_filter.might_hold("id"))
    n_true_positives, n_passed = filtered_df.agg(
        count_if(col("id") < 1000), count("*")
    ).first()
    assert n_true_positives == 1000 and n_passed <= most_passed


def test_empty_key_filter_rejects_all_rows(spark):
    assert spark.range(100).filter(KeyFilter(spark.range(0)).might_hold("id")).isEmpty()


def test_lookup_returns_same_rows_above_and_below_broadcast_threshold(spark):
    lookup_df = spark.range(2).withColumn("value", col("id") + 10)
    for threshold in (0, 1 << 20):
        result_df = broadcast_lookup_if_small(
            spark.range(3), lookup_df, ["id"], max_broadcast_bytes=threshold
        )
        assert sorted(result_df.collect()) == [(0, 10), (1, 11), (2, None)]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert not os.path.exists(mounted_path(scratch.folder))
