"""Joins and running aggregates that stay parallel when keys are heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from seqlake.operators.frames import unique_column_name
from seqlake.workspace import materialize


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has at most one row per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle and nothing downstream depends on that partitioning. Neither holds after an
    aggregation or between two joins on the same key. Adding a hash of the keys as an extra join
    key forces dedicated shuffles for the join, and lets it sort integers instead of paths with
    long common prefixes. Spark still broadcasts `lookup_df` if its measured size is small.
    """
    hash_col = unique_column_name("_route", df, lookup_df)
    key_hash = xxhash64(*keys)
    left = df.withColumn(hash_col, key_hash)
    right = lookup_df.withColumn(hash_col, key_hash)
    return left.join(right, [hash_col, *keys], how).drop(hash_col)


def broadcast_lookup_if_small(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Join to a materialized, usually small `lookup_df`, broadcasting it to avoid shuffling `df`.

    Measures `lookup_df` first and falls back to `skew_safe_lookup` if it exceeds the limit.
    """
    n_bytes = lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if n_bytes > max_broadcast_bytes:
        return skew_safe_lookup(df, lookup_df, keys, how)
    return df.join(broadcast(lookup_df), list(keys), how)


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str | Column],
    **aggregates: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same `key`, ordered by `order_cols`.

    Each aggregate is given as `name=(function, value)`. The function must be able to merge its own
    partial results, like `F.sum` or `F.max`. The result is null if no value precedes the row. The
    key must not be null.

    A plain window would sort all rows of a key in one task. Instead, `df` is range-partitioned
    into evenly sized blocks, so a hot key spans several of them. Only a block's last key can
    continue into the next block, which receives its running aggregate as one extra leading row.
    """
    values = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    block_col = unique_column_name("_block", df)
    carry_col = unique_column_name("_carried", df)
    # Range boundaries are sampled, so materialize to keep the block assignment stable.
    blocks = materialize(
        df.repartitionByRange(key, *order_cols).withColumn(
            block_col, spark_partition_id()
        )
    ).withColumns(values)

    # One row per block, which bounds the broadcast and the window by the number of partitions.
    last_keys = blocks.groupBy(block_col).agg(F.max(key).alias(key))
    cumulative_window = Window.partitionBy(key).orderBy(block_col)
    carry_rows = (
        blocks.join(broadcast(last_keys), [block_col, key], "semi")
        .groupBy(block_col, key)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(cumulative_window) for name, expr in agg_exprs.items()}
        )
        .withColumns({block_col: col(block_col) + 1, carry_col: lit(True)})
    )
    preceding_window = (
        Window.partitionBy(key, block_col)
        .orderBy(desc_nulls_last(carry_col), *order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
        .filter(col(carry_col).isNull())
        .drop(block_col, carry_col)
    )
