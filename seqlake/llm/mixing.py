"""Mix sources to target weights by systematic sampling, using only DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from seqlake.llm.texts import text_or_empty, extract_words
from seqlake.operators.frames import unique_column_name
from seqlake.operators.skew import broadcast_lookup_if_small, with_preceding_aggregates
from seqlake.workspace import materialize

# Maps a source's name and zero-based rank by name (code point order, nulls last) to its weight.
Weight = Callable[[Column, Column], Column]

PLAN_COLUMNS = ("size", "source_size", "target", "copies")

# Decimal addition is exact, so prefix sums do not depend on partitioning.
_DECIMAL_TYPE = "decimal(24, 12)"
# Broadcast limit, enough for about 40 million documents. Larger inputs are shuffled once to join
# the bitmap.
_MAX_BITMAP_BYTES = 32 << 20


def word_count() -> Column:
    return F.size(extract_words(text_or_empty())).cast("bigint")


def plan_mix(
    documents: DataFrame,
    weight: Weight,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` and `copies`, and its source's `source_size` and `target`.

    The budget, `budget_share` of the total size, is allocated to sources by weight. Each target is
    capped at `max_repeats` times the source size, and the excess is redistributed to the other
    sources. `size` defaults to the word count.

    A document's expected number of copies is `target / source_size`. The cumulative sum of these,
    starting from a random offset per source, assigns each document an interval, and it gets one
    copy per integer in that interval. `copies` is thus the expected value rounded up or down.
    Documents are ordered by size, so a source deviates from its target by at most the size of its
    largest document.

    A null source is treated as a separate source. Sources with zero size or a null or negative
    weight get no copies. Duplicate rows are sampled separately. Ties in size are broken by a hash
    of `doc_id`, so results are reproducible.
    """
    row_col = unique_column_name("row", documents)
    size = word_count() if size is None else coalesce(size.cast("bigint"), lit(0))
    sized = documents.withColumns(
        {"size": size, row_col: monotonically_increasing_id()}
    )
    sized = materialize(sized.drop("source_size", "target", "copies"))
    doc_sizes = sized.select(
        col(row_col).alias("row"), "doc_id", "size", _source_key().alias("source")
    )
    targets = materialize(
        _compute_targets(doc_sizes, weight, budget_share, max_repeats)
    )

    expected = coalesce(try_divide("target", "source_size"), lit(0)).cast(_DECIMAL_TYPE)
    sort_keys = ["size", xxhash64(lit(seed), "doc_id"), "row"]
    prefix_sums = with_preceding_aggregates(
        broadcast_lookup_if_small(doc_sizes, targets, ["source"]),
        "source",
        sort_keys,
        before=(F.sum, expected),
    )
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    start = coalesce(col("before").cast(_DECIMAL_TYPE), lit(0)) + offset
    rounds_up = floor(start + expected) - floor(start) > floor(expected)

    # Store each rounding decision as one bit: a bitmap is far cheaper to move than the documents.
    source_col, word_col, bits_col = (
        unique_column_name(name, sized) for name in ("source", "word", "bits")
    )
    bitmap = materialize(
        prefix_sums.filter(rounds_up)
        .groupBy(shiftright("row", 6).alias(word_col))
        .agg(expr("bit_or(shiftleft(1L, cast(row & 63 AS int)))").alias(bits_col))
    )
    keyed = sized.withColumns(
        {source_col: _source_key(), word_col: shiftright(row_col, 6)}
    )
    keyed = broadcast_lookup_if_small(
        keyed, targets.withColumnRenamed("source", source_col), [source_col]
    )
    extra_copy = coalesce(getbit(bits_col, (col(row_col) % 64).cast("int")), lit(0))
    return (
        broadcast_lookup_if_small(
            keyed, bitmap, [word_col], max_broadcast_bytes=_MAX_BITMAP_BYTES
        )
        .withColumn("copies", (floor(expected) + extra_copy).cast("int"))
        .drop(row_col, source_col, word_col, bits_col)
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, with a zero-based `copy` index."""
    copy_index = explode(sequence(lit(0), col("copies") - 1))
    return plan.filter("copies > 0").withColumn("copy", copy_index).drop(*PLAN_COLUMNS)


def _source_key() -> Column:
    """Return a non-null join key for `source` that sorts null names last."""
    name = col("source")
    return struct(name.isNull().alias("is_null"), coalesce(name, lit("")).alias("name"))


def _compute_targets(
    doc_sizes: DataFrame, weight: Weight, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target size with the water-filling algorithm.

    Each target is `min(cap, level * weight)`, with `level` chosen to use up the budget. Sources
    saturate in order of `cap / weight`. Treating any prefix of that order as saturated and
    allocating the remaining budget by weight gives a lower bound on the level. The bound is exact
    for the correct prefix, so the level is the maximum over all prefixes.
    """
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    ranked = with_preceding_aggregates(
        sources.withColumn("all", lit(0)), "all", ["source"], rank=(F.sum, lit(1))
    )
    name = when(~col("source.is_null"), col("source.name"))
    raw_weight = weight(name, coalesce("rank", lit(0))).cast("double")
    cap = col("source_size") * max_repeats
    weighted = materialize(ranked.withColumn("weight", greatest(raw_weight, lit(0.0))))
    total_size, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    prefix_sums = with_preceding_aggregates(
        weighted.filter("weight > 0"),
        "all",
        [try_divide(cap, "weight"), "source"],
        full_size=(F.sum, cap),
        full_weight=(F.sum, col("weight")),
    ).fillna(0, ["full_size", "full_weight"])
    remaining_budget = budget_share * (total_size or 0) - col("full_size")
    levels = try_divide(remaining_budget, (total_weight or 0) - col("full_weight"))
    level = prefix_sums.agg(F.max(levels)).first()[0] or 0.0
    target = least(cap.cast("double"), level * col("weight"))
    return weighted.select("source", "source_size", target.alias("target"))
