"""Per-lane statistics on header barcodes, used to assess whether a lane can be demultiplexed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    overlay,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from seqlake.functions import headers
from seqlake.operators import records
from seqlake.operators.components import connected_components
from seqlake.workspace import materialize


def barcode_counts(reads: DataFrame) -> DataFrame:
    """Count R1 records (`n_reads`) per lane (`header_label`) and barcode (`index_reads`)."""
    group_keys = ["header_label", "index_reads"]
    return (
        records.count_records(_filter_barcoded_reads(reads), group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("n_records").alias("n_reads"))
    )


def top_barcodes(reads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each lane's most frequent barcodes with their share of its barcoded reads.

    Spark applies the rank limit within each partition before shuffling by lane, so even a lane
    with high barcode cardinality shuffles only `top_n` rows per partition.
    """
    counts = barcode_counts(reads)
    totals = counts.groupBy("header_label").agg(F.sum("n_reads").alias("lane_reads"))
    by_frequency = Window.partitionBy("header_label").orderBy(
        desc("n_reads"), "index_reads"
    )
    return (
        counts.withColumn("barcode_rank", row_number().over(by_frequency))
        .filter(col("barcode_rank") <= top_n)
        .join(totals, "header_label")
        .select(
            "header_label",
            "barcode_rank",
            "index_reads",
            "n_reads",
            (col("n_reads") / col("lane_reads")).alias("read_share"),
        )
    )


def approx_distinct_barcodes(reads: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct barcode count per lane, per instrument and overall.

    A single scan builds one HyperLogLog sketch per lane, and the sketches are merged for the higher
    aggregation levels. The default sketch size has a standard error of 0.8 percent.
    """
    units = {
        "lane": col("header_label"),
        "instrument": col("instrument"),
        "all": lit("*"),
    }
    unit_map = create_map(
        *(part for kind, name in units.items() for part in (lit(kind), name))
    )
    return (
        _filter_barcoded_reads(reads)
        .groupBy("header_label", "instrument")
        .agg(hll_sketch_agg("index_reads", sketch_bits).alias("sketch"))
        .select(explode(unit_map).alias("unit_kind", "unit_name"), "sketch")
        .groupBy("unit_kind", "unit_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_barcodes"))
    )


def group_barcode_variants(reads: DataFrame) -> DataFrame:
    """Cluster each lane's barcodes into connected components, with edges at Hamming distance 1."""
    barcode = col("index_reads")
    variants = materialize(
        barcode_counts(reads)
        .filter(barcode.rlike(r"^[ACGTN+]*+\z"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(
        _build_single_mismatch_edges(variants), near="header_label"
    )
    by_frequency = struct(-col("n_reads"), barcode)
    return (
        variants.join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("family"), "header_label")
        .agg(
            min_by(barcode, by_frequency).alias("main_barcode"),
            count("*").alias("n_variants"),
            F.sum("n_reads").alias("n_reads"),
        )
        .drop("family")
    )


def _build_single_mismatch_edges(variants: DataFrame, mask_len: int = 7) -> DataFrame:
    """Build edges connecting all barcodes in a lane that differ at exactly one position.

    These barcodes are equal once that position is masked, so grouping by masked value avoids
    pairwise comparison. A first pass masks `mask_len` characters at a time to reduce shuffle size,
    and only buckets with multiple rows are then masked per position. With a six-character
    alphabet, no group exceeds 6 ** `mask_len` rows in the first pass or six in the second.
    """
    barcode = col("index_reads")
    start = col("start")
    position = col("position")
    length = F.length(barcode)
    masked_barcode = overlay(barcode, lit("?"), start, mask_len)
    return (
        variants.withColumn("start", explode(sequence(lit(1), length, lit(mask_len))))
        .withColumn("bucket", xxhash64("header_label", length, masked_barcode))
        .withColumn("n_sharing", count("*").over(Window.partitionBy("bucket")))
        .filter(col("n_sharing") > 1)
        .withColumn(
            "position", explode(sequence(start, least(start + mask_len - 1, length)))
        )
        .groupBy("bucket", overlay(barcode, lit("?"), position), "header_label")
        .agg(collect_list("node").alias("nodes"))
        .select(
            "header_label", explode("nodes").alias("a"), array_min("nodes").alias("b")
        )
        .filter(col("a") != col("b"))
    )


def _filter_barcoded_reads(reads: DataFrame) -> DataFrame:
    return records.get_labelled_forward_reads(reads).filter(
        headers.has_barcode(col("index_reads"))
    )
