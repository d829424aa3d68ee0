"""Capacity planning: storage usage, file size statistics and archive growth forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    format_string,
    greatest,
    grouping_id,
    inline,
    lit,
    ln,
    month,
    percentile_approx,
    regr_slope,
    sequence,
    struct,
    when,
    year,
)

from seqlake.functions import dates, file_names, paths
from seqlake.operators import catalog
from seqlake.operators.checks import DEFAULT_MIN_FILE_SIZE
from seqlake.operators.skew import skew_safe_lookup
from seqlake.operators.verification import filter_archived_files
from seqlake.workspace import materialize

CANDIDATE_THRESHOLDS = (
    1_000_000,
    10_000_000,
    100_000_000,
    DEFAULT_MIN_FILE_SIZE,
    1_000_000_000,
)

# File sizes are comparable within the same machine type and file role.
_PEER_GROUP_KEYS = ["machine_type", "file_role"]


def storage_rollup(files: DataFrame) -> DataFrame:
    """Roll up runs, files, errors and bytes by machine type, instrument and run month.

    Each run name belongs to one group, so pre-aggregating by run gives exact distinct run counts.
    """
    dimensions = {
        "machine_type": col("folder_machine_type"),
        "instrument": col("folder_instrument"),
        "run_month": col("run_date").substr(1, 7),
    }
    metrics = {
        "n_files": count("*"),
        "n_errors": count("error_code"),
        "total_bytes": F.sum("size_bytes"),
    }
    return (
        files.filter(col("run_date").isNotNull())
        .groupBy(
            "run_name",
            *(dimension.alias(name) for name, dimension in dimensions.items()),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("detail"),
            count("*").alias("n_runs"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .fillna("*", list(dimensions))
        .select("detail", *dimensions, "n_runs", *metrics)
    )


def size_threshold_sweep(
    files: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the usable files that each minimum size would reject, and the runs affected."""
    failure_counts = [
        struct(
            lit(threshold).cast("bigint").alias("min_file_size"),
            count_if(col("size_bytes") <= threshold).alias("n_failing"),
        )
        for threshold in thresholds
    ]
    return (
        _get_usable_files_with_machine_type(files)
        .groupBy(*_PEER_GROUP_KEYS, "run_name")
        .agg(count("*").alias("n_files"), array(*failure_counts).alias("failures"))
        .select(*_PEER_GROUP_KEYS, "n_files", inline("failures"))
        .groupBy(*_PEER_GROUP_KEYS, "min_file_size")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum("n_failing").alias("n_failing"),
            count_if(col("n_failing") > 0).alias("n_runs_failing"),
        )
    )


def approx_size_quantiles(files: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p1, p50 and p99 file sizes, with a relative rank error of at most 1 / `accuracy`."""
    quantiles = {"p01_bytes": 0.01, "p50_bytes": 0.5, "p99_bytes": 0.99}
    sizes = percentile_approx("size_bytes", list(quantiles.values()), accuracy)
    return (
        _get_usable_files_with_machine_type(files)
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            count("*").alias("n_files"),
            *(sizes[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def fit_companion_sizes(files: DataFrame, min_size_ratio: float = 0.5) -> DataFrame:
    """Predict the size of each R2 and index file from the size of its R1 file.

    Fits a log-log least-squares regression per machine type and role. A file is flagged as suspect
    if it is smaller than `min_size_ratio` times the expected size.
    """
    size = col("size_bytes")
    is_r1 = col("file_role") == "R1"
    # A read set has at most one file per role, so this window never holds more than four rows.
    by_read_set = Window.partitionBy(file_names.forward_reads_path(col("file_path")))
    size_pairs = materialize(
        _get_usable_files_with_machine_type(files)
        .filter(size > 0)
        .withColumn("r1_bytes", F.max(when(is_r1, size)).over(by_read_set))
        .filter(~is_r1 & col("r1_bytes").isNotNull())
        .select(*_PEER_GROUP_KEYS, "file_path", size, "r1_bytes")
    )
    x, y = ln("r1_bytes"), ln(size)
    regression_params = size_pairs.groupBy(*_PEER_GROUP_KEYS).agg(
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        when(F.min(x) < F.max(x), regr_slope(y, x)).otherwise(0.0).alias("slope"),
    )
    expected_size = exp(col("mean_y") + col("slope") * (x - col("mean_x")))
    return skew_safe_lookup(size_pairs, regression_params, _PEER_GROUP_KEYS).select(
        "file_path",
        size,
        "r1_bytes",
        expected_size.alias("expected_bytes"),
        (size < expected_size * min_size_ratio).alias("is_suspect"),
    )


def forecast_archive_growth(listing: DataFrame, n_months: int = 12) -> DataFrame:
    """Forecast each destination's growth with a linear regression on bytes added per month.

    Each series spans the destination's first month to the latest month across all destinations.
    Months without files count as zero; they do not affect the sums, so no gap filling is needed.
    """
    modified_date = dates.utc_date(col("modified_at"))
    month_index = year(modified_date) * 12 + month(modified_date) - 1
    size = col("size_bytes").cast("decimal(20, 0)")
    dest_stats = materialize(
        filter_archived_files(listing.filter("is_file"))
        .groupBy(paths.dirname(paths.dirname(col("file_path"))).alias("dest_dir"))
        .agg(
            F.min(month_index).alias("first"),
            F.max(month_index).alias("own_last"),
            F.sum(size).alias("sum_y"),
            F.sum(size * month_index).alias("sum_xy"),
        )
    )
    first = col("first")
    last = lit(dest_stats.agg(F.max("own_last")).first()[0]).cast("int")
    n = (last - first + 1).cast("double")
    # Twice the unnormalized covariance of month and bytes, computed exactly using decimals.
    covariance = (2 * col("sum_xy") - (first + last) * col("sum_y")).cast("double")
    slope = when(n > 1, 6 * covariance / (n * (n * n - 1))).otherwise(0.0)
    current_bytes = col("sum_y").cast("double")
    target_month = col("month")
    growth = greatest(
        current_bytes / n + slope * (target_month - (first + last) / 2), lit(0.0)
    )
    cumulative_window = Window.partitionBy("dest_dir").orderBy(target_month)
    return (
        dest_stats.withColumn("month", explode(sequence(last + 1, last + n_months)))
        .withColumn("added_bytes", growth)
        .select(
            "dest_dir",
            format_string(
                "%04d-%02d", floor(target_month / 12), target_month % 12 + 1
            ).alias("forecast_month"),
            "added_bytes",
            (current_bytes + F.sum("added_bytes").over(cumulative_window)).alias(
                "total_bytes"
            ),
        )
    )


def _get_usable_files_with_machine_type(files: DataFrame) -> DataFrame:
    """Return usable catalog rows, with `machine_type` taken from the run folder."""
    return catalog.filter_usable(files).withColumn(
        "machine_type", col("folder_machine_type")
    )
