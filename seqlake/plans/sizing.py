"""Capacity planning jobs for the main store: storage totals, size thresholds and growth."""

from pyspark.sql import DataFrame, SparkSession

from seqlake.operators import capacity
from seqlake.plans.site import Site


def storage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report runs, files and bytes by machine type, instrument and month, with subtotals."""
    return capacity.storage_rollup(Site(spark, tables_dir).catalog)


def size_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the files that each candidate minimum size would reject."""
    return capacity.size_threshold_sweep(Site(spark, tables_dir).catalog)


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate file size quantiles per machine type and role."""
    return capacity.approx_size_quantiles(Site(spark, tables_dir).catalog)


def fit_companion_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag R2 and index files that are undersized relative to R1, regardless of minimum size."""
    return capacity.fit_companion_sizes(Site(spark, tables_dir).catalog)


def forecast_archive_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the bytes that each destination will receive in the next twelve months."""
    return capacity.forecast_archive_growth(Site(spark, tables_dir).listing)
