"""Table-backed and directory-backed volumes that provide input files to jobs.

Both implementations return the same columns, so every scan and sink works with either.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    least,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from seqlake.operators.skew import skew_safe_lookup
from seqlake.sources.listing import stat_paths
from seqlake.sources.row_groups import ROW_ADDRESS_COLUMNS, with_row_address
from seqlake.sources.tables import SCHEMAS
from seqlake.storage import get_io_task_count, is_supported_location
from seqlake.workspace import new_scratch_dir, resolve_hadoop_path, write_table

Scan = Callable[[DataFrame], DataFrame]

# Adjacent small files are assigned in batches: max files per batch, and target batches per task.
_RUN_FILES, _RUNS_PER_TASK = 64, 32


class Volume(Protocol):
    def find(self, requested: DataFrame, scan: Scan = lambda files: files) -> DataFrame:
        """Return distinct regular files at the requested paths, with `size_bytes` and `content`.

        `scan` must preserve `file_path` and is applied in the partitions that hold the files.
        """

    def with_content(self, files: DataFrame) -> DataFrame:
        """Add `content` to rows with `file_path` and `size_bytes`, and repartition for reading."""


@dataclass(frozen=True)
class PackedVolume:
    """A table-backed volume of small files, with one row per file or directory and `file_bytes`.

    Requested files are joined on path without loading their bytes, and `content` holds the row
    address. The task that opens a file reads it from that address, so file contents are never
    shuffled and row groups with no requested files are skipped. `size_bytes` is null until the file
    is opened.

    `is_addressable` means the table is a direct, optionally filtered, scan of Parquet files that
    tasks can open. Any other table is first materialized once to the shared scratch directory.
    """

    table: DataFrame
    is_addressable: bool = False

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "PackedVolume":
        """Load a volume from a Parquet table, which must not change while a job reads it."""
        _, location = resolve_hadoop_path(spark, path)
        table = spark.read.schema(SCHEMAS["landing_files"]).parquet(path)
        return cls(table, is_supported_location(location.toString()))

    @cached_property
    def entries(self) -> DataFrame:
        """All files and directories with `size_bytes` and binary `content`, for full scans."""
        content = coalesce("file_bytes", lit(b""))
        size_bytes = when(col("is_file"), length(content).cast("bigint"))
        return self.table.withColumns({"size_bytes": size_bytes, "content": content})

    def find(self, requested: DataFrame, scan: Scan = lambda files: files) -> DataFrame:
        paths = requested.select("file_path").distinct()
        return scan(self._by_address(self._addresses.join(paths, "file_path", "semi")))

    def with_content(self, files: DataFrame) -> DataFrame:
        return self._by_address(
            skew_safe_lookup(files, self._addresses, ["file_path"], "inner")
        )

    @cached_property
    def _addresses(self) -> DataFrame:
        table = self.table
        if not self.is_addressable:
            table = write_table(table, new_scratch_dir(table.sparkSession, "volume"))
        files = with_row_address(table.filter("is_file"))
        return files.select("file_path", struct(*ROW_ADDRESS_COLUMNS).alias("content"))

    @cached_property
    def _n_splits(self) -> int:
        return max(1, self._addresses.rdd.getNumPartitions())

    def _by_address(self, files: DataFrame) -> DataFrame:
        """Range-partition by address so each task reads an even, contiguous share of the rows.

        Files in a request batch often cluster in a few input splits; this spreads them over tasks.
        """
        spark = files.sparkSession
        n_cores = spark.sparkContext.defaultParallelism
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = n_cores * -(-min(self._n_splits, n_partitions) // n_cores)
        if "size_bytes" not in files.columns:
            files = files.withColumn("size_bytes", lit(None).cast("bigint"))
        return files.repartitionByRange(n_tasks, "content").sortWithinPartitions(
            "content"
        )


@dataclass(frozen=True)
class FolderVolume:
    """A directory-backed volume of files of any size under `base`. Only paths are shuffled.

    Spark would size partitions by the small metadata rows, so they are sized by file size instead:
    about `bytes_per_task` each, assigning the largest files first. If it is None, as for header
    scans, only the file count is used. Small files are batched with adjacent paths so that each
    directory is accessed by few tasks.
    """

    base: str = ""
    bytes_per_task: int | None = 1 << 30

    def find(self, requested: DataFrame, scan: Scan = lambda files: files) -> DataFrame:
        return scan(self._located(stat_paths(requested, self.base).filter("is_file")))

    def with_content(self, files: DataFrame) -> DataFrame:
        n_files, n_bytes = files.agg(count("*"), F.sum("size_bytes")).first()
        n_tasks = get_io_task_count(files, n_files)
        if self.bytes_per_task:
            n_tasks = max(n_tasks, min(n_files, (n_bytes or 0) // self.bytes_per_task))
        small_file_threshold = (self.bytes_per_task or 1 << 62) // (
            _RUN_FILES * _RUNS_PER_TASK
        )
        weight = when(col("size_bytes") > small_file_threshold, col("size_bytes"))
        small_files_per_batch = min(
            _RUN_FILES, 1 + n_files // (n_tasks * _RUNS_PER_TASK)
        )
        batch_size = when(weight.isNull(), small_files_per_batch).otherwise(1)
        batch_id = call_function("div", monotonically_increasing_id(), batch_size)
        slot = (batch_id + spark_partition_id()) % (2 * n_tasks)
        partition_id = least("_turn", 2 * n_tasks - 1 - col("_turn")).cast("int")
        assigned = files.sortWithinPartitions(weight.desc(), "file_path").withColumn(
            "_turn", slot
        )
        return self._located(
            assigned.repartitionById(n_tasks, partition_id).drop("_turn")
        )

    def _located(self, files: DataFrame) -> DataFrame:
        return files.withColumn("content", concat(lit(self.base), "file_path"))
