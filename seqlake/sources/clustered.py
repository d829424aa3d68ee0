"""The store's file listing and FASTQ first lines, clustered by folder for efficient lookups.

A request references only a few files in one folder, but joining it to the unclustered tables scans
and shuffles the entire store. This table hashes folders into buckets, one partition per bucket, so
Spark's dynamic partition pruning reads only the buckets that the requests need.

The buckets are immutable. Later changes go to a separate change log that is merged on read, which
keeps the store current between crawls. As the log grows it is compacted using the same bucketing,
so only its last few batches are scanned in full.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from seqlake.functions import paths
from seqlake.operators import feed
from seqlake.operators.catalog import with_heads
from seqlake.sinks.tables import BatchTable
from seqlake.sources.tables import SCHEMAS
from seqlake.workspace import resolve_hadoop_path, materialize, write_table

# The name under which jobs look for a clustered store among the input tables.
CLUSTERED_STORE = "store_by_folder"

_ROWS_SCHEMA = (
    f"{SCHEMAS['store_files']}, first_line string, read_error string, bucket int"
)
_CHANGES_SCHEMA = (
    "file_path string, event_time timestamp, event_id bigint, event_kind string, "
    "size_bytes bigint, first_line string, bucket int"
)
_MIN_BUCKETS, _MAX_BUCKETS = 16, 1 << 16
_BATCHES_PER_MERGE = 8


@dataclass(frozen=True)
class ClusteredStore:
    """A crawl snapshot of `store_files` and `fastq_heads` (`rows`), plus a log of `changes`."""

    rows: DataFrame
    changes: BatchTable
    n_buckets: int

    @classmethod
    def write(
        cls,
        listing_df: DataFrame,
        heads_df: DataFrame,
        path: str,
        bucket_rows: int = 100_000,
    ) -> "ClusteredStore":
        """Write the store in buckets of about `bucket_rows` rows, each sorted by path.

        Range partitioning balances the tasks, so a very large folder is split across several files.
        """
        spark = listing_df.sparkSession
        n_buckets = min(
            max(_MIN_BUCKETS, listing_df.count() // bucket_rows), _MAX_BUCKETS
        )
        (
            with_heads(listing_df, heads_df)
            .withColumn("bucket", _bucket_id(col("file_path"), n_buckets))
            .repartitionByRange("bucket", "file_path")
            .sortWithinPartitions("bucket", "file_path")
            .write.partitionBy("bucket")
            .parquet(f"{path}/rows")
        )
        # The layout is written last, so it also serves as the completion marker.
        write_table(
            spark.range(1).select(lit(n_buckets).alias("n_buckets")), f"{path}/layout"
        )
        return cls._at(spark, path, n_buckets)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ClusteredStore | None":
        """Open the store at `path`, or return None if it is missing or incomplete."""
        fs, layout_path = resolve_hadoop_path(spark, f"{path}/layout")
        if not fs.exists(layout_path):
            return None
        if not (
            layout := spark.read.schema("n_buckets int")
            .parquet(f"{path}/layout")
            .first()
        ):
            return None
        return cls._at(spark, path, layout.n_buckets)

    def record(self, events_df: DataFrame, batch_id: str | int) -> None:
        """Append a change feed batch to the log, directly or as a `foreachBatch` callback.

        Out-of-order and duplicate events are allowed, and an already committed batch ID is skipped.
        The snapshot's buckets are not read or rewritten.
        """
        self.changes.add(self.with_bucket(feed.get_latest_changes(events_df)), batch_id)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a `bucket` column derived from `file_path`."""
        return df.withColumn("bucket", _bucket_id(col("file_path"), self.n_buckets))

    def buckets_of(self, paths_df: DataFrame) -> DataFrame:
        """Return the `count` of requested `file_path` values per `bucket`."""
        return self.with_bucket(paths_df).groupBy("bucket").count()

    def near(self, bucketed_df: DataFrame, paths_df: DataFrame) -> DataFrame:
        """Prune a table partitioned by `bucket` to the partitions of the requested paths."""
        # Dynamic partition pruning needs a filter on this side, which has at most one row per bucket.
        buckets_df = broadcast(self.buckets_of(paths_df).filter("count > 0"))
        return bucketed_df.join(buckets_df, "bucket", "semi").drop("bucket")

    def around(self, paths_df: DataFrame) -> DataFrame:
        """Return the current rows in the requested paths' buckets, reading no other bucket."""
        snapshot_df = self.near(self.rows, paths_df)
        if self.changes.is_new():
            return snapshot_df
        return materialize(
            feed.apply_changes(snapshot_df, self.near(self.changes.read(), paths_df))
        )

    @classmethod
    def _at(cls, spark: SparkSession, path: str, n_buckets: int) -> "ClusteredStore":
        snapshot_df = spark.read.schema(_ROWS_SCHEMA).parquet(f"{path}/rows")
        return cls(
            snapshot_df,
            create_bucketed_log(spark, f"{path}/changes", _CHANGES_SCHEMA),
            n_buckets,
        )


def create_bucketed_log(spark: SparkSession, path: str, schema: str) -> BatchTable:
    """Create a log table that is compacted into `bucket` partitions every few batches."""
    return BatchTable(
        spark, path, schema, max_changes=_BATCHES_PER_MERGE, partition_by="bucket"
    )


def _bucket_id(path: Column, n_buckets: int) -> Column:
    """Hash a path's parent folder to a bucket ID.

    Archive folders are hashed by their own path, which co-locates them with their files. Otherwise
    all archive folders in one destination would fall into a single bucket and cause skew.
    """
    folder = when(paths.is_archive_dir(path), path).otherwise(paths.dirname(path))
    return pmod(xxhash64(folder), lit(n_buckets)).cast("int")
