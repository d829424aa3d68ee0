"""A persisted catalog, updated incrementally from the change feed to avoid recrawling the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from seqlake.functions import paths
from seqlake.operators import feed
from seqlake.operators.catalog import CATALOG_COLUMNS, with_catalog_columns
from seqlake.operators.machine_types import MachineTypes
from seqlake.sinks.tables import BatchTable

_SCHEMA = ", ".join(
    [
        f"{name} {'bigint' if name == 'size_bytes' else 'string'}"
        for name in CATALOG_COLUMNS
    ]
    + ["event_id bigint", "event_time timestamp", "event_kind string"]
)


class StoredCatalog:
    """A catalog table that tracks the last event applied to each row.

    Deleted files are kept as tombstones so that an older, late-arriving write event cannot
    restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _SCHEMA, ["file_path"])

    def read(self) -> DataFrame:
        """Return all non-deleted files. `event_id` is null for files that no event has changed."""
        is_active = ~col("event_kind").eqNullSafe(feed.DELETED)
        return self._table.read().filter(is_active).drop("event_kind")

    def start_from(self, catalog_df: DataFrame) -> None:
        """Write the catalog of a full listing as the initial snapshot, unless already written."""
        self._table.replace(catalog_df, "listing")

    def merge(
        self, events_df: DataFrame, machine_types: MachineTypes, batch_id: str | int
    ) -> None:
        """Upsert a batch of possibly out-of-order events, writing only the changed rows."""
        latest_df = feed.get_latest_changes(
            events_df.filter(paths.is_fastq(col("file_path")))
        )
        last_applied_df = (
            self._table.read()
            .filter(col("event_id").isNotNull())
            .select("file_path", struct(*feed.EVENT_ORDER).alias("decided_by"))
        )
        updates_df = (
            latest_df.withColumn("read_error", lit(None).cast("string"))
            .join(last_applied_df, "file_path", "left")
            .filter(coalesce(struct(*feed.EVENT_ORDER) > col("decided_by"), lit(True)))
        )
        self._table.add(with_catalog_columns(updates_df, machine_types), batch_id)
