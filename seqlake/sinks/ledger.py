"""Persistent ledger of archived files and unresolved failures across archive jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from seqlake.sinks.archive import ARCHIVED
from seqlake.sinks.tables import BatchTable

_KEYS = ["forward_reads", "dest_dir"]
_OUTCOME = ["request_id", "status", "error_code", "archive_dir"]
_SCHEMA = (
    "forward_reads string, dest_dir string, n_requests bigint, "
    "request_id bigint, status string, error_code string, archive_dir string"
)


class Ledger:
    """One row per R1 file and destination, with the request count and outcome.

    The outcome comes from the archived request if there is one, otherwise from the last request in
    the latest batch. A success therefore overwrites a rejection, but never the reverse.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _SCHEMA, _KEYS)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, results: DataFrame, batch_id: str | int) -> None:
        """Upsert the results of one archive job, unless the batch has already been merged."""
        existing = self.read().join(results.select(*_KEYS).distinct(), _KEYS, "semi")
        updates = results.select(*_KEYS, lit(1).alias("n_requests"), *_OUTCOME)
        precedence = struct(col("status") == ARCHIVED, "is_new", "request_id")
        merged = (
            existing.withColumn("is_new", lit(False))
            .unionByName(updates.withColumn("is_new", lit(True)))
            .groupBy(*_KEYS)
            .agg(
                F.sum("n_requests").alias("n_requests"),
                max_by(struct(*_OUTCOME), precedence).alias("outcome"),
            )
        )
        self._table.add(merged.select(*_KEYS, "n_requests", "outcome.*"), batch_id)
