"""Input tables and commonly used derived DataFrames for one sequencing centre."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from seqlake.operators.catalog import build_catalog
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.read_sets import expand_read_sets, get_requested_paths
from seqlake.operators.validation import ready, validate_read_sets
from seqlake.sources.clustered import CLUSTERED_STORE, ClusteredStore
from seqlake.sources.machine_types import load_from_downloads
from seqlake.sources.tables import read_table, table_path
from seqlake.sources.volumes import PackedVolume
from seqlake.workspace import materialize


@dataclass(frozen=True)
class Site:
    """Provides access to a sequencing centre's input tables and derived DataFrames.

    Request lookups use the clustered store if one exists in `store_dir` (default: `tables_dir`).
    """

    spark: SparkSession
    tables_dir: str
    store_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def listing(self) -> DataFrame:
        return self.table("store_files")

    @property
    def heads(self) -> DataFrame:
        return self.table("fastq_heads")

    @property
    def manifests(self) -> DataFrame:
        return self.table("manifest_files")

    @property
    def requests(self) -> DataFrame:
        return self.table("archive_requests")

    @property
    def events(self) -> DataFrame:
        return self.table("file_events")

    @property
    def reads(self) -> DataFrame:
        return self.table("fastq_reads")

    @cached_property
    def landing(self) -> PackedVolume:
        return PackedVolume.at(self.spark, table_path(self.tables_dir, "landing_files"))

    @cached_property
    def machine_types(self) -> MachineTypes:
        return load_from_downloads(self.table("machine_type_files"))

    @property
    def catalog(self) -> DataFrame:
        return build_catalog(self.listing, self.heads, self.machine_types)

    @property
    def members(self) -> DataFrame:
        return expand_read_sets(self.requests, self.heads)

    @cached_property
    def clustered(self) -> ClusteredStore | None:
        base_dir = self.store_dir or self.tables_dir
        return ClusteredStore.open(self.spark, f"{base_dir}/{CLUSTERED_STORE}")

    @property
    def verdicts(self) -> DataFrame:
        if self.clustered:
            listing = heads = self.clustered.around(get_requested_paths(self.requests))
        else:
            listing, heads = self.listing, self.heads
        return validate_read_sets(
            self.requests, listing, heads, self.machine_types
        ).drop("members")

    def verdicts_and_listing(self) -> tuple[DataFrame, DataFrame]:
        """Return validation results and a listing covering their existing target directories."""
        if not self.clustered:
            return self.verdicts, self.listing
        validation_results = materialize(self.verdicts)
        target_dirs = ready(validation_results).selectExpr("archive_dir as file_path")
        return validation_results, self.clustered.around(target_dirs).select(
            self.listing.columns
        )
