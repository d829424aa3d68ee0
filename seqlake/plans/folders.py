"""Jobs that read from the filesystem instead of input tables. See `scan_files` for `roots`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seqlake.functions import paths
from seqlake.operators import catalog, verification
from seqlake.sources import contents, machine_types
from seqlake.sources.clustered import CLUSTERED_STORE, ClusteredStore
from seqlake.sources.listing import scan_files
from seqlake.sources.tables import table_path
from seqlake.sources.volumes import FolderVolume
from seqlake.workspace import write_table


def crawl_store(
    roots: DataFrame,
    tables_dir: str,
    machine_types_path: str | None = None,
    base: str = "",
) -> None:
    """Crawl a store and write the metadata tables used by the catalog and audit jobs.

    Only manifests are read in full; for FASTQ files, only the header line is read. The listing
    and headers are also clustered by folder for the jobs that look up requests.
    """
    listing = scan_files(roots, base)
    volume = FolderVolume(base, bytes_per_task=None)
    heads = contents.scan_headers(
        volume.with_content(catalog.filter_fastq_files(listing))
    )
    tables = {
        "store_files": listing.fillna({"size_bytes": 0}),
        "fastq_heads": heads.drop("size_bytes"),
        "manifest_files": _manifests(volume, listing),
        "machine_type_files": machine_types.read_download(
            roots.sparkSession, machine_types_path
        ),
    }
    for name, df in tables.items():
        tables[name] = write_table(df, table_path(tables_dir, name))
    clustered_path = f"{tables_dir}/{CLUSTERED_STORE}"
    ClusteredStore.write(tables["store_files"], tables["fastq_heads"], clustered_path)


def verify_folders(roots: DataFrame, base: str = "") -> DataFrame:
    """Verify the checksum of every archived file under `roots` against its manifest."""
    listing = scan_files(roots, base)
    volume = FolderVolume(base)
    archived = verification.filter_archived_files(listing.filter("is_file"))
    checksums = contents.checksum_files(volume.with_content(archived))
    return verification.verify_archives(checksums, _manifests(volume, listing))


def _manifests(volume: FolderVolume, listing: DataFrame) -> DataFrame:
    manifests = listing.filter(col("is_file") & paths.is_manifest(col("file_path")))
    return contents.read_texts(volume.with_content(manifests))
