"""Schema definitions for the input tables."""

from pyspark.sql import DataFrame, SparkSession

REQUESTS_SCHEMA = (
    "request_id bigint, submitted_at timestamp, forward_reads string, dest_dir string, "
    "sample_sheet string, has_index boolean, min_file_size bigint, allow_check_failures boolean"
)

SCHEMAS = {
    # Metadata for the main store, whose files are too large to store in a table.
    "store_files": (
        "file_path string, is_file boolean, size_bytes bigint, file_mode int, modified_at timestamp"
    ),
    "fastq_heads": "file_path string, first_line string, read_error string",
    "manifest_files": "file_path string, body string",
    "archive_requests": REQUESTS_SCHEMA,
    "file_events": (
        "event_id bigint, event_time timestamp, received_at timestamp, file_path string, "
        "event_kind string, size_bytes bigint, first_line string"
    ),
    # The landing volume, with file contents stored inline.
    "landing_files": (
        "file_path string, is_file boolean, file_mode int, modified_at timestamp, file_bytes binary"
    ),
    "landing_requests": REQUESTS_SCHEMA,
    "scan_roots": "root_path string, is_recursive boolean",
    # Decompressed lanes, one row per FASTQ record.
    "fastq_reads": (
        "folder string, file_name string, record_no bigint, "
        "header_line string, bases string, plus_line string, qualities string"
    ),
    # Reference data maintained by external systems.
    "run_registrations": "registration_id bigint, run_name string, registered_at timestamp",
    "machine_type_files": "revision bigint, fetched_at timestamp, body string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
