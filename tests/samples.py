"""Builders for small test inputs. All runs, instruments, reads and corrupt data are synthetic."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqlake.sources.tables import SCHEMAS, table_path

ROLES = ("R1", "R2", "I1", "I2")
RUN = "240315_M70001_0042_000000007-QX1ZB"


def make_header(
    read: str | int = 1,
    lane: str | int = 1,
    instrument: str = "M70001",
    run: str | int = 42,
    flowcell: str = "000000007-QX1ZB",
    barcode: str = "ACGTACGT+TTGGCCAA",
    x: int = 1500,
) -> str:
    return f"@{instrument}:{run}:{flowcell}:{lane}:1101:{x}:1000 {read}:N:0:{barcode}"


def fastq_name(role: str, lane: int | None = 1) -> str:
    return f"Undetermined_S0_{f'L00{lane}_' if lane else ''}{role}_001.fastq.gz"


def gzipped(content: str | bytes) -> bytes:
    return gzip.compress(
        content.encode() if isinstance(content, str) else content, mtime=0
    )


def fastq_bytes(header: str) -> bytes:
    """Return a single gzipped FASTQ record whose compressed size exceeds 100 bytes."""
    bases = "GATTACACCGTAGGCTTAACGTCAGTTCGAAT"
    return gzipped(
        f"{header}\n{bases}\n+\n{bytes(range(40, 40 + len(bases))).decode()}\n"
    )


def write_lane_files(
    folder: Path, lane: int = 1, lane_in_name: bool = True, **header_fields
) -> Path:
    """Write a lane's four FASTQ files and a sample sheet, and return the R1 file path."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "sample_sheet.csv").write_text("[Data]\nSample_ID\npond\n")
    files = [
        folder / fastq_name(role, lane if lane_in_name else None) for role in ROLES
    ]
    for offset, (role, file) in enumerate(zip(ROLES, files)):
        file.write_bytes(
            fastq_bytes(make_header(role[1], lane, x=1500 + offset, **header_fields))
        )
    return files[0]


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dict or tuple rows, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables as Parquet. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), table_path(str(folder), name)
        )
    return str(folder)


def write_tree(folder: Path, files: dict[str, bytes]) -> str:
    """Write `files`, keyed by absolute path, using `folder` as the root directory."""
    folder.mkdir(exist_ok=True)
    for path, content in files.items():
        (folder / path[1:]).parent.mkdir(parents=True, exist_ok=True)
        (folder / path[1:]).write_bytes(content)
    return str(folder)


def to_landing_rows(files: dict[str, bytes]) -> list[tuple]:
    """Convert a path-to-content mapping to `landing_files` rows."""
    return [(path, True, 0, None, content) for path, content in files.items()]
