"""Reading rows of Parquet tables by their address, from inside tasks.

A job can then decide on narrow columns which rows it needs. The wide values go straight from
storage to the task that uses them, and row groups without a wanted row are never read.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, url_decode

from seqlake.storage import CHUNK_BYTES, resolve

ROW_ADDRESS_COLUMNS = ("table_file", "table_row")

_BATCH_BYTES = 16 << 20


def row_group_options(n_rows: int) -> dict[str, int]:
    """The writer options for row groups of at most so many rows."""
    return {"parquet.block.row.count.limit": n_rows}


def with_row_address(table: DataFrame) -> DataFrame:
    """Add to a scan of Parquet files each row's `table_file` and its number there, `table_row`."""
    uri = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return table.withColumns(
        dict(zip(ROW_ADDRESS_COLUMNS, (url_decode(uri), col("_metadata.row_index"))))
    )


def list_table_files(folder: str) -> list[str]:
    """The locations of the Parquet files of a table, in a fixed order."""
    file_system, path = resolve(folder)
    names = (
        info.base_name for info in file_system.get_file_info(fs.FileSelector(path))
    )
    return [f"{folder}/{name}" for name in sorted(names) if name.endswith(".parquet")]


def load_values(rows: Iterable[dict], address: str, column: str) -> Iterator[dict]:
    """Replace each row's struct `address` by the value of `column` that it points to.

    The rows should be sorted by address. Those with the same one then share a single value, so a
    file that is wanted range by range is held once and not once for each range.
    """
    for location, in_file in groupby(rows, lambda row: row[address]["table_file"]):
        in_file, ahead = tee(in_file)
        values = TableFile(location).values(
            (row[address]["table_row"] for row in ahead), column
        )
        for value, row in zip(values, in_file):
            yield row | {address: value}


class TableFile:
    """One Parquet file, of which only the footer is held."""

    def __init__(self, location: str):
        self._file_system, self._path = resolve(location)
        self._footer = pq.read_metadata(self._path, filesystem=self._file_system)
        groups = map(self._footer.row_group, range(self._footer.num_row_groups))
        self._starts = np.cumsum([0, *(group.num_rows for group in groups)])

    def batches(self, n_rows: int) -> Iterator[pa.RecordBatch]:
        """All rows, so many at a time."""
        with self._open() as file:
            for group in range(self._footer.num_row_groups):
                yield from file.iter_batches(n_rows, [group], use_threads=False)

    def take(self, rows: Sequence[int], columns: list[str]) -> Iterator[pa.RecordBatch]:
        """The rows with the given numbers, which ascend and may repeat.

        A row group is decoded in batches of bounded size, and only up to its last wanted row.
        """
        rows = np.asarray(rows)
        edges = np.searchsorted(rows, self._starts)
        if edges[-1] < len(rows):
            raise OSError(f"{self._path} changed while it was read")
        with self._open() as file:
            for group in np.flatnonzero(np.diff(edges)).tolist():
                wanted = rows[edges[group] : edges[group + 1]] - self._starts[group]
                batches = self._decode(file, group, columns)
                while len(wanted):
                    batch = next(batches)
                    if n_here := np.searchsorted(wanted, len(batch)):
                        yield batch.take(wanted[:n_here])
                    wanted = wanted[n_here:] - len(batch)

    def values(self, rows: Iterable[int], column: str) -> Iterator:
        """One column's value for each of any number of rows. A repeated row gives the same object.

        While the numbers ascend, no row group is decoded twice.
        """
        start = end = group_end = 0
        with self._open() as file:
            for row, repeats in groupby(rows):
                if not start <= row < group_end:
                    if row >= self._starts[-1]:
                        raise OSError(f"{self._path} changed while it was read")
                    group = int(np.searchsorted(self._starts, row, "right")) - 1
                    end, group_end = self._starts[group : group + 2].tolist()
                    batches = self._decode(file, group, [column])
                while row >= end:
                    decoded = next(batches)[column]
                    start, end = end, end + len(decoded)
                value = decoded[row - start].as_py()
                for _ in repeats:
                    yield value

    def _decode(
        self, file: pq.ParquetFile, group: int, columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        facts = self._footer.row_group(group)
        n_rows = 1 + facts.num_rows * _BATCH_BYTES // (
            facts.total_byte_size + _BATCH_BYTES
        )
        return file.iter_batches(n_rows, [group], columns, use_threads=False)

    def _open(self) -> pq.ParquetFile:
        return pq.ParquetFile(
            self._path,
            metadata=self._footer,
            buffer_size=CHUNK_BYTES,
            filesystem=self._file_system,
        )
