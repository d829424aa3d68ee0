"""Machine type lookup and run folder detection.

Both use the mapping from instrument code to machine type. A small mapping, which is the common
case, is inlined into a projection. A large one is joined as a lookup table.
"""

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    create_map,
    lit,
    posexplode,
    regexp_extract,
    split,
    try_element_at,
)

from seqlake.functions import headers
from seqlake.operators.frames import with_columns_once
from seqlake.operators.skew import skew_safe_lookup


class MachineTypes(Protocol):
    def with_type(
        self, df: DataFrame, instrument: Column, output_col: str
    ) -> DataFrame:
        """Add `output_col` with the instrument's machine type, or null for an unknown code."""

    def with_run_dir(self, files: DataFrame) -> DataFrame:
        """Add `run_dir`: `file_path` up to its outermost run folder, or '' if there is none.

        A run folder is named `<digits>_<instrument with a known code>_<digits>_<anything>`.
        """


@dataclass(frozen=True)
class InlineTypes:
    """A small mapping, inlined into the query plan as a map literal and a regular expression."""

    by_code: dict[str, str]

    def as_map(self) -> Column:
        return create_map(
            *(lit(item) for pair in self.by_code.items() for item in pair)
        )

    def with_type(
        self, df: DataFrame, instrument: Column, output_col: str
    ) -> DataFrame:
        machine_type = try_element_at(
            self.as_map(), headers.instrument_code(instrument)
        )
        return df.withColumn(output_col, machine_type)

    def with_run_dir(self, files: DataFrame) -> DataFrame:
        # A code parsed from a path component never contains a digit or a separator.
        valid_codes = [code for code in self.by_code if not re.search("[0-9_/]", code)]
        code_pattern = (
            "|".join("[0-9]*+".join(map(re.escape, code)) for code in valid_codes)
            or "(?!)"
        )
        run_name_pattern = f"[0-9]++_[0-9]*+(?:{code_pattern})[0-9]*+_[0-9]++_[^/]*+"
        run_dir = regexp_extract("file_path", f"(?s)^(?:.*?/)??{run_name_pattern}", 0)
        return with_columns_once(files, run_dir=run_dir)


@dataclass(frozen=True)
class JoinedTypes:
    """A mapping of any size, as a lookup table with one `machine_type` per `instrument_code`."""

    table: DataFrame

    def with_type(
        self, df: DataFrame, instrument: Column, output_col: str
    ) -> DataFrame:
        lookup_df = self.table.select("instrument_code", "machine_type").toDF(
            "_code", output_col
        )
        keyed_df = df.withColumn("_code", headers.instrument_code(instrument))
        return skew_safe_lookup(keyed_df, lookup_df, ["_code"]).drop("_code")

    def with_run_dir(self, files: DataFrame) -> DataFrame:
        instrument = regexp_extract("component", "^[0-9]+_([^_]+)_[0-9]+_", 1)
        candidates = files.select(
            "file_path", posexplode(split("file_path", "/")).alias("depth", "component")
        ).filter(instrument != "")
        run_dir_depths = (
            self.with_type(candidates, instrument, "known_type")
            .filter(col("known_type").isNotNull())
            .groupBy("file_path")
            .agg((F.min("depth") + 1).alias("_depth"))
        )
        components = F.slice(split("file_path", "/"), 1, coalesce("_depth", lit(0)))
        return (
            skew_safe_lookup(files, run_dir_depths, ["file_path"])
            .withColumn("run_dir", array_join(components, "/"))
            .drop("_depth")
        )
