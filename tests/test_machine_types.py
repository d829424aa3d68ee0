"""Tests for loading the machine-type list and using it as an inline or joined lookup."""

import csv
import io
import random
import re

import pytest

from seqlake.operators import catalog
from seqlake.operators.machine_types import InlineTypes, JoinedTypes
from seqlake.plans import cataloguing
from seqlake.plans.site import Site
from seqlake.sources import machine_types
from tests import compare
from tests.awkward import MACHINE_TYPE_FILES
from tests.samples import make_df

DOWNLOADS_SCHEMA = "revision bigint, body string"


def parse_with_csv_module(body: str) -> dict[str, str]:
    rows = list(csv.reader(io.StringIO(body, newline=""), delimiter="\t"))
    types_by_code = {}
    for row_index, row in enumerate(rows):
        code, machine_type, *_ = [*(re.sub("[\r\n]", "", cell) for cell in row), "", ""]
        is_header = row_index == 0 and code.lower() in ("code", "instrument_code")
        if code.strip() and machine_type.strip() and not is_header:
            types_by_code[code.strip()] = machine_type.strip()
    return types_by_code


def test_download_parsing_matches_csv_module(spark):
    rng = random.Random(5)
    tokens = [
        "A",
        "b",
        "Code",
        "\t",
        "\t",
        "\t",
        '"',
        '""',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\ufeff",
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(500)]
    expected = [
        (revision, code, machine_type, not parsed_types)
        for revision, parsed_types in enumerate(map(parse_with_csv_module, bodies))
        for code, machine_type in (
            parsed_types or machine_types.BUILT_IN.by_code
        ).items()
    ]
    cleaned_df = machine_types.clean_downloads(
        make_df(spark, list(enumerate(bodies)), DOWNLOADS_SCHEMA)
    )
    assert compare.to_sorted_rows(cleaned_df) == sorted(expected)


def test_custom_list_replaces_built_in_types(spark, tmp_path):
    file = tmp_path / "types.tsv"
    file.write_text("instrument_code\tmachine_type\nZZ\tOld\nZZ\tBench-9\n")
    assert machine_types.load_from_file(spark, str(file)) == InlineTypes(
        {"ZZ": "Bench-9"}
    )


@pytest.mark.parametrize(
    "content", [None, b"", b"code\ttype\n", b"ZZ\tnot text \xff\n"]
)
def test_missing_or_invalid_file_warns_and_falls_back(spark, tmp_path, content):
    file = tmp_path / "types.tsv"
    if content is not None:
        file.write_bytes(content)
    with pytest.warns(RuntimeWarning, match="built-in machine types"):
        assert machine_types.load_from_file(spark, str(file)) is machine_types.BUILT_IN


def test_load_job_warns_and_writes_current_list(spark, awkward_tables, tmp_path):
    with pytest.warns(RuntimeWarning, match="revision 2"):
        cataloguing.load_machine_types(spark, awkward_tables, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "machine_types")).drop("is_fallback")
    assert dict(output_df.collect()) == parse_with_csv_module(MACHINE_TYPE_FILES[0][2])


def test_large_list_uses_join_and_builds_same_catalog(spark, awkward_tables):
    padding = "".join(
        f"\n{'Q' * length}\tSpare" for length in range(machine_types.MAX_INLINE_ROWS)
    )
    downloads_df = make_df(
        spark, [(1, MACHINE_TYPE_FILES[0][2] + padding)], DOWNLOADS_SCHEMA
    )
    type_lookup = machine_types.load_from_downloads(downloads_df)
    site = Site(spark, awkward_tables)

    assert isinstance(type_lookup, JoinedTypes)
    catalog_df = catalog.build_catalog(site.listing, site.heads, type_lookup)
    compare.assert_tables_equal(catalog_df, site.catalog.toArrow())


def test_run_dir_is_outermost_directory_with_known_code(spark):
    cases = {
        "/a/1_ZZ1_1_x/2_1M_2_/3_A_3_x/f": "/a/1_ZZ1_1_x/2_1M_2_",
        "1_N1B2_1_x_y/f": "1_N1B2_1_x_y",
        "/a\n/1_M_1_x.fastq.gz": "/a\n/1_M_1_x.fastq.gz",
        "/x1_M_1_x/1_MM_1_x/1_M_1/f": None,
        "/deep" * 5000 + "/1_M_1_x": "/deep" * 5000 + "/1_M_1_x",
    }
    files_df = make_df(spark, [(path,) for path in cases], "file_path string")
    types_df = machine_types.explode_built_in_types(spark.range(1))
    for type_lookup in (machine_types.BUILT_IN, JoinedTypes(types_df)):
        runs_df = catalog.locate_runs(files_df, type_lookup).select(
            "file_path", "run_dir"
        )
        assert dict(runs_df.collect()) == cases
