"""Tests for catalog parsing and per-file checks against known expected values."""

import pytest
from pyspark.sql.functions import lit

from seqlake.operators import catalog, checks
from seqlake.sources import contents
from seqlake.sources.machine_types import BUILT_IN
from seqlake.sources.volumes import FolderVolume
from tests.samples import RUN, fastq_name, make_df, make_header, write_lane_files

# One synthetic run per built-in machine code: the folder name, followed by the date, run number
# and flowcell expected from parsing it.
RUN_PER_CODE = {
    "A": ("240102_A70001_0815_BHQ2WXKW4", "2024-01-02", "815", "HQ2WXKW4"),
    "D": ("190607_D70002_0031_ACM4GXPZZ", "2019-06-07", "31", "CM4GXPZZ"),
    "LH": ("20241130_LH70003_0004_A4KPN4RU6", "2024-11-30", "4", "4KPN4RU6"),
    "M": ("230809_M70004_0620_000000007-JGUWM", "2023-08-09", "620", "000000007-JGUWM"),
    "NB": ("220314_NB700005_0090_AHWEEPBJ9", "2022-03-14", "90", "HWEEPBJ9"),
    "SH": ("20250125_SH70006_0011_BTQ7R2CZ-TQ2", "2025-01-25", "11", "TQ7R2CZ-TQ2"),
    "VH": ("240919_VH70007_0203_3GRVSUGV8", "2024-09-19", "203", "3GRVSUGV8"),
}


def apply_operator(spark, operator, column, values, *output_columns):
    """Apply `operator` to `values` in `column` and map each value to its output column values."""
    result_df = operator(
        make_df(spark, [(value,) for value in values], f"{column} string")
    )
    return {
        row[0]: tuple(row[1:])
        for row in result_df.select(column, *output_columns).collect()
    }


@pytest.mark.parametrize("lane_in_name", [True, False])
def test_file_on_disk_passes_inspection_for_every_built_in_machine_type(
    spark, tmp_path, lane_in_name
):
    assert set(RUN_PER_CODE) == set(BUILT_IN.by_code)
    expected = set()
    for code, (folder, date, run, flowcell) in RUN_PER_CODE.items():
        instrument = folder.split("_")[1]
        header_fields = {"instrument": instrument, "run": run, "flowcell": flowcell}
        path = str(
            write_lane_files(tmp_path / folder, 1, lane_in_name, **header_fields)
        )
        label = f"{instrument}_{run}_{flowcell}_1"
        expected.add(
            (
                path,
                None,
                label,
                BUILT_IN.by_code[code],
                date,
                f"{folder}_L001",
                True,
                True,
                True,
            )
        )
    paths_df = make_df(spark, [row[:1] for row in expected], "file_path string")
    headers_df = contents.scan_headers(FolderVolume().find(paths_df))

    assert set(checks.inspect_files(headers_df, BUILT_IN, 100).collect()) == expected
    assert {
        row.size_ok for row in checks.inspect_files(headers_df, BUILT_IN).collect()
    } == {False}


def test_parse_headers_distinguishes_missing_from_empty_fields(spark):
    bad_header_row = (None,) * 9 + ("BAD_HEADER",)
    cases = {
        "\t@M1:02:F:3:9:9 1:N:0:A C:x\r": (
            "M1",
            "02",
            "F",
            "3",
            "1",
            "N",
            "0",
            "A C",
            "M1_02_F_3",
        ),
        "@M1:2:FC:3": ("M1", "2", "FC", "3", "", None, None, None, "M1_2_FC_3"),
        "@M1:2:FC 1:N:0:": ("M1", "2", "FC", None, "1", "N", "0", "", None),
        "@": ("", None, None, None, "", None, None, None, None),
    }
    cases = {line: (*fields, None) for line, fields in cases.items()}
    cases |= dict.fromkeys([None, "", "M1:2:FC:3", "\ufeff@M1:2:FC:3"], bad_header_row)
    output_columns = (*catalog.HEADER_COLUMNS, "header_error")
    assert (
        apply_operator(
            spark, catalog.parse_headers, "first_line", cases, *output_columns
        )
        == cases
    )


def test_parse_run_names_returns_fields_or_first_error(spark):
    valid_cases = {
        "251345_M1_0000_FC": ("2025-13-45", "M1", "0", "FC", None),
        "20240101_N1B2_007_AFC": ("2024-01-01", "N1B2", "7", "FC", None),
        f"240101_A1_{'9' * 30}_": ("2024-01-01", "A1", "9" * 30, "", None),
    }
    error_cases = {
        None: "RUN_BAD_DATE",
        "2501011_ZZ_x": "RUN_BAD_DATE",
        "250101": "RUN_TOO_FEW_PARTS",
        "250101_m1": "RUN_BAD_INSTRUMENT",
        "250101_M1": "RUN_TOO_FEW_PARTS",
        "250101_M1_１": "RUN_BAD_NUMBER",
        "250101_M1_1\n_FC": "RUN_BAD_NUMBER",
        "250101_M1_1": "RUN_TOO_FEW_PARTS",
        "250101_M1_1_FC_L001": "RUN_EXTRA_PARTS",
    }
    cases = valid_cases | {
        name: (None, None, None, None, code) for name, code in error_cases.items()
    }
    output_columns = ("run_date", *catalog.FOLDER_RUN_COLUMNS, "run_error")
    parsed = apply_operator(
        spark,
        lambda df: catalog.parse_run_names(df, BUILT_IN),
        "run_name",
        cases,
        *output_columns,
    )
    assert parsed == cases


def test_extracts_lane_and_role_from_file_name(spark):
    bad_name_row = (None, None, "BAD_FILE_NAME")
    cases = {
        f"/r/{fastq_name('I2', 8)}": ("8", "I2", None),
        f"/r/{fastq_name('R1', None)}": ("5", "R1", None),
        f"/r/{fastq_name('R2')}.bak": ("1", "R2", None),
        f"/r/{fastq_name('R1', 9)}": bad_name_row,
        f"/{fastq_name('R1')}/pond_S1_L001_R1_001.fastq.gz": bad_name_row,
    }

    def classify(df):
        return catalog.classify_files(df.withColumn("lane", lit("5")))

    output_columns = ("name_lane", "file_role", "name_error")
    assert apply_operator(spark, classify, "file_path", cases, *output_columns) == cases


def test_catalog_reports_first_error_per_file(spark):
    no_lane_header = "@M70001:42:FC 1:N:0:ACGT"
    cases = [
        ("/a/x.fastq.gz", "x", "timed out", "UNREADABLE_FILE"),
        ("/b/x.fastq.gz", None, None, "EMPTY_FILE"),
        ("/c/x.fastq.gz", "x", None, "BAD_HEADER"),
        ("/240101_ZZ1_1_FC/x.fastq.gz", make_header(), None, "RUN_NOT_FOUND"),
        (f"/1{RUN}_L001/x.fastq.gz", make_header(), None, "RUN_BAD_DATE"),
        (f"/{RUN}_L001/x.fastq.gz", make_header(), None, "RUN_EXTRA_PARTS"),
        (f"/{RUN}/x.fastq.gz", no_lane_header, None, "BAD_FILE_NAME"),
        (f"/{RUN}/{fastq_name('R1', None)}", no_lane_header, None, "SHORT_HEADER"),
        (f"/{RUN}/{fastq_name('R1')}", no_lane_header, None, None),
    ]
    unscanned_path = f"/{RUN}/{fastq_name('R2')}"
    paths = [case[0] for case in cases] + [unscanned_path, f"/{RUN}/notes.txt"]
    listing_df = make_df(spark, [(path, True, 1) for path in paths], "store_files")
    catalog_df = catalog.build_catalog(
        listing_df, make_df(spark, cases, "fastq_heads"), BUILT_IN
    )
    expected = {case[0]: case[3] for case in cases} | {
        unscanned_path: "UNREADABLE_FILE"
    }
    assert dict(catalog_df.select("file_path", "error_code").collect()) == expected


def test_strips_leading_zeros_from_folder_run_number_only(spark):
    headers = [
        (f"/{RUN}/{fastq_name('R1')}", make_header(run="0042")),
        (f"/{RUN}/{fastq_name('R2')}", make_header(1, flowcell="ZZ")),
        (f"/{RUN}/{fastq_name('I1')}", make_header(1)),
    ]
    catalog_df = catalog.with_catalog_columns(
        make_df(spark, headers, "fastq_heads"), BUILT_IN
    )
    assert sorted(checks.report_mismatches(catalog_df).collect()) == [
        (headers[0][0], "run_number", "0042", "42"),
        (headers[1][0], "flowcell_id", "ZZ", "000000007-QX1ZB"),
        (headers[1][0], "read_no", "1", "2"),
    ]


def test_barcode_requires_at_least_three_characters_of_any_kind(spark):
    cases = {
        make_header(barcode="123"): "OK",
        make_header(barcode="AC"): "NO_BARCODE",
        make_header(barcode="😀😀"): "NO_BARCODE",
        "@M1:2:FC:3 1:N:0": "NO_INDEX_FIELD",
    }
    parsed_df = catalog.parse_headers(
        make_df(spark, [(line, line) for line in cases], "fastq_heads")
    )
    assert (
        dict(checks.check_barcodes(parsed_df).select("file_path", "outcome").collect())
        == cases
    )
