"""Boundary tests for each job, with hand-computed expected results. All runs are synthetic."""

from datetime import timedelta

import pytest

from seqlake.plans.registry import JOBS
from tests.awkward import START
from tests.by_hand import manifest_path, md5
from tests.compare import to_sorted_rows
from tests.samples import RUN, fastq_name, make_header, write_tables

pytestmark = pytest.mark.filterwarnings("ignore:Using the built-in machine types")

LARGE = 500_000_001
LABEL = "M70001_42_000000007-QX1ZB_1"
SHEET = f"/seq/{RUN}/sample_sheet.csv"


def path(role: str, lane: int = 1) -> str:
    return f"/seq/{RUN}/{fastq_name(role, lane)}"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, *columns: str, **tables: list) -> list[tuple]:
        if tables:
            write_tables(tmp_path, **tables)
        return to_sorted_rows(JOBS[job_name](spark, str(tmp_path)).select(*columns))

    return run_job


def test_validates_read_set_members_and_sample_sheets(run):
    members = run(
        "resolve_members",
        *("request_id", "ordinal", "header_label", "error_code"),
        store_files=[
            (path("R1"), True, LARGE),
            (path("R2"), True, LARGE - 1),
            (path("I1"), True, 0),
            (path("I2"), False, LARGE),
            (SHEET, True, 0),
        ],
        fastq_heads=[
            (path("R1"), make_header()),
            (path("R2"), make_header(2, run="0042")),
            (path("I1"), make_header(1, lane=2)),
        ],
        archive_requests=[
            (1, START, path("R1"), "/a", SHEET),
            (2, START, path("R1", 7), "/a", path("I2")),
        ],
    )
    assert members == [
        (1, 0, LABEL, None),
        (1, 1, "M70001_0042_000000007-QX1ZB_1", None),
        (1, 2, "M70001_42_000000007-QX1ZB_2", None),
        (1, 3, None, "MISSING_FILE"),
        (2, 0, None, "MISSING_FILE"),
    ]
    assert run("check_file_sizes", "ordinal", "size_ok") == [
        (0, True),
        (1, False),
        (2, False),
    ]
    assert run("check_same_run", "ordinal", "same_run") == [(1, False), (2, True)]
    assert run("check_sample_sheets", "sheet_ok", "size_bytes") == [
        (False, None),
        (True, 0),
    ]
    assert run("check_path_vs_header", "file_path", "all_ok", "run_ok", "lane_ok") == [
        (path("I1"), False, True, False),
        (path("R1"), True, True, True),
        (path("R2"), False, False, True),
    ]


def test_incomplete_read_sets_ignore_backup_partial_and_non_run_files(run):
    files = [
        path("R1"),
        path("R2"),
        path("R1") + ".bak",
        path("R1", 2),
        path("R2", 2) + ".part",
    ]
    listing = [(file, True, 1) for file in [*files, f"/seq/loose/{fastq_name('R1')}"]]
    actual = run("find_incomplete_read_sets", "*", store_files=listing)
    assert actual == [(path("R1", 2), "R2", 1, 1)]


def test_proposed_request_is_rejected_if_archive_exists(run):
    headers = [
        (path(f"R{read}", lane), make_header(read, lane))
        for read in (1, 2)
        for lane in (1, 2)
    ]
    listing = [(file, True, LARGE) for file, _ in headers]
    listing += [(SHEET, True, 0), (f"/archive/main/{RUN}_L002", False, 0)]
    columns = "forward_reads", "status", "error_code"
    assert run(
        "propose_archive_requests", *columns, store_files=listing, fastq_heads=headers
    ) == [
        (path("R1"), "ready", None),
        (path("R1", 2), "rejected", "ARCHIVE_EXISTS"),
    ]


def test_reports_first_format_error_per_record(run):
    cases = {
        (" @a", "", "+", ""): None,
        ("@a", "acgtN", "+a", "!!!!~"): None,
        ("a", "A", "+", None): "INCOMPLETE",
        ("a", "A", "-", "I"): "BAD_HEADER",
        ("@a", "AA", " +", "I"): "BAD_SEPARATOR",
        ("@a", "AX", "+", "I"): "LENGTH_MISMATCH",
        ("@a", "X", "+", " "): "BAD_BASE",
        ("@a", "A", "+", "é"): "BAD_QUALITY",
    }
    reads = [
        ("/f", "n", record_no, *record) for record_no, record in enumerate(cases)
    ] * 2
    actual = run("check_record_format", "record_no", "error_code", fastq_reads=reads)
    assert actual == [
        (record_no, code) for record_no, code in enumerate(cases.values()) if code
    ]


def test_checks_mate_sync_and_groups_barcode_variants(run):
    barcodes = ["AAAA", "AAAC", "AACC", "AACC", "GGGG", "AAA"]
    reads = [
        ("/f", fastq_name("R1"), n, make_header(barcode=b))
        for n, b in enumerate(barcodes, 1)
    ]
    reads += [
        ("/f", fastq_name("R2"), n, make_header(2, x=x))
        for n, x in ((1, 1500), (2, 7), (9, 7))
    ]
    assert run("check_mate_sync", "*", fastq_reads=reads * 2) == [
        ("/f", fastq_name("R1"), "R2", 2, 4, 1, 1, 2)
    ]
    assert run("group_barcode_variants", "*") == [
        (LABEL, "AAA", 1, 1),
        (LABEL, "AACC", 3, 4),
        (LABEL, "GGGG", 1, 1),
    ]


def test_resolves_file_state_as_of_request_time(run):
    timestamps = [START + timedelta(microseconds=offset) for offset in range(3)]
    assert run(
        "request_file_state",
        "*",
        store_files=[("/r", True, LARGE)],
        archive_requests=[
            (n, ts, "/r", "/a", SHEET) for n, ts in enumerate(timestamps)
        ],
        file_events=[
            (8, timestamps[1], START, "/r", "written", LARGE),
            (9, timestamps[1], START, "/r", "written", LARGE - 1),
            (1, timestamps[2], START, "/r", "deleted"),
            (2, timestamps[2], START, "/r", "touched"),
        ],
    ) == [
        (0, None, True, LARGE, True),
        (1, 9, True, LARGE - 1, False),
        (2, 1, False, None, None),
    ]


def test_waiver_is_compared_with_most_recent_rejection(run):
    headers = [(path(f"R{read}"), make_header(read)) for read in (1, 2)]
    options = [(True, None), (False, 500_000_000), (False, 9), (False, None, True)]
    assert run(
        "audit_waived_checks",
        "*",
        store_files=[(file, True, 10) for file in (SHEET, *dict(headers))],
        fastq_heads=headers,
        archive_requests=[
            (n, START, path("R1"), "/a", SHEET, *o) for n, o in enumerate(options)
        ],
    ) == [
        (2, 1, "FILE_TOO_SMALL", 2, False, True, False),
        (3, 1, "FILE_TOO_SMALL", 2, True, False, False),
    ]


def test_links_archives_transitively_by_checksum_ignoring_empty_files(run):
    empty_md5 = md5(b"")
    digests = {
        "a": ["a" * 32],
        "b": ["A" * 32, "b" * 32],
        "c": ["b" * 32, empty_md5],
        "d": [empty_md5],
    }
    manifests = [
        (
            manifest_path(f"/{name}_L001"),
            "".join(f"{digest}.gz\t{digest}\n" for digest in archive_digests),
        )
        for name, archive_digests in digests.items()
    ]
    actual = run("group_linked_archives", "*", manifest_files=manifests)
    assert actual == [(f"/{name}_L001", "/a_L001", 3) for name in "abc"]


def test_companion_sizes_are_fitted_per_role(run):
    # The two non-empty R2 sizes are the squares of their R1 sizes. The non-empty I1 files share
    # the same R1 size, so their fit has zero slope.
    sizes = {
        "R1": [10, 10, 100],
        "R2": [0, 100, 10_000],
        "I1": [4, 25, 0],
        "I2": [0, 0, 0, 7],
    }
    files = [
        (role, *file) for role in sizes for file in enumerate(sizes[role], start=1)
    ]
    assert run(
        "fit_companion_sizes",
        "*",
        store_files=[(path(role, lane), True, size) for role, lane, size in files],
        fastq_heads=[
            (path(role, lane), make_header(role[1], lane)) for role, lane, _ in files
        ],
    ) == [
        (path("I1", 1), 4, 10, pytest.approx(10), True),
        (path("I1", 2), 25, 10, pytest.approx(10), False),
        (path("R2", 2), 100, 10, pytest.approx(100), False),
        (path("R2", 3), 10_000, 100, pytest.approx(10_000), False),
    ]


def test_forecast_zero_fills_missing_months_and_never_predicts_negative_growth(run):
    monthly_bytes = {"/gap": {7: 30, 9: 60}, "/new": {9: 5}, "/old": {7: 90}}
    listing = [
        (f"{dest}/{RUN}_L001/{month}", True, size, None, START.replace(month=month))
        for dest, sizes in monthly_bytes.items()
        for month, size in sizes.items()
    ]
    actual = run("forecast_archive_growth", "*", store_files=listing)
    assert len(actual) == 36
    assert [row for row in actual if row[1] in ("2025-10", "2026-09")] == [
        ("/gap", "2025-10", pytest.approx(60), pytest.approx(150)),
        ("/gap", "2026-09", pytest.approx(225), pytest.approx(1800)),
        ("/new", "2025-10", 5, 10),
        ("/new", "2026-09", 5, 65),
        ("/old", "2025-10", 0, 90),
        ("/old", "2026-09", 0, 90),
    ]


def test_lane_is_complete_once_every_file_has_exceeded_min_size(run):
    changes = [
        (path("R1"), "written", None),
        *((path(role), "written", LARGE) for role in ("R1", "R2", "I1")),
        (path("R1"), "deleted", None),
        (path("I2"), "written", LARGE),
        (path("I2"), "written", LARGE + 1),
        (path("R1", 2), "written", LARGE - 1),
        (path("I1", 2), "written", LARGE),
        (path("R2", 2), "touched", LARGE),
        (path("R1", 9), "written", LARGE),
    ]
    timestamps = [START + timedelta(hours=hour) for hour in range(len(changes))]
    # Events arrive in reverse event-time order.
    events = [
        (n, timestamps[n], timestamps[~n] + timedelta(days=9), *c)
        for n, c in enumerate(changes)
    ]
    naive_timestamps = [ts.replace(tzinfo=None) for ts in timestamps]
    assert run("stream_read_set_completion", "*", file_events=events * 2) == [
        (f"/seq/{RUN}", "1", naive_timestamps[0], naive_timestamps[5], ""),
        (f"/seq/{RUN}", "2", naive_timestamps[7], None, "R1,R2,I2"),
    ]


def test_misplaced_files_link_runs_transitively(run):
    other_run_path = f"/seq/{RUN.replace('0042', '0007')}/{fastq_name('R1')}"
    header_runs = {
        path("R1"): 100,
        path("I1"): 100,
        path("R1", 2): 42,
        other_run_path: 100,
    }
    actual = run(
        "group_mixed_up_runs",
        "*",
        store_files=[(file, True, LARGE) for file in header_runs],
        fastq_heads=[
            (file, make_header(run=run_number))
            for file, run_number in header_runs.items()
        ],
    )
    labels = [f"M70001_{run_number}_000000007-QX1ZB" for run_number in (100, 42, 7)]
    assert actual == [(label, labels[0], 3, 3) for label in labels]


def test_headers_are_compared_with_first_valid_header(run):
    headers = [
        None,
        make_header(),
        make_header(lane=2),
        make_header(lane=2, run="042"),
        make_header(2),
    ]
    reads = [("/f", "joined", 10 * n, line) for n, line in enumerate(headers, 1)]
    assert run(
        "check_all_headers", "*", fastq_reads=[*reads, *reads, ("/f", "odd", 1, "x")]
    ) == [
        ("/f", "joined", LABEL, 5, 1, 1, 1, 30),
        ("/f", "odd", None, 1, 1, 0, 0, None),
    ]


def test_detects_duplicate_reads_by_read_id_only(run):
    headers = {
        "/a": ["@1 x", "\t@1 y", "@2", "3", None],
        "/b": ["@2\r", "3"],
        "/c": ["@4"],
    }
    r1_name = fastq_name("R1")
    reads = [
        (f, r1_name, n, line) for f in headers for n, line in enumerate(headers[f], 1)
    ]
    reads += [("/b", fastq_name("R2"), 1, "@4")]
    actual = run("find_repeated_reads", "*", fastq_reads=reads * 2)
    assert actual == [("/a", r1_name, 2, 1, 1), ("/b", r1_name, 1, 0, 1)]


def test_reads_and_barcodes_are_counted_per_lane(run):
    records = [
        (make_header(barcode=barcode), "AC")
        for barcode in ("aaa", "TTT", "TTT", "CCC", "AA")
    ]
    records += [
        (make_header(barcode="").replace(":N:0:", flags), None)
        for flags in (":Y:00:", ":y:2:")
    ]
    reads = [
        ("/f", fastq_name("R1"), n, *record) for n, record in enumerate(records, 1)
    ]
    reads += [
        ("/f", fastq_name("R2"), 1, make_header(2), "A"),
        ("/f", fastq_name("R1"), 9, "x", "A"),
    ]
    assert run("lane_read_counts", "*", fastq_reads=reads * 2) == [
        (LABEL, 7, 1, 1, 4, 10)
    ]
    assert run("top_barcodes", "*") == [
        (LABEL, 1, "TTT", 2, 0.5),
        (LABEL, 2, "CCC", 1, 0.25),
        (LABEL, 3, "aaa", 1, 0.25),
    ]
