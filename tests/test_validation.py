"""Tests for validation checks and the copy plan, using one synthetic lane per failure mode."""

from dataclasses import dataclass, field

import pytest

from seqlake.operators import archive_plan, read_sets, validation
from seqlake.plans import requests as request_jobs
from seqlake.plans import sql
from seqlake.sources.machine_types import BUILT_IN
from seqlake.workspace import materialize
from tests import compare
from tests.samples import ROLES, RUN, fastq_name, make_df, make_header

MISMATCH = "PATH_HEADER_MISMATCH"
LIMIT = 500_000_000
NO_LANE = "@M70001:42:000000007-QX1ZB"
NO_INDEX = make_header().rpartition(":")[0]
WRONG_FLOWCELL = {role: make_header(1, flowcell="ZZ") for role in ROLES}


@dataclass
class LaneCase:
    """A lane, its archive request and the expected result. The defaults describe a valid lane."""

    error: str | None = None
    warnings: str = ""
    lines: dict = field(default_factory=dict)
    sizes: dict = field(default_factory=dict)
    roles: tuple = ROLES
    named_lane: int | None = 1
    folder: str = RUN
    asked_role: str = "R1"
    sheet: str = "sheet.csv"
    lenient: bool | None = None
    has_index: bool | None = None


LANE_CASES = {
    "sound": LaneCase(),
    "no lane in names": LaneCase(named_lane=None),
    "without index reads": LaneCase(roles=("R1", "R2"), has_index=False),
    "absent R1": LaneCase("MISSING_FILE", roles=("R2",)),
    "absent I2": LaneCase("MISSING_FILE", roles=ROLES[:3], lenient=True),
    "first companion error": LaneCase(
        "EMPTY_FILE", lines={"R2": None, "I1": "x"}, roles=ROLES[:3]
    ),
    "unknown instrument": LaneCase("RUN_NOT_FOUND", folder="240315_ZZ1_42_FC"),
    "R1 without lane": LaneCase("SHORT_HEADER", lines={"R1": NO_LANE}, roles=("R1",)),
    "companion without lane": LaneCase(
        "SHORT_HEADER", lines={"I1": NO_LANE}, lenient=True
    ),
    "asks for R2": LaneCase("NOT_R1", asked_role="R2"),
    "wrong flowcell": LaneCase(MISMATCH, lines=WRONG_FLOWCELL),
    "wrong flowcell waived": LaneCase(
        None, MISMATCH, lines=WRONG_FLOWCELL, lenient=True
    ),
    "exactly the minimum": LaneCase("FILE_TOO_SMALL", sizes={"I1": LIMIT}),
    "small waived": LaneCase(None, "FILE_TOO_SMALL", sizes={"I1": 0}, lenient=True),
    "short barcode": LaneCase(
        None, "NO_BARCODE", lines={"R2": make_header(2, barcode="1")}
    ),
    "no barcode field": LaneCase(
        "NO_INDEX_FIELD", lines={"R1": NO_INDEX}, lenient=True
    ),
    "other run": LaneCase(MISMATCH, lines={"R2": make_header(2, run=43)}),
    "every warning": LaneCase(
        None,
        f"{MISMATCH},FILE_TOO_SMALL,NO_BARCODE,MIXED_RUNS",
        lines={"R2": make_header(2, run=43, barcode="")},
        sizes={"R1": 1},
        lenient=True,
    ),
    "absent sheet": LaneCase(
        "MISSING_SAMPLE_SHEET",
        "FILE_TOO_SMALL",
        sizes={"R1": 1},
        sheet="x.csv",
        lenient=True,
    ),
    "other lane": LaneCase(
        "UNPAIRABLE", MISMATCH, lines={"R1": make_header(lane=8)}, lenient=True
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    listing, headers, requests = [], [], []
    for request_id, (name, case) in enumerate(LANE_CASES.items()):
        run_dir = f"/{name}/{case.folder}"
        listing.append((f"{run_dir}/sheet.csv", True, 0))
        for role in case.roles:
            path = f"{run_dir}/{fastq_name(role, case.named_lane)}"
            listing.append((path, True, case.sizes.get(role, LIMIT + 1)))
            headers.append((path, case.lines.get(role, make_header(role[1]))))
        requested_path = f"{run_dir}/{fastq_name(case.asked_role, case.named_lane)}"
        sample_sheet = f"{run_dir}/{case.sheet}"
        requests.append(
            (
                request_id,
                None,
                requested_path,
                "/to/",
                sample_sheet,
                case.has_index,
                None,
                case.lenient,
            )
        )
    inputs = {
        "archive_requests": requests,
        "store_files": listing,
        "fastq_heads": headers,
    }
    input_dfs = (make_df(spark, rows, table) for table, rows in inputs.items())
    return materialize(validation.validate_read_sets(*input_dfs, BUILT_IN))


@pytest.fixture(scope="module")
def verdict_of(verdicts):
    return {list(LANE_CASES)[row.request_id]: row for row in verdicts.collect()}


@pytest.mark.parametrize("name", LANE_CASES)
def test_validation_reports_status_error_and_warnings(verdict_of, name):
    result, case = verdict_of[name], LANE_CASES[name]
    assert (result.error_code, result.warnings) == (case.error, case.warnings)
    assert result.status == ("rejected" if case.error else "ready")


def test_validation_identifies_failing_read_set_members(verdict_of):
    assert verdict_of["other run"].mismatched_labels == ["M70001_43_000000007-QX1ZB_1"]
    assert verdict_of["sound"].mismatched_labels == []
    assert verdict_of["exactly the minimum"].size_results == [True, True, False, True]


def test_archive_plan_adds_lane_to_fastq_names(verdicts):
    request_id = list(LANE_CASES).index("no lane in names")
    plan = archive_plan.plan_archive(verdicts.filter(verdicts.request_id == request_id))
    assert sorted(plan.select("ordinal", "archive_dir", "dest_name").collect()) == [
        (ordinal, f"/to/{RUN}_L001", name)
        for ordinal, name in enumerate([*map(fastq_name, ROLES), "sheet.csv"])
    ]


def test_companion_names_are_derived_from_r1_name(spark):
    cases = [
        (fastq_name("R1", 2), 2, None, [fastq_name(role, 2) for role in ROLES]),
        (fastq_name("R1", 1), 1, False, [fastq_name(role, 1) for role in ROLES[:2]]),
        (fastq_name("R1", None), 1, True, [fastq_name(role, None) for role in ROLES]),
        ("R1_R1_001.fastq", 1, False, ["R1_R1_001.fastq", "R2_R2_001.fastq"]),
        (fastq_name("R1", 3), 4, False, [fastq_name("R1", 3)] * 2),
        (fastq_name("R2", 1), 1, True, [fastq_name("R2", 1)]),
    ]
    requests, headers, expected = [], [], []
    for request_id, (name, lane, has_index, expected_names) in enumerate(cases):
        requests.append((request_id, None, f"/R1_L/{name}", "/to", "/sheet", has_index))
        headers.append((f"/R1_L/{name}", make_header(lane=lane)))
        expected += [
            (request_id, ordinal, f"/R1_L/{name}")
            for ordinal, name in enumerate(expected_names)
        ]
    members = read_sets.expand_read_sets(
        make_df(spark, requests, "archive_requests"),
        make_df(spark, headers, "fastq_heads"),
    )
    assert (
        sorted(members.select("request_id", "ordinal", "file_path").collect())
        == expected
    )


def test_copy_batches_are_balanced_and_deterministic(spark, configure, tables):
    backlog = compare.query(
        tables,
        f"""SELECT request_id, sum(size_bytes)::BIGINT AS total_bytes
            FROM ({sql.render_sql("plan_archive")}) JOIN store_files ON file_path = source_path
            ANTI JOIN ({sql.render_sql("find_archive_conflicts")}) USING (request_id)
            GROUP BY request_id""",
    )
    batches = compare.to_sorted_rows(request_jobs.balance_copy_batches(spark, tables))
    assert [row[:2] for row in batches] == compare.to_sorted_rows(backlog)

    bytes_per_batch = [
        sum(size for _, size, batch in batches if batch == batch_id)
        for batch_id in range(1, 17)
    ]
    assert sum(bytes_per_batch) == sum(size for _, size, _ in batches)
    assert max(bytes_per_batch) - min(bytes_per_batch) <= max(
        size for _, size, _ in batches
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        compare.to_sorted_rows(request_jobs.balance_copy_batches(spark, tables))
        == batches
    )
