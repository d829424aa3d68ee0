"""End-to-end tests for the archive job, covering reported results and exact output contents."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, inline, lit

from seqlake.plans import archiving, landing, streams
from seqlake.plans.site import Site
from seqlake.sinks.archive import (
    ArchiveJob,
    JobFolderInUse,
    archive_runs,
    read_back_archives,
)
from seqlake.sinks.destinations import FolderDestination, ObjectDestination
from seqlake.sources.machine_types import BUILT_IN
from seqlake.sources.volumes import FolderVolume, PackedVolume
from seqlake.storage import CHUNK_BYTES
from tests import by_hand, compare
from tests.by_hand import read_tree, md5
from tests.compare import sort_rows, to_sorted_rows
from tests.samples import (
    ROLES,
    RUN,
    fastq_name,
    make_df,
    write_lane_files,
    write_tables,
)

pytestmark = pytest.mark.filterwarnings("ignore:Using the built-in machine types")

REQUESTS_SCHEMA = (
    "request_id bigint, forward_reads string, dest_dir string, sample_sheet string, "
    "min_file_size bigint, allow_check_failures boolean"
)


def make_requests_df(spark, *requests: tuple):
    """Build requests from (R1 path, destination[, allow_check_failures[, sample sheet]]) tuples."""
    rows = []
    for request_id, request in enumerate(requests):
        r1_path, dest_dir, allow_check_failures, sheet = (*request, None, None)[:4]
        sheet = sheet or r1_path.with_name("sample_sheet.csv")
        rows.append(
            (
                request_id,
                str(r1_path),
                str(dest_dir),
                str(sheet),
                100,
                allow_check_failures,
            )
        )
    return make_df(spark, rows, REQUESTS_SCHEMA)


def expected_archive_files(r1_path, lane: int) -> dict[str, tuple[bytes, bool]]:
    """Return the expected files in a lane's archive as {path: (content, read_only)}."""
    folder = f"/{RUN}_L00{lane}"
    files = {}
    manifest = ""
    for role in ROLES:
        content = r1_path.with_name(r1_path.name.replace("R1", role)).read_bytes()
        files[f"{folder}/{fastq_name(role, lane)}"] = (content, True)
        manifest += f"{fastq_name(role, lane)}\t{md5(content)}\n"
    sheet = r1_path.with_name("sample_sheet.csv").read_bytes()
    metadata_files = {
        f"{folder}/sample_sheet.csv": sheet,
        f"{folder}{folder}.md5": manifest.encode(),
    }
    return files | {path: (content, False) for path, content in metadata_files.items()}


def get_inodes_and_mtimes(folder) -> dict:
    files = folder.rglob("*_L00?/*")
    return {file: (file.stat().st_ino, file.stat().st_mtime_ns) for file in files}


def test_archives_local_folders_and_isolates_request_failures(spark, tmp_path):
    runs_dir = tmp_path / "runs"
    dest_dir = tmp_path / "vault"
    lane1_r1, lane2_r1 = (write_lane_files(runs_dir / RUN, lane) for lane in (1, 2))
    lane1_r1.write_bytes(lane1_r1.read_bytes() + bytes(3 * CHUNK_BYTES + 1))
    no_lane_r1 = write_lane_files(runs_dir / "a" / RUN, 3, lane_in_name=False)
    mismatched_r1 = write_lane_files(runs_dir / "b" / RUN, 4, flowcell="ZZ")
    conflicting_r1 = write_lane_files(runs_dir / "c" / RUN, 5)
    (dest_dir / f"{RUN}_L005").mkdir(parents=True)
    source_snapshot = read_tree(runs_dir)

    results_df = archive_runs(
        make_requests_df(
            spark,
            (lane1_r1, dest_dir),
            (lane2_r1, f"{dest_dir}/"),
            (lane2_r1, dest_dir),
            (lane1_r1.with_name(fastq_name("R1", 7)), dest_dir),
            (no_lane_r1, dest_dir),
            (mismatched_r1, dest_dir),
            (mismatched_r1, dest_dir, True),
            (conflicting_r1, dest_dir),
            (lane1_r1, lane2_r1 / "below a file"),
            (lane1_r1, dest_dir / "clash", None, lane1_r1),
        )
    )

    assert to_sorted_rows(
        results_df.select("request_id", "status", "error_code", "warnings")
    ) == [
        (0, "archived", None, ""),
        (1, "archived", None, ""),
        (2, "rejected", "ARCHIVE_EXISTS", ""),
        (3, "rejected", "MISSING_FILE", ""),
        (4, "archived", None, ""),
        (5, "rejected", "PATH_HEADER_MISMATCH", ""),
        (6, "archived", None, "PATH_HEADER_MISMATCH"),
        (7, "rejected", "ARCHIVE_EXISTS", ""),
        (8, "failed", "WRITE_FAILED", ""),
        (9, "failed", "WRITE_FAILED", ""),
    ]
    archive_dirs = {row.archive_dir for row in results_df.collect()}
    assert archive_dirs == {
        None,
        *(f"{dest_dir}/{RUN}_L00{lane}" for lane in range(1, 5)),
    }
    expected = {}
    for lane, r1_path in enumerate([lane1_r1, lane2_r1, no_lane_r1, mismatched_r1], 1):
        expected |= expected_archive_files(r1_path, lane)
    assert read_tree(dest_dir) == expected
    assert not list(dest_dir.rglob(".*")) and not (dest_dir / "clash").exists()
    assert read_tree(runs_dir) == source_snapshot


class FailingDestination(FolderDestination):
    """Destination that fails the Spark job when the given step processes lane 2."""

    def __init__(self, base_dir: str, step: str):
        super().__init__(base_dir)
        self.step = step

    def stage(self, archive, name, source, read_only):
        staged = super().stage(archive, name, source, read_only)
        if self.step == "stage" and "L002_R2" in name:
            raise RuntimeError("made-up crash")
        return staged

    def publish(self, archive, sizes, manifest):
        published = super().publish(archive, sizes, manifest)
        if archive.folder.endswith("L002"):
            raise RuntimeError("made-up crash")
        return published


@pytest.mark.parametrize("step", ["stage", "publish"])
def test_job_resumes_idempotently_after_crash(spark, tmp_path, step):
    r1_by_lane = {lane: write_lane_files(tmp_path / RUN, lane) for lane in range(1, 5)}
    requests_df = make_requests_df(
        spark, *((r1_path, "/") for r1_path in r1_by_lane.values())
    )
    dest_dir = tmp_path / "vault"
    job_dir = str(tmp_path / "job")

    def run_job(destination):
        return archive_runs(requests_df, destination=destination, job_dir=job_dir)

    with pytest.raises(Exception, match="made-up crash"):
        run_job(FailingDestination(str(dest_dir), step))
    published_stats = get_inodes_and_mtimes(dest_dir)
    assert bool(published_stats) == (step == "publish")

    destination = FolderDestination(str(dest_dir))
    results_df = run_job(destination)
    expected = {}
    for lane, r1_path in r1_by_lane.items():
        expected |= expected_archive_files(r1_path, lane)
    assert [row.status for row in results_df.collect()] == ["archived"] * 4
    assert to_sorted_rows(read_back_archives(results_df, destination)) == sorted(
        (path, len(content), md5(content), read_only)
        for path, (content, read_only) in expected.items()
    )
    assert published_stats.items() <= get_inodes_and_mtimes(dest_dir).items()

    snapshot = get_inodes_and_mtimes(dest_dir), read_tree(tmp_path)
    assert to_sorted_rows(run_job(destination)) == to_sorted_rows(results_df)
    assert (get_inodes_and_mtimes(dest_dir), read_tree(tmp_path)) == snapshot

    renumbered_df = requests_df.withColumn("request_id", col("request_id") + 10)
    for modified_df in (
        requests_df.withColumn("has_index", lit(False)),
        renumbered_df,
        requests_df.limit(1),
    ):
        with pytest.raises(JobFolderInUse):
            archive_runs(modified_df, job_dir=job_dir)


class FlakyDestination(FolderDestination):
    """Destination that fails each task's first attempt after its first stage or publish call."""

    def stage(self, *args):
        return self._survive(super().stage(*args))

    def publish(self, *args):
        return self._survive(super().publish(*args))

    def _survive(self, result):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")
        return result


def test_task_retries_are_idempotent(spark, given_tables, tmp_path):
    site = Site(spark, given_tables)
    expected = by_hand.landing(given_tables)
    dest_dir = tmp_path / "vault"
    job = ArchiveJob(
        spark, site.landing, FlakyDestination(str(dest_dir)), str(tmp_path / "job")
    )
    results_df = job.run(
        site.table("landing_requests"), site.machine_types, site.landing.table
    )
    assert [row[:7] for row in to_sorted_rows(results_df)] == expected.results
    assert read_tree(dest_dir) == expected.archived_files


def test_request_fails_if_source_changes_after_validation(spark, tmp_path):
    modified_r1, deleted_r1, intact_r1 = (
        write_lane_files(tmp_path / RUN, lane) for lane in (1, 2, 3)
    )
    dest_dir = tmp_path / "vault"
    requests_df = make_requests_df(
        spark, (modified_r1, dest_dir), (deleted_r1, dest_dir), (intact_r1, dest_dir)
    )
    job = ArchiveJob(spark, FolderVolume(), FolderDestination(), str(tmp_path / "job"))
    job.plan(requests_df, BUILT_IN)
    modified_r1.write_bytes(modified_r1.read_bytes() * 2)
    deleted_r1.unlink()

    results_df = job.run(requests_df, BUILT_IN)
    assert to_sorted_rows(results_df.select("request_id", "status")) == [
        (0, "failed"),
        (1, "failed"),
        (2, "archived"),
    ]
    assert read_tree(dest_dir) == expected_archive_files(intact_r1, 3)


def test_reports_failure_if_source_rows_are_deleted_after_planning(spark, tmp_path):
    r1_paths = [write_lane_files(tmp_path / RUN, lane) for lane in (1, 2, 3)]
    rows = [
        (str(file), True, 0, None, file.read_bytes())
        for file in (tmp_path / RUN).iterdir()
    ]
    landing_df = make_df(spark, rows, "landing_files")
    dest_dir = tmp_path / "vault"
    requests_df = make_requests_df(
        spark, *((r1_path, dest_dir) for r1_path in r1_paths)
    )

    def make_job(files_df):
        return ArchiveJob(
            spark, PackedVolume(files_df), FolderDestination(), str(tmp_path / "job")
        )

    make_job(landing_df).plan(requests_df, BUILT_IN)
    results_df = make_job(landing_df.filter("file_path NOT RLIKE 'L001_R2|L002_'")).run(
        requests_df, BUILT_IN
    )
    assert [row[1] for row in to_sorted_rows(results_df)] == [
        "failed",
        "failed",
        "archived",
    ]
    assert [folder.name for folder in dest_dir.glob("*_L00?")] == [f"{RUN}_L003"]


def test_archive_runs(spark, tables, tmp_path):
    expected = by_hand.landing(tables)
    assert (
        to_sorted_rows(archiving.archive_runs(spark, tables, str(tmp_path)))
        == expected.results
    )
    assert read_tree(tmp_path / "files") == expected.archived_files


def test_archive_runs_to_object_store(spark, tables, tmp_path):
    expected = by_hand.landing(tables)
    results_df = archiving.archive_runs_to_object_store(spark, tables, str(tmp_path))
    assert to_sorted_rows(results_df) == [
        (*row, row[4] and by_hand.manifest_path(row[4])) for row in expected.results
    ]
    objects = read_tree(tmp_path / "files")
    assert {
        path: file[0] for path, file in objects.items() if "/_claims/" not in path
    } == {path: content for path, (content, _) in expected.archived_files.items()}


def test_concurrent_jobs_write_one_archive_to_object_store(spark, tmp_path):
    r1_path = write_lane_files(tmp_path / RUN)
    store = ObjectDestination(str(tmp_path / "store"))

    def run_job(_):
        results_df = archive_runs(
            make_requests_df(spark, (r1_path, "/a")), BUILT_IN, destination=store
        )
        return results_df.select("status", "error_code").first()

    with ThreadPoolExecutor(2) as pool:
        outcomes = set(pool.map(run_job, range(2)))
    assert outcomes == {("archived", None), ("rejected", "ARCHIVE_EXISTS")}
    assert len(read_tree(tmp_path / f"store/a/{RUN}_L001")) == len(
        expected_archive_files(r1_path, 1)
    )


def test_build_manifests(spark, tables, tmp_path):
    expected = []
    for request_id, (folder, files) in by_hand.landing(tables).archived.items():
        path = by_hand.manifest_path(folder)
        expected.append((request_id, path, files[path][0].decode()))
    assert (
        to_sorted_rows(archiving.build_manifests(spark, tables, str(tmp_path)))
        == expected
    )
    written_files = read_tree(tmp_path / "files")
    assert written_files == {path: (body.encode(), False) for _, path, body in expected}


def test_incremental_archive_merges_each_batch_into_ledger_once(
    spark, tables, tmp_path
):
    volume = by_hand.landing(tables)
    errors = {
        row[0]: row[2] for row in to_sorted_rows(volume.query("validate_read_sets"))
    }
    requests = to_sorted_rows(compare.query(tables, "SELECT * FROM landing_requests"))
    requests.sort(key=lambda row: (row[1] >= datetime(2025, 10, 1), row[0]))
    ledger, expected_files = {}, {}
    existing_paths = {
        row[0] for row in to_sorted_rows(compare.query(tables, "FROM landing_files"))
    }
    for request_id, _, forward_reads, dest_dir, *_ in requests:
        outcome = (request_id, "rejected", errors[request_id] or "ARCHIVE_EXISTS", None)
        if (
            request_id in volume.ready
            and volume.ready[request_id][0] not in existing_paths
        ):
            folder, archive_files = volume.ready[request_id]
            outcome = (request_id, "archived", None, folder)
            existing_paths.add(folder)
            expected_files |= archive_files
        merge_key = (forward_reads, dest_dir.rstrip("/"))
        n_attempts, *previous = ledger.get(merge_key, (0, *outcome))
        ledger[merge_key] = (
            n_attempts + 1,
            *(previous if previous[1] == "archived" else outcome),
        )
    expected = sort_rows((*merge_key, *row) for merge_key, row in ledger.items())

    for _ in range(2):
        assert (
            to_sorted_rows(
                archiving.archive_runs_incremental(spark, tables, str(tmp_path))
            )
            == expected
        )
        assert read_tree(tmp_path / "files") == expected_files


def test_only_verified_files_are_restored(spark, awkward_tables, tmp_path):
    report_df = landing.restore_archives(spark, awkward_tables, str(tmp_path))
    restored_rows = report_df.filter(col("status") == "restored").collect()
    source_files = by_hand.landing(awkward_tables).files
    assert 0 < len(restored_rows) < report_df.count()
    assert read_tree(tmp_path) == {
        row.target_path: (
            source_files[f"{row.source_dir}/{row.target_path.rpartition('/')[2]}"],
            False,
        )
        for row in restored_rows
    }

    conflicting_file = tmp_path / restored_rows[0].target_path[1:]
    conflicting_file.write_bytes(b"someone else's file")
    rerun_df = landing.restore_archives(spark, awkward_tables, str(tmp_path))
    assert to_sorted_rows(
        rerun_df.filter(col("status") == "failed").select("target_path")
    ) == [(restored_rows[0].target_path,)]
    assert conflicting_file.read_bytes() == b"someone else's file"


def test_sample_sheet_name_collision_does_not_block_other_requests(spark, tmp_path):
    r1_path = write_lane_files(tmp_path / RUN)
    sheet = r1_path.with_name("sample_sheet.csv")
    manifest_named_sheet = r1_path.with_name(f"{RUN}_L001.md5")
    manifest_named_sheet.touch()
    requests = [
        ("/a", r1_path),
        ("/a", sheet),
        ("/a", r1_path),
        ("/b", manifest_named_sheet),
        ("/b", r1_path),
    ]
    tables = write_tables(
        tmp_path,
        landing_files=[
            (str(f), True, 0, None, f.read_bytes()) for f in r1_path.parent.iterdir()
        ],
        landing_requests=[
            (n, None, str(r1_path), dest, str(sheet_path), True, 100)
            for n, (dest, sheet_path) in enumerate(requests)
        ],
    )
    for job in (archiving.archive_runs, streams.stream_archive_requests):
        results_df = job(spark, tables, str(tmp_path / job.__name__))
        statuses = [row[1] for row in to_sorted_rows(results_df)]
        assert statuses == ["failed", "archived", "rejected", "archived", "rejected"]
        assert read_tree(tmp_path / job.__name__ / "files/a") == expected_archive_files(
            r1_path, 1
        )
        assert len(read_tree(tmp_path / job.__name__ / "files/b")) == 5
    assert [
        row[0] for row in to_sorted_rows(archiving.build_manifests(spark, tables))
    ] == [1, 3]
    faults_df = archiving.explain_archive_faults(
        spark, tables, str(tmp_path / "archive_runs")
    )
    assert [row[:3] for row in to_sorted_rows(faults_df)] == [
        (0, "WRITE_FAILED", str(r1_path)),
        (2, "ARCHIVE_EXISTS", f"/a/{RUN}_L001"),
        (4, "ARCHIVE_EXISTS", f"/b/{RUN}_L001"),
    ]


def test_results_identify_files_that_failed_validation(spark, tmp_path):
    mixed_run_r1 = write_lane_files(tmp_path / RUN)
    no_index_r1 = write_lane_files(tmp_path / RUN, 2)
    mismatched_r2 = write_lane_files(tmp_path / "other", flowcell="ZZ").with_name(
        fastq_name("R2")
    )
    mismatched_r2 = mismatched_r2.replace(mixed_run_r1.with_name(mismatched_r2.name))
    for role in ("I1", "I2"):
        no_index_r1.with_name(fastq_name(role, 2)).unlink()
    requests_df = make_requests_df(
        spark,
        (mixed_run_r1, tmp_path / "vault", True),
        (no_index_r1, tmp_path / "vault"),
    )
    size = mismatched_r2.stat().st_size
    with pytest.warns(RuntimeWarning, match="no machine-type list"):
        results_df = archive_runs(requests_df.withColumn("min_file_size", lit(size)))
    assert to_sorted_rows(results_df.select("request_id", inline("faults"))) == [
        (0, "FILE_TOO_SMALL", str(mismatched_r2), True, None, size, size),
        (0, "MIXED_RUNS", str(mismatched_r2), True, "M70001_42_ZZ_1", None, None),
        (
            0,
            "PATH_HEADER_MISMATCH",
            str(mismatched_r2),
            True,
            "M70001_42_ZZ_1",
            None,
            None,
        ),
        (
            1,
            "MISSING_FILE",
            str(no_index_r1.with_name(fastq_name("I1", 2))),
            False,
            None,
            None,
            None,
        ),
    ]
