"""Tests for stored tables: idempotent writes, upserts, quarantine and the checkpoint directory."""

from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, raise_error, when

from seqlake import workspace
from seqlake.plans import audits, cataloguing, requests
from seqlake.sinks.stored_catalog import StoredCatalog
from seqlake.sinks.tables import BatchTable
from seqlake.sources.machine_types import BUILT_IN
from tests.awkward import START
from tests.by_hand import md5
from tests.compare import to_sorted_rows
from tests.samples import make_df

SCHEMA = "value string, key bigint"


def test_batch_append_is_idempotent(spark, tmp_path):
    assert BatchTable(spark, str(tmp_path), SCHEMA).read().columns == ["value", "key"]
    for batch_id in ("2025.10", 1, "2025.10"):
        BatchTable(spark, str(tmp_path), SCHEMA).add(
            make_df(spark, [("a", 1)], SCHEMA), batch_id
        )
    assert (
        to_sorted_rows(BatchTable(spark, str(tmp_path), SCHEMA).read())
        == [("a", 1)] * 2
    )


def test_upserts_replace_rows_and_are_compacted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=3)
    expected = {}
    for batch_id in range(5):
        updates = {
            0: None if batch_id % 2 else "even",
            batch_id + 1: f"batch {batch_id}",
        }
        table.add(
            make_df(spark, [(value, key) for key, value in updates.items()], SCHEMA),
            batch_id,
        )
        expected |= updates
        assert {key: value for value, key in table.read().collect()} == expected
    assert table.read().count() == len(expected)
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
    assert table.read_batch(2).count() == 2


def test_superseded_directories_are_not_read(spark, tmp_path):
    writer, reader = (
        BatchTable(spark, str(tmp_path), SCHEMA, max_changes=2) for _ in range(2)
    )
    for batch_id in range(4):
        writer.add(make_df(spark, [("a", batch_id)], SCHEMA), batch_id)
        assert reader.read().count() == batch_id + 1
    active_files = reader.read().inputFiles() + reader.read_batch(3).inputFiles()
    assert len(reader.superseded()) == 4
    assert not any(
        directory in file for directory in reader.superseded() for file in active_files
    )
    assert to_sorted_rows(reader.unseen(spark.range(2, 6).toDF("key"), "key")) == [
        (4,),
        (5,),
    ]


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    def replace_and_list_versions(table: BatchTable, batch_ids: range) -> set:
        for batch_id in batch_ids:
            table.replace(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        assert to_sorted_rows(table.read()) == [(batch_ids[-1],)]
        return set(tmp_path.glob("[0-9a-f]*"))

    previous_versions = replace_and_list_versions(
        BatchTable(spark, str(tmp_path), "id bigint"), range(2)
    )
    zero_retention_table = BatchTable(
        spark, str(tmp_path), "id bigint", retention=timedelta(0)
    )
    remaining_versions = replace_and_list_versions(zero_retention_table, range(2, 6))
    assert (
        len(previous_versions) == 2
        and previous_versions < remaining_versions
        and len(remaining_versions) == 3
    )


def test_appends_do_not_rewrite_older_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", max_changes=3)
    files_by_batch = []
    for batch_id in range(7):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        files_by_batch.append(set(table.read().inputFiles()))
    assert (
        files_by_batch[2] < files_by_batch[6]
        and len({file.rpartition("/")[0] for file in files_by_batch[6]}) == 3
    )
    assert to_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(7)]


def test_table_is_rewritten_only_when_upserts_reach_base_size(spark, tmp_path):
    def upsert(batch_id: int, n_rows: int) -> set[str]:
        value = F.md5(concat_ws(" ", lit(batch_id), "key"))
        keys_df = spark.range(n_rows, numPartitions=1).toDF("key")
        table.add(keys_df.withColumn("value", value), batch_id)
        expected.update(
            {key: md5(f"{batch_id} {key}".encode()) for key in range(n_rows)}
        )
        assert {key: value for value, key in table.read().collect()} == expected
        return set(table.read().inputFiles())

    table = BatchTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    expected = {}
    upsert(0, 2000)
    (base_file,) = upsert(1, 9)
    for batch_id, n_dirs in zip(range(2, 7), (2, 2, 3, 2, 3)):
        files = upsert(batch_id, 9 - batch_id)
        assert base_file in files and len(files) == n_dirs
    assert len(files := upsert(7, 2001)) == 1 and base_file not in files


def test_commit_log_rolls_over_to_new_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("seqlake.sinks.tables._COMMITS_PER_FOLDER", 2)
    writer, reader, new_writer = (
        BatchTable(spark, str(tmp_path), "id bigint") for _ in range(3)
    )
    for batch_id in range(5):
        writer.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert reader.has(batch_id) and not reader.has(batch_id + 1)
    new_writer.add(spark.range(9), 0)
    assert to_sorted_rows(new_writer.read()) == [(batch_id,) for batch_id in range(5)]
    assert len(list(tmp_path.glob("_commits*"))) == 3


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.add(make_df(spark, [("old", 1)], SCHEMA), 0)
    failing_expr = when(col("key") == 7, raise_error("made-up stop")).otherwise("new")
    with pytest.raises(Exception, match="made-up stop"):
        table.add(spark.range(8).toDF("key").withColumn("value", failing_expr), 1)
    assert to_sorted_rows(table.read()) == [("old", 1)]

    table.add(make_df(spark, [("new", 1)], SCHEMA), 1)
    assert to_sorted_rows(table.read()) == [("new", 1)]


def test_late_write_does_not_restore_deleted_file(spark, tmp_path):
    def merge_event(event_id: int, hour: int, event_type: str) -> list[tuple]:
        event = (
            event_id,
            START + timedelta(hours=hour),
            START,
            "/a.fastq.gz",
            event_type,
            hour,
        )
        catalog.merge(make_df(spark, [event] * 2, "file_events"), BUILT_IN, event_id)
        return to_sorted_rows(
            catalog.read().select("file_path", "size_bytes", "event_id")
        )

    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.start_from(
        make_df(spark, [("/a.fastq.gz", 9)], "file_path string, size_bytes bigint")
    )
    assert merge_event(1, 5, "deleted") == []
    assert merge_event(2, 4, "written") == []
    assert merge_event(3, 5, "written") == [("/a.fastq.gz", 5, 3)]


@pytest.mark.parametrize(
    "job",
    [cataloguing.build_catalog, requests.validate_read_sets, audits.load_manifests],
)
def test_rows_with_errors_are_quarantined(spark, awkward_tables, tmp_path, job):
    invalid_df = job(spark, awkward_tables, str(tmp_path)).filter(
        col("error_code").isNotNull()
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    columns = [invalid_df.columns[0], "error_code"]
    assert (
        to_sorted_rows(quarantine_df.select(columns))
        == to_sorted_rows(invalid_df.select(columns))
        != []
    )


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        workspace.write_table(spark.range(1), str(tmp_path))


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_checkpoint_dir_comes_from_session_config():
    session = mock_session("yarn", "hdfs:///shared")
    assert workspace.get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_local_session_gets_default_checkpoint_dir():
    session = mock_session("local[8]", None)
    workspace.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_resolved_output_dir_includes_filesystem_scheme(spark):
    assert (
        workspace.resolve_output_dir(spark, "/out/50% é/", "job") == "file:/out/50% é"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(mock_session(master, None))
