"""Parquet tables with exactly-once batch writes."""

import time
import uuid
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from seqlake.operators.skew import skew_safe_lookup
from seqlake.workspace import resolve_hadoop_path

RETENTION = timedelta(hours=6)

# Commit markers are split into folders of this size, so a running job only lists the last folder.
_COMMITS_PER_FOLDER = 256


class Commit(NamedTuple):
    """A completed write, stored as an empty marker file whose name joins these fields with '.'."""

    number: str
    kind: str
    folder: str
    batch: str

    @property
    def tier(self) -> int:
        """The compaction tier. A commit supersedes the lower-tier commits directly before it."""
        return (
            int(self.kind.removeprefix("tier")) if self.kind.startswith("tier") else 0
        )


class BatchTable:
    """A single-writer table that supports append, replace and, given `keys`, upsert.

    Each batch is written to a new folder and becomes visible only once its commit marker exists.
    An interrupted write therefore leaves the previous version readable, and a replayed batch is
    detected by its ID and skipped. Files are never overwritten.

    Upserts are merge-on-read: only changed rows are written, and reads apply them to the latest
    full snapshot. To limit the folders to scan, every `max_changes` folders of one tier are
    compacted into one folder of the next, which keeps write amplification logarithmic. A keyed
    table gets a new snapshot instead once its changes are as large as the previous snapshot. Pass
    None to disable compaction for a log that is only read batch by batch. Compacted folders and
    snapshots can be partitioned by one column, `partition_by`, so that a query for a few values
    scans little more than the latest batches.

    A folder written by this instance is deleted by a later write once it has been superseded for
    `retention`, so readers must finish within that time. Folders from other runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        max_changes: int | None = 32,
        retention: timedelta = RETENTION,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.max_changes = max_changes
        self.retention = retention
        self.partition_by = partition_by
        self._known_commits: list[Commit] = []
        self._own_folders: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    def has(self, batch_id: str | int) -> bool:
        return any(commit.batch == str(batch_id) for commit in self._commits())

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet, without reading any rows."""
        return not self._commits()

    def read(self) -> DataFrame:
        snapshot, changes = self._current_commits()
        if not self.keys or len(snapshot + changes) <= 1:
            return self._load(snapshot + changes)
        latest_df = self._merge(changes)
        if not snapshot:
            return latest_df
        unchanged_df = self._load(snapshot).join(self._load(changes), self.keys, "anti")
        return latest_df.unionByName(unchanged_df)

    def read_batch(self, batch_id: str | int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._load(
            [next(c for c in self._commits() if c.batch == str(batch_id))]
        )

    def unseen(
        self, df: DataFrame, column: str, among: Column | str = "true"
    ) -> DataFrame:
        """Return the rows of `df` whose `column` value is not in any table row matching `among`.

        The table is first semi-joined to the input values. For a small batch this only scans one
        column, whereas a plain anti join would shuffle the table's entire history.
        """
        snapshot, changes = self._current_commits()
        stored_df = self._load(snapshot + changes).filter(among).select(column)
        existing_df = stored_df.join(
            df.select(column).distinct(), column, "semi"
        ).distinct()
        return skew_safe_lookup(df, existing_df, [column], "anti")

    def add(self, df: DataFrame, batch_id: str | int) -> None:
        """Append the rows, or upsert them if the table has keys, then compact as needed."""
        if not self.has(batch_id):
            self._commit(df, "change", batch_id)
        while self.max_changes:
            snapshot, changes = self._current_commits()
            candidates = [
                commit for commit in changes if commit.tier == changes[-1].tier
            ]
            if len(candidates) < self.max_changes:
                return
            if self.max_changes == 1 or (
                self.keys and self._size(changes) >= self._size(snapshot)
            ):
                self._commit(self.read(), "full", batch_id)
            else:
                self._commit(
                    self._merge(candidates), f"tier{candidates[0].tier + 1}", batch_id
                )

    def replace(self, df: DataFrame, batch_id: str | int) -> None:
        """Replace the table's contents with `df`."""
        if not self.has(batch_id):
            self._commit(df, "full", batch_id)

    def superseded(self) -> list[str]:
        """Return the folders no longer needed to read the table or replay the last batch."""
        commits, (snapshot, changes) = self._commits(), self._current_commits()
        obsolete = [commit for commit in commits if commit not in snapshot + changes]
        return [
            f"{self.path}/{c.folder}" for c in obsolete if c.batch != commits[-1].batch
        ]

    def _commit(self, df: DataFrame, kind: str, batch_id: str | int) -> None:
        prior_commits = self._commits()
        commit = Commit(
            f"{len(prior_commits):010d}", kind, uuid.uuid4().hex, str(batch_id)
        )
        df, partition_col = df.to(self.schema), None
        if self._is_partitioned(commit):
            df = df.hint("rebalance", self.partition_by)
            partition_col = self.partition_by
        df.write.parquet(f"{self.path}/{commit.folder}", partitionBy=partition_col)
        marker = f"{self._commit_folder(len(prior_commits))}/{'.'.join(commit)}"
        fs, path = resolve_hadoop_path(self.spark, marker)
        fs.create(path, False).close()
        self._known_commits = [*prior_commits, commit]
        self._own_folders.add(f"{self.path}/{commit.folder}")
        if self.max_changes or kind == "full":
            self._expire_own_folders()

    def _expire_own_folders(self) -> None:
        if len(self._own_folders) < 2:
            return
        now = time.monotonic()
        for folder in self._own_folders.intersection(self.superseded()):
            if (
                now - self._superseded_at.setdefault(folder, now)
                >= self.retention.total_seconds()
            ):
                fs, path = resolve_hadoop_path(self.spark, folder)
                fs.delete(path, True)
                self._own_folders.remove(folder)
                del self._superseded_at[folder]

    def _commits(self) -> list[Commit]:
        while True:
            cached = self._known_commits
            fs, folder = resolve_hadoop_path(
                self.spark, self._commit_folder(len(cached))
            )
            statuses = fs.listStatus(folder) if fs.exists(folder) else []
            # The commit log is append-only, so an unchanged count means the cache is up to date.
            n_cached = len(cached) % _COMMITS_PER_FOLDER
            if len(statuses) <= n_cached:
                return cached
            names = sorted(status.getPath().getName() for status in statuses)[n_cached:]
            self._known_commits = cached + [
                Commit(*name.split(".", 3)) for name in names
            ]

    def _commit_folder(self, commit_number: int) -> str:
        return f"{self.path}/_commits{commit_number // _COMMITS_PER_FOLDER or ''}"

    def _current_commits(self) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot commit, if any, and the active change commits after it."""
        snapshot, changes = [], []
        for commit in self._commits():
            if commit.kind == "full":
                snapshot, changes = [commit], []
            else:
                while changes and changes[-1].tier < commit.tier:
                    changes.pop()
                changes.append(commit)
        return snapshot, changes

    def _merge(self, changes: list[Commit]) -> DataFrame:
        """Union the change commits, keeping only the latest row per key if the table has keys."""
        if not self.keys:
            return self._load(changes)
        versioned_dfs = (
            self._load([commit]).withColumn("_number", lit(int(commit.number)))
            for commit in changes
        )
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        return (
            reduce(DataFrame.union, versioned_dfs)
            .groupBy(*self.keys)
            .agg(max_by(values, "_number").alias("_row"))
            .select(*self.keys, "_row.*")
            .select(self.schema.names)
        )

    def _size(self, commits: list[Commit]) -> int:
        folders = (
            resolve_hadoop_path(self.spark, f"{self.path}/{commit.folder}")
            for commit in commits
        )
        return sum(fs.getContentSummary(folder).getLength() for fs, folder in folders)

    def _load(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return self.spark.range(0).limit(0).to(self.schema)
        # Spark's partition discovery supports only one root folder per scan.
        scans = [[commit] for commit in commits if self._is_partitioned(commit)]
        scans.append([commit for commit in commits if not self._is_partitioned(commit)])
        return reduce(DataFrame.union, map(self._scan, filter(None, scans)))

    def _scan(self, commits: list[Commit]) -> DataFrame:
        folders = (f"{self.path}/{commit.folder}" for commit in commits)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*folders)
            .select(self.schema.names)
        )

    def _is_partitioned(self, commit: Commit) -> bool:
        return self.partition_by is not None and commit.kind != "change"
