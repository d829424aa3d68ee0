"""Tables and working directories in storage shared by all executors."""

import math
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from seqlake.storage import ProcessLocalDict

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_FILE = 20_000
# An extra shuffle is only worthwhile if it reduces the file count by at least this factor.
_MIN_FILE_REDUCTION_FACTOR = 4

# Per-thread stack of active `stage_lifetime` scopes, innermost last.
_scratch_scopes: dict[int, list["Scratch"]] = ProcessLocalDict()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and qualified path that Spark's readers and writers use."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a local session may go without one, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seqlake-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory URI under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return _resolve_uri(
        spark, f"{get_checkpoint_dir(spark)}/{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return the fully qualified URI of `output_dir`, or of a new scratch directory if unset.

    A path without a scheme refers to the cluster's default file system, and a task must not
    mistake it for a local path.
    """
    return (
        _resolve_uri(spark, output_dir)
        if output_dir
        else new_scratch_dir(spark, prefix)
    )


def write_table(
    df: DataFrame, path: str, compression: str | None = None, **options
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_for_write(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a DataFrame of narrow rows, derived from `n_rows` inputs, to avoid small files.

    A file costs far more to write and open than a shuffle block, so a small table should not have
    one file per shuffle partition. Upstream parallelism is unaffected, every core still writes a
    file, and a large table is returned unchanged.
    """
    spark = df.sparkSession
    n_files = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _ROWS_PER_FILE)
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_files)
        if _MIN_FILE_REDUCTION_FACTOR * n_files <= n_partitions
        else df
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and write it to shared storage, so that it survives executor loss.

    The table is deleted when the innermost `stage_lifetime` exits. Outside such a scope it is never
    deleted, because the DataFrames that a job returns may read it at any later time.
    """
    if scopes := _scratch_scopes.get(threading.get_ident()):
        return scopes[-1].keep(df)
    return write_table(df, new_scratch_dir(df.sparkSession, "stage"), "zstd")


@contextmanager
def stage_lifetime(spark: SparkSession) -> Iterator[None]:
    """On exit, even after an error, delete every table this thread materialized in the block.

    Write or collect job results inside the block. Job output directories are not affected.
    """
    scopes = _scratch_scopes.setdefault(threading.get_ident(), [])
    with Scratch(spark) as scratch:
        scopes.append(scratch)
        try:
            yield
        finally:
            scopes.pop()


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as the query ends.

    By default Spark waits until the plan is garbage collected, so a job with several large steps
    would retain all their shuffle files at once. An existing session setting is not overridden.
    """
    if was_unset := spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)


class Scratch:
    """A temporary directory for intermediate tables, deleted when the `with` block exits.

    Data that must outlive the block has to be written elsewhere, for example with `materialize`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_scratch_dir(spark, "scratch")

    def __enter__(self) -> "Scratch":
        file_system, path = resolve_hadoop_path(self.spark, self.folder)
        file_system.mkdirs(path)
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = resolve_hadoop_path(self.spark, self.folder)
        file_system.delete(path, True)

    def new_path(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.new_path(), "zstd")


def _resolve_uri(spark: SparkSession, location: str) -> str:
    _, path = resolve_hadoop_path(spark, location)
    return path.toString()
