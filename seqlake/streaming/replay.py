"""Backfill a streaming job from historical tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from seqlake.streaming.job import StreamJob
from seqlake.workspace import Scratch

_STATE_PARTITIONS_PER_CORE = 2


def replay(
    job_factory: Callable[[], StreamJob],
    *sources: tuple[DataFrame, str],
    n_deliveries: int = 2
) -> DataFrame:
    """Stream entire tables through a job with a new `job_dir` and return its final result.

    Each source pairs a table with the numeric or timestamp column that orders it. The tables are
    delivered in that order in chunks of roughly equal size. Each delivery is processed by a new job
    instance that resumes from the previous one's checkpoints, just as a scheduled job does.
    """
    spark = _create_streaming_session(sources[0][0].sparkSession)
    chunks = [_split_by_range(df, order_col, n_deliveries) for df, order_col in sources]
    with Scratch(spark) as scratch:
        input_dirs = [scratch.new_path() for _ in sources]
        for delivery in zip(*chunks):
            streams = []
            for chunk, input_dir in zip(delivery, input_dirs):
                chunk.write.mode("append").parquet(input_dir)
                streams.append(spark.readStream.schema(chunk.schema).parquet(input_dir))
            _await_queries(job_factory().start(*streams))
    return job_factory().finish()


def _await_queries(queries: list[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _split_by_range(df: DataFrame, order_col: str, n_chunks: int) -> list[DataFrame]:
    """Split `df` into consecutive ranges of `order_col` with roughly equal row counts."""
    sort_key = col(order_col).cast("bigint")
    percentiles = [i / n_chunks for i in range(1, n_chunks + 1)]
    bounds = df.agg(percentile_approx(sort_key, percentiles, 100)).first()[0]
    chunk_index = sum(
        ((sort_key > bound).cast("int") for bound in (bounds or [])[:-1]), lit(0)
    )
    return [df.filter(chunk_index == i) for i in range(n_chunks)]


def _create_streaming_session(spark: SparkSession) -> SparkSession:
    """Clone the session, capping shuffle partitions based on the cluster's core count.

    Spark does not coalesce streaming state partitions, and each one writes its own files in every
    micro-batch, even if it is empty.
    """
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or key == "spark.checkpoint.dir":
            if session.conf.get(key, None) != value:
                session.conf.set(key, value)
    max_partitions = _STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    session.conf.set(
        partitions_key, min(int(spark.conf.get(partitions_key)), max_partitions)
    )
    return session
