"""Registry of built-in jobs, keyed by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seqlake.plans import (
    archiving,
    audits,
    cataloguing,
    landing,
    reads,
    requests,
    sizing,
    streams,
)
from seqlake.workspace import stage_lifetime, write_table

_MODULES = cataloguing, requests, archiving, landing, audits, sizing, reads, streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def run_job(
    name: str, spark: SparkSession, tables_dir: str, output_dir: str
) -> DataFrame:
    """Run a job and write its result to `<output_dir>/result`.

    No files are left outside `output_dir`.
    """
    job = JOBS[name]
    has_output_dir = "output_dir" in inspect.signature(job).parameters
    with stage_lifetime(spark):
        result = job(
            spark, tables_dir, **({"output_dir": output_dir} if has_output_dir else {})
        )
        return write_table(result, f"{output_dir}/result")
