"""Check that each job with a reference SQL query returns the same rows and types as that query."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from seqlake.plans import sql
from seqlake.plans.registry import JOBS
from tests import compare

pytestmark = pytest.mark.filterwarnings("ignore:Using the built-in machine types")

# Cartesian or nested-loop joins, per-row or per-group Python UDFs, single-partition sorts or windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|FlatMapGroups"
    r"|(?:Sort|Window) .*\n.*Exchange SinglePartition"
)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_concurrently(spark, tables_dir: str, plans: list[str]) -> dict[str, Future]:
    """Run jobs concurrently in one session, since planning dominates runtime on small tables."""

    def run_job(name: str):
        result_df = JOBS[name](spark, tables_dir)
        plans.append(physical_plan(result_df))
        return result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in sql.names()}


@pytest.fixture(scope="module")
def given_results(spark, given_tables):
    return run_concurrently(spark, given_tables, [])


@pytest.fixture(scope="module")
def awkward_results_and_plans(spark, awkward_tables):
    """Run jobs on edge-case tables with auto-broadcast disabled to get the plans used at scale."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(physical_plan(writer._df))
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        results = run_concurrently(spark, awkward_tables, plans)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return results, plans


def assert_matches_sql(future: Future, tables_dir: str, name: str) -> None:
    expected = compare.query(tables_dir, sql.render_sql(name))
    assert expected.num_rows > 0
    compare.assert_tables_equal(future.result(), expected)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql_on_provided_tables(given_results, given_tables, name):
    assert_matches_sql(given_results[name], given_tables, name)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql_on_edge_case_tables(
    awkward_results_and_plans, awkward_tables, name
):
    results, _ = awkward_results_and_plans
    assert_matches_sql(results[name], awkward_tables, name)


def test_plans_have_no_unscalable_operators(awkward_results_and_plans):
    results, plans = awkward_results_and_plans
    assert len(plans) > len(results)
    assert [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)] == []


def test_pattern_detects_unscalable_operators(spark):
    numbers_df = spark.range(9, numPartitions=2)
    ranked_df = numbers_df.selectExpr("rank() OVER (ORDER BY -id)")
    for df in (numbers_df.join(numbers_df), ranked_df):
        assert UNSCALABLE_PLAN_PATTERN.search(physical_plan(df))


@pytest.mark.parametrize(
    "name",
    [
        "load_machine_types",
        "archive_runs",
        "audit_waived_checks",
        "storage_rollup",
        "forecast_archive_growth",
        "predict_machine_type",
        "approx_distinct_barcodes",
        "stream_transfer_sessions",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, name):
    assert JOBS[name](spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "name", ["parse_headers", "parse_run_names", "locate_runs", "inspect_fastq_files"]
)
def test_parsing_needs_no_shuffle_or_broadcast(spark, given_tables, name):
    assert "Exchange" not in physical_plan(JOBS[name](spark, given_tables))


def test_catalog_filter_does_not_duplicate_parsing_expressions(spark, given_tables):
    plan = physical_plan(JOBS["report_mismatches"](spark, given_tables))
    assert (plan.count("regexp_extract("), plan.count("split(")) == (2, 4)


def test_record_jobs_prune_base_and_quality_columns(spark, given_tables):
    for name in ("check_mate_sync", "find_repeated_reads", "top_barcodes"):
        assert not re.search(
            "bases|qualities", physical_plan(JOBS[name](spark, given_tables))
        )
