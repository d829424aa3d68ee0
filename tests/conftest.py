import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from seqlake.session import build_session
from tests import awkward, samples


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_settings = {}

    def apply_overrides(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffles(configure: Callable[[dict], None], monkeypatch) -> list[dict[str, str]]:
    """Capture the schema of each shuffle in the physical plans of a test's Parquet writes.

    Automatic broadcast joins are disabled so the plans match those for large tables.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    schemas = []
    original_write = DataFrameWriter.parquet

    def visit(node) -> None:
        if node.nodeName() == "Exchange":
            schemas.append(
                {f.name(): f.dataType().catalogString() for f in node.schema().fields()}
            )
        for child_index in range(node.children().size()):
            visit(node.children().apply(child_index))

    def record_and_write(writer, path, **options):
        visit(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return schemas


@pytest.fixture(scope="session")
def given_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["given", "awkward"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_tables")
