import os
from pathlib import Path

import pytest

from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from riskloom.plans.context import JobContext
from riskloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Code generation, memory allocation and file I/O dominate runtime on tiny tables. These settings reduce that overhead.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark():
    with build_session("riskloom tests", "local[*]", SMALL_DATA_SETTINGS) as session:
        yield session


@pytest.fixture(scope="session")
def eager_spark(spark):
    """Return a session with a 12-row hot-key threshold, so small tables exercise the skew-handling code paths."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "12")
    return session


@pytest.fixture(params=["spark", "eager_spark"], ids=["whole keys", "split keys"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def context_of(spark, tmp_path):
    """Return a factory that builds a JobContext from input rows. Repeated calls append to the same directories."""

    def make_context(**tables) -> JobContext:
        return JobContext(
            spark, write_tables(tmp_path / "input", **tables), str(tmp_path / "output")
        )

    return make_context


@pytest.fixture
def awkward_context(spark, awkward_folder, tmp_path) -> JobContext:
    return JobContext(spark, awkward_folder, str(tmp_path / "output"))
