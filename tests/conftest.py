"""Shared SparkSession and data directory fixtures."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from erapanel.runtime.limits import GROUP_ROW_LIMIT
from tests import made_up

TINY_GROUP_LIMIT = 40
# Tests run thousands of tiny jobs, so the JVM's optimizing compiler is not worth its overhead.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with a very low per-task group row limit and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(GROUP_ROW_LIMIT.setting, TINY_GROUP_LIMIT)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test twice: with groups that fit in one task, and with groups that exceed the limit."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, pa.Table]:
    return made_up.build_input_tables()


@pytest.fixture(scope="session")
def odd_dir(
    odd_tables: dict[str, pa.Table], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return made_up.write(tmp_path_factory.mktemp("odd"), odd_tables)
