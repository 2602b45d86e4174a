import os
from pathlib import Path

import pytest

from amparo.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

# Tests run many tiny jobs, for which the JVM's optimising compiler never pays off.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "amparo-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session with auto-broadcast disabled, so small inputs are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
