"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.folder_table import FolderTable
from tests import odd_tables

_JAVA_OPTIONS = (
    # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn400m",
    # Without its native library, Hadoop spawns a process for every local file it creates.
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC to expose time zone bugs. Tasks get two attempts."""
    repo_root = str(Path(__file__).parent.parent)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        "local[*, 2]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": " ".join(_JAVA_OPTIONS),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens a ``FolderTable`` by name in the test's temporary directory."""
    return lambda name, layout, **options: FolderTable(
        spark, str(tmp_path / name), layout, **options
    )


@pytest.fixture
def configured(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
