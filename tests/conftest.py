"""Shared fixtures. `--tables` selects the datasets used for end-to-end query tests."""

import pytest

from loadwright.session import get_session
from loadwright.storage.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import Dataset, get_data_dir

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC -Xms2g"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="comma-separated folders of TEST_DATA_DIR, or 'awkward' for tables built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with DST to expose timestamp conversions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        # The tests plan thousands of tiny queries, so skip overhead that only pays off at scale.
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session("local[4]", spark_conf)


@pytest.fixture(scope="session")
def data(request, tmp_path_factory):
    if request.param != "awkward":
        return Dataset(get_data_dir(request.param))
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Dataset(data_dir)


@pytest.fixture(scope="session")
def realistic():
    """Return a dataset large and regular enough to evaluate estimates and models."""
    return Dataset(get_data_dir("sf0.01"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)
