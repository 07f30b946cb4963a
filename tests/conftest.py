import os
from pathlib import Path

import pytest

from fevercast.runtime import build_session
from fevercast.sinks.warehouse import Warehouse
from tests.irregular import generate_irregular_tables, write_tables

pytest.register_assert_rewrite("tests.forecasting", "tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


def require_dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    dataset_dir = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not dataset_dir.exists():
        pytest.skip("the copy of the tables with extra nulls is not installed")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def small_dir():
    return require_dataset("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return require_dataset("sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def realistic_dir(request):
    """Return the directory of the standard dataset or its variant with extra nulls and duplicate rows."""
    return require_dataset(request.param)


@pytest.fixture(scope="session", params=["sf0.01", "odd", "irregular"])
def data_dir(request, spark, tmp_path_factory):
    """Return the directory of a realistic dataset or of generated tables that satisfy only their key constraints."""
    if request.param == "irregular":
        return write_tables(
            spark,
            tmp_path_factory.mktemp("irregular"),
            generate_irregular_tables(seed=1),
        )
    return require_dataset(request.param)
