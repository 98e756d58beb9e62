import os
from pathlib import Path

import pytest

from criticlens.jobs.training import train_models
from criticlens.session import build_session
from criticlens.sources.tables import read_tables
from criticlens.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", config)


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def trained(spark, data_dir, tmp_path_factory) -> Warehouse:
    """A warehouse with the feature mart and the three production models. Treat as read-only."""
    trained_warehouse = Warehouse(spark, tmp_path_factory.mktemp("trained"))
    raw_dfs = read_tables(spark, data_dir, "raw_reviews", "raw_titles", "raw_corpus")
    train_models(trained_warehouse, *raw_dfs)
    return trained_warehouse
