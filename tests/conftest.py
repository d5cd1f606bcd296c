"""Shared pytest fixtures for the Spark session and test directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stationwatch.operators.skew import HOT_KEY_ROWS_SETTING
from stationwatch.session import create_session
from tests.odd_dataset import write_empty_dataset, write_edge_case_dataset
from tests.support import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = create_session("stationwatch-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample dataset sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    dataset_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    dataset_dir = tmp_path_factory.mktemp("empty")
    write_empty_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against both the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def home(tmp_path) -> str:
    return str(tmp_path / "home")


@pytest.fixture(params=["whole keys", "split keys"])
def any_skew(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice, the second time with a low hot-key threshold to exercise skew handling."""
    with configured(
        spark, {HOT_KEY_ROWS_SETTING: "3"} if request.param == "split keys" else {}
    ):
        yield
