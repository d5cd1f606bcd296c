"""Shared fixtures for the corpus tests: input directories and Spark settings."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stationwatch.llm.tables import BROADCAST_ROWS_SETTING
from stationwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tests.llm.corpus import write_empty_corpus, write_edge_case_corpus
from tests.support import configured


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    write_edge_case_corpus(corpus_dir)
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    write_empty_corpus(corpus_dir)
    return str(corpus_dir)


@pytest.fixture(params=["broadcast", "shuffled"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the defaults, then with shuffle joins and skew handling forced as on a large corpus."""
    large_corpus_conf = {
        BROADCAST_ROWS_SETTING: "3",
        HOT_KEY_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, large_corpus_conf if request.param == "shuffled" else {}):
        yield
