"""Tests that every plan with a reference SQL query returns the same rows as that query."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from stationwatch.operators.feed import SPLIT_BYTES_SETTING
from stationwatch.operators.skew import HOT_KEY_ROWS_SETTING
from stationwatch.plans.catalog import PLANS
from stationwatch.sources.streams import BATCH_BYTES_SETTING
from tests.support import assert_same_rows, collect_as_arrow, configured, query

# Columns that cannot be expressed in SQL. Each is tested separately.
COLUMNS_NOT_IN_SQL = {
    "stream_outlier_alerts": ["alert_text"],
    "outlier_alerts": ["alert_text"],
    "export_month_as_feed": ["line"],
    "forecast_next_hour": ["predicted"],
    "forecast_rain": ["probability"],
    "classify_faulty_readings": ["fault_score"],
    "cluster_weather_days": ["weather_type"],
}
SQL_BY_PLAN = {
    name: sql
    for name, plan in PLANS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def datasets(sample_dir, odd_dir, empty_dir) -> dict[str, tuple[str, dict[str, str]]]:
    """Map each dataset name to its directory and Spark configuration.

    The edge-case dataset runs in three batches, with hot keys and files split, and in a different time zone.
    """
    log_bytes = Path(odd_dir, "weather_messages.parquet").stat().st_size
    edge_case_conf = {
        BATCH_BYTES_SETTING: str(log_bytes // 3 + 1),
        HOT_KEY_ROWS_SETTING: "10",
        SPLIT_BYTES_SETTING: "97",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return {
        "sample": (sample_dir, {}),
        "odd": (odd_dir, edge_case_conf),
        "empty": (empty_dir, {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, datasets) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Run the plans for all selected tests in a thread pool, since a single plan leaves most cores idle."""

    def run_plan(dataset: str, name: str) -> pa.Table:
        dataset_dir, conf = datasets[dataset]
        session = spark.newSession()
        with configured(session, conf):
            return collect_as_arrow(PLANS[name](session, dataset_dir))

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_cases = [(params["dataset"], params["name"]) for params in test_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_plan, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_PLAN)
@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_plan_matches_reference_sql(runs, datasets, dataset, name):
    dataset_dir, _ = datasets[dataset]
    actual = runs[dataset, name].result().drop_columns(COLUMNS_NOT_IN_SQL.get(name, []))
    assert_same_rows(actual, query(dataset_dir, SQL_BY_PLAN[name]))


@pytest.mark.parametrize("name", sorted(PLANS.keys() - SQL_BY_PLAN.keys()))
@pytest.mark.parametrize("dataset", ["empty"])
def test_plan_without_reference_sql_finds_no_records_in_empty_input(
    runs, dataset, name
):
    rows = runs[dataset, name].result().to_pylist()
    assert [row for row in rows if row.get("records") != 0] == []
