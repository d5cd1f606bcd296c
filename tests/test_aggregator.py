"""Test the monthly aggregator against hand-computed results."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.statistics import STATISTIC_NAMES, pooled_statistics
from stationwatch.jobs.aggregator import MonthlyAggregator
from stationwatch.operators import monthly, parsing
from stationwatch.operators.series import temperature_series
from stationwatch.operators.summaries import compute_sigma_clipped_statistics
from tests.support import (
    LOG_START,
    create_df,
    line,
    make_message,
    make_reading,
    collect_sorted_rows,
)

NAN, INF = math.nan, math.inf
APRIL_START_HOUR = 31 * 24


def create_march_readings(spark, **temperatures: list):
    rows = [
        make_reading(wsid, *reading)
        for wsid, values in temperatures.items()
        for reading in enumerate(values)
    ]
    return create_df(
        spark,
        [*rows, make_reading("april", APRIL_START_HOUR, 9.0)],
        schemas.READINGS_SCHEMA,
    )


def test_computes_population_statistics_with_ieee_754_semantics(spark, home):
    readings_df = create_march_readings(
        spark,
        coded=[-9999.0, 1.0],
        infinite=[1.0, INF],
        nan=[1.0, NAN],
        opposed=[INF, -INF],
        plain=[1.0, 2.0, None, 3.0, 4.0],
        single=[7.0],
        unmeasured=[None],
    )
    start_time = datetime.now(UTC)
    aggregator = MonthlyAggregator(spark, home)
    assert aggregator.aggregate_month(readings_df, 2008, 3).records == 13
    updated_df = aggregator.table.read().filter(
        F.col("update_time").between(start_time, datetime.now(UTC))
    )
    assert repr(collect_sorted_rows(updated_df, "wsid", *STATISTIC_NAMES)) == repr(
        [
            ("coded", 1.0, -9999.0, -4999.0, 25e6, 5000.0),
            ("infinite", INF, 1.0, INF, NAN, NAN),
            ("nan", NAN, NAN, NAN, NAN, NAN),
            ("opposed", INF, -INF, NAN, NAN, NAN),
            ("plain", 4.0, 1.0, 2.5, 1.25, math.sqrt(1.25)),
            ("single", 7.0, 7.0, 7.0, 0.0, 0.0),
        ]
    )


def test_rerun_upserts_only_recomputed_station_months(spark, home):
    MonthlyAggregator(spark, home).aggregate(
        create_march_readings(spark, changed=[1.0], gone=[2.0])
    )
    for _ in range(2):
        aggregator = MonthlyAggregator(spark, home)
        aggregator.aggregate_month(create_march_readings(spark, changed=[5.0]), 2008, 3)
        rows = collect_sorted_rows(aggregator.table.read(), "wsid", "month", "mean")
        assert rows == [("april", 4, 9.0), ("changed", 3, 5.0), ("gone", 3, 2.0)]


def test_refresh_recomputes_only_affected_station_months(spark, home):
    aggregator = MonthlyAggregator(spark, home)
    aggregator.aggregate_month(
        create_march_readings(spark, A=[1.0, 3.0], stale=[0.0]), 2008, 3
    )
    messages = [
        make_message(0, 0, None, line("A", 1, 5.0)),
        make_message(1, 0, None, line("new", 0, 4.0)),
    ]
    changes_df = parsing.parse(create_df(spark, messages, schemas.MESSAGES_SCHEMA))
    refreshed_df = aggregator.refresh(
        changes_df, create_march_readings(spark, A=[1.0, 3.0], stale=[8.0])
    )
    assert collect_sorted_rows(refreshed_df, "wsid", "change_kind") == [
        ("A", "update"),
        ("new", "insert"),
    ]
    assert collect_sorted_rows(aggregator.table.read(), "wsid", "mean") == [
        ("A", 3.0),
        ("new", 4.0),
        ("stale", 0.0),
    ]


def test_audit_reports_status_of_each_station_month(spark, home):
    aggregator = MonthlyAggregator(spark, home)
    initial_df = create_march_readings(
        spark, changed=[1.0], gone=[1.0], nan=[NAN], same=[0.1, 0.2, 0.3]
    )
    aggregator.aggregate_month(initial_df, 2008, 3)
    current_df = create_march_readings(
        spark, changed=[INF], nan=[NAN], same=[0.3, 0.2, 0.1]
    )
    assert dict(
        collect_sorted_rows(
            monthly.audit_monthly_statistics(aggregator.table.read(), current_df),
            "wsid",
            "status",
        )
    ) == {
        "april": "missing",
        "changed": "stale",
        "gone": "expired",
        "nan": "current",
        "same": "current",
    }


def test_invalid_requests_are_rejected_with_reason_and_do_not_affect_results(
    spark, home
):
    request_args = [
        ["2008", "3"],
        ["+2008", "03", "x"],
        None,
        ["2008"],
        ["MMVIII", "4"],
        ["2008", "4.0"],
    ]
    requests = [
        (request_id, LOG_START, args) for request_id, args in enumerate(request_args)
    ]
    aggregator = MonthlyAggregator(spark, home)
    result_df = aggregator.serve(
        create_df(spark, requests * 2, schemas.REQUESTS_SCHEMA),
        create_march_readings(spark, A=[1.0]),
    )
    assert collect_sorted_rows(result_df, "wsid", "request_count") == [("A", 2)]
    assert collect_sorted_rows(aggregator.table.read(), "wsid", "month") == [("A", 3)]
    assert collect_sorted_rows(
        aggregator.refused_requests.read(), "request_id", "refusal"
    ) == [
        (2, "missing_year"),
        (3, "missing_month"),
        (4, "bad_year"),
        (5, "bad_month"),
    ]


@pytest.mark.parametrize("year, month", [(2008, None), ("2008", 3), (2008, 3.0)])
def test_year_and_month_must_be_integers(spark, home, year, month):
    with pytest.raises(TypeError, match="must be integers"):
        MonthlyAggregator(spark, home).aggregate_month(
            create_march_readings(spark), year, month
        )


def test_pooled_variance_is_numerically_stable_for_large_means(spark):
    group_stats = [
        (weight, mean, mean, mean, 0.0, 0.0)
        for weight, mean in [(3, 1e9), (1, 1e9 + 4)]
    ]
    pooled_df = create_df(
        spark, group_stats, f"weight INT, {schemas.STATISTICS_SCHEMA}"
    ).agg(*pooled_statistics("weight"))
    assert pooled_df.first().variance == pytest.approx(3.0)


def test_sigma_clipping_iterates_to_remove_masked_outliers(spark):
    values = [9.0, 11.0] * 15 + [30.0, 1000.0, -9999.0]
    readings_df = create_df(
        spark,
        [make_reading("A", hour, value) for hour, value in enumerate(values)],
        schemas.READINGS_SCHEMA,
    )
    clipped_df = compute_sigma_clipped_statistics(temperature_series(readings_df))
    assert collect_sorted_rows(
        clipped_df, "rounds", "kept_count", "dropped_count", "mean", "stdev"
    ) == [(2, 30, 2, 10, 1)]
