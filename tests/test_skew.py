"""Tests that operators that split hot keys match plain Python implementations and distribute the load."""

import itertools
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.operators.graph import connected_components
from stationwatch.operators.ordering import RUN, OrderedRows, with_row_number
from stationwatch.operators.series import temperature_series
from stationwatch.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    SALT,
    HotKeys,
    salted_lookup_join,
)
from stationwatch.operators.smoothing import with_smoothed
from stationwatch.operators.summaries import compute_daily_statistics
from stationwatch.operators.windows import with_moving_averages
from tests.support import (
    configured,
    get_physical_plan,
    create_df,
    make_reading,
    collect_sorted_rows,
)

_rng = random.Random(3)
SERIES = [
    (
        position,
        _rng.choice(["hot"] * 6 + ["", "a", "b"]),
        _rng.randrange(-600, 600),
        _rng.gauss(0, 9),
    )
    for position in range(2000)
]
SERIES_BY_KEY = {
    key: [row for row in SERIES if row[1] == key] for key in ("", "a", "b", "hot")
}


@pytest.fixture
def series(spark):
    return create_df(
        spark, reversed(SERIES), "place INT, name STRING, slot BIGINT, amount DOUBLE"
    )


def test_hot_key_salt_buckets_and_runs_do_not_exceed_rows_per_task(spark, series):
    with configured(spark, {HOT_KEY_ROWS_SETTING: "300"}):
        hot_keys = HotKeys.find(series, ["name"])
        runs_df = OrderedRows.of(series, ["name"], ["place"]).hot
    assert collect_sorted_rows(
        series.filter(hot_keys.matches()).select("name").distinct(), "name"
    ) == [("hot",)]
    for groups in (hot_keys.deal(series).groupBy("name", SALT), runs_df.groupBy(RUN)):
        assert groups.count().agg(F.max("count")).first()[0] <= len(SERIES) / 8


def test_row_numbers_are_consecutive_including_for_null_key(series, any_skew):
    numbered_df = with_row_number(
        series.replace("hot", None, "name"), ["name"], ["place"], "number"
    )
    expected = [
        (row[0], number)
        for rows in SERIES_BY_KEY.values()
        for number, row in enumerate(rows, 1)
    ]
    assert collect_sorted_rows(numbered_df, "place", "number") == sorted(expected)


def test_salted_join_returns_each_row_once(spark, series, any_skew):
    codes = {"hot": 1, "a": 2, "unused": 3}
    joined_df = salted_lookup_join(
        series,
        create_df(spark, codes.items(), "name STRING, code INT"),
        ["name"],
        "left",
    )
    assert collect_sorted_rows(joined_df, "place", "code") == [
        (position, codes.get(key)) for position, key, _, _ in SERIES
    ]


def test_moving_averages_span_blocks_and_salt_buckets(series, any_skew):
    averaged_df = with_moving_averages(series, "name", "amount", {"": 12})
    expected = [
        fmean(row[3] for row in SERIES_BY_KEY[key] if slot - 12 < row[2] <= slot)
        for _, key, slot, _ in SERIES
    ]
    assert [
        average for _, average in collect_sorted_rows(averaged_df, "place", "average")
    ] == pytest.approx(expected)


def test_smoothing_continues_across_runs_and_record_batches(spark, series, any_skew):
    levels, expected = {}, []
    for _, key, _, amount in SERIES:
        levels[key] = 0.01 * amount + 0.99 * levels.get(key, amount)
        expected.append(levels[key])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        smoothed_rows = collect_sorted_rows(
            with_smoothed(series, "name", ["place"], "amount", 0.01),
            "place",
            "smoothed",
        )
    assert [level for _, level in smoothed_rows] == pytest.approx(expected)


@pytest.mark.parametrize("least_hot, shuffles", [(1000, 1), (100, 2)])
def test_daily_statistics_use_one_shuffle_unless_date_variants_cause_skew(
    spark, least_hot, shuffles
):
    readings = [
        make_reading("A", 0, float(n), date=f"spelling {n:03d}") for n in range(200)
    ]
    readings.append(make_reading("A", 1, 4.0))
    with configured(spark, {HOT_KEY_ROWS_SETTING: str(least_hot)}):
        daily_df = compute_daily_statistics(
            temperature_series(create_df(spark, readings, schemas.READINGS_SCHEMA))
        )
    assert get_physical_plan(daily_df).count(") Exchange") == shuffles
    assert collect_sorted_rows(daily_df, "reading_count", "mean") == [(2, 2.0)]


def test_connected_components_of_path_and_star_graphs(spark, any_skew):
    edges = [
        *itertools.pairwise(range(300)),
        *((1000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    components_df = connected_components(create_df(spark, edges * 2, "a INT, b INT"))
    summary_df = components_df.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    assert collect_sorted_rows(summary_df, "first", "size") == [(0, 300), (1000, 200)]
