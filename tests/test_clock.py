"""Test epoch hour and time slot calculations against Python's datetime."""

import itertools
from datetime import UTC, datetime, timedelta

from stationwatch.functions.clock import (
    FIRST_YEAR,
    LAST_YEAR,
    reading_hour,
    slot_number,
)
from stationwatch.settings import SLOT
from tests.support import create_df, collect_sorted_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
BOUNDARY_VALUES = (None, -(2**31), -1, 0, 1, 2**31 - 1)


def compute_expected_hour(year: int, month: int, day: int, hour: int) -> int | None:
    try:
        timestamp = datetime(year, month, day, hour, tzinfo=UTC)
    except (TypeError, ValueError):
        return None
    return (
        (timestamp - EPOCH) // timedelta(hours=1)
        if FIRST_YEAR <= year <= LAST_YEAR
        else None
    )


def test_reading_hour_returns_epoch_hour_only_for_valid_datetimes(spark):
    field_boundaries = [
        (1899, 1900, 1969, 2000, 2008, 2100, 2101),
        (2, 4, 12, 13),
        (28, 29, 30, 31, 32),
        (23, 24),
    ]
    cases = list(
        itertools.product(*[values + BOUNDARY_VALUES for values in field_boundaries])
    )
    result_df = create_df(
        spark, cases, "year INT, month INT, day INT, hour INT"
    ).withColumn("hour_no", reading_hour())
    assert {row[:4]: row.hour_no for row in result_df.collect()} == {
        fields: compute_expected_hour(*fields) for fields in cases
    }


def test_slot_start_is_inclusive_before_and_after_epoch(spark):
    timestamps = [
        (EPOCH + timedelta(microseconds=n),)
        for n in (-2_000_001, -1, 0, 1_999_999, 2_000_000)
    ]
    result_df = create_df(spark, timestamps, "arrived_at TIMESTAMP").withColumn(
        "slot", slot_number("arrived_at", SLOT)
    )
    assert collect_sorted_rows(result_df, "slot") == [(-2,), (-1,), (0,), (0,), (1,)]
