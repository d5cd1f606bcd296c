"""Tests for spatial operators on neighbouring stations, against brute-force distances and hand-computed results."""

import math
import random
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.operators import spatial, vicinity
from stationwatch.operators.geography import (
    EARTH_RADIUS_KM,
    NEIGHBOUR_KM,
    Neighbourhoods,
)
from stationwatch.operators.series import temperature_series
from tests.support import create_df, make_reading, collect_sorted_rows

VALUES_SCHEMA = "wsid STRING, time BIGINT, value DOUBLE"
# Stations are 44 km apart along a meridian, so only adjacent ones are neighbours.
CHAIN_POSITIONS = {name: (0.4 * index, 0.0) for index, name in enumerate("ABCDE")}


def compute_haversine_km(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def build_neighbourhoods(
    spark, positions: dict[str, tuple[float, float]]
) -> Neighbourhoods:
    stations = [
        (wsid, None, None, None, *coords, None) for wsid, coords in positions.items()
    ]
    return Neighbourhoods.of(create_df(spark, stations, schemas.STATIONS_SCHEMA))


def build_temperature_series(spark, temperatures: dict[str, list[float | None]]):
    readings = [
        make_reading(wsid, 24 * day, value)
        for wsid, values in temperatures.items()
        for day, value in enumerate(values)
    ]
    return temperature_series(create_df(spark, readings, schemas.READINGS_SCHEMA))


@pytest.mark.parametrize("block_entries", [200, 1 << 21])
def test_neighbour_medians_match_brute_force_in_dense_and_sparse_areas(
    spark, monkeypatch, block_entries
):
    monkeypatch.setattr(vicinity, "_BLOCK_ENTRIES", block_entries)
    rng = random.Random(5)
    dense_points = [
        (48 + rng.random() / 50, 11 + rng.random() / 50) for _ in range(300)
    ]
    sparse_points = [(47 + 2 * rng.random(), 10 + 2 * rng.random()) for _ in range(100)]
    positions = {
        f"s{n}": coords
        for n, coords in enumerate(
            [*dense_points, *sparse_points, *[(48.46, 11.01)] * 3, (0, 0)]
        )
    }
    values = [
        (wsid, time, rng.randrange(40))
        for wsid in positions
        for time in rng.sample(range(-2, 2), 2)
    ]

    def compute_expected_row(wsid: str, time: int) -> tuple:
        candidates = [
            (other_wsid, value)
            for other_wsid, other_time, value in values
            if other_time == time and other_wsid != wsid
        ]
        neighbour_values = [
            value
            for other_wsid, value in candidates
            if compute_haversine_km(positions[wsid], positions[other_wsid])
            <= NEIGHBOUR_KM
        ]
        return wsid, time, len(neighbour_values), median(neighbour_values or [0])

    medians_df = (
        build_neighbourhoods(spark, positions)
        .medians(create_df(spark, values, VALUES_SCHEMA))
        .filter("neighbour_count > 0")
    )
    expected = sorted(
        row
        for row in (compute_expected_row(wsid, time) for wsid, time, _ in values)
        if row[2]
    )
    assert (
        collect_sorted_rows(
            medians_df, "wsid", "time", "neighbour_count", "neighbour_median"
        )
        == expected
    )


def test_replicated_rows_scale_linearly_with_station_density(spark):
    rng, row_counts = random.Random(6), []
    for size in (500, 5000):
        neighbourhoods = build_neighbourhoods(
            spark,
            {f"s{n}": (48 + rng.random(), 11 + rng.random()) for n in range(size)},
        )
        row_counts.append(
            neighbourhoods.spread(
                neighbourhoods.hosts.withColumns(
                    {"time": F.lit(0), "value": F.lit(1.0)}
                )
            ).count()
        )
    assert (
        row_counts[1] == pytest.approx(10 * row_counts[0], rel=0.2)
        and row_counts[1] <= 8 * 5000
    )


def test_infinite_value_affects_only_its_neighbours():
    rows = [("a", math.inf, 0.0), ("b", None, 1.0), ("c", 2.0, 2.0), ("d", None, 3.0)]
    common_fields = {"time": 0, "y": 0.0, "z": 0.0}
    cell_rows = [
        dict(common_fields, wsid=wsid, value=value, x=x, is_host=value is None)
        for wsid, value, x in rows
    ]
    sums = vicinity.neighbour_sums(1.5, pa.Table.from_pylist(cell_rows))
    assert sums["neighbour_sum"].to_pylist() == [math.inf, 2.0]


def test_level_shift_detection_requires_two_days_before_and_after(spark):
    shift_hours = {"steady": 0, "early": 10, "moved": 60}
    positions = dict.fromkeys(["A", "B", "C", *shift_hours], (48.0, 11.0))
    readings = [
        make_reading(wsid, hour, hour % 24 + 2.0 * (hour < shift_hours.get(wsid, 0)))
        for wsid in positions
        for hour in range(120)
    ]
    series_df = temperature_series(create_df(spark, readings, schemas.READINGS_SCHEMA))
    shifts_df = spatial.detect_level_shifts(
        series_df, build_neighbourhoods(spark, positions)
    )
    assert collect_sorted_rows(
        shifts_df, "wsid", "count_before", "count_after", "shift"
    ) == [("moved", 60, 60, -2.0)]


def test_frost_events_connect_same_day_neighbours_and_consecutive_station_days(spark):
    daily_lows = {
        "A": [-1, 1, -2],
        "B": [-3, -1, 1],
        "C": [1, -4, 1],
        "D": [1, 0, -5],
        "E": [1, -6, -1],
        "Z": [-7],
    }
    events_df = spatial.find_frost_events(
        build_temperature_series(spark, daily_lows),
        build_neighbourhoods(spark, CHAIN_POSITIONS),
    )
    assert collect_sorted_rows(
        events_df, "first_wsid", "station_count", "frost_days", "low"
    ) == [
        ("A", 1, 1, -2),
        ("A", 3, 4, -4),
        ("E", 2, 3, -6),
        ("Z", 1, 1, -7),
    ]


def test_imputation_propagates_means_one_hop_per_iteration(spark):
    daily_means = {"A": [2, 7], "E": [10, None], "Z": [None, None, 1]}
    imputed_df = spatial.impute_daily_means(
        build_temperature_series(spark, daily_means),
        build_neighbourhoods(spark, CHAIN_POSITIONS),
    )
    sorted_rows = collect_sorted_rows(
        imputed_df, "reading_date", "wsid", "mean", "fill_round", "source_count"
    )
    assert [row[1:] for row in sorted_rows] == [
        *[
            ("A", 2, 0, 0),
            ("B", 2, 1, 1),
            ("C", 6, 2, 2),
            ("D", 10, 1, 1),
            ("E", 10, 0, 0),
        ],
        *[(wsid, 7, hops, min(hops, 1)) for hops, wsid in enumerate(CHAIN_POSITIONS)],
        ("Z", 1, 0, 0),
    ]
