"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import math

from stationwatch import schemas
from stationwatch.operators.message_log import find_heavy_hitters
from stationwatch.plans import message_log, message_log_sql, summaries, summaries_sql
from tests.support import (
    collect_as_arrow,
    create_df,
    line,
    make_message,
    query,
    write_parquet,
)


def index_by_key(table, *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {
        tuple(row[name] for name in key_columns): row for row in table.to_pylist()
    }
    assert len(rows_by_key) == table.num_rows > 0
    return rows_by_key


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    key_columns = ("topic", "minute_start", "msg_key")
    estimates = index_by_key(
        collect_as_arrow(message_log.approx_heavy_keys(spark, data_dir)), *key_columns
    )
    exact = index_by_key(
        query(data_dir, message_log_sql.EXACT_KEY_COUNTS), *key_columns
    )
    frequencies = {key: row["key_count"] / row["total"] for key, row in exact.items()}
    assert {
        key for key, frequency in frequencies.items() if frequency >= 0.02
    } <= estimates.keys()
    for key, row in estimates.items():
        assert frequencies[key] >= 0.01
        assert row["group_count"] == exact[key]["total"]
        assert abs(row["count_estimate"] - exact[key]["key_count"]) <= math.ceil(
            0.005 * row["group_count"]
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    keys = [
        "heavy" if n % 50 == 0 else "light" if n % 101 == 0 else str(n)
        for n in range(50_000)
    ]
    messages_df = create_df(
        spark,
        [make_message(n, 0, key, None) for n, key in enumerate(keys)],
        schemas.MESSAGES_SCHEMA,
    )
    (heavy_hitter,) = find_heavy_hitters(messages_df).collect()
    assert heavy_hitter.msg_key == "heavy" and abs(
        heavy_hitter.count_estimate - 1000
    ) <= 0.002 * len(keys)


def test_distinct_station_estimate_is_within_five_percent(spark, data_dir):
    key_columns = ("topic", "window_end")
    estimates = index_by_key(
        collect_as_arrow(message_log.stream_approx_reporting_stations(spark, data_dir)),
        *key_columns,
    )
    exact = index_by_key(
        query(data_dir, message_log_sql.EXACT_REPORTING_STATIONS), *key_columns
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        station_count = exact[key]["stations"]
        assert row["message_count"] == exact[key]["message_count"]
        assert row["station_estimate"] >= 1
        assert abs(row["station_estimate"] - station_count) <= max(
            2, 0.05 * station_count
        )


def test_distinct_station_estimate_is_accurate_at_high_cardinality(spark, tmp_path):
    messages = [make_message(n, 0, None, line(f"s{n}")) for n in range(60_000)]
    write_parquet(
        tmp_path / "weather_messages.parquet", messages, schemas.MESSAGES_SCHEMA
    )
    windows = message_log.stream_approx_reporting_stations(
        spark, str(tmp_path)
    ).collect()
    assert [
        abs(window.station_estimate / len(messages) - 1) < 0.05 for window in windows
    ] == [True] * 3


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    key_columns = ("year", "month", "measure")
    percentiles = (1, 5, 50, 95, 99)
    estimates = index_by_key(
        collect_as_arrow(summaries.approx_monthly_percentiles(spark, data_dir)),
        *key_columns,
        "percentile",
    )
    exact = index_by_key(
        query(data_dir, summaries_sql.SORTED_MONTHLY_VALUES), *key_columns
    )
    assert len(estimates) == len(percentiles) * len(exact)
    for key, group in exact.items():
        values = group["sorted_values"]
        rows = [estimates[(*key, percentile)] for percentile in percentiles]
        assert rows == sorted(rows, key=lambda row: row["estimate"])
        for row in rows:
            min_rank = max(
                1, math.floor((row["percentile"] / 100 - 0.005) * len(values))
            )
            max_rank = min(
                len(values),
                math.ceil((row["percentile"] / 100 + 0.005) * len(values)) + 1,
            )
            assert row["value_count"] == len(values)
            assert values[min_rank - 1] <= row["estimate"] <= values[max_rank - 1]
