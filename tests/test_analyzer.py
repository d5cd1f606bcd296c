"""Test that the analyzer matches hand-computed results regardless of batching or restarts."""

import math

import pytest
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.plans.feeding import run_speed_metrics
from stationwatch.plans.feeding_sql import RECORDS_BY_JOB
from stationwatch.sources.streams import replay_by_time
from stationwatch.streaming.runner import Schedule
from stationwatch.streaming.windowed import MovingAverage
from tests.support import (
    LOG_START,
    line,
    make_message,
    query,
    collect_sorted_rows,
    write_parquet,
)

NAN = math.nan
# (arrival time in seconds, key, temperature). All readings are synthetic, including the malformed one.
SENT_READINGS = [
    (0.0, "A", 10),
    (0.1, "B", -10),
    (0.2, "C", 4),
    (0.3, "D", 0),
    (0.4, "E", 10),
    (1.9, "C", 8),
    (2.0, "A", 12),
    (2.1, "B", -10),
    (2.2, "D", 0),
    (2.3, "E", "NaN"),
    (4.0, "A", 20),
    (4.1, "A", "unreadable"),
    (4.2, None, 99),
    (6.0, "A", 10),
]
MESSAGE_LOG = [
    make_message(n, second, key, line("S", n, value))
    for n, (second, key, value) in enumerate(SENT_READINGS)
]
# (mean, count) per window for each key. Windows end at 2, 4, 6, ... seconds.
EXPECTED_WINDOWS = {
    "A": [(10.0, 1), (11.0, 2), (14.0, 3), (14.0, 3), (15.0, 2), (10.0, 1)],
    "B": [(-10.0, 1), (-10.0, 2), (-10.0, 2), (-10.0, 1)],
    "C": [(6.0, 2), (6.0, 2), (6.0, 2)],
    "D": [(0.0, 1), (0.0, 2), (0.0, 2), (0.0, 1)],
    "E": [(10.0, 1), (NAN, 2), (NAN, 2), (NAN, 1)],
}
EXPECTED_ALERTS = [
    "ALARM!! for key(A): temperature moving avg is 14.0, temperature is 20.0",
    "ALARM!! for key(B): temperature moving avg is -10.0, temperature is -10.0",
    "ALARM!! for key(B): temperature moving avg is -10.0, temperature is -10.0",
    "ALARM!! for key(C): temperature moving avg is 6.0, temperature is 4.0",
    "ALARM!! for key(C): temperature moving avg is 6.0, temperature is 8.0",
]


@pytest.fixture
def archive(tmp_path) -> str:
    return write_parquet(
        tmp_path / "log.parquet", reversed(MESSAGE_LOG), schemas.MESSAGES_SCHEMA
    )


def collect_windows(averages_df) -> list[tuple]:
    window_end_seconds = F.unix_seconds("event_time") - int(LOG_START.timestamp())
    windows_df = averages_df.withColumn("second", window_end_seconds)
    return collect_sorted_rows(
        windows_df, "wsid", "second", "temperature_moving_avg", "reading_count"
    )


def assert_all_windows(averages_df) -> None:
    expected = [
        (key, 2 * n, *window)
        for key in EXPECTED_WINDOWS
        for n, window in enumerate(EXPECTED_WINDOWS[key], 1)
    ]
    assert repr(collect_windows(averages_df)) == repr(expected)


def test_moving_average_resumes_open_windows_and_logs_dropped_records(
    spark, home, archive, caplog
):
    caplog.set_level("INFO", "stationwatch")
    original_conf = spark.conf.getAll
    for schedule in (Schedule(max_segments=1), Schedule()):
        job = MovingAverage(spark, home)
        assert (
            len(
                job.run(
                    replay_by_time(spark, archive, f"{home}/replay", min_batches=2),
                    schedule,
                )
            )
            == 1
        )
    assert_all_windows(job.result())
    assert "{'malformed': 1, 'unkeyed': 1}" in caplog.text
    assert spark.conf.getAll == original_conf


def test_every_run_reports_record_count_and_throughput(spark, odd_dir):
    runs = run_speed_metrics(spark, odd_dir).collect()
    assert {run.job: run.records for run in runs} == query(
        odd_dir, RECORDS_BY_JOB
    ).to_pylist()[0]
    assert all(
        run.records_per_second == run.records / run.elapsed_seconds for run in runs
    )
