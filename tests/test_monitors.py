"""Boundary tests for the monitors, using synthetic logs with hand-computed results."""

import random

import pytest

from stationwatch import schemas
from stationwatch.sources.streams import replay_by_time
from stationwatch.streaming.lateness import AverageWithCutoff, LateReadings
from stationwatch.streaming.sequences import DeduplicateMessages
from tests.support import line, make_message, collect_sorted_rows, write_parquet


@pytest.fixture(params=[1, 3], ids=["one batch", "three batches"])
def replayed(request, spark, home, tmp_path):
    """Return a function that runs a job over (arrival second, value) pairs sharing one message key."""

    def replay(job_type, arrivals):
        messages = [
            make_message(n, second, "K", value)
            for n, (second, value) in enumerate(arrivals)
        ]
        archive_path = write_parquet(
            tmp_path / "log.parquet", reversed(messages), schemas.MESSAGES_SCHEMA
        )
        job = job_type(spark, home)
        job.run(
            replay_by_time(
                spark, archive_path, f"{home}/replay", min_batches=request.param
            )
        )
        return job

    return replay


def make_alerting_messages(*seconds: float) -> list[tuple]:
    """Build messages with negative temperatures, since every reading triggers an alert when the average is negative."""
    return [(second, line(f"S{n % 2}", n, -5)) for n, second in enumerate(seconds)]


def test_deduplicates_within_sixty_seconds_of_any_copy_inclusive(replayed):
    arrivals = [
        (0, "a"),
        (0, None),
        (1, None),
        (30, "A"),
        (60, "a"),
        (120, "a"),
        (180.001, "a"),
    ]
    assert collect_sorted_rows(
        replayed(DeduplicateMessages, arrivals).result(), "msg_offset"
    ) == [(0,), (1,), (3,), (6,)]


def test_late_readings_report_hours_late_and_seen_before(replayed):
    arrivals = [
        (2 * n, line("S", hour)) for n, hour in enumerate([5, 30, 30, 5, 29, 29, 31])
    ]
    late_rows = collect_sorted_rows(
        replayed(LateReadings, arrivals).result(),
        "msg_offset",
        "hours_late",
        "seen_before",
    )
    assert late_rows == [(3, 25, True), (4, 1, False), (5, 1, True)]


def test_lateness_cutoff_accepts_six_hours_and_quarantines_seven(replayed):
    readings = [(3, 1), (4, 2), (10, 9), (4, 5), (3, 99)]
    job = replayed(
        AverageWithCutoff,
        [(2 * n, line("S", *reading)) for n, reading in enumerate(readings)],
    )
    windows = collect_sorted_rows(
        job.result(), "window_end", "reading_count", "temperature_moving_avg"
    )
    assert [window[1:] for window in windows] == [
        (1, 1),
        (2, 3),
        (2, 3),
        (1, 5),
        (1, 9),
        (1, 9),
        (1, 9),
    ]
    assert collect_sorted_rows(
        job.too_late.read(), "msg_offset", "temperature", "hours_late"
    ) == [(4, 99, 7)]
