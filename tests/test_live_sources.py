"""Tests for streaming sources with lagging partitions, pauses or rate limits. The messages are synthetic."""

import random
import threading
from datetime import timedelta
from pathlib import Path

import pyarrow.dataset
import pytest

from stationwatch import schemas
from stationwatch.deployment import Deployment
from stationwatch.settings import MAIN_TOPIC, AnalyzerSettings, Settings
from stationwatch.sources.streams import StreamSource, replay_by_time, stream_archive
from stationwatch.sources.tables import AppendOnlyTable
from stationwatch.streaming import lateness, learned, sequences
from stationwatch.streaming.hourly import MonthlyStatistics
from stationwatch.streaming.runner import Schedule
from stationwatch.streaming.windowed import MovingAverage
from tests.support import (
    assert_same_rows,
    collect_as_arrow,
    create_df,
    line,
    make_message,
    make_reading,
    collect_sorted_rows,
    write_parquet,
)

PARTITION_FILTERS = ("msg_partition = 0", "msg_partition = 1")


def deliver(
    job, messages: list[tuple], schedule: Schedule | None = None, **source_options
) -> None:
    """Write the messages to a new file in the job's source directory and run the job until it catches up."""
    input_dir = Path(job.home, "inbox")
    write_parquet(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
        messages,
        schemas.MESSAGES_SCHEMA,
    )
    job.run(
        StreamSource(stream_archive(job.spark, str(input_dir)).rows, **source_options),
        schedule,
    )


@pytest.mark.parametrize(
    "lanes", [(), PARTITION_FILTERS], ids=["unknown lanes", "known lanes"]
)
@pytest.mark.parametrize("job_type", [MovingAverage, lateness.LateReadings])
def test_five_minute_partition_lag_does_not_change_results(
    spark, tmp_path, job_type, lanes
):
    rng = random.Random(4)
    values = [line("S", rng.randrange(9), rng.choice([10, 30])) for _ in range(400)]
    messages = [
        make_message(n, 3 * (n // 2), "K", value, partition=n % 2)
        for n, value in enumerate(values)
    ]
    baseline_job = job_type(spark, str(tmp_path / "sorted"))
    deliver(baseline_job, messages, single_batch=True)

    leading, lagging = messages[::2], messages[1::2]
    for batch in (leading[:100], leading[100:] + lagging[:100]):
        deliver(job := job_type(spark, str(tmp_path / "live")), batch, lanes=lanes)
    assert job.result().isEmpty() == (not lanes and job_type is not MovingAverage)
    deliver(job, lagging[100:], Schedule(input_ends=True), lanes=lanes)
    assert_same_rows(
        collect_as_arrow(job.result()), collect_as_arrow(baseline_job.result())
    )

    if job_type is MovingAverage:
        open_windows = (
            spark.read.format("statestore").load(job.path("checkpoint")).count()
        )
        assert open_windows == pytest.approx(150 if lanes else 300, abs=5)


def test_arrival_time_tie_prefers_topic_that_sorts_last(spark, home):
    job = MonthlyStatistics(spark, home)
    deliver(
        job,
        [
            make_message(9, 0, "", line("S", 0, 1), 2, "a"),
            make_message(1, 0, "", line("S", 0, 2), 0, "ab"),
        ],
    )
    assert collect_sorted_rows(job.result(), "mean") == [(2.0,)]


def test_file_topic_reads_respect_per_partition_rate_limit(spark, home):
    deployment = Deployment(
        spark, Settings(home, analyzer=AnalyzerSettings(max_rate=5))
    )
    for size in (45, 12):
        messages_df = spark.range(size).selectExpr(
            "IF(id < 25, 'hot', string(id)) msg_key", "'x' msg_value"
        )
        deployment.topics.publish(MAIN_TOPIC, messages_df)
        ledger_job = deployment.monitor("batch_ledger")
        ledger_job.run(deployment.messages(ledger_job))
    message_counts = [
        count for (count,) in collect_sorted_rows(ledger_job.result(), "message_count")
    ]
    assert (max(message_counts), sum(message_counts)) == (10, 57)
    assert collect_sorted_rows(deployment.topics.read(MAIN_TOPIC), "msg_offset") == [
        (offset,) for offset in range(57)
    ]


def test_file_topic_slots_wait_for_rate_limited_but_not_idle_partitions(spark, home):
    deployment = Deployment(
        spark,
        Settings(home, analyzer=AnalyzerSettings(batch_seconds=0.01, max_rate=200)),
    )
    for temperatures in ([10, 10, 40], [-5]):
        messages = [("A", line("A", 0, temperature)) for temperature in temperatures]
        deployment.topics.publish(
            MAIN_TOPIC, create_df(spark, messages, "msg_key STRING, msg_value STRING")
        )
    job = deployment.monitor("absolute_band_alerts")
    job.run(deployment.messages(job))
    assert collect_sorted_rows(job.result(), "temperature", "average") == [
        (10, 20),
        (10, 20),
        (40, 20),
    ]


@pytest.mark.parametrize(
    "job_type",
    [
        sequences.DeduplicateMessages,
        sequences.SilentStations,
        sequences.RecordTemperatures,
        sequences.SmoothedTemperature,
        lateness.LateReadings,
        lateness.AverageWithCutoff,
        learned.AdaptiveAlerts,
    ],
)
def test_single_message_writes_state_only_for_its_station(spark, home, job_type):
    job = job_type(spark, home)
    slot_duration = timedelta(seconds=2)
    deliver(
        job,
        [make_message(n, 0, f"s{n}", line(f"s{n}")) for n in range(10_000)],
        cut_on=slot_duration,
    )
    existing_files = set(Path(job.path("")).rglob("*.parquet"))
    deliver(
        job, [make_message(10_000, 4, "s7", line("s7", 1, 9))], cut_on=slot_duration
    )
    new_files = [
        str(path)
        for path in set(Path(job.path("")).rglob("*.parquet")) - existing_files
    ]
    assert 0 < pyarrow.dataset.dataset(new_files).count_rows() <= 5


@pytest.mark.parametrize("batches", [1, 2, 8])
def test_late_readings_do_not_remove_adaptive_alert(spark, home, tmp_path, batches):
    arrivals = [(0, 303), (100, 300), (102, 301), (104, 302)]
    messages = [
        make_message(n, second, None, line("A", hour, 30))
        for n, (second, hour) in enumerate(arrivals)
    ]
    archive_path = write_parquet(
        tmp_path / "log.parquet", messages, schemas.MESSAGES_SCHEMA
    )
    job = learned.AdaptiveAlerts(spark, home)
    job.start_from(
        create_df(
            spark,
            [make_reading("A", hour, 10.0) for hour in range(300)],
            schemas.READINGS_SCHEMA,
        )
    )
    job.run(replay_by_time(spark, archive_path, f"{home}/replay", min_batches=batches))
    assert collect_sorted_rows(job.result(), "msg_offset", "expected") == [
        (0, 10.0),
        (1, 10.0),
        (2, 10.0),
    ]
