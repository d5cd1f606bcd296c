"""Tests for consumers, repairs, revisions and expiry against hand-computed results. The malformed lines are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest

from stationwatch import schemas
from stationwatch.jobs import upkeep
from stationwatch.jobs.aggregator import MonthlyAggregator
from stationwatch.jobs.repair import Repairer
from stationwatch.operators import consumers, message_log, parsing
from stationwatch.settings import MAIN_TOPIC
from stationwatch.sources.stores import ReadingStore, get_cold_table
from tests.support import (
    LOG_START,
    create_df,
    line,
    make_message,
    make_reading,
    collect_sorted_rows,
)

# (offset, second) pairs. The consumer starts late, rewinds once, and never consumes the last message.
ARRIVALS = [(10, 0), (11, 1), (15, 2), (16, 5)]
COMMITS = [(12, 3), (11, 4), (16, 6)]


@pytest.fixture
def consumed(spark, any_skew):
    commits = [
        (n, "c", MAIN_TOPIC, 0, offset, LOG_START + timedelta(seconds=second))
        for n, (offset, second) in enumerate(COMMITS)
    ]
    commits += [
        commits[0],
        (7, None, MAIN_TOPIC, 0, 99, LOG_START),
        (8, "c", MAIN_TOPIC, 0, 99, None),
    ]
    messages = [make_message(offset, second, None, None) for offset, second in ARRIVALS]
    return create_df(spark, commits, schemas.CONSUMER_OFFSETS_SCHEMA), create_df(
        spark, messages, schemas.MESSAGES_SCHEMA
    )


def test_consumer_lag_counts_messages_not_offset_gaps(consumed):
    lag_df = consumers.compute_consumer_lag(*consumed)
    assert [row[1:] for row in collect_sorted_rows(lag_df, *lag_df.columns[3:])] == [
        (None, 12, None, 2, 2.0),
        (12, 16, 4, 1, 2.0),
        (11, 17, 6, 3, 5.0),
        (16, 17, 1, 1, 3.0),
    ]


def test_rewind_redelivers_messages_without_changing_first_delivery_latency(consumed):
    report_df = consumers.build_delivery_report(*consumed)
    assert collect_sorted_rows(report_df, *report_df.columns[3:]) == [
        (4, 1, 1, 3.0, 4.0, 4.0)
    ]


def test_repairs_are_published_exactly_once_in_log_order_after_failure(
    spark, home, monkeypatch
):
    repairable_lines = [
        line("A", 0, '"−3°C"').replace(",", ";"),
        line("A", 1).replace(",270,", ", 270.0 ,"),
    ]
    messages = [
        make_message(0, 1, "A", repairable_lines[1]),
        make_message(1, 0, "A", repairable_lines[0]),
        make_message(2, 0, "", repairable_lines[0], 0, "../x"),
    ]
    messages += [
        make_message(3, 2, "A", line(temperature="")),
        make_message(4, 2, "A", None),
    ]
    failing_repairer = Repairer(spark, home)
    original_publish = failing_repairer.topics.publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise ConnectionError

    monkeypatch.setattr(failing_repairer.topics, "publish", publish_and_fail)
    with pytest.raises(ConnectionError):
        failing_repairer.work_off(create_df(spark, messages, schemas.MESSAGES_SCHEMA))
    repairer = Repairer(spark, home)
    assert [
        repairer.work_off(create_df(spark, messages, schemas.MESSAGES_SCHEMA)) > 0
        for _ in range(2)
    ] == [True, False]

    published = collect_sorted_rows(
        repairer.topics.read(MAIN_TOPIC), "msg_offset", "msg_key", "msg_value"
    )
    assert published == [(0, "A", line("A", 0, -3)), (1, "A", line("A", 1))]
    assert (
        collect_sorted_rows(repairer.topics.read("../x"), "topic") == [("../x",)]
        and not Path(home, "x").exists()
    )
    assert collect_sorted_rows(repairer.unrepairable.read(), "msg_value") == [
        (None,),
        (line(temperature=""),),
    ]


def test_revision_history_adds_version_for_reverted_value_but_not_duplicate(spark):
    messages = [
        make_message(n, n, None, line("A", 0, value))
        for n, value in enumerate([1, 1.0, 2, 1])
    ]
    messages += [make_message(n, n, None, line("B")) for n in (4, 5)]
    versions_df = message_log.build_revision_history(
        parsing.parse(create_df(spark, messages, schemas.MESSAGES_SCHEMA))
    )
    durations_df = versions_df.selectExpr(
        "*", "unix_seconds(valid_to) - unix_seconds(valid_from) AS seconds"
    )
    assert collect_sorted_rows(
        durations_df, "version_no", "temperature", "message_count", "seconds"
    ) == [
        (1, 1.0, 2, 2),
        (2, 2.0, 1, 1),
        (3, 1.0, 1, None),
    ]


def test_expiry_drops_only_old_partitions_and_is_idempotent(spark, home, monkeypatch):
    store = ReadingStore(spark, home)
    cold_table = get_cold_table(spark, home)
    aggregator = MonthlyAggregator(spark, home)
    readings = [
        make_reading("A", -1, 1.0),
        make_reading("A", -2, 3.0),
        make_reading("B", -1, 5.0),
        make_reading("A", 0, 7.0),
    ]
    store.load(create_df(spark, readings, schemas.READINGS_SCHEMA))
    aggregator.table.write(
        create_df(spark, [("B", 2008, 2, *[None] * 6)], schemas.MONTHLY_SCHEMA)
    )
    march_files = set(Path(store.path).glob("*/*/month=3/*.parquet"))

    with monkeypatch.context() as interrupted_run_patch:
        interrupted_run_patch.setattr(store, "drop_partitions", lambda _: None)
        upkeep.expire_readings(store, cold_table, aggregator, 2008, 3)
    for _ in range(2):
        upkeep.expire_readings(store, cold_table, aggregator, 2008, 3)
    assert collect_sorted_rows(ReadingStore(spark, home).readings(), "temperature") == [
        (7.0,)
    ]
    assert collect_sorted_rows(cold_table.read(), "temperature") == [
        (1.0,),
        (3.0,),
        (5.0,),
    ]
    assert collect_sorted_rows(aggregator.table.read(), "wsid", "month", "mean") == [
        ("A", 2, 2.0),
        ("B", 2, None),
    ]
    assert set(Path(store.path).rglob("*.parquet")) == march_files
