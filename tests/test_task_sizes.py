"""Tests that the work per micro-batch and per task stays bounded as the input grows. All data is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.operators import consumers, spatial
from stationwatch.operators.geography import Neighbourhoods
from stationwatch.operators.ordering import with_row_number
from stationwatch.operators.skew import HOT_KEY_ROWS_SETTING
from stationwatch.operators.windows import with_moving_averages
from stationwatch.plans.replay import create_log_source
from stationwatch.session import TASK_ROWS_SETTING
from stationwatch.settings import MAIN_TOPIC
from stationwatch.sources import tables
from stationwatch.sources.capped import replay_by_offset
from stationwatch.sources.streams import stream_archive
from stationwatch.sources.topics import create_folder_topics
from stationwatch.streaming import lateness, learned, sequences, windowed
from tests.support import (
    MARCH,
    configured,
    get_physical_plan,
    create_df,
    line,
    make_message,
    make_reading,
    collect_sorted_rows,
    write_parquet,
)


def get_max_rows_per_task(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def get_max_rows_per_file(df) -> int:
    return max(count for _, count in df.groupBy(F.input_file_name()).count().collect())


def test_small_capped_batch_disables_aqe_and_codegen_without_changing_session_conf(
    spark, home, tmp_path
):
    messages = [make_message(n, 0, "A", line("A", n)) for n in range(3)]
    archive_path = write_parquet(
        tmp_path / "log.parquet", messages, schemas.MESSAGES_SCHEMA
    )
    original_conf = spark.conf.getAll
    poller = replay_by_offset(spark, archive_path, home, MAIN_TOPIC, 3).poller
    poller.look(0)
    counts_df = poller.batch(0).rows.groupBy("msg_key").count()
    assert "AdaptiveSparkPlan" not in get_physical_plan(
        counts_df
    ) and "codegen id" not in get_physical_plan(counts_df)
    assert collect_sorted_rows(counts_df, "msg_key", "count") == [("A", 3)]
    assert spark.conf.getAll == original_conf


def test_metric_averages_store_one_state_row_per_window(spark, home, tmp_path):
    messages = [make_message(0, 0, "A", line("A", 0, 7, pressure=-9999))]
    job = windowed.MetricAverages(spark, home)
    job.run(
        stream_archive(
            spark,
            write_parquet(tmp_path / "log.parquet", messages, schemas.MESSAGES_SCHEMA),
        )
    )
    assert spark.read.format("statestore").load(job.path("checkpoint")).count() == 3
    assert (
        collect_sorted_rows(job.result(), "field_no", "moving_avg")
        == [(5, 7.0)] * 3 + [(12, 0.0)] * 3
    )


def test_large_upsert_table_deduplication_bounds_rows_per_task(
    spark, home, monkeypatch
):
    monkeypatch.setattr(tables, "_SMALL_BYTES", 0)
    table = tables.UpsertTable(
        spark, home, tables.TableLayout("id BIGINT, version INT"), ("id",)
    )
    for version in (1, 2):
        table.write(spark.range(0, 1000, 1, 1).withColumn("version", F.lit(version)))
    with configured(spark, {TASK_ROWS_SETTING: "100"}):
        latest_df = table.read()
    assert get_max_rows_per_task(latest_df) <= 100
    assert collect_sorted_rows(latest_df, "id", "version") == [
        (n, 2) for n in range(1000)
    ]


def test_adaptive_alerts_store_one_state_row_per_station_day(spark, home):
    job = learned.AdaptiveAlerts(spark, home)
    job.start_from(
        create_df(
            spark,
            [make_reading("A", hour, float(hour)) for hour in range(48)],
            schemas.READINGS_SCHEMA,
        )
    )
    assert job.memory.read().count() == 2
    first_day_levels, second_day_levels = (
        levels for _, levels in collect_sorted_rows(job.memory.read(), "day", "levels")
    )
    assert first_day_levels + second_day_levels == [None, None, None, *range(1, 46)]


def test_publishing_and_row_numbering_bound_rows_per_task(spark, home):
    topics = create_folder_topics(spark, home)
    messages_df = spark.range(2000).selectExpr(
        "string(id % 500) AS msg_key", "'x' AS msg_value", "id"
    )
    with configured(spark, {TASK_ROWS_SETTING: "100", HOT_KEY_ROWS_SETTING: "100"}):
        topics.publish(MAIN_TOPIC, messages_df, ["id"])
        numbered_df = with_row_number(
            topics.read(MAIN_TOPIC, "id BIGINT"), ["msg_key"], ["msg_offset"], "place"
        )
    assert (
        max(pq.read_metadata(path).num_rows for path in Path(home).rglob("*.parquet"))
        < 200
    )
    assert get_max_rows_per_task(numbered_df.filter("place > 0")) < 200
    assert collect_sorted_rows(numbered_df, "id", "place") == [
        (n, n // 500 + 1) for n in range(2000)
    ]


def test_offsets_stay_contiguous_when_cache_is_cleared_during_publish(
    spark, home, monkeypatch
):
    original_write = tables.LogTable.write
    monkeypatch.setattr(
        tables.LogTable,
        "write",
        lambda *args: spark.catalog.clearCache() or original_write(*args),
    )
    topics = create_folder_topics(spark, home)
    topics.publish(
        MAIN_TOPIC,
        spark.range(20_000).selectExpr("'A' msg_key", "'x' msg_value", "id"),
        ["id"],
    )
    assert (
        topics.read(MAIN_TOPIC, "id BIGINT").filter("msg_offset = id").count() == 20_000
    )


def test_commit_coverage_bounds_rows_per_task(spark):
    messages_df = create_df(
        spark,
        [make_message(n, 0, "A", "x") for n in range(2000)],
        schemas.MESSAGES_SCHEMA,
    )
    commits = [
        (n, "reader", MAIN_TOPIC, 0, offset, MARCH)
        for n, offset in enumerate([1024, 301, 1500])
    ]
    with configured(spark, {TASK_ROWS_SETTING: "100"}):
        coverage_df = consumers._compute_commit_coverage(
            create_df(spark, commits, schemas.CONSUMER_OFFSETS_SCHEMA), messages_df
        ).fillna(0)
    assert get_max_rows_per_task(coverage_df.filter("coverings >= 0")) < 200
    assert collect_sorted_rows(coverage_df, "msg_offset", "coverings") == [
        (n, (n < 1024) + (301 <= n < 1500)) for n in range(2000)
    ]


@pytest.fixture(scope="module")
def near(spark) -> Neighbourhoods:
    """Return neighbourhoods for 100 locations with three co-located stations each."""
    stations = [
        (str(n), "", "", "", 10.0, 3.0 * (n // 3) - 150, 0.0) for n in range(300)
    ]
    return Neighbourhoods.of(create_df(spark, stations, schemas.STATIONS_SCHEMA))


def test_imputation_step_does_not_broadcast(spark, near):
    values_df = create_df(
        spark, [("0", 0, 4.0)], "wsid STRING, time BIGINT, value DOUBLE"
    )
    sums_df = near.sums_for_others(values_df, values_df)
    assert collect_sorted_rows(sums_df, "wsid", "neighbour_sum") == [
        ("1", 4.0),
        ("2", 4.0),
    ]
    assert "Broadcast" not in get_physical_plan(sums_df)


def test_neighbour_medians_bound_rows_per_task(spark, near):
    values_df = spark.range(1200).selectExpr(
        "string(id % 300) wsid", "id div 300 * 2000 time", "7D value"
    )
    with configured(spark, {TASK_ROWS_SETTING: "100"}):
        medians_df = near.medians(values_df)
    assert get_max_rows_per_task(medians_df) <= 100
    assert (
        medians_df.filter("neighbour_count = 2 AND neighbour_median = 7").count()
        == 1200
    )


def test_level_shift_detection_uses_shuffled_hash_join_instead_of_sort_merge(
    spark, near
):
    hours_df = spark.range(300).selectExpr(
        "string(id % 3) AS wsid", "id div 3 AS hour_no"
    )
    temperatures_df = hours_df.withColumn(
        "temperature", F.expr("IF(wsid = '0' AND hour_no >= 50, 2D, 0D)")
    )
    shifts_df = spatial.detect_level_shifts(temperatures_df, near)
    assert "ShuffledHashJoin" in get_physical_plan(
        shifts_df
    ) and "SortMergeJoin" not in get_physical_plan(shifts_df)
    assert collect_sorted_rows(shifts_df, "wsid", "count_before", "shift") == [
        ("0", 50, 2.0)
    ]


@pytest.mark.parametrize(
    ("job_type", "found"),
    [
        (sequences.DeduplicateMessages, 400),
        (sequences.SilentStations, 300),
        (lateness.LateReadings, 300),
        (sequences.RecordTemperatures, 300),
    ],
)
def test_large_batch_is_read_by_more_tasks_than_cores(
    spark, home, tmp_path, job_type, found
):
    # Every 20 seconds, each of 100 stations sends an older and colder reading, all below freezing.
    send_schedule = [
        (interval, f"S{station}") for interval in range(4) for station in range(100)
    ]
    messages = [
        make_message(n, 20 * interval, wsid, line(wsid, -interval, -5 - interval))
        for n, (interval, wsid) in enumerate(send_schedule)
    ]
    write_parquet(
        tmp_path / "weather_messages.parquet", messages, schemas.MESSAGES_SCHEMA
    )
    batch_stats = []

    class InstrumentedJob(job_type):
        def write(self, batch_df, batch_id):
            batch_stats.append(
                (get_max_rows_per_task(batch_df), len(spark.streams.active))
            )
            super().write(batch_df, batch_id)

    job = InstrumentedJob(spark, home)
    with configured(
        spark, {TASK_ROWS_SETTING: "50", "spark.sql.files.minPartitionNum": "2"}
    ):
        job.run(create_log_source(job, str(tmp_path), min_batches=2))
    assert batch_stats == [(50, 1), (50, 1)]
    assert job.result().count() == found


@pytest.mark.parametrize("task_rows", [("2", "2"), ("2", "100"), ("100", "2")])
def test_deduplicates_messages_across_large_and_small_batches(spark, home, task_rows):
    first_batch = [(0, "a"), (1, None), (2, "b"), (3, "c"), (10, "a")]
    second_batch = [(61, None), (62.001, "b"), (70, "a"), (71, "A")]
    messages = [
        make_message(n, sent_seconds, None, value)
        for n, (sent_seconds, value) in enumerate(first_batch + second_batch)
    ]
    job = sequences.DeduplicateMessages(spark, home)
    for batch_id, (batch, rows_per_task) in enumerate(
        zip([messages[:5], messages[5:]], task_rows)
    ):
        with configured(spark, {TASK_ROWS_SETTING: rows_per_task}):
            job._write_cached(
                create_df(spark, batch, schemas.MESSAGES_SCHEMA), str(batch_id)
            )
    assert collect_sorted_rows(job.result(), "msg_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (6,),
        (8,),
    ]


def test_sketch_aggregation_over_many_windows_avoids_sort_fallback(
    spark, home, tmp_path
):
    messages = [make_message(n, 2 * n, "A", line("A")) for n in range(300)]
    fallback_task_counts = []

    class InstrumentedJob(windowed.ReportingStations):
        def write(self, batch_df, batch_id):
            super().write(batch_df, batch_id)
            plan_node = (
                spark.streams.active[0]
                ._jsq.streamingQuery()
                .lastExecution()
                .executedPlan()
            )
            while plan_node.children().nonEmpty():
                if plan_node.nodeName() == "ObjectHashAggregate":
                    fallback_task_counts.append(
                        plan_node.longMetric("numTasksFallBacked").value()
                    )
                plan_node = plan_node.children().head()

    job = InstrumentedJob(spark, home)
    job.run(
        stream_archive(
            spark,
            write_parquet(tmp_path / "log.parquet", messages, schemas.MESSAGES_SCHEMA),
        )
    )
    assert set(fallback_task_counts) == {0}
    assert collect_sorted_rows(job.result(), "station_estimate") == [(1,)] * 302


@pytest.mark.parametrize("hot_rows", [0, 400])
def test_moving_averages_bound_rows_per_task(spark, hot_rows):
    key_expr = f"IF(id < {hot_rows}, -1, id div 2) AS key"
    input_df = spark.range(4000).selectExpr(
        "id", key_expr, "id % 2 AS slot", "id % 2 * 4D AS value"
    )
    with configured(spark, {TASK_ROWS_SETTING: "100", HOT_KEY_ROWS_SETTING: "100"}):
        averages_df = with_moving_averages(input_df, "key", "value", {"": 3})
    assert get_max_rows_per_task(averages_df.filter("average >= 0")) < 350
    assert collect_sorted_rows(averages_df, "id", "average") == [
        (n, n % 2 * 2) for n in range(4000)
    ]


def test_late_readings_look_up_state_only_for_station_days_in_batch(spark, home):
    first_batch = [make_message(n, 0, None, line(f"S{n}", 5)) for n in range(100)]
    second_batch = [
        make_message(100 + n, 10, None, line("S0", hour))
        for n, hour in enumerate([6, 5, 4])
    ]
    state_row_counts = []

    class InstrumentedJob(lateness.LateReadings):
        def _write_late(self, readings_df, state_df, batch_id):
            state_row_counts.append(state_df.count())
            super()._write_late(readings_df, state_df, batch_id)

    job = InstrumentedJob(spark, home)
    for batch_id, batch in enumerate([first_batch, second_batch]):
        job._write_cached(
            job.transform(create_df(spark, batch, schemas.MESSAGES_SCHEMA)),
            str(batch_id),
        )
    assert state_row_counts[-1] == 1
    assert collect_sorted_rows(job.result(), "msg_offset", "seen_before") == [
        (101, True),
        (102, False),
    ]


def test_silent_station_detection_bounds_rows_per_task(spark, home, tmp_path):
    messages = [
        make_message(n, 20 * (n // 1000), None, line(f"S{n % 1000}"))
        for n in range(2000)
    ]
    write_parquet(
        tmp_path / "weather_messages.parquet", messages, schemas.MESSAGES_SCHEMA
    )
    job = sequences.SilentStations(spark, home)
    small_task_conf = {
        TASK_ROWS_SETTING: "50",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with configured(spark, small_task_conf):
        job.run(create_log_source(job, str(tmp_path)))
    assert get_max_rows_per_file(job.ended.read()) <= 50
    assert collect_sorted_rows(job.result(), "wsid", "silent_seconds") == sorted(
        (f"S{n}", 20) for n in range(1000)
    )


def test_large_batch_preserves_session_conf(spark, home):
    messages_df = create_df(
        spark,
        [make_message(n, n, None, line()) for n in range(20)],
        schemas.MESSAGES_SCHEMA,
    )
    job = sequences.SilentStations(spark, home)
    with configured(
        spark,
        {
            TASK_ROWS_SETTING: "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5m",
        },
    ):
        original_conf = spark.conf.getAll
        job._write_cached(job.transform(messages_df), "0")
        assert spark.conf.getAll == original_conf


def test_record_temperature_lookup_bounds_rows_per_task(spark, home, monkeypatch):
    monkeypatch.setattr(tables, "_SMALL_BYTES", 0)
    records_table = sequences.RecordTemperatures(spark, home).records
    stations_df = spark.range(0, 1200, 1, 1).selectExpr(
        "id", "format_string('S%04d', id) AS wsid"
    )
    for record_high in (1, 2):
        records_table.write(
            stations_df.selectExpr(
                "wsid", f"explode(array({record_high}, -{record_high})) AS temperature"
            )
        )
    with configured(spark, {TASK_ROWS_SETTING: "100"}):
        current_records_df = records_table.read_keys(stations_df.filter("id < 1000"))
    assert get_max_rows_per_task(current_records_df) <= 100
    expected = [
        (f"S{n:04}", temperature) for n in range(1000) for temperature in (-2, 2)
    ]
    assert collect_sorted_rows(current_records_df, "wsid", "temperature") == expected
