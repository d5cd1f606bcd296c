"""Tests for idempotent writes, upserts and storage layout."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.jobs import upkeep
from stationwatch.operators import monthly, parsing, series
from stationwatch.sources.stores import ReadingStore
from stationwatch.sources.tables import (
    UpsertTable,
    TableLayout,
    StateTable,
    AppendOnlyTable,
)
from tests.support import (
    get_physical_plan,
    create_df,
    line,
    make_message,
    make_reading,
    collect_sorted_rows,
)

LAYOUT = TableLayout("name STRING, amount INT")


@pytest.fixture
def rows(spark):
    return lambda **amounts: create_df(spark, amounts.items(), LAYOUT.schema)


def read_table_rows(table: AppendOnlyTable, **read_options: str) -> list[tuple]:
    return collect_sorted_rows(table.read(**read_options), "name", "amount")


def test_writes_are_idempotent_per_label_across_restarts(spark, home, rows):
    table = AppendOnlyTable(spark, home, LAYOUT)
    assert table.is_new() and read_table_rows(table) == []
    assert [
        table.write(rows(a=1), label) for label in ("first", "second", "first")
    ] == [1, 1, 0]
    assert AppendOnlyTable(spark, home, LAYOUT).write(rows(a=9), "second") == 0
    assert read_table_rows(table) == [("a", 1), ("a", 1)]


def test_failed_write_commits_nothing_and_can_be_retried(spark, home, rows):
    table = AppendOnlyTable(spark, home, LAYOUT)
    failing_df = rows(a=1, b=2).withColumn(
        "amount", F.expr("IF(amount = 2, raise_error('lost'), amount)")
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, "batch")
    assert read_table_rows(table) == []
    table.write(rows(a=1, b=2), "batch")
    assert read_table_rows(table) == [("a", 1), ("b", 2)]


def test_last_upsert_wins_across_writers(spark, home, rows):
    first_writer, second_writer = (
        UpsertTable(spark, home, LAYOUT, ("name",)) for _ in range(2)
    )
    first_writer.write(rows(a=1, b=1, c=1))
    second_writer.write(rows(a=2))
    second_writer.write(rows(a=3, b=3))
    first_writer.write(rows(a=None))
    assert read_table_rows(second_writer) == [("a", None), ("b", 3), ("c", 1)]


def test_compaction_during_streaming_preserves_rows_and_avoids_read_shuffle(
    spark, home, rows
):
    stream_writer, compactor = (
        UpsertTable(spark, home, LAYOUT, ("name",)) for _ in range(2)
    )
    stream_writer.write(rows(a=1, b=1), "first")
    stream_writer.write(rows(a=2), "second")
    compactor.compact()
    assert read_table_rows(compactor) == [("a", 2), ("b", 1)]
    assert "Exchange" not in get_physical_plan(compactor.read())
    assert read_table_rows(compactor, before="second") == [("a", 1), ("b", 1)]
    stream_writer.write(rows(b=3), "third")
    assert read_table_rows(compactor) == [("a", 2), ("b", 3)]


def test_repeated_upserts_keep_directory_count_bounded_and_other_partitions_unchanged(
    spark, home
):
    layout = TableLayout("month INT, name STRING, amount INT", partition_by=("month",))
    table = UpsertTable(spark, home, layout, ("month", "name"))
    table.grace_seconds = 0
    table.write(create_df(spark, [(1, "old", 0), (2, "old", 0)], layout.schema))
    january_files = set(Path(home).glob("*/month=1/*.parquet"))
    for batch in range(100):
        updates_df = spark.range(0, 1, 1, 1).selectExpr(
            "2 month", f"'n{batch % 3}' name", f"{batch} amount"
        )
        table.write(updates_df, f"batch{batch}")
    assert read_table_rows(table) == [
        ("n0", 99),
        ("n1", 97),
        ("n2", 98),
        ("old", 0),
        ("old", 0),
    ]
    assert read_table_rows(table, before="batch99")[0] == ("n0", 96)
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 12
    assert (
        len(list(Path(home).iterdir())) <= 24
        and set(Path(home).glob("*/month=1/*.parquet")) == january_files
    )


def test_compacting_appends_does_not_lose_or_duplicate_rows(spark, home, rows):
    for amount in range(17):
        AppendOnlyTable(spark, home, LAYOUT).write(rows(a=amount), f"batch{amount}")
    assert AppendOnlyTable(spark, home, LAYOUT).write(rows(a=-1), "batch15") == 0
    assert read_table_rows(AppendOnlyTable(spark, home, LAYOUT)) == [
        ("a", amount) for amount in range(17)
    ]


def test_upserts_during_compaction_take_precedence_and_do_not_trigger_another(
    spark, home, rows
):
    compaction_started = threading.Event()
    resume_compaction = threading.Event()
    wait_results = []

    class BlockingCompactionTable(UpsertTable):
        def _newest_of_like_size(self, partition, writes):
            compaction_started.set()
            wait_results.append(resume_compaction.wait(60))
            return super()._newest_of_like_size(partition, writes)

    table = BlockingCompactionTable(spark, home, LAYOUT, ("name",))
    table.grace_seconds = 0
    with table.merging_aside():
        for batch in range(8):
            table.write(rows(a=batch, b=batch), f"batch{batch}")
        assert compaction_started.wait(60)
        for batch in range(8, 17):
            table.write(rows(a=batch), f"batch{batch}")
        assert read_table_rows(table) == [("a", 16), ("b", 7)]
        resume_compaction.set()
    assert wait_results == [True] and len(table.replaced_folders()) == 8
    assert read_table_rows(table) == [("a", 16), ("b", 7)]
    assert read_table_rows(table, before="batch16") == [("a", 15), ("b", 7)]
    table.write(rows(b=17), "batch17")
    assert read_table_rows(table) == [("a", 16), ("b", 17)]


def test_background_compaction_failure_propagates_without_data_loss(spark, home, rows):
    class FailingCompactionTable(AppendOnlyTable):
        def _merge(self, select_writes):
            raise OSError("the disk is full")

    table = FailingCompactionTable(spark, home, LAYOUT)
    with pytest.raises(OSError, match="disk is full"), table.merging_aside():
        for amount in range(8):
            table.write(rows(a=amount), f"batch{amount}")
    assert read_table_rows(table) == [("a", amount) for amount in range(8)]


def test_read_after_small_upsert_uses_broadcast_anti_join(spark, home, rows):
    table = UpsertTable(spark, home, LAYOUT, ("name",), precedence=("amount",))
    table.write(spark.range(20_000).selectExpr("'n' || id AS name", "id AS amount"))
    table.write(rows(n5=4, n6=7, new=1))
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(table.read())
    expected = {f"n{n}": n for n in range(20_000)} | {"n6": 7, "new": 1}
    assert read_table_rows(table) == sorted(expected.items())


def test_state_table_retains_versions_for_replay_and_deletes_only_own_writes(
    spark, home, rows
):
    StateTable(spark, home, LAYOUT).write(rows(a=0), "inherited")
    state_table = StateTable(spark, home, LAYOUT)
    for amount in (1, 2, 3):
        state_table.write(rows(a=amount), f"own{amount}")
    assert (
        read_table_rows(state_table, before="own3"),
        read_table_rows(state_table),
    ) == ([("a", 2)], [("a", 3)])
    retained_labels = sorted(
        path.name.partition("-")[2] for path in Path(home).iterdir()
    )
    assert retained_labels == ["inherited", "own2", "own3"]


def test_store_keeps_latest_message_regardless_of_batch_order(spark, home):
    store = ReadingStore(spark, home)
    later_batch = [
        make_message(7, 5, None, line("A", 0, 3.0)),
        make_message(6, 5, None, line("A", 0, 2.0)),
    ]
    earlier_batch = [make_message(9, 4, None, line("A", 0, 1.0), partition=1)]
    for batch in (later_batch, earlier_batch):
        store.upsert(parsing.parse(create_df(spark, batch, schemas.MESSAGES_SCHEMA)))
    store.load(
        create_df(
            spark,
            [make_reading("A", 0, 0.0), make_reading("A", 1, None)],
            schemas.READINGS_SCHEMA,
        )
    )
    assert collect_sorted_rows(store.readings(), "hour", "temperature") == [
        (0, 3.0),
        (1, None),
    ]


def test_store_sorts_newest_first_and_pushes_down_month_and_station_filters(
    spark, home
):
    store = ReadingStore(spark, home)
    readings = [
        make_reading(wsid, hour, 1.0) for hour in range(-48, 48) for wsid in "BA"
    ]
    store.load(create_df(spark, readings, schemas.READINGS_SCHEMA))
    for path in Path(store.path).glob("*/year=2008/month=*/*.parquet"):
        hours = pq.ParquetFile(path).read()["hour"].to_pylist()
        assert hours == list(range(23, -1, -1)) * (len(hours) // 24)

    store.upsert(
        parsing.parse(
            create_df(
                spark, [make_message(0, 0, None, line())], schemas.MESSAGES_SCHEMA
            )
        )
    )
    february_df = monthly.filter_by_month(store.readings(), 2008, 2)
    assert february_df.count() == 96
    scan_details = {
        name: detail
        for name, _, detail in (
            plan_line.partition(": ")
            for plan_line in get_physical_plan(
                monthly.compute_monthly_statistics(february_df)
            ).splitlines()
        )
    }
    assert (
        "= 2008" in scan_details["PartitionFilters"]
        and "= 2)" in scan_details["PartitionFilters"]
    )
    assert "pressure" not in scan_details["ReadSchema"]
    assert "EqualTo(wsid,A)" in get_physical_plan(
        series.filter_by_station(store.readings(), "A")
    )


def test_hourly_copy_quarantines_invalid_hours_and_refuses_to_overwrite(spark, home):
    readings = [
        make_reading("A", 0, None),
        make_reading("A", 0, 2.0, date="2008-3-1"),
        make_reading("A", 0, 3.0, hour=24),
    ]
    readings_df = create_df(spark, readings, schemas.READINGS_SCHEMA)
    hourly_table, quarantine_table = upkeep.write_hourly_copy(readings_df, home)
    assert collect_sorted_rows(
        hourly_table.read(), "date", "temperature", "merged_count"
    ) == [("2008-03-01", None, 2)]
    assert collect_sorted_rows(quarantine_table.read(), "hour", "temperature") == [
        (24, 3.0)
    ]
    with pytest.raises(FileExistsError):
        upkeep.write_hourly_copy(readings_df, home)


def test_export_keeps_each_station_in_one_file_and_counts_skipped_rows(spark, home):
    readings = [
        make_reading(wsid, hour, 5.0) for hour in (30, -1, 2, 9) for wsid in "ABC"
    ]
    readings += [make_reading("A", 3, None), make_reading("with,comma", 3, 5.0)]
    export_counts = upkeep.export_month(
        create_df(spark, readings, schemas.READINGS_SCHEMA), 2008, 3, home
    )
    assert export_counts == upkeep.ExportCounts(written=9, left_out=2)
    file_contents = [path.read_text() for path in Path(home).glob("part-*")]
    for wsid in "ABC":
        assert any(
            "".join(f"{line(wsid, hour)}\n" for hour in (2, 9, 30)) in text
            for text in file_contents
        )
