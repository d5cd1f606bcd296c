"""Test publishing files from an input directory. The invalid bytes are synthetic test data."""

import itertools
import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.jobs.feeder import Feeder
from stationwatch.operators import feed
from stationwatch.settings import FeederSettings
from stationwatch.sources.folders import read_folder
from stationwatch.sources.ranges import read_pieces
from tests.support import LOG_START, configured, create_df, collect_sorted_rows

FILES = {
    "b.csv": b"A,3\r\n\r\nB,1\rA,4",
    "a.csv": b"\xef\xbb\xbfA,1\nA,2\n",
    "commas.csv": b"C,1\n,,\nC,2\n",
    "latin.csv": b"D,1\nD,caf\xe9\nD,3\n",
    "empty.csv": b"",
    ".hidden.csv": b"H,1\n",
}


@pytest.fixture
def folder(tmp_path) -> Path:
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in FILES.items():
        (input_dir / name).write_bytes(content)
    return input_dir


def create_files_df(spark, contents: dict[str, bytes]):
    return create_df(
        spark,
        [(name, LOG_START, content) for name, content in contents.items()],
        schemas.FILES_SCHEMA,
    )


def collect_values_by_key(feeder: Feeder) -> dict[str, list[str]]:
    messages = collect_sorted_rows(
        feeder.published(), "msg_key", "msg_offset", "msg_value"
    )
    return {
        key: [row[2] for row in rows]
        for key, rows in itertools.groupby(messages, lambda row: row[0])
    }


def test_preserves_order_per_station_and_isolates_errors_per_file(spark, home, folder):
    feeder = Feeder(spark, home)
    metrics = feeder.send(read_folder(spark, str(folder)))
    assert collect_values_by_key(feeder) == {
        "": [""],
        "A": ["A,2", "A,3", "A,4"],
        "B": ["B,1"],
        "C": ["C,1"],
        "D": ["D,1"],
        "\ufeffA": ["\ufeffA,1"],
    }
    stopped_files = collect_sorted_rows(
        feeder.stopped_files.read(), "file_name", "stop_line"
    )
    assert stopped_files == [("commas.csv", 2), ("latin.csv", 2)]
    assert metrics.records == 8 and metrics.elapsed_seconds > 0


def test_constant_key_preserves_global_order_and_stops_file_only_on_invalid_utf8(
    spark, home, folder
):
    feeder = Feeder(spark, home, FeederSettings(topic="bulk", key="all"))
    feeder.send(read_folder(spark, str(folder)))
    assert collect_values_by_key(feeder) == {
        "all": ["\ufeffA,1", "A,2", "A,3", "", "B,1", "A,4", "C,1", ",,", "C,2", "D,1"]
    }


def test_key_field_is_configurable(spark):
    settings = FeederSettings(key_field=1)
    splits_df = feed.split_files(
        create_files_df(spark, {"f": b"1,A\n2,,x\n3,,\n4,B\n", "g": b"5,C\n"}), settings
    )
    messages = collect_sorted_rows(
        feed.to_messages(splits_df, settings), "msg_value", "msg_key"
    )
    assert messages == [("1,A", "A"), ("2,,x", ""), ("5,C", "C")]
    assert collect_sorted_rows(splits_df, "file_name", "stop_line") == [
        ("f", 3),
        ("g", None),
    ]


def get_expected_lines(content: bytes) -> list[str]:
    lines = (raw_line.decode(errors="replace") for raw_line in content.splitlines())
    return list(
        itertools.takewhile(lambda text: not re.search("\ufffd|^,+$", text), lines)
    )


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 1000])
def test_lines_are_independent_of_split_boundaries(spark, piece_bytes):
    tokens = ["é".encode(), b",", b"\r", b"\n", b"\xff"]
    contents = {
        str(n): b"".join(sequence)
        for n, sequence in enumerate(itertools.product(tokens, repeat=5))
    }
    with configured(spark, {feed.SPLIT_BYTES_SETTING: str(piece_bytes)}):
        messages_df = feed.to_messages(
            feed.split_files(create_files_df(spark, contents))
        )
    assert collect_sorted_rows(
        messages_df, "file_name", "line_no", "msg_value"
    ) == sorted(
        (name, line_no, text)
        for name, content in contents.items()
        for line_no, text in enumerate(get_expected_lines(content), 1)
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 5000])
def test_byte_range_reads_report_exact_line_numbers_and_offsets(
    spark, tmp_path, piece_bytes
):
    tokens = random.Random(1).choices(
        ["é".encode(), b"A,1", b"\r", b"\n", b"\r\n"], k=600
    )
    content = b"".join([*tokens, b"x" * 3000, b"\nlast\n\xff\nafter the fault"])
    (tmp_path / "dump").write_bytes(content)
    splits_df = feed.split_files(
        read_folder(spark, str(tmp_path)), piece_bytes=piece_bytes
    )
    offsets = itertools.accumulate(
        map(len, content.splitlines(keepends=True)), initial=0
    )
    expected = list(zip(itertools.count(1), offsets, get_expected_lines(content)))
    assert (
        collect_sorted_rows(
            feed.to_messages(splits_df), "line_no", "byte_offset", "msg_value"
        )
        == expected
    )
    assert splits_df.count() == len(content) // piece_bytes + 1


def test_byte_range_read_seeks_to_offset_beyond_2gb(tmp_path):
    sparse_path = tmp_path / "sparse"
    with sparse_path.open("wb") as file:
        file.seek(5 * 2**30)
        file.write(b"cut\r\nA,1\nB,2")
    range_request = {
        "uri": [sparse_path.as_uri()],
        "byte_count": [5 * 2**30 + 12],
        "piece_no": [5 * 2**10],
    }
    ((split,),) = (
        batch.to_pylist()
        for batch in read_pieces(2**20, [pa.record_batch(range_request)])
    )
    assert (split["piece"], split["line_starts"]) == (
        b"A,1\nB,2",
        [5 * 2**30 + 5, 5 * 2**30 + 9],
    )


def test_large_file_with_oversized_line_is_distributed_across_tasks(spark):
    content = b"A,1\n" * 50_000 + b"x" * 200_000 + b"\r\nB,1"
    with configured(spark, {feed.SPLIT_BYTES_SETTING: "4000"}):
        splits_df = feed.split_files(create_files_df(spark, {"dump": content}))
    lines_per_task_df = (
        splits_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .sum("line_count")
    )
    assert max(line_count for _, line_count in lines_per_task_df.collect()) < 50_000 / 3
    last_lines_df = (
        feed.to_messages(splits_df)
        .filter("line_no >= 50000")
        .withColumn("size", F.length("msg_value"))
    )
    assert collect_sorted_rows(last_lines_df, "line_no", "size") == [
        (50_000, 3),
        (50_001, 200_000),
        (50_002, 3),
    ]
