"""Tests for WARC round trips and recovery from corrupt archives. All corruption is synthetic."""

import gzip
import hashlib
import io
import itertools
import random
from pathlib import Path

import pytest

from stationwatch.llm import warc
from stationwatch.llm.warc import RESPONSE, REVISIT
from stationwatch.llm.warc_format import (
    CorruptRange,
    Record,
    encode_record,
    scan_archive,
)
from tests.llm.corpus import PAGES_SCHEMA, generate_text, table
from tests.support import collect_sorted_rows

BLOCKS = [b"first", b"quotes WARC/1.1\r\n\r\n and \x1f\x8b\x08", b"", b"last"]


def records(compression_level: int | None) -> list[bytes]:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return [encode_record(headers, block, compression_level) for block in BLOCKS]


def recover_records(archive: bytes) -> list[Record | CorruptRange]:
    entries = list(scan_archive(io.BytesIO(archive), len(archive)))
    spans = sorted({(entry.start, entry.end) for entry in entries})
    assert [start for start, _ in spans] + [len(archive)] == [0] + [
        end for _, end in spans
    ]
    return entries


def get_record_blocks(entries: list[Record | CorruptRange]) -> list[bytes]:
    return [entry.block for entry in entries if isinstance(entry, Record)]


@pytest.mark.parametrize("level", [None, 1])
def test_corrupt_record_does_not_affect_other_records(level):
    before, target, *after = records(level)
    for offset in range(len(target)):
        flipped = (
            target[:offset] + bytes([target[offset] ^ 0x55]) + target[offset + 1 :]
        )
        for corrupted in (flipped, target[:offset], target[offset + 1 :]):
            recovered_blocks = get_record_blocks(
                recover_records(b"".join([before, corrupted, *after]))
            )
            assert recovered_blocks in (BLOCKS, [BLOCKS[0], *BLOCKS[2:]]), offset


def test_corrupt_ranges_report_byte_offsets_and_reason():
    plain = records(None)
    compressed = records(6)
    noise = random.Random(5).randbytes(50_000)
    chunks = [
        noise,
        compressed[0],
        plain[3].replace(b"last", b"lost"),
        plain[0],
        compressed[1][:-3],
    ]
    end_offsets = list(itertools.accumulate(map(len, chunks)))
    assert [
        entry
        for entry in recover_records(b"".join(chunks))
        if isinstance(entry, CorruptRange)
    ] == [
        CorruptRange(0, end_offsets[0], "no record starts here"),
        CorruptRange(end_offsets[1], end_offsets[2], "wrong block digest"),
        CorruptRange(end_offsets[3], end_offsets[4], "gzip member cut short"),
    ]


def test_reads_single_gzip_member_and_empty_archives():
    assert (
        get_record_blocks(recover_records(gzip.compress(b"".join(records(None)))))
        == BLOCKS
    )
    assert recover_records(b"") == []


def test_edge_case_pages_round_trip(spark, tmp_path, any_size):
    long_html = "é\r\n\r\n" * 300_000
    boundary_html = "é" * 50
    rows = [
        (9, "a://b\r\nX: y", long_html),
        (2, None, long_html),
        (None, "u", long_html),
        (3, "u", None),
    ]
    rows += [
        (4, "u", ""),
        (5, "u", boundary_html[1:]),
        (6, "u", boundary_html[1:]),
        (7, "u", boundary_html),
        (7, "u", boundary_html),
    ]
    rows += [(n, "u", boundary_html) for n in range(10, 20)]
    archive_dir = f"file://{tmp_path}/odd name%"
    manifest_df = warc.write_archives(table(spark, rows, PAGES_SCHEMA), archive_dir)
    contents_df = warc.read_archives(spark, archive_dir)

    refers_to = {9: 2} | dict.fromkeys(range(10, 20), 7)
    payloads = [(n, (html or "").encode()) for n, _, html in rows]
    expected = [
        (
            n,
            len(body),
            hashlib.sha256(body).hexdigest(),
            REVISIT if n in refers_to else RESPONSE,
            refers_to.get(n),
        )
        for n, body in sorted(payloads, key=lambda page: page[0] or 0)
    ]
    captures_df = warc.resolve_captures(contents_df)
    assert collect_sorted_rows(captures_df, *captures_df.columns) == expected
    assert sum(
        count for (count,) in collect_sorted_rows(manifest_df, "records")
    ) == len(rows)
    assert collect_sorted_rows(contents_df.filter("page_id = 9"), "url", "payload") == [
        ("a://b%0D%0AX: y", b"")
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, rows, PAGES_SCHEMA), archive_dir)


def test_quarantines_corrupt_bytes_and_reads_remaining_records(spark, tmp_path):
    rng = random.Random(6)
    pages_df = table(
        spark, [(n, "a://b", generate_text(rng, 200)) for n in range(20)], PAGES_SCHEMA
    ).coalesce(1)
    ((archive_path,),) = collect_sorted_rows(
        warc.write_archives(pages_df, str(tmp_path)), "archive"
    )
    ((start, end),) = collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)).filter("page_id = 7"), "start", "end"
    )
    original_bytes = Path(archive_path).read_bytes()
    assert gzip.decompress(original_bytes).count(b"WARC-Type: response") == 20
    Path(archive_path).write_bytes(
        original_bytes[: start + 40] + bytes(20) + original_bytes[start + 60 :]
    )

    contents_df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(
        warc.get_quarantined_ranges(contents_df), "start", "end"
    ) == [(start, end)]
    assert collect_sorted_rows(warc.resolve_captures(contents_df), "page_id") == [
        (n,) for n in range(20) if n != 7
    ]
