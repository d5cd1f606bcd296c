"""WARC web archive I/O: a writer that deduplicates payloads and a reader that recovers from corruption.

Tasks open the archives through Arrow's file systems, so a folder may be a shared mount, HDFS, S3 or GCS.
"""

import io
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.llm import warc_format
from stationwatch.llm.batches import map_rows
from stationwatch.llm.tables import join_lookup
from stationwatch.llm.words import null_to_empty
from stationwatch.sources.filesystem import HadoopPath

RESPONSE = "response"
REVISIT = "revisit"
GAP = "gap"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_BUFFER_BYTES = 1 << 20
_CONTENTS_SCHEMA = """archive string, start long, end long, record_type string, record_id string, page_id long,
               url string, refers_to_record string, payload binary, damage string"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `pages` and return a manifest: archive, records, bytes.

    The payload is the untruncated html in UTF-8, or empty for null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest page_id gets the response record and the others get
    revisit records referring to it. Each record is a gzip member at `level`, or uncompressed for None.

    Duplicate rows each get a record, a row with a null page_id is always a response, and a missing URL is
    written as about:blank. Each non-empty partition is written atomically as one archive; a retried task
    overwrites its own output. The folder must not contain archives from an earlier call.
    """
    if HadoopPath(pages.sparkSession, folder).names("part-"):
        raise FileExistsError(f"{folder} already holds archives")
    file_system, path = _open_file_system(folder)
    file_system.create_dir(path)

    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    pages_with_original = join_lookup(
        pages, _find_revisits(pages, min_revisit_bytes), ["page_id", "digest"]
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages_with_original.select("page_id", "url", "payload", "digest", "original")
    manifest = map_rows(
        rows,
        partial(_write, folder, date, level),
        "archive string, records long, bytes long",
    )
    return scratch.materialize(manifest)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per record or corrupt byte range.

    Every row has archive and the byte offsets start and end. Records also have record_type, record_id,
    page_id, url, refers_to_record and payload. Bytes that fail framing, length, CRC or digest validation
    are quarantined as a row with record_type ``gap`` and the reason in `damage`, and reading resumes at
    the next valid record. Empty files and an empty folder produce no rows.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return map_rows(archives.select("path"), _read, _CONTENTS_SCHEMA)


def get_quarantined_ranges(contents: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges in the output of `read_archives`: archive, start, end, damage."""
    return contents.filter(F.col("record_type") == GAP).select(
        "archive", "start", "end", "damage"
    )


def resolve_captures(contents: DataFrame) -> DataFrame:
    """Return responses and resolved revisits: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and SHA-256 are computed from the bytes read. A revisit inherits both from its original response,
    whose page_id is in `refers_to`; all three are null if that response is missing.
    """
    records = contents.filter(F.col("record_type").isin(RESPONSE, REVISIT)).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    records = scratch.materialize(records)
    responses = records.filter(F.col("record_type") == RESPONSE)
    revisits = records.filter(F.col("record_type") == REVISIT)
    revisits = revisits.selectExpr(
        "page_id", "record_type", "refers_to_record AS record_id"
    )

    originals = responses.selectExpr(
        "record_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    originals = originals.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    resolved_revisits = join_lookup(
        revisits, originals.dropDuplicates(["record_id"]), ["record_id"]
    )
    captures = resolved_revisits.unionByName(responses, allowMissingColumns=True)
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate an earlier payload: page_id, digest, original. Payloads are not shuffled."""
    digests = scratch.materialize(
        pages.filter(F.length("payload") >= min_bytes).select("page_id", "digest")
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = join_lookup(
        digests, groups.filter("copies > 1").drop("copies"), ["digest"], "inner"
    )
    return duplicates.filter("page_id > original").distinct()


def _write(
    folder: str, date: str, level: int | None, pages: Iterator[tuple]
) -> Iterator[tuple]:
    first_page = next(pages, None)
    if first_page is None:
        return
    file_system, path = _open_file_system(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc{'' if level is None else '.gz'}"
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    record_count = bytes_written = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for page_id, url, payload, digest, original_page_id in itertools.chain(
            [first_page], pages
        ):
            is_revisit = original_page_id is not None
            fields = {
                "WARC-Type": REVISIT if is_revisit else RESPONSE,
                "WARC-Record-ID": _make_record_id(date, page_id, digest),
                "WARC-Date": date,
                "WARC-Target-URI": url or _PLACEHOLDER_URL,
                "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
                "WARC-Refers-To": (
                    _make_record_id(date, original_page_id, digest)
                    if is_revisit
                    else None
                ),
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
            bytes_written += archive.write(
                warc_format.encode_record(fields, block, level)
            )
            record_count += 1
    file_system.move(temp_path, f"{path}/{file_name}")
    yield f"{folder}/{file_name}", record_count, bytes_written


def _read(archives: Iterator[tuple]) -> Iterator[tuple]:
    for (uri,) in archives:
        file_system, path = _open_file_system(uri)
        with file_system.open_input_file(path) as raw_file, io.BufferedReader(
            raw_file, _BUFFER_BYTES
        ) as archive:
            for entry in warc_format.scan_archive(archive, raw_file.size()):
                if isinstance(entry, warc_format.CorruptRange):
                    yield uri, entry.start, entry.end, GAP, None, None, None, None, None, entry.reason
                    continue
                get_field = entry.fields.get
                identity = (
                    get_field("warc-type"),
                    get_field("warc-record-id"),
                    _parse_page_id(get_field("page-id", "")),
                )
                links = get_field("warc-target-uri"), get_field("warc-refers-to")
                yield uri, entry.start, entry.end, *identity, *links, entry.payload, None


def _make_record_id(date: str, page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _parse_page_id(text: str) -> int | None:
    page_id = int(text) if re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return page_id if page_id is not None and -(2**63) <= page_id < 2**63 else None


def _open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark path or URI to an Arrow file system and a path within it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
