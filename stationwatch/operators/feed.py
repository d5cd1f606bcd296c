"""Conversion of station files to keyed messages.

Lines end with LF, CRLF or CR. A line is invalid if it is not valid UTF-8 or no key can be extracted from
it. An invalid line stops processing of its own file only. Malformed lines are still sent, since
validating them is the analyzer's responsibility.

The input is either rows with file content or a directory listing. Small files are split into lines by the
task that reads them. Large files are split at line boundaries into chunks of a few megabytes, which are
distributed across tasks. With a directory listing, each task reads only its chunk's byte range, so there
is no limit on file size.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.functions.lines import field_text, is_well_formed
from stationwatch.functions.tuning import with_pushdown_barrier
from stationwatch.session import get_shuffle_partition_count
from stationwatch.settings import FeederSettings
from stationwatch.sources.ranges import read_pieces

SPLIT_BYTES_SETTING = "spark.stationwatch.pieceBytes"
# Lineage headers of a published line. byte_offset is only set for lines read from a directory.
ORIGIN_HEADERS = (
    "file_name STRING",
    "modified_at TIMESTAMP",
    "line_no BIGINT",
    "byte_offset BIGINT",
)

_DEFAULT_SPLIT_BYTES = 2 * 2**20
# Search this many bytes for a line ending before falling back to the rest of the file.
_TYPICAL_LINE_BYTES = 2**16

_FILE_COLUMNS = ("file_name", "modified_at", "byte_count")
_CHUNK_KEY = [*_FILE_COLUMNS, "piece_no"]
_NULL_LINE_STARTS = "CAST(NULL AS ARRAY<BIGINT>) AS line_starts"
_IS_HIDDEN = "startswith(file_name, '.')"
_LINE_END = r"'\r\n|\r|\n'"
# Splitting as UTF-8 would replace invalid bytes, so chunks that contain any are split as ISO-8859-1.
_SPLIT_CHUNK_SQL = f"""
    IF(is_valid_utf8(string(piece)),
       split(string(piece), {_LINE_END}),
       transform(split(decode(piece, 'ISO-8859-1'), {_LINE_END}),
                 line -> string(encode(line, 'ISO-8859-1'))))"""


def split_files(
    files: DataFrame,
    settings: FeederSettings = FeederSettings(),
    piece_bytes: int | None = None,
) -> DataFrame:
    """Split files into one row per chunk, with its line_count, lines_before and sent_lines.

    The chunk containing a file's first invalid line has that line's number as stop_line.
    """
    spark = files.sparkSession
    piece_bytes = piece_bytes or int(
        spark.conf.get(SPLIT_BYTES_SETTING, str(_DEFAULT_SPLIT_BYTES))
    )
    if "byte_count" not in files.columns:
        files = files.withColumn("byte_count", F.length("content").cast("bigint"))
    is_large = F.col("byte_count") > piece_bytes

    small_file_chunks = _to_single_chunks(files.filter(~is_large), piece_bytes)
    chunks = _split_lines(small_file_chunks, settings).selectExpr(
        "*", "0L AS lines_before", "0L AS faults_before"
    )
    if not files.filter(is_large).isEmpty():
        large_file_chunks = _split_lines(
            _split_into_chunks(files.filter(is_large), piece_bytes), settings
        )
        chunks = chunks.unionByName(
            large_file_chunks.join(
                _compute_chunk_offsets(large_file_chunks), _CHUNK_KEY
            )
        )

    is_sent = f"faults_before = 0 AND NOT {_IS_HIDDEN}"
    return chunks.selectExpr(
        *_CHUNK_KEY,
        "line_count",
        "lines_before",
        "line_starts",
        f"IF({is_sent} AND sound_count < line_count, lines_before + sound_count + 1, NULL) AS stop_line",
        f"slice(lines, 1, IF({is_sent}, sound_count, 0)) AS sent_lines",
    )


def to_messages(
    chunks: DataFrame, settings: FeederSettings = FeederSettings()
) -> DataFrame:
    """Explode each chunk's sent_lines into messages with msg_key, msg_value and `ORIGIN_HEADERS`."""
    lines = chunks.selectExpr(
        "*", "posexplode_outer(sent_lines) AS (line_index, msg_value)"
    )
    return lines.filter("line_index IS NOT NULL").select(
        _message_key(settings).alias("msg_key"),
        "msg_value",
        "file_name",
        "modified_at",
        F.expr("lines_before + line_index + 1 AS line_no"),
        F.expr("get(line_starts, line_index) AS byte_offset"),
    )


def build_file_report(
    files: DataFrame, settings: FeederSettings = FeederSettings()
) -> DataFrame:
    """Report each file's ingestion status and how many of its sent lines are malformed.

    status is hidden, empty, stopped or complete. stop_line is the first invalid line of a stopped file.
    """
    is_malformed = F.col("line").isNotNull() & ~is_well_formed("line")
    status = f"""
        CASE WHEN {_IS_HIDDEN} THEN 'hidden'
             WHEN byte_count = 0 THEN 'empty'
             WHEN stop_line IS NOT NULL THEN 'stopped'
             ELSE 'complete' END AS status"""
    return (
        split_files(files, settings)
        .withColumn("line", F.explode_outer("sent_lines"))
        .groupBy(*_CHUNK_KEY, "line_count", "stop_line")
        .agg(
            F.count("line").alias("sent_count"),
            F.count_if(is_malformed).alias("malformed_count"),
        )
        .groupBy(*_FILE_COLUMNS)
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("min(stop_line) AS stop_line"),
            F.expr("sum(sent_count) AS sent_count"),
            F.expr("sum(malformed_count) AS malformed_count"),
        )
        .selectExpr(
            "file_name",
            status,
            "byte_count",
            "line_count",
            "stop_line",
            "sent_count",
            "malformed_count",
        )
    )


def summarize_messages_by_key(messages: DataFrame) -> DataFrame:
    """Return the message count, file count and latest message for each key of a feeder topic."""
    by_file = messages.groupBy("msg_key", "modified_at", "file_name").agg(
        F.expr("count(*) AS message_count"),
        F.expr("max_by(msg_value, line_no) AS last_line"),
    )
    return by_file.groupBy("msg_key").agg(
        F.expr("sum(message_count) AS message_count"),
        F.expr("count(*) AS file_count"),
        F.expr("max(struct(modified_at, file_name)).file_name AS last_file"),
        F.expr("max_by(last_line, struct(modified_at, file_name)) AS last_line"),
    )


def _split_lines(chunks: DataFrame, settings: FeederSettings) -> DataFrame:
    """Split each chunk into lines, adding line_count and sound_count (lines before the first invalid one)."""
    is_invalid = "NOT is_valid_utf8(line)"
    if settings.key is None:
        is_invalid += f" OR {_is_field_missing('line', settings.key_field)}"
    return (
        chunks.select(
            *_CHUNK_KEY,
            "line_starts",
            with_pushdown_barrier(F.expr(_SPLIT_CHUNK_SQL)).alias("lines"),
        )
        .withColumn(
            "line_count", F.expr("size(lines) - int(element_at(lines, -1) = '')")
        )
        .withColumn(
            "fault",
            F.expr(
                f"int(array_position(transform(lines, line -> {is_invalid}), true))"
            ),
        )
        .withColumn("sound_count", F.expr("IF(fault > 0, fault - 1, line_count)"))
    )


def _to_single_chunks(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Convert each file of at most `chunk_bytes` bytes to a single chunk."""
    chunks = files.withColumn("piece_no", F.expr("0L"))
    if "uri" in files.columns:
        return _read_ranges(chunks, chunk_bytes)
    return chunks.selectExpr(*_CHUNK_KEY, "content AS piece", _NULL_LINE_STARTS)


def _split_into_chunks(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split files into line-aligned chunks of about `chunk_bytes`. Very long lines produce empty chunks."""
    partition_count = get_shuffle_partition_count(files.sparkSession)
    chunks = files.withColumn(
        "piece_no", F.expr(f"explode(sequence(0, byte_count div {chunk_bytes}))")
    )
    if "uri" in files.columns:
        return _read_ranges(
            chunks.repartition(partition_count, *_CHUNK_KEY), chunk_bytes
        )
    return (
        chunks.withColumn(
            "start",
            F.expr(
                f"IF(piece_no = 0, 0, {_next_line_start(f'piece_no * {chunk_bytes}')})"
            ),
        )
        .withColumn(
            "stop",
            F.expr(
                _next_line_start(f"least((piece_no + 1) * {chunk_bytes}, byte_count)")
            ),
        )
        .selectExpr(
            *_CHUNK_KEY,
            "substring(content, int(start + 1), int(stop - start)) piece",
            _NULL_LINE_STARTS,
        )
        .repartition(partition_count, *_CHUNK_KEY)
    )


def _read_ranges(chunks: DataFrame, chunk_bytes: int) -> DataFrame:
    read_requests = chunks.select(*_CHUNK_KEY, "uri")
    schema = read_requests.selectExpr(
        "*", "binary(NULL) AS piece", _NULL_LINE_STARTS
    ).schema
    return read_requests.mapInArrow(partial(read_pieces, chunk_bytes), schema)


def _next_line_start(offset: str) -> str:
    """Build SQL for the byte offset of the first line start after `offset`, or the end of the file."""

    def bytes_to_line_end(max_bytes: int | str) -> str:
        text = f"decode(substring(content, int({offset} + 1), int({max_bytes})), 'ISO-8859-1')"
        return rf"nullif(regexp_instr({text}, '\n|\r(?=[^\n])'), 0)"

    bounded_search = bytes_to_line_end(_TYPICAL_LINE_BYTES)
    full_search = bytes_to_line_end("byte_count")
    return (
        f"coalesce({offset} + {bounded_search}, {offset} + {full_search}, byte_count)"
    )


def _compute_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute lines_before and faults_before per chunk. Omits line content, as one task handles a whole file."""
    preceding_window = (
        Window.partitionBy(*_FILE_COLUMNS)
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunks.select(
        *_CHUNK_KEY,
        F.coalesce(F.sum("line_count").over(preceding_window), F.lit(0)).alias(
            "lines_before"
        ),
        F.expr("count_if(sound_count < line_count)")
        .over(preceding_window)
        .alias("faults_before"),
    )


def _message_key(settings: FeederSettings) -> Column:
    if settings.key is not None:
        return F.lit(settings.key)
    return field_text("msg_value", settings.key_field)


def _is_field_missing(line: str, position: int) -> str:
    """Build a missing-field predicate. Trailing empty fields are ignored, but an empty line is one empty field."""
    trimmed = f"trim(TRAILING ',' FROM {line})"
    if position == 0:
        return f"(startswith({line}, ',') AND {trimmed} = '')"
    return f"size(split({trimmed}, ',')) <= {position}"
