"""Read files in byte ranges aligned to line boundaries (LF, CRLF or CR)."""

import re
import sys
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_SEARCH_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20


def read_pieces(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the file chunk for each (uri, byte_count, piece_no) row and append `piece` and `line_starts`.

    Chunk n ends with the first line terminator at or after byte ``(n + 1) * piece_bytes``, and the next
    chunk starts there. Nothing beyond byte_count is read, even if the file has grown.
    """
    fs_cache: dict[str, tuple[fs.FileSystem, str]] = {}
    for batch in batches:
        chunks, line_starts, buffered_bytes = [], [], 0
        chunk_specs = zip(
            *(batch[column].to_pylist() for column in ("uri", "byte_count", "piece_no"))
        )
        for rows_read, (uri, file_size, chunk_index) in enumerate(chunk_specs, 1):
            folder, _, file_name = uri.rpartition("/")
            if folder not in fs_cache:
                fs_cache[folder] = fs.FileSystem.from_uri(folder)
            file_system, path = fs_cache[folder]
            with file_system.open_input_file(f"{path}/{unquote(file_name)}") as file:
                start = (
                    _find_next_line_start(file, chunk_index * piece_bytes, file_size)
                    if chunk_index
                    else 0
                )
                stop = _find_next_line_start(
                    file, (chunk_index + 1) * piece_bytes, file_size
                )
                chunks.append(file.read_at(stop - start, start))
            line_starts.append(start + _find_line_starts(chunks[-1]))
            buffered_bytes += stop - start
            if buffered_bytes >= _BATCH_BYTES or rows_read == batch.num_rows:
                output_batch = batch.slice(rows_read - len(chunks), len(chunks))
                output_batch = output_batch.append_column(
                    "piece", pa.array(chunks, pa.binary())
                )
                yield output_batch.append_column(
                    "line_starts", pa.array(line_starts, pa.list_(pa.int64()))
                )
                chunks, line_starts, buffered_bytes = [], [], 0


def _find_next_line_start(file: pa.NativeFile, offset: int, file_size: int) -> int:
    for start in range(offset, file_size, _SEARCH_BYTES):
        if match := _LINE_END.search(
            file.read_at(min(_SEARCH_BYTES + 1, file_size - start), start)
        ):
            return start + match.end()
    return file_size


def _find_line_starts(chunk: bytes) -> np.ndarray:
    data = np.frombuffer(chunk, np.uint8)
    is_lf = data == ord("\n")
    is_cr = data == ord("\r")
    is_cr[:-1] &= ~is_lf[1:]
    return np.append(0, np.flatnonzero(is_lf | is_cr) + 1)
