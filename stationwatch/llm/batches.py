"""Helpers for streaming rows through Arrow tasks in size-bounded batches.

Python workers are reused across tasks and Arrow's memory pool would retain their peak allocation, so
unused memory is released explicitly.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_VALUE_BYTES = 8


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each batch is held both off-heap and in Python, and tasks process smaller slices anyway.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with at most `max_bytes` of `column`, plus one value."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        slice_ids = (np.cumsum(lengths) - lengths) // max_bytes
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
        pa.default_memory_pool().release_unused()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition's row tuples, using Arrow for input and output.

    Intended for workloads where each row is already a large unit of work, such as a page or document.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(func(_to_tuples(batches)), arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def _to_tuples(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) if isinstance(value, (bytes, str, list)) else _VALUE_BYTES
            for value in row
        )
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
    pa.default_memory_pool().release_unused()
