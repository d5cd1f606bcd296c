"""Test helpers for building input data, running DuckDB queries and comparing tables."""

import io
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationwatch import schemas
from stationwatch.settings import MAIN_TOPIC

LOG_START = datetime(2024, 5, 6, 9, tzinfo=UTC)
MARCH = datetime(2008, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    types = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in schemas.parse_column_types(schema).items()
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def line(
    wsid: str = "A",
    hour_no: int = 0,
    temperature: object = 5.0,
    pressure: object = 1010.0,
) -> str:
    """Build a well-formed CSV line for a reading `hour_no` hours after the start of March 2008."""
    timestamp = MARCH + timedelta(hours=hour_no)
    return f"{wsid},{timestamp:%Y,%m,%d,%H},{temperature},-3.9,{pressure},270,4.6,2,0.0,0.0"


def make_message(
    offset: int,
    arrival_seconds: float,
    key: str | None,
    value: str | None,
    partition: int = 0,
    topic: str = MAIN_TOPIC,
) -> tuple:
    """Build a message log row that arrives `arrival_seconds` seconds after `LOG_START`."""
    return (
        offset,
        topic,
        partition,
        LOG_START + timedelta(seconds=arrival_seconds),
        key,
        value,
    )


def make_reading(
    wsid: str, hour_no: int, temperature: float | None, **overrides: object
) -> tuple:
    """Build a stored reading `hour_no` hours after the start of March 2008, with optional column overrides."""
    timestamp = MARCH + timedelta(hours=hour_no)
    values = (
        wsid,
        f"{timestamp:%Y-%m-%d}",
        timestamp.year,
        timestamp.month,
        timestamp.day,
        timestamp.hour,
        temperature,
    )
    values += (-3.9, 1010.0, 270, 4.6, 2, "0.0", 0.0, 0.0)
    return tuple(
        (
            dict(zip(schemas.parse_column_types(schemas.READINGS_SCHEMA), values))
            | overrides
        ).values()
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table with timezone-naive UTC timestamps to match the SQL results."""
    table = df.toArrow()
    normalized_fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(normalized_fields))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: got {actual_row}, expected {expected_row}"
            )


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
