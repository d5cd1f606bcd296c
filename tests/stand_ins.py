"""Fake Spark data sources for the Kafka and Cassandra connectors, backed by local files."""

import pickle
import sys
import time
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafkaDataSource(DataSource):
    """Emulate the Kafka connector's schema and options, using `kafka.bootstrap.servers` as the storage path."""

    def schema(self) -> str:
        return (
            "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
            "headers ARRAY<STRUCT<key STRING, value BINARY>>"
        )

    def writer(self, schema, overwrite) -> DataSourceWriter:
        return _AppendWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self._records())

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        assert self.options["startingOffsets"] == "earliest"
        return _StreamReader(self._records(), int(self.options["maxOffsetsPerTrigger"]))

    def _records(self) -> list[tuple]:
        now = datetime.now(UTC)
        return [
            (
                _encode_or_none(row["key"]),
                _encode_or_none(row["value"]),
                topic,
                0,
                offset,
                now,
                row.get("headers"),
            )
            for topic in self.options["subscribe"].split(",")
            for offset, row in enumerate(
                _saved(Path(self.options["kafka.bootstrap.servers"], topic))
            )
        ]


class FakeCassandraDataSource(DataSource):
    """Emulate upserts by primary key. Options define table schemas and keys; `keyspace` is the storage path."""

    def schema(self) -> str:
        return self.options[f"{self.options['table']}.schema"]

    def writer(self, schema, overwrite) -> DataSourceWriter:
        return _AppendWriter(Path(self.options["keyspace"], self.options["table"]))

    def reader(self, schema) -> DataSourceReader:
        key_columns = self.options[f"{self.options['table']}.key"].split()
        rows = _saved(Path(self.options["keyspace"], self.options["table"]))
        latest_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
        return _BatchReader(
            [
                tuple(row[name] for name in schema.names)
                for row in latest_by_key.values()
            ]
        )


class _AppendWriter(DataSourceWriter):
    def __init__(self, folder: Path):
        self.folder = folder

    def write(self, iterator) -> WriterCommitMessage:
        self.folder.mkdir(parents=True, exist_ok=True)
        rows = [row.asDict(recursive=True) for row in iterator]
        (self.folder / str(time.time_ns())).write_bytes(pickle.dumps(rows))
        return WriterCommitMessage()


class _BatchReader(DataSourceReader):
    def __init__(self, rows: list[tuple]):
        self.rows = rows

    def read(self, partition):
        return iter(self.rows)


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, rows: list[tuple], batch_size: int):
        self.rows = rows
        self.batch_size = batch_size

    def initialOffset(self) -> dict:
        return {"next": 0}

    def read(self, start: dict):
        end = {"next": min(start["next"] + self.batch_size, len(self.rows))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict):
        return iter(self.rows[start["next"] : end["next"]])


def _saved(folder: Path) -> list[dict]:
    return [
        row
        for path in sorted(folder.glob("*"))
        for row in pickle.loads(path.read_bytes())
    ]


def _encode_or_none(text: str | None) -> bytes | None:
    return None if text is None else text.encode()
