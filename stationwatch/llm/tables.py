"""Intermediate tables in the shared scratch directory, and size-aware join helpers."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.operators.skew import salted_lookup_join
from stationwatch.sources.filesystem import HadoopPath

BROADCAST_ROWS_SETTING = "spark.stationwatch.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


class Workspace:
    """Context manager for tables too large to keep until the application ends. Deletes them on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = scratch.create_temp_dir(spark, purpose)
        self._numbers = itertools.count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        HadoopPath(self._spark, self._folder).remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Materialize a DataFrame and compute an aggregate metric in the same pass (0 for empty input)."""
        observation = Observation()
        table = self.table(df.observe(observation, metric.alias("measure")))
        return table, observation.get["measure"] or 0

    def counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize a DataFrame and return it with its row count."""
        return self.measured(df, F.count("*"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table with a few fixed-width columns."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if `row_count` is within the limit. Otherwise its joins shuffle."""
    return (
        F.broadcast(df) if row_count <= get_broadcast_row_limit(df.sparkSession) else df
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow lookup table with one row per key. Broadcast it if small, otherwise salt hot keys."""
    lookup, row_count = scratch.materialize_counted(lookup)
    if row_count <= get_broadcast_row_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_lookup_join(df, lookup, join_keys, how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose doc_id is null or appears in `excluded`, preserving all columns."""
    ids = broadcast_if_small(*scratch.materialize_counted(excluded.select("doc_id")))
    return docs.filter("doc_id IS NOT NULL").join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )
