"""Spark session creation and helpers for shuffle sizing, caching and concurrent actions."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.stationwatch.taskRows"
_DEFAULT_TASK_ROWS = 250_000
# Approximate size of a narrow row in compressed shuffle data.
_SHUFFLED_ROW_BYTES = 16

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lines compress well and parse slowly, so even a few megabytes benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording a call site for every column slows jobs that build plans for each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation enabled, every stream gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName(app_name).config(
        map=RECOMMENDED_CONF | dict(conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with the same settings plus `conf` overrides, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(conf)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task, independent of input size."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def get_shuffle_partition_count(spark: SparkSession, size: float = 0) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism.

    The count is increased if `size` rows would exceed `task_rows` per partition.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    min_partitions = (
        int(configured) if configured else spark.sparkContext.defaultParallelism
    )
    return (
        max(min_partitions, math.ceil(size / task_rows(spark)))
        if size
        else min_partitions
    )


def needs_more_partitions(spark: SparkSession, size: float) -> bool:
    """Return whether `size` rows need more shuffle partitions than the session default."""
    return get_shuffle_partition_count(spark, size) > get_shuffle_partition_count(spark)


def shuffled(rows: DataFrame, key_columns: Sequence[str], size: float) -> DataFrame:
    """Repartition by `key_columns`, with enough partitions for about `size` rows."""
    spark = rows.sparkSession
    if needs_more_partitions(spark, size):
        return rows.repartition(get_shuffle_partition_count(spark, size), *key_columns)
    return rows.repartition(*key_columns)


@contextmanager
def sized_shuffles(spark: SparkSession, size: float) -> Iterator[None]:
    """Size shuffle partitions for about `size` rows in the block's aggregations and joins.

    Unlike `shuffled`, this preserves partial aggregation before the shuffle, and AQE coalesces the
    resulting small partitions. Settings configured by the user are not overridden.
    """
    conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": get_shuffle_partition_count(
            spark, size
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_rows(spark)
        * _SHUFFLED_ROW_BYTES,
    }
    keys_to_set = (
        [key for key in conf if not spark.conf.get(key, None)]
        if needs_more_partitions(spark, size)
        else []
    )
    try:
        for key in keys_to_set:
            spark.conf.set(key, str(conf[key]))
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[None]:
    """Lazily persist a DataFrame for reuse by the actions in the block.

    Lineage is preserved, so partitions can be recomputed if an executor is lost.
    """
    if rows.is_cached:
        yield
        return
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Eagerly cache a DataFrame for the duration of the block and yield its row count."""
    with persisted(rows):
        yield rows.count()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    Exceptions propagate only after all actions have finished, so none is left running.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
