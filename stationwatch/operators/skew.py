"""Hot key detection and salting to spread skewed keys across tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch.session import (
    needs_more_partitions,
    shuffled,
    get_shuffle_partition_count,
    task_rows,
)

HOT_KEY_ROWS_SETTING = "spark.stationwatch.hotKeyRows"
SALT = "_lane"

_DEFAULT_HOT_KEY_ROWS = 50_000
# Expected number of sampled rows for a key at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 200
# Salt buckets are hashed to tasks, so keep them small enough for one task to handle several.
_SALT_BUCKETS_PER_TASK = 4


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is not worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Keys that exceed one task's share of the rows, with the number of salt buckets (lanes) for each.

    There are fewer hot keys than tasks. They affect only data distribution, never results, so
    estimated counts and key hashes are sufficient. `size` is the estimated total row count across
    all keys, or 0 for small inputs.
    """

    key: Sequence[str]
    lanes_by_hash: dict[int, int]
    size: float = 0

    @classmethod
    def find(
        cls, df: DataFrame, key: Sequence[str], at_most: float = math.inf
    ) -> "HotKeys":
        """Detect hot keys by sampling, unless the row count upper bound `at_most` rules them out.

        At most one row per task is collected to the driver.
        """
        spark = df.sparkSession
        num_tasks = get_shuffle_partition_count(spark)
        threshold = get_hot_key_threshold(spark)
        if at_most <= threshold:
            return cls(key, {})
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        sampled_keys = df.select(F.xxhash64(*key).alias("key_hash")).sample(
            fraction, seed=1
        )
        candidates = (
            sampled_keys.rollup("key_hash")
            .count()
            .filter(f"count > {threshold * fraction}")
        )
        counts = dict(candidates.orderBy(F.desc("count")).take(num_tasks + 1))
        estimated_rows = max(counts.values(), default=0) / fraction
        if (
            len(counts) > num_tasks
            and get_shuffle_partition_count(spark, estimated_rows) > num_tasks
        ):
            counts = dict(
                candidates.orderBy(F.desc("count")).take(
                    get_shuffle_partition_count(spark, estimated_rows) + 1
                )
            )
        samples_per_task = min(
            counts.pop(None, 0) / num_tasks, task_rows(spark) * fraction
        )
        bucket_counts = {
            key_hash: math.ceil(_SALT_BUCKETS_PER_TASK * count / samples_per_task)
            for key_hash, count in counts.items()
            if count > samples_per_task
        }
        return cls(key, bucket_counts, estimated_rows)

    def __bool__(self) -> bool:
        return bool(self.lanes_by_hash)

    @property
    def total_lanes(self) -> int:
        return sum(self.lanes_by_hash.values())

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.key).isin(*self.lanes_by_hash) if self else F.lit(False)

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets. The salt is deterministic across task retries."""
        if not self:
            return df.withColumn(SALT, F.lit(0))
        salt = F.hash(F.spark_partition_id(), *df.columns)
        return df.withColumn(SALT, F.pmod(salt, self._lane_count()))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._lane_count() - 1))
        )

    def gather(self, salted_df: DataFrame) -> DataFrame:
        """Repartition by key, and salt if there are hot keys, when the input needs extra shuffle partitions."""
        if not needs_more_partitions(salted_df.sparkSession, self.size):
            return salted_df
        return shuffled(salted_df, [*self.key, SALT] if self else self.key, self.size)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted inner or left join to a lookup table of any size with one row per key."""
        if not self:
            return df.join(lookup, list(self.key), how)
        return self.deal(df).join(self.copy(lookup), [*self.key, SALT], how).drop(SALT)

    def shuffle_join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Perform an inner `join` to a table that grows with the input, adding partitions for large inputs."""
        if not self:
            return self.gather(df).join(lookup, list(self.key))
        return (
            self.gather(self.deal(df))
            .join(self.copy(lookup), [*self.key, SALT])
            .drop(SALT)
        )

    def _lane_count(self) -> Column:
        if not self:
            return F.lit(1)
        entries = ", ".join(
            f"{key_hash}L, {n}" for key_hash, n in self.lanes_by_hash.items()
        )
        return F.when(
            self.matches(), F.expr(f"map({entries})")[F.xxhash64(*self.key)]
        ).otherwise(1)


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, join_key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys in `df` and perform a salted join. This scans the key columns of `df` twice."""
    return HotKeys.find(df, join_key).join(df, lookup, how)
