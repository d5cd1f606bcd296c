"""Sliding windows over any keyed series with an integer time column, such as a slot or an hour."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationwatch.functions.clock import floor_div
from stationwatch.operators.skew import SALT, HotKeys

_BLOCK = "_block"
_MIN_BLOCK_LENGTH = 512
# Blocks are this many times longer than their overlap, so few rows are replicated.
_BLOCK_TO_OVERLAP_RATIO = 32


@dataclass(frozen=True)
class TimeBlocks:
    """Partitioning for bounded window frames that avoids putting a key's full history in one partition.

    Time is split into blocks, and rows near a boundary are replicated into the adjacent block as context.
    Call `overlap`, compute over `window`, then drop the replicated rows with `trim`.
    """

    key: str
    time: str
    look_back: int = 0
    look_ahead: int = 0

    @property
    def length(self) -> int:
        return max(
            _MIN_BLOCK_LENGTH,
            _BLOCK_TO_OVERLAP_RATIO * (self.look_back + self.look_ahead),
        )

    def overlap(self, df: DataFrame) -> DataFrame:
        first_block = floor_div(f"{self.time} - {self.look_ahead}", self.length)
        last_block = floor_div(f"{self.time} + {self.look_back}", self.length)
        return df.withColumn(_BLOCK, F.explode(F.sequence(first_block, last_block)))

    def window(self, *extra_partition_cols: str) -> WindowSpec:
        return Window.partitionBy(self.key, _BLOCK, *extra_partition_cols).orderBy(
            self.time
        )

    def trim(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(_BLOCK) == floor_div(self.time, self.length)).drop(
            _BLOCK
        )


def compute_slot_totals(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute value_sum and value_count per key and slot, as partial aggregates for any window."""
    return (
        df.groupBy(*key_cols, "slot")
        .agg(
            F.sum(value_col).alias("value_sum"), F.count(value_col).alias("value_count")
        )
        .filter("value_count > 0")
    )


def compute_moving_averages(
    totals: DataFrame, key_col: str, window_slots: int
) -> DataFrame:
    """Compute the average and window_count of every non-empty sliding window from slot totals.

    A window is identified by its last slot. Each is summed independently, so a NaN or a very large
    value only affects the windows that contain it.
    """
    exploded = totals.withColumn(
        "slot", F.expr(f"explode(sequence(slot, slot + {window_slots - 1}))")
    )
    return exploded.groupBy(key_col, "slot").agg(
        F.expr("try_divide(sum(value_sum), sum(value_count)) AS average"),
        F.expr("sum(value_count) AS window_count"),
    )


def with_moving_averages(
    df: DataFrame,
    key_col: str,
    value_col: str,
    slots_by_suffix: Mapping[str, int],
    prior_totals: DataFrame | None = None,
    max_rows: float = math.inf,
) -> DataFrame:
    """Add per-key moving averages over the trailing windows that end at each row's slot.

    `df` needs a slot column; rows with a null value are dropped. Every entry of `slots_by_suffix`
    adds average<suffix> and window_count<suffix>, all in one shuffle. `prior_totals` is the output of
    `compute_slot_totals` for previously processed rows, which are included in the averages.

    Hot keys are salted. Their rows don't contribute directly; instead the key's slot totals are replicated
    to every salt bucket. `max_rows` is an upper bound on the row count that may let hot key detection be skipped.
    """
    blocks = TimeBlocks(key_col, "slot", look_back=max(slots_by_suffix.values()) - 1)
    overlapped = blocks.overlap(df)
    hot_keys = HotKeys.find(overlapped, [key_col, _BLOCK], max_rows)

    salted = (
        hot_keys.deal(overlapped)
        .withColumn("value_sum", F.when(~hot_keys.matches(), F.col(value_col)))
        .withColumn("value_count", F.expr("bigint(value_sum IS NOT NULL)"))
    )
    to_replicate = (
        [
            compute_slot_totals(
                overlapped.filter(hot_keys.matches()), [key_col, _BLOCK], value_col
            )
        ]
        if hot_keys
        else []
    )
    if prior_totals is not None:
        to_replicate.append(blocks.overlap(prior_totals))
    for totals in to_replicate:
        salted = salted.unionByName(hot_keys.copy(totals), allowMissingColumns=True)

    columns = {}
    for suffix, window_slots in slots_by_suffix.items():
        window = blocks.window(SALT).rangeBetween(1 - window_slots, 0)
        count = F.sum("value_count").over(window)
        columns[f"window_count{suffix}"] = count
        columns[f"average{suffix}"] = F.try_divide(
            F.sum("value_sum").over(window), count
        )
    averaged = blocks.trim(hot_keys.gather(salted).withColumns(columns)).filter(
        F.col(value_col).isNotNull()
    )
    return averaged.drop(SALT, "value_sum", "value_count")
