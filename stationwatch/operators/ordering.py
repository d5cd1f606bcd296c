"""Skew-tolerant ranking and running aggregates over ordered rows per key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.operators.skew import HotKeys
from stationwatch.session import needs_more_partitions, shuffled

RUN = "_run"
# Null-safe SQL templates for merging two partial aggregates.
_MERGE_TEMPLATES = {
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


def keep_max_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], keep_ties: bool = False
) -> DataFrame:
    """Keep the row with the greatest `order` values for each key. Nulls rank lowest."""
    return keep_top_n_per_key(
        df, key, [F.desc(column) for column in order], keep_ties=keep_ties
    )


def keep_top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    count: int = 1,
    keep_ties: bool = False,
) -> DataFrame:
    """Keep the first `count` rows per key. Spark also applies the limit before the shuffle, reducing skew."""
    rank = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(*key).orderBy(*order)
    )
    return df.withColumn("_place", rank).filter(f"_place <= {count}").drop("_place")


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned for running aggregates per key.

    An ordinary key uses a single window partition. A hot key is range-partitioned into consecutive
    runs; each run is aggregated independently and then merged with the totals of the preceding
    runs. There are at most six runs per task, and the task count grows for large inputs.
    """

    key: Sequence[str]
    order: Sequence[str | Column]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str | Column],
        at_most: float = math.inf,
    ) -> "OrderedRows":
        hot_keys = HotKeys.find(df, key, at_most)
        ordinary = df.filter(~hot_keys.matches()) if hot_keys else df
        if needs_more_partitions(df.sparkSession, hot_keys.size):
            ordinary = shuffled(ordinary, key, hot_keys.size)
        if not hot_keys:
            return cls(key, order, ordinary)
        range_partitioned = df.filter(hot_keys.matches()).repartitionByRange(
            hot_keys.total_lanes, *key, *order
        )
        run_id = F.struct(
            F.struct(*key).alias("key"), F.spark_partition_id().alias("number")
        )
        # Every job resamples the range boundaries, so checkpoint the runs before reusing them.
        runs = scratch.checkpoint(range_partitioned.withColumn(RUN, run_id))
        return cls(key, order, ordinary, runs)

    def with_earlier(self, **aggregates: tuple[str, str]) -> "OrderedRows":
        """Add running aggregates over the preceding rows; they are null in each key's first row.

        Specify each as ``name=(function, expression)``, where function is max, min or sum.
        """
        agg_exprs = {
            name: F.expr(f"{func}({expression})")
            for name, (func, expression) in aggregates.items()
        }

        def with_running_aggs(
            df: DataFrame, partition_cols: Sequence[str]
        ) -> DataFrame:
            window = _preceding_rows_window(
                Window.partitionBy(*partition_cols).orderBy(*self.order)
            )
            return df.withColumns(
                {name: agg.over(window) for name, agg in agg_exprs.items()}
            )

        if self.hot is None:
            return replace(self, ordinary=with_running_aggs(self.ordinary, self.key))

        run_totals = self.hot.groupBy(RUN).agg(
            *[agg.alias(name) for name, agg in agg_exprs.items()]
        )
        prefix_exprs = [
            F.expr(f"{func}({name})").over(preceding_runs_window()).alias(name)
            for name, (func, _) in aggregates.items()
        ]
        prefix_totals = run_totals.select(
            RUN, F.struct(*prefix_exprs).alias("_forward")
        )
        merge_exprs = {
            name: F.expr(_MERGE_TEMPLATES[func].format(name, f"_forward.{name}"))
            for name, (func, _) in aggregates.items()
        }
        hot = (
            with_running_aggs(self.hot, [RUN])
            .join(F.broadcast(prefix_totals), RUN)
            .withColumns(merge_exprs)
        )
        return replace(
            self,
            ordinary=with_running_aggs(self.ordinary, self.key),
            hot=hot.drop("_forward"),
        )

    def with_columns(self, **expressions: str) -> "OrderedRows":
        """Add row-level columns that a subsequent `with_earlier` can use without another shuffle."""
        columns = {name: F.expr(expression) for name, expression in expressions.items()}
        hot = None if self.hot is None else self.hot.withColumns(columns)
        return replace(self, ordinary=self.ordinary.withColumns(columns), hot=hot)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(RUN))
        )


def preceding_runs_window() -> WindowSpec:
    """Return a window over a hot key's preceding runs. Expects one row per run."""
    return _preceding_rows_window(
        Window.partitionBy(f"{RUN}.key").orderBy(f"{RUN}.number")
    )


def with_row_number(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    output_col: str,
    at_most: float = math.inf,
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number per key. `at_most` bounds the total row count."""
    counted = OrderedRows.of(df, key, order, at_most).with_earlier(
        **{output_col: ("sum", "1L")}
    )
    return counted.rows().withColumn(
        output_col, F.expr(f"coalesce({output_col}, 0) + 1")
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
