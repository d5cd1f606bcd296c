"""Exponentially weighted moving average (EWMA)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stationwatch.operators.ordering import RUN, OrderedRows, preceding_runs_window

SMOOTHED = "smoothed"
_INITIAL_LEVEL = "_start"


def with_smoothed(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, weight: float
) -> DataFrame:
    """Add a per-key EWMA as the smoothed column: weight * value + (1 - weight) * previous level.

    Each key starts at its first value, and values must be finite. The recurrence is linear, so each
    run of a hot key reduces to an affine transform of the preceding level. Composing these gives
    each run its initial level, and the runs are then smoothed in parallel.
    """
    if not 0 < weight <= 1:
        raise ValueError("weight must be above 0 and at most 1")
    ordered = OrderedRows.of(df, [key], order)
    smoothed = _smooth(
        ordered.ordinary.withColumn(_INITIAL_LEVEL, F.col(value_col)),
        key,
        order,
        value_col,
        weight,
    )
    if ordered.hot is None:
        return smoothed
    runs = ordered.hot.join(
        F.broadcast(_compute_initial_levels(ordered.hot, order, value_col, weight)), RUN
    )
    return smoothed.unionByName(_smooth(runs, RUN, order, value_col, weight).drop(RUN))


def _compute_initial_levels(
    runs: DataFrame, order: Sequence[str], value_col: str, weight: float
) -> DataFrame:
    """Return one row per run with the EWMA level that precedes its first value."""
    newest_first = Window.partitionBy(RUN).orderBy(*map(F.desc, order))
    run_coefficients = (
        runs.withColumn("age", F.row_number().over(newest_first) - 1)
        .groupBy(RUN)
        .agg(
            F.expr(f"pow({1.0 - weight}D, count(*)) AS kept"),
            F.expr(
                f"sum({weight}D * pow({1.0 - weight}D, age) * {value_col}) AS added"
            ),
            F.expr(f"max_by({value_col}, age) AS first_value"),
        )
    )
    preceding_runs = F.collect_list(F.struct("kept", "added", "first_value")).over(
        preceding_runs_window()
    )
    return run_coefficients.withColumn("earlier", preceding_runs).selectExpr(
        RUN,
        f"""aggregate(earlier, coalesce(get(earlier, 0).first_value, first_value),
                      (level, run) -> level * run.kept + run.added) AS {_INITIAL_LEVEL}""",
    )


def _smooth(
    df: DataFrame, group_col: str, order: Sequence[str], value_col: str, weight: float
) -> DataFrame:
    """Compute the EWMA for each group, starting from the initial level in its first row."""

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_level = 0.0
        for batch in batches:
            values = batch[value_col].to_numpy()
            initial_levels = batch[_INITIAL_LEVEL].to_numpy(
                zero_copy_only=False, writable=True
            )
            if np.isnan(initial_levels[0]):
                initial_levels[0] = last_level
            is_continuation = np.isnan(initial_levels)
            levels = np.where(
                is_continuation,
                weight * values,
                initial_levels + weight * (values - initial_levels),
            )
            decay = is_continuation * (1.0 - weight)
            # Hillis-Steele prefix scan: each pass doubles the lookback distance.
            for stride in 2 ** np.arange(len(batch).bit_length()):
                levels[stride:] += decay[stride:] * levels[:-stride]
                decay[stride:] = decay[stride:] * decay[:-stride]
            last_level = levels[-1]
            yield batch.append_column(SMOOTHED, pa.array(levels))

    is_first = F.row_number().over(Window.partitionBy(group_col).orderBy(*order)) == 1
    initialized = df.withColumn(_INITIAL_LEVEL, F.when(is_first, F.col(_INITIAL_LEVEL)))
    schema = StructType([*initialized.schema, StructField(SMOOTHED, DoubleType())])
    return (
        initialized.sortWithinPartitions(group_col, *order)
        .mapInArrow(smooth_batches, schema)
        .drop(_INITIAL_LEVEL)
    )
