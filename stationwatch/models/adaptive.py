"""A per-station forecaster that is refitted for each reading on a rolling window of recent history.

The forecast is the station's level (the median of the previous three readings) plus the median rise
above the level at the same hour on recent days. The spread of those rises sets the tolerance, so the
model adapts to weather and seasonal changes. Using medians makes it robust to isolated spikes, while a
permanent sensor shift becomes the new baseline after two alerts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationwatch.functions.clock import HOURS_PER_DAY
from stationwatch.functions.statistics import (
    TIE_TOLERANCE,
    median_of_sorted,
    sorted_absolute_deviations,
)
from stationwatch.functions.tuning import with_pushdown_barrier
from stationwatch.schemas import LOG_ORDER


@dataclass(frozen=True)
class AdaptiveModel:
    """An adaptive forecaster with a configurable lookback and anomaly tolerance.

    The tolerance is `spreads` times the median absolute deviation of the rises, but at least `min_degrees`.
    An hour of the day can only alert once it has data on `min_days` of the last `memory_days` days.
    """

    memory_days: int = 7
    min_days: int = 3
    spreads: float = 6.0
    min_degrees: float = 4.0

    @property
    def memory_hours(self) -> int:
        """The maximum lookback in hours. Levels need up to one more day of history than the rises."""
        return (self.memory_days + 1) * HOURS_PER_DAY

    def with_levels(self, readings: DataFrame) -> DataFrame:
        """Add each hourly reading's rank in log order as `turn`, and compute `level` for `is_new` rows.

        A level uses only readings at the same or an earlier log position. It therefore never changes, and
        a reading no longer needs its log position once its level has been computed.
        """
        station_window = Window.partitionBy("wsid")
        ranked_df = readings.withColumn(
            "turn", F.rank().over(station_window.orderBy(*LOG_ORDER))
        )
        lookback_window = station_window.orderBy("hour_no").rangeBetween(
            -HOURS_PER_DAY, -1
        )
        level = F.expr(
            "IF(is_new AND size(known) >= 3, sort_array(slice(known, -3, 3))[1], level)"
        )
        return (
            _with_available_history(ranked_df, "temperature", lookback_window)
            .withColumn("level", level)
            .drop("known")
        )

    def surprises(self, readings: DataFrame) -> DataFrame:
        """Return new readings from `with_levels` that exceed the tolerance, adding expected and tolerance."""
        same_hour_window = Window.partitionBy(
            "wsid", F.pmod("hour_no", F.lit(HOURS_PER_DAY))
        ).orderBy("hour_no")
        lookback_window = same_hour_window.rangeBetween(
            -self.memory_days * HOURS_PER_DAY, -1
        )
        abs_error = F.expr("abs(temperature - expected)")
        return (
            _with_available_history(readings, "temperature - level", lookback_window)
            .filter("is_new")
            .withColumn("rises", with_pushdown_barrier(F.sort_array("known")))
            .filter(F.size("rises") >= self.min_days)
            .withColumn("usual_rise", median_of_sorted("rises"))
            .withColumn("expected", F.expr("level + usual_rise"))
            .filter(abs_error > self.min_degrees)
            .withColumn("distances", sorted_absolute_deviations("rises", "usual_rise"))
            .withColumn("spread", median_of_sorted("distances"))
            .withColumn(
                "tolerance",
                F.greatest(F.lit(self.min_degrees), self.spreads * F.col("spread")),
            )
            .filter(abs_error > F.col("tolerance") + TIE_TOLERANCE)
            .select(*readings.columns, "expected", "tolerance")
        )


def _with_available_history(
    readings: DataFrame, value_sql: str, lookback_window: WindowSpec
) -> DataFrame:
    """Add `known`: the window's non-null values that arrived no later than the current row, oldest first."""
    entry = F.expr(
        f"IF({value_sql} IS NOT NULL, struct(turn, {value_sql} AS value), NULL)"
    )
    history_df = readings.withColumn(
        "known", F.collect_list(entry).over(lookback_window)
    )
    return history_df.withColumn(
        "known", F.expr("filter(known, entry -> entry.turn <= turn).value")
    )
