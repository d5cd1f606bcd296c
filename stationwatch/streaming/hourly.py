"""Event-time streaming jobs whose results are updated by late readings and corrections.

Spark's state store holds one row per station and day, with the latest message for each hour of the
day and of the job's lookback period. Each batch emits the days it changed, and their results are
upserted. As a result, batch cost scales with batch size rather than history size, batches can
arrive out of order, and hot station keys are partially aggregated before the shuffle.

There is no watermark, because corrections must be applied no matter how late they arrive.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.bands import outside_relative_band
from stationwatch.functions.clock import HOURS_PER_DAY, floor_div, hour_start
from stationwatch.functions.lines import PRESSURE_FIELD, TEMPERATURE_FIELD, field_text
from stationwatch.functions.statistics import (
    TIE_TOLERANCE,
    measured,
    pooled_statistics,
    summary_statistics,
)
from stationwatch.functions.tuning import binary_sort_key
from stationwatch.operators import parsing
from stationwatch.operators.monthly import prune_to_months
from stationwatch.schemas import STATION_MONTH_KEY
from stationwatch.session import cached
from stationwatch.sources.tables import UpsertTable, TableLayout
from stationwatch.streaming.job import StreamJob


def get_latest_hourly_values(
    messages: DataFrame, field: int, lookback_hours: int = 0
) -> DataFrame:
    """Return `field` from the latest message per station and hour, as wsid, day_no, hour and value.

    Each day with a message gets one row per hour from `-lookback_hours` to 23. The value is null if
    there is no measurement.
    """
    # Prefix the value with the message's sortable position, so that max() selects the latest message.
    sort_key = binary_sort_key("unix_micros(arrived_at)"), F.expr(
        "concat(binary(topic), X'00')"
    )
    sort_key += binary_sort_key("msg_partition", "msg_offset"), F.lit(b",")
    version = F.concat(*sort_key, field_text("msg_value", field).cast("binary"))
    value_expr = "try_cast(substring_index(string(version), ',', -1) AS DOUBLE)"
    days = F.sequence(
        floor_div("hour_no", HOURS_PER_DAY),
        floor_div(f"hour_no + {lookback_hours}", HOURS_PER_DAY),
    )
    latest_exprs = [
        f"max(version) FILTER (WHERE hour = {hour})"
        for hour in range(-lookback_hours, HOURS_PER_DAY)
    ]
    return (
        parsing.parse(messages)
        .select("wsid", "hour_no", version.alias("version"))
        .withColumn("day_no", F.explode(days))
        .withColumn("hour", F.col("hour_no") - F.col("day_no") * HOURS_PER_DAY)
        .groupBy("wsid", "day_no")
        .agg(F.expr(f"array({', '.join(latest_exprs)}) AS versions"))
        .selectExpr("wsid", "day_no", "posexplode(versions) AS (place, version)")
        .selectExpr(
            "wsid",
            "day_no",
            f"place - {lookback_hours} AS hour",
            f"{value_expr} AS value",
        )
        .withColumn("value", measured("value"))
    )


def _get_hourly_window() -> WindowSpec:
    """Return a window per station and day, ordered by hour.

    The output of `get_latest_hourly_values` is already partitioned this way, so no shuffle is needed.
    """
    return Window.partitionBy("wsid", "day_no").orderBy("hour")


class HourlyJob(StreamJob):
    """Base class for jobs that derive at most one row per station and hour from a trailing window."""

    output_mode = "update"
    field = TEMPERATURE_FIELD
    look_back: int
    schema: str

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        layout = TableLayout(f"{self.schema}, day_no BIGINT, holds BOOLEAN")
        self.table = UpsertTable(spark, self.path("hours"), layout, ("wsid", "day_no"))

    @abstractmethod
    def evaluate(self, hourly_df: DataFrame) -> DataFrame:
        """Add the output schema's columns and `holds`, which flags the rows to include in the result."""

    def transform(self, df: DataFrame) -> DataFrame:
        return get_latest_hourly_values(df, self.field, self.look_back)

    def write(self, batch_df: DataFrame, label: str) -> None:
        hourly_df = batch_df.withColumn(
            "hour_no", F.col("day_no") * HOURS_PER_DAY + F.col("hour")
        )
        # Always write hour 0, so the upsert replaces a day's stale rows even if no hour qualifies any more.
        self.table.write(
            self.evaluate(hourly_df).filter("hour = 0 OR (hour > 0 AND holds)"), label
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("holds").drop("day_no", "holds")

    def _recent(self) -> WindowSpec:
        return _get_hourly_window().rowsBetween(-self.look_back, 0)


class DailyMovingAverage(HourlyJob):
    """Computes each station's 24-hour moving average temperature for every hour."""

    name = "daily_moving_average"
    look_back = HOURS_PER_DAY - 1
    schema = "wsid STRING, window_end TIMESTAMP, reading_count BIGINT, temperature_moving_avg DOUBLE"

    def evaluate(self, hourly_df: DataFrame) -> DataFrame:
        return hourly_df.withColumns(
            {
                "window_end": hour_start("hour_no + 1"),
                "reading_count": F.count("value").over(self._recent()),
                "temperature_moving_avg": F.avg("value").over(self._recent()),
            }
        ).withColumn("holds", F.col("reading_count") > 0)


class EventTimeAlerts(HourlyJob):
    """Emits moving-average alerts over a three-hour event-time window, unaffected by relays or delays."""

    name = "event_time_alerts"
    look_back = 2
    schema = "wsid STRING, reading_time TIMESTAMP, temperature DOUBLE, average DOUBLE, window_count BIGINT"

    def __init__(self, spark: SparkSession, home: str, threshold: float = 0.3):
        super().__init__(spark, home)
        self.threshold = threshold

    def evaluate(self, hourly_df: DataFrame) -> DataFrame:
        return hourly_df.withColumns(
            {
                "reading_time": hour_start("hour_no"),
                "temperature": F.col("value"),
                "average": F.avg("value").over(self._recent()),
                "window_count": F.count("value").over(self._recent()),
            }
        ).withColumn(
            "holds", outside_relative_band("temperature", "average", self.threshold)
        )


class PressureDropAlerts(HourlyJob):
    """Emits storm warnings when pressure drops by more than `min_drop` hPa over three hours."""

    name = "pressure_drops"
    field = PRESSURE_FIELD
    look_back = 3
    schema = "wsid STRING, reading_time TIMESTAMP, pressure DOUBLE, earlier_pressure DOUBLE, drop_hpa DOUBLE"

    def __init__(self, spark: SparkSession, home: str, min_drop: float = 5.0):
        super().__init__(spark, home)
        self.min_drop = min_drop

    def evaluate(self, hourly_df: DataFrame) -> DataFrame:
        return (
            hourly_df.withColumns(
                {"reading_time": hour_start("hour_no"), "pressure": F.col("value")}
            )
            .withColumn(
                "earlier_pressure",
                F.lag("pressure", self.look_back).over(_get_hourly_window()),
            )
            .withColumn("drop_hpa", F.expr("earlier_pressure - pressure"))
            .withColumn("holds", F.col("drop_hpa") > self.min_drop + TIE_TOLERANCE)
        )


class MonthlyStatistics(StreamJob):
    """Maintains monthly temperature statistics, updated after every batch.

    Each changed day is recomputed from its hourly values and its month from the daily aggregates,
    so a corrected value is fully retracted, even if it was the minimum or maximum.
    """

    name = "monthly_stats"
    output_mode = "update"
    _MONTHS = f"wsid STRING, year INT, month INT, reading_count BIGINT, {schemas.STATISTICS_SCHEMA}"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        layout = TableLayout(
            f"{self._MONTHS}, day_no BIGINT", ("year", "month"), ("wsid",)
        )
        key = (*STATION_MONTH_KEY, "day_no")
        self.days = UpsertTable(spark, self.path("days"), layout, key)
        self.months = self._keyed_table("months", self._MONTHS, *STATION_MONTH_KEY)

    def transform(self, df: DataFrame) -> DataFrame:
        return get_latest_hourly_values(df, TEMPERATURE_FIELD)

    def write(self, batch_df: DataFrame, label: str) -> None:
        date = F.expr("date_from_unix_date(int(day_no))")
        changed_days = (
            batch_df.withColumns({"year": F.year(date), "month": F.month(date)})
            .groupBy(*self.days.key)
            .agg(F.expr("count(value) AS reading_count"), *summary_statistics("value"))
        )
        with cached(changed_days):
            self.days.write(changed_days, label)
            changed_months = changed_days.select(*STATION_MONTH_KEY).distinct()
            monthly_stats = (
                prune_to_months(self.days.read(), changed_months)
                .filter("reading_count > 0")
                .groupBy(*STATION_MONTH_KEY)
                .agg(
                    F.expr("sum(reading_count) AS reading_count"),
                    *pooled_statistics("reading_count"),
                )
            )
            # A month with no remaining values is written with nulls, which acts as a tombstone.
            self.months.write(
                changed_months.join(monthly_stats, list(STATION_MONTH_KEY), "left"),
                label,
            )

    def result(self) -> DataFrame:
        return self.months.read().filter("reading_count > 0")
