"""Streaming jobs that measure lateness relative to each station's latest reading.

A watermark is unsuitable because it is global: one station with a clock set years ahead would
make the readings of all other stations late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.clock import hour_start
from stationwatch.functions.statistics import measured
from stationwatch.operators import parsing
from stationwatch.operators.monthly import prune_to_months
from stationwatch.operators.ordering import (
    OrderedRows,
    keep_top_n_per_key,
    keep_max_per_key,
)
from stationwatch.operators.skew import salted_lookup_join
from stationwatch.schemas import LOG_ORDER, STATION_MONTH_KEY
from stationwatch.session import cached, run_concurrently
from stationwatch.sources.tables import UpsertTable, TableLayout
from stationwatch.streaming.job import OrderedStreamJob


def _parse_non_future_readings(messages: DataFrame) -> DataFrame:
    return parsing.drop_future_readings(parsing.parse(messages))


def _with_hours_late(readings: DataFrame, batch_row_count: int) -> DataFrame:
    """Add hours_late: the hours by which a reading lags the station's latest previously received reading."""
    ordered = OrderedRows.of(readings, ["wsid"], LOG_ORDER, batch_row_count)
    with_latest_hour = ordered.with_earlier(newest=("max", "hour_no")).rows()
    return with_latest_hour.withColumn(
        "hours_late", F.expr("greatest(newest - hour_no, 0)")
    )


class LateReadings(OrderedStreamJob):
    """Detects out-of-order readings and flags whether their hour was already seen.

    Seen hours are stored as a bitmask, with one row per station and day.
    """

    name = "late_readings"
    _STATION_DAY = (*STATION_MONTH_KEY, "day")

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.newest = self._keyed_table("newest", "wsid STRING, hour_no BIGINT", "wsid")
        layout = TableLayout(
            "wsid STRING, year INT, month INT, day INT, hours INT",
            ("year", "month"),
            ("wsid",),
        )
        self.seen = UpsertTable(spark, self.path("seen"), layout, self._STATION_DAY)
        self.late = self._table(
            "late",
            "msg_partition BIGINT, msg_offset BIGINT, wsid STRING, reading_time TIMESTAMP, "
            "newest_before TIMESTAMP, hours_late BIGINT, seen_before BOOLEAN",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return _parse_non_future_readings(messages).select(
            *LOG_ORDER, *self._STATION_DAY, "hour", "hour_no"
        )

    def write(self, batch: DataFrame, label: str) -> None:
        readings = batch.unionByName(
            self.newest.read_keys(batch, before=label), allowMissingColumns=True
        )
        latest_hours = readings.groupBy("wsid").agg(F.expr("max(hour_no) AS hour_no"))
        previous_masks = prune_to_months(self.seen.read(before=label), batch)
        batch_masks = batch.groupBy(*self._STATION_DAY).agg(
            F.expr("bit_or(shiftleft(1, hour)) AS added")
        )
        # Build the hash table from the batch's days. The state keeps growing, so it is only streamed through once.
        joined_masks = batch_masks.hint("shuffle_hash").join(
            previous_masks, list(self._STATION_DAY), "left"
        )
        updated_masks = joined_masks.withColumn(
            "hours", F.expr("added | coalesce(hours, 0)")
        )
        with cached(joined_masks):
            run_concurrently(
                self.spark,
                lambda: self._write_late(readings, joined_masks.drop("added"), label),
                lambda: self.newest.write(latest_hours, label),
                lambda: self.seen.write(updated_masks, label),
            )

    def result(self) -> DataFrame:
        return self.late.read()

    def _write_late(
        self, readings: DataFrame, previous_masks: DataFrame, label: str
    ) -> None:
        with_lateness = _with_hours_late(readings, self.bounds.rows)
        by_hour = OrderedRows.of(
            with_lateness, ["wsid", "hour_no"], LOG_ORDER, self.bounds.rows
        )
        late_readings = (
            by_hour.with_earlier(copies=("sum", "1")).rows().filter("hours_late > 0")
        )
        detail_columns = {
            "reading_time": hour_start("hour_no"),
            "newest_before": hour_start("newest"),
            "seen_before": F.expr("copies IS NOT NULL OR getbit(hours, hour) <=> 1"),
        }
        with cached(late_readings):
            joined = salted_lookup_join(
                late_readings, previous_masks, self._STATION_DAY, "left"
            )
            self.late.write(joined.withColumns(detail_columns), label)


class AverageWithCutoff(OrderedStreamJob):
    """Computes a moving average over reading hours, finalizing windows after a lateness cutoff.

    Readings more than `cutoff_hours` late are excluded and routed to the `too_late` table, which
    bounds the state to each station's last few hours.
    """

    name = "average_with_cutoff"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        window_hours: int = 3,
        cutoff_hours: int = 6,
    ):
        super().__init__(spark, home)
        self.window_hours = window_hours
        self.cutoff_hours = cutoff_hours
        state_schema = "wsid STRING, hour_no BIGINT, temperature DOUBLE"
        self.open_hours = self._keyed_table("open_hours", state_schema, "wsid")
        self.too_late = self._table(
            "too_late",
            f"{schemas.LOG_POSITION_SCHEMA}, wsid STRING, reading_time TIMESTAMP, temperature DOUBLE, "
            "hours_late BIGINT",
        )
        self.averages = self._keyed_table(
            "averages",
            "wsid STRING, window_end TIMESTAMP, reading_count BIGINT, temperature_moving_avg DOUBLE",
            "wsid",
            "window_end",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return _parse_non_future_readings(messages).select(
            *LOG_ORDER, "wsid", "hour_no", "temperature"
        )

    def write(self, batch: DataFrame, label: str) -> None:
        state = self.open_hours.read_keys(batch, before=label)
        readings = _with_hours_late(
            batch.unionByName(state, allowMissingColumns=True), self.bounds.rows
        )
        is_too_late = F.expr(
            f"msg_offset IS NOT NULL AND hours_late > {self.cutoff_hours}"
        )
        rejected = readings.filter(is_too_late).withColumn(
            "reading_time", hour_start("hour_no")
        )
        hourly = keep_max_per_key(
            readings.filter(~is_too_late), ["wsid", "hour_no"], LOG_ORDER
        ).selectExpr(
            "wsid", "hour_no", "temperature", "msg_offset IS NOT NULL AS changed"
        )
        next_state = keep_top_n_per_key(
            hourly, ["wsid"], [F.desc("hour_no")], self.cutoff_hours + self.window_hours
        )
        with cached(readings), cached(hourly):
            run_concurrently(
                self.spark,
                lambda: self.averages.write(self._changed_windows(hourly), label),
                lambda: self.too_late.write(rejected, label),
                lambda: self.open_hours.write(next_state, label),
            )

    def result(self) -> DataFrame:
        return self.averages.read().filter("reading_count > 0")

    def _changed_windows(self, hourly: DataFrame) -> DataFrame:
        """Recompute the windows containing a changed hour. A window with no values left has a count of 0."""
        window_ends = F.expr(
            f"explode(sequence(hour_no + 1, hour_no + {self.window_hours}))"
        )
        return (
            hourly.select(
                "wsid",
                "changed",
                measured("temperature").alias("value"),
                window_ends.alias("end_hour"),
            )
            .groupBy("wsid", hour_start("end_hour").alias("window_end"))
            .agg(
                F.expr("count(value) AS reading_count"),
                F.expr("avg(value) AS temperature_moving_avg"),
                F.expr("bool_or(changed) AS changed"),
            )
            .filter("changed")
        )
