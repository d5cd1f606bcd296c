"""Streaming jobs that detect anomalies using learned per-station baselines instead of fixed thresholds."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.clock import HOURS_PER_DAY, hour_date, hour_start
from stationwatch.functions.statistics import is_valid_measurement
from stationwatch.models import daily_cycle
from stationwatch.models.adaptive import AdaptiveModel
from stationwatch.operators import climate, parsing
from stationwatch.operators.monthly import prune_to_months
from stationwatch.operators.ordering import keep_top_n_per_key
from stationwatch.operators.series import temperature_series
from stationwatch.operators.skew import HotKeys
from stationwatch.schemas import LOG_ORDER
from stationwatch.session import cached, run_concurrently, shuffled
from stationwatch.sources.tables import TableLayout, AppendOnlyTable
from stationwatch.streaming.job import OrderedStreamJob, StreamJob

_ALERTED_READING = "msg_partition BIGINT, msg_offset BIGINT, wsid STRING, reading_time TIMESTAMP, temperature DOUBLE"


class BaselineAlertJob(StreamJob):
    """Checks each reading against a baseline table that the stream never modifies.

    The table grows with the number of stations, so it uses a salted join rather than a forced
    broadcast. Baselines can be refitted while the job runs and take effect from the next batch.
    """

    baseline_schema: str
    alert_details: str

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.baselines = self._state_table("baselines", self.baseline_schema)
        self.alerts = self._table("alerts", f"{_ALERTED_READING}, {self.alert_details}")

    @abstractmethod
    def outliers(self, readings: DataFrame, baselines: DataFrame) -> DataFrame:
        """Return the readings that deviate too far from their baseline, with the alert detail columns."""

    def transform(self, messages: DataFrame) -> DataFrame:
        return parsing.parse(messages).select(
            "msg_partition",
            "msg_offset",
            "wsid",
            "year",
            "month",
            "hour",
            "reading_time",
            "temperature",
        )

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            readings = batch.filter(
                F.isnotnull("reading_time") & is_valid_measurement("temperature")
            )
            self.alerts.write(self.outliers(readings, self.baselines.read()), label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ClimateAlerts(BaselineAlertJob):
    """Alerts on temperature outliers relative to the station's statistics for the same month a year earlier."""

    name = "climate_alerts"
    history = "monthly"
    alert_details = "baseline_mean DOUBLE, baseline_stdev DOUBLE"
    baseline_schema = f"wsid STRING, year INT, month INT, {alert_details}"

    def start_from(self, monthly_stats: DataFrame) -> None:
        """Build the baselines from the monthly statistics table."""
        self.baselines.write(climate.build_next_year_baselines(monthly_stats))

    def outliers(self, readings: DataFrame, baselines: DataFrame) -> DataFrame:
        return climate.find_baseline_outliers(readings, baselines)


class DailyCycleAlerts(BaselineAlertJob):
    """Alerts on temperature outliers relative to the station's expected value for that hour of the day."""

    name = "daily_cycle_alerts"
    history = "readings"
    alert_details = "expected DOUBLE, fit_error DOUBLE"
    baseline_schema = (
        "wsid STRING, level DOUBLE, sine DOUBLE, cosine DOUBLE, fit_error DOUBLE"
    )

    def start_from(self, stored_readings: DataFrame) -> None:
        """Fit every station's daily cycle to its stored readings."""
        self.baselines.write(
            daily_cycle.fit_daily_cycles(temperature_series(stored_readings))
        )

    def outliers(self, readings: DataFrame, baselines: DataFrame) -> DataFrame:
        return daily_cycle.find_cycle_outliers(readings, baselines)


class AdaptiveAlerts(OrderedStreamJob):
    """Alerts on temperature anomalies using a per-station model that is updated online.

    Only the first valid measurement of each hour is scored, so duplicates neither alert nor update the model.
    Scoring uses only hours that appear earlier in the log, so alerts don't depend on batch boundaries.
    Each batch appends its new hours to the state and loads only the days in the model's lookback window.
    The state packs the hours and levels of a station-day into one row, which is exploded only after
    the single shuffle that the whole model shares.
    """

    name = "adaptive_alerts"
    history = "readings"

    def __init__(
        self, spark: SparkSession, home: str, model: AdaptiveModel = AdaptiveModel()
    ):
        super().__init__(spark, home)
        self.model = model
        hourly_schema = (
            "hours ARRAY<TINYINT>, temperatures ARRAY<DOUBLE>, levels ARRAY<DOUBLE>"
        )
        layout = TableLayout(
            f"wsid STRING, year INT, month INT, day DATE, {hourly_schema}",
            ("year", "month"),
        )
        self.memory = AppendOnlyTable(spark, self.path("remembered_days"), layout)
        self.alerts = self._table(
            "alerts", f"{_ALERTED_READING}, expected DOUBLE, tolerance DOUBLE"
        )

    def start_from(self, stored_readings: DataFrame) -> None:
        """Bootstrap the state from each station's latest stored hours, unless state already exists."""
        if self.memory.is_new():
            series = temperature_series(stored_readings).select(
                "wsid", "hour_no", "temperature"
            )
            by_station = shuffled(series, ["wsid"], stored_readings.count())
            latest = keep_top_n_per_key(
                by_station, ["wsid"], [F.desc("hour_no")], self.model.memory_hours
            )
            null_columns = dict.fromkeys((*LOG_ORDER, "level"), F.lit(None))
            self._remember(
                self.model.with_levels(
                    latest.withColumns(null_columns | {"is_new": F.lit(True)})
                )
            )

    def transform(self, messages: DataFrame) -> DataFrame:
        readings = parsing.drop_future_readings(parsing.parse(messages))
        return readings.filter(is_valid_measurement("temperature")).select(
            *LOG_ORDER, "wsid", "hour_no", "temperature"
        )

    def write(self, batch: DataFrame, label: str) -> None:
        lookback_days = self._days_in_reach(batch)
        with cached(lookback_days) as day_count:
            combined = self._thinned(batch).unionByName(
                self._recalled(lookback_days, label), allowMissingColumns=True
            )
            by_station = shuffled(
                combined, ["wsid"], max(self.bounds.rows, day_count * HOURS_PER_DAY)
            )
            hourly = self.model.with_levels(
                keep_top_n_per_key(
                    _explode_to_hourly_rows(by_station), ["wsid", "hour_no"], LOG_ORDER
                )
            )
            with cached(hourly):
                alerts = self.model.surprises(hourly).withColumn(
                    "reading_time", hour_start("hour_no")
                )
                run_concurrently(
                    self.spark,
                    lambda: self.alerts.write(alerts, label),
                    lambda: self._remember(hourly.filter("is_new"), label),
                )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _days_in_reach(self, batch: DataFrame) -> DataFrame:
        """Return the batch's station-days and the days in their lookback windows."""
        lookback_expr = f"explode(sequence(date_sub(day, {self.model.memory_days + 1}), day)) AS day"
        station_days = batch.select(
            "wsid", hour_date("hour_no").alias("day")
        ).distinct()
        return station_days.selectExpr("wsid", lookback_expr).distinct()

    def _thinned(self, batch: DataFrame) -> DataFrame:
        """Deduplicate hot stations (too large for one task) to their first message per hour."""
        hot_keys = HotKeys.find(batch, ["wsid"], self.bounds.rows)
        if not hot_keys:
            return batch
        deduplicated = keep_top_n_per_key(
            batch.filter(hot_keys.matches()), ["wsid", "hour_no"], LOG_ORDER
        )
        return batch.filter(~hot_keys.matches()).unionByName(deduplicated)

    def _recalled(self, lookback_days: DataFrame, label: str) -> DataFrame:
        months = lookback_days.selectExpr("year(day) AS year", "month(day) AS month")
        state = prune_to_months(self.memory.read(before=label), months).drop(
            "year", "month"
        )
        return state.join(
            lookback_days.hint("shuffle_hash"), ["wsid", "day"], "left_semi"
        )

    def _remember(self, hourly: DataFrame, label: str | None = None) -> None:
        entry_expr = f"struct(tinyint(pmod(hour_no, {HOURS_PER_DAY})) AS hour, temperature, level)"
        by_station_day = hourly.groupBy("wsid", hour_date("hour_no").alias("day"))
        daily_state = by_station_day.agg(
            F.expr(f"collect_list({entry_expr}) AS entries")
        ).selectExpr(
            "wsid",
            "year(day) AS year",
            "month(day) AS month",
            "day",
            "entries.hour AS hours",
            "entries.temperature AS temperatures",
            "entries.level AS levels",
        )
        self.memory.write(daily_state, label)


def _explode_to_hourly_rows(df: DataFrame) -> DataFrame:
    """Explode daily state rows into hourly rows, passing new readings through and flagging them as new."""
    return df.selectExpr("*", "posexplode_outer(hours) AS (place, hour)").selectExpr(
        *LOG_ORDER,
        "wsid",
        f"coalesce(hour_no, unix_date(day) * {HOURS_PER_DAY}L + hour) AS hour_no",
        "coalesce(temperature, temperatures[place]) AS temperature",
        "levels[place] AS level",
        "day IS NULL AS is_new",
    )
