"""Stateful streaming jobs that evaluate each message against earlier messages with the same key.

All follow one pattern: a key's previous state is unioned into the batch as rows that sort first, one
ordered pass evaluates every message, and the same rows are aggregated into the next state. Only the
keys in a batch are read and written, so its cost does not grow with the total number of keys.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwatch.functions.clock import to_microseconds, slot_number
from stationwatch.functions.lines import TEMPERATURE_FIELD, field_number
from stationwatch.functions.statistics import is_valid_measurement
from stationwatch.operators import parsing
from stationwatch.operators.ordering import OrderedRows, keep_max_per_key
from stationwatch.operators.smoothing import with_smoothed
from stationwatch.schemas import LOG_ORDER
from stationwatch.session import cached, run_concurrently, task_rows
from stationwatch.sources.tables import TableLayout, LogTable
from stationwatch.streaming.job import OrderedStreamJob, get_batch_max


class DeduplicateMessages(OrderedStreamJob):
    """Drops messages that repeat the key and value of one that arrived at most `within` earlier."""

    name = "drop_resends"
    _CONTENT = ("msg_key", "msg_value")

    def __init__(
        self, spark: SparkSession, home: str, within: timedelta = timedelta(seconds=60)
    ):
        super().__init__(spark, home)
        self.within = within
        state_schema = "arrived_at TIMESTAMP, msg_key STRING, msg_value STRING"
        self.recent = LogTable(spark, self.path("recent"), TableLayout(state_schema))
        self.kept = self._table(
            "messages", f"msg_partition BIGINT, msg_offset BIGINT, {state_schema}"
        )

    def write(self, batch: DataFrame, label: str) -> None:
        cutoff_micros = self.bounds.first - to_microseconds(self.within)
        state = self.recent.read_from(cutoff_micros, before=label).filter(
            F.unix_micros("arrived_at") >= cutoff_micros
        )
        state_updates = batch.filter(
            F.unix_micros("arrived_at")
            >= self.bounds.last - to_microseconds(self.within)
        )
        # For a large batch, pruning the state would shuffle more rows than it saves.
        if self.bounds.rows <= task_rows(self.spark):
            hashes = batch.select(
                F.xxhash64(*self._CONTENT).alias("content")
            ).distinct()
            matching_state = state.join(
                hashes, F.xxhash64(*self._CONTENT) == F.col("content"), "left_semi"
            )
            state, state_updates = self._last_copies(matching_state), self._last_copies(
                state_updates
            )
        combined = batch.unionByName(state, allowMissingColumns=True)
        ordered = OrderedRows.of(combined, self._CONTENT, LOG_ORDER, self.bounds.rows)
        with_previous_arrival = ordered.with_earlier(last_copy=("max", "arrived_at"))
        is_original = F.isnull("last_copy") | (
            F.col("arrived_at") > F.col("last_copy") + self.within
        )
        deduplicated = with_previous_arrival.rows().filter(
            F.isnotnull("msg_offset") & is_original
        )
        run_concurrently(
            self.spark,
            lambda: self.kept.write(deduplicated, label),
            lambda: self.recent.write(state_updates, label, end=self.bounds.last + 1),
        )
        self.recent.forget(cutoff_micros)

    def result(self) -> DataFrame:
        return self.kept.read()

    def _last_copies(self, messages: DataFrame) -> DataFrame:
        return messages.groupBy(*self._CONTENT).agg(
            F.expr("max(arrived_at) AS arrived_at")
        )


class SilentStations(OrderedStreamJob):
    """Detects gaps longer than `max_gap` in a station's messages."""

    name = "silent_stations"

    def __init__(
        self, spark: SparkSession, home: str, max_gap: timedelta = timedelta(seconds=10)
    ):
        super().__init__(spark, home)
        self.patience = max_gap
        self.last_heard = self._keyed_table(
            "last_heard", "wsid STRING, arrived_at TIMESTAMP", "wsid"
        )
        self.ended = self._table(
            "silences", "wsid STRING, last_heard TIMESTAMP, heard_again TIMESTAMP"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return parsing.parse(messages).select("wsid", "arrived_at")

    def write(self, batch: DataFrame, label: str) -> None:
        arrivals = batch.unionByName(self.last_heard.read_keys(batch, before=label))
        # A time bucket as wide as the gap threshold cannot contain a longer gap, so only its first and
        # last arrival matter. This reduces even the busiest station to one row per bucket.
        buckets = arrivals.groupBy(
            "wsid", slot_number("arrived_at", self.patience).alias("period")
        ).agg(
            F.expr("min(arrived_at) AS heard_again"),
            F.expr("max(arrived_at) AS heard_until"),
        )
        previous_arrival = F.lag("heard_until").over(
            Window.partitionBy("wsid").orderBy("period")
        )
        with_previous_arrival = buckets.withColumn("last_heard", previous_arrival)
        gaps = with_previous_arrival.filter(
            F.col("heard_again") > F.col("last_heard") + self.patience
        )
        latest_arrivals = buckets.groupBy("wsid").agg(
            F.expr("max(heard_until) AS arrived_at")
        )
        with cached(buckets):
            run_concurrently(
                self.spark,
                lambda: self.ended.write(gaps, label),
                lambda: self.last_heard.write(latest_arrivals, label),
            )

    def result(self) -> DataFrame:
        """Return both closed and open gaps. Open gaps have a null heard_again."""
        stations = self.last_heard.read().withColumnRenamed("arrived_at", "last_heard")
        with_stream_time = stations.withColumn(
            "until", get_batch_max(stations, "last_heard")
        )
        open_gaps = with_stream_time.filter(
            F.col("until") > F.col("last_heard") + self.patience
        )
        closed_gaps = self.ended.read().withColumn("until", F.col("heard_again"))
        gap_seconds = F.expr("(unix_micros(until) - unix_micros(last_heard)) / 1e6")
        gaps = closed_gaps.unionByName(open_gaps, allowMissingColumns=True)
        return gaps.withColumn("silent_seconds", gap_seconds).drop("until")


class RecordTemperatures(OrderedStreamJob):
    """Emits each temperature above its station's record high or below its record low."""

    name = "record_temperatures"
    history = "readings"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.records = self._keyed_table(
            "records", "wsid STRING, temperature DOUBLE", "wsid"
        )
        self.broken = self._table(
            "broken_records",
            "msg_partition BIGINT, msg_offset BIGINT, wsid STRING, record_kind STRING, "
            "temperature DOUBLE, previous_record DOUBLE",
        )

    def start_from(self, stored_readings: DataFrame) -> None:
        """Bootstrap the record highs and lows from stored readings, unless state already exists."""
        if self.records.is_new():
            self.records.write(
                self._extremes(
                    stored_readings.filter(is_valid_measurement("temperature"))
                )
            )

    def transform(self, messages: DataFrame) -> DataFrame:
        readings = parsing.parse(messages).filter(is_valid_measurement("temperature"))
        return readings.select(*LOG_ORDER, "wsid", "temperature")

    def write(self, batch: DataFrame, label: str) -> None:
        state = self.records.read_keys(batch, before=label)
        with cached(state) as state_row_count:
            readings = batch.unionByName(state, allowMissingColumns=True)
            self._write_records(readings, self.bounds.rows + state_row_count, label)

    def result(self) -> DataFrame:
        return self.broken.read()

    def _write_records(self, readings: DataFrame, row_count: int, label: str) -> None:
        new_extremes = (
            OrderedRows.of(readings, ["wsid"], LOG_ORDER, row_count)
            .with_earlier(high=("max", "temperature"), low=("min", "temperature"))
            .rows()
            .filter(
                "msg_offset IS NOT NULL AND (temperature > high OR temperature < low)"
            )
            .selectExpr(
                "*",
                "IF(temperature > high, 'high', 'low') AS record_kind",
                "IF(temperature > high, high, low) AS previous_record",
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.broken.write(new_extremes, label),
            lambda: self.records.write(self._extremes(readings), label),
        )

    @staticmethod
    def _extremes(readings: DataFrame) -> DataFrame:
        """Return two rows per station: its maximum and minimum temperature."""
        extremes = readings.groupBy("wsid").agg(
            F.expr("array(max(temperature), min(temperature)) AS ends")
        )
        return extremes.selectExpr("wsid", "explode(ends) AS temperature")


class SmoothedTemperature(OrderedStreamJob):
    """Adds the key's exponentially weighted moving average to each message. No time window is needed."""

    name = "smoothed_temperature"

    def __init__(self, spark: SparkSession, home: str, weight: float = 0.25):
        super().__init__(spark, home)
        self.weight = weight
        self.levels = self._keyed_table(
            "levels", "msg_key STRING, smoothed DOUBLE", "msg_key"
        )
        self.table = self._table(
            "smoothed",
            "msg_partition BIGINT, msg_offset BIGINT, msg_key STRING, temperature DOUBLE, smoothed DOUBLE",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        temperature = field_number("msg_value", TEMPERATURE_FIELD).alias("temperature")
        keyed = parsing.filter_keyed_messages(messages).select(
            *LOG_ORDER, "msg_key", temperature
        )
        return keyed.filter(is_valid_measurement("temperature"))

    def write(self, batch: DataFrame, label: str) -> None:
        state = self.levels.read_keys(batch, before=label).withColumnRenamed(
            "smoothed", "temperature"
        )
        series = batch.unionByName(state, allowMissingColumns=True)
        smoothed = with_smoothed(
            series, "msg_key", LOG_ORDER, "temperature", self.weight
        )
        with cached(smoothed):
            run_concurrently(
                self.spark,
                lambda: self.table.write(
                    smoothed.filter("msg_offset IS NOT NULL"), label
                ),
                lambda: self.levels.write(
                    keep_max_per_key(smoothed, ["msg_key"], LOG_ORDER), label
                ),
            )

    def result(self) -> DataFrame:
        return self.table.read()
