"""Windowed aggregations over arrival time, backed by Spark's state store.

The jobs run in update mode and upsert every window that a batch changes, so the tables are current
after each batch and no window is left unwritten when the input ends. Partial aggregation before the
shuffle prevents skew from hot keys.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.clock import SlidingWindow
from stationwatch.functions.lines import (
    PRECIPITATION_FIELD,
    PRESSURE_FIELD,
    TEMPERATURE_FIELD,
    field_number,
    field_text,
)
from stationwatch.functions.statistics import (
    is_valid_measurement,
    measured,
    summary_statistics,
)
from stationwatch.metrics import RunMetrics
from stationwatch.operators import parsing
from stationwatch.operators.ordering import OrderedRows
from stationwatch.settings import MOVING_WINDOW, SLOT
from stationwatch.sources.stores import moving_average_table
from stationwatch.sources.streams import StreamSource
from stationwatch.sources.tables import UpsertTable
from stationwatch.streaming.job import StreamJob
from stationwatch.streaming.runner import Schedule

SINGLE_SLOT_WINDOW = SlidingWindow(length=SLOT, slide=SLOT)
LAST_MINUTE_WINDOW = SlidingWindow(
    length=timedelta(seconds=60), slide=timedelta(seconds=10)
)
MONITORED_FIELDS = (TEMPERATURE_FIELD, PRESSURE_FIELD, PRECIPITATION_FIELD)

_ZERO_WATERMARK_DELAY = "0 seconds"
# Each watermark adds a node to the query plan. With more lanes than this, window state is never evicted.
_MAX_WATERMARKS = 128


class WindowAggregationJob(StreamJob):
    """Aggregates messages by `group` and window.

    No message is dropped as late. A window's state is evicted only once the entire source has advanced past
    its end: globally for a replay, in every lane for a live source. If the source has no ordering
    guarantee, state is never evicted.
    """

    output_mode = "update"
    needs_arrival_order = True
    group: tuple[str, ...]
    default_window = MOVING_WINDOW
    end_column = "window_end"
    schema: str

    def __init__(
        self, spark: SparkSession, home: str, window: SlidingWindow | None = None
    ):
        super().__init__(spark, home)
        self.window = window or self.default_window
        self.table = self._output()

    @abstractmethod
    def values(self, messages: DataFrame) -> DataFrame:
        """Return the rows to aggregate, including arrived_at and the grouping columns."""

    @abstractmethod
    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions to compute for each group and window."""

    def run(
        self, source: StreamSource, schedule: Schedule | None = None
    ) -> list[RunMetrics]:
        lanes = source.lanes if len(source.lanes) <= _MAX_WATERMARKS else ()

        def aggregate_windows(messages: DataFrame) -> DataFrame:
            values = self.values(_with_lane_watermarks(messages, lanes))
            if lanes or source.keeps_slots_whole(self.slot):
                values = values.withWatermark("arrived_at", _ZERO_WATERMARK_DELAY)
            aggregated = values.groupBy(
                *self.group, self.window.over("arrived_at")
            ).agg(*self.aggregates())
            return aggregated.withColumn(self.end_column, F.col("window.end")).drop(
                "window"
            )

        return self._run(source, aggregate_windows, self.write, schedule)

    def write(self, batch: DataFrame, label: str) -> None:
        self.table.write(batch, label)

    def result(self) -> DataFrame:
        return self.table.read()

    def _output(self) -> UpsertTable:
        return self._keyed_table("windows", self.schema, *self.group, self.end_column)


def _with_lane_watermarks(messages: DataFrame, lanes: Sequence[str]) -> DataFrame:
    """Define one watermark per lane. Spark uses the minimum, so the slowest lane sets the global watermark."""
    time_exprs = {
        f"lane_{i}": f"IF({lane}, arrived_at, timestamp_seconds(0))"
        for i, lane in enumerate(lanes)
    }
    watermarked = messages.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in time_exprs.items()]
    )
    for name in time_exprs:
        watermarked = watermarked.withWatermark(name, _ZERO_WATERMARK_DELAY)
    return watermarked.drop(*time_exprs)


def _parse_temperatures(messages: DataFrame) -> DataFrame:
    temperature = field_number("msg_value", TEMPERATURE_FIELD).alias("temperature")
    return parsing.filter_keyed_messages(messages).select(
        "msg_key", "arrived_at", temperature
    )


class MovingAverage(WindowAggregationJob):
    """Computes only the analyzer's moving-average table. Each batch logs counts of skipped messages."""

    name = "moving_average"
    group = ("wsid",)
    end_column = "event_time"

    def values(self, messages: DataFrame) -> DataFrame:
        observed = parsing.validate(messages).observe(
            "left_out",
            F.expr("count_if(NOT well_formed) AS malformed"),
            F.expr("count_if(well_formed AND msg_key IS NULL) AS unkeyed"),
        )
        return _parse_temperatures(observed).withColumnRenamed("msg_key", "wsid")

    def aggregates(self) -> list[Column]:
        return [
            F.expr("avg(temperature) AS temperature_moving_avg"),
            F.expr("count(*) AS reading_count"),
        ]

    def _output(self) -> UpsertTable:
        return moving_average_table(self.spark, self.home)


class SlotMeans(WindowAggregationJob):
    """Computes temperature count, sum and mean per key and slot, which can be rolled up into longer windows."""

    name = "slot_means"
    group = ("msg_key",)
    default_window = SINGLE_SLOT_WINDOW
    end_column = "slot_end"
    schema = (
        "msg_key STRING, slot_end TIMESTAMP, reading_count BIGINT, temperature_sum DOUBLE, "
        "temperature_mean DOUBLE"
    )

    def values(self, messages: DataFrame) -> DataFrame:
        return _parse_temperatures(messages)

    def aggregates(self) -> list[Column]:
        return [
            F.expr("count(*) AS reading_count"),
            F.expr("sum(temperature) AS temperature_sum"),
            F.expr("sum(temperature) / count(*) AS temperature_mean"),
        ]


class WindowStatistics(WindowAggregationJob):
    """Computes summary statistics of each key's valid temperatures, by default over the last minute."""

    name = "window_stats"
    group = ("msg_key",)
    default_window = LAST_MINUTE_WINDOW
    schema = f"msg_key STRING, window_end TIMESTAMP, reading_count BIGINT, {schemas.STATISTICS_SCHEMA}"

    def values(self, messages: DataFrame) -> DataFrame:
        return _parse_temperatures(messages).filter(is_valid_measurement("temperature"))

    def aggregates(self) -> list[Column]:
        return [F.expr("count(*) AS reading_count"), *summary_statistics("temperature")]


class MetricAverages(WindowAggregationJob):
    """Computes moving averages of the valid measurements at several field positions at once.

    The fields share one row per key and window, so adding a field adds no rows to the shuffle, the state
    or the table. Progress is tracked separately for each set of fields.
    """

    name = "metric_averages"
    group = ("msg_key",)

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        fields: Sequence[int] = MONITORED_FIELDS,
        **kwargs,
    ):
        self.fields = sorted(set(fields))
        field_schemas = [
            f"count_{field} BIGINT, avg_{field} DOUBLE" for field in self.fields
        ]
        self.schema = ", ".join(
            ["msg_key STRING, window_end TIMESTAMP", *field_schemas]
        )
        super().__init__(spark, home, **kwargs)

    def path(self, name: str) -> str:
        return super().path(f"fields-{'-'.join(map(str, self.fields))}/{name}")

    def values(self, messages: DataFrame) -> DataFrame:
        value_columns = {
            f"value_{field}": field_number("msg_value", field) for field in self.fields
        }
        keyed = parsing.filter_keyed_messages(messages).withColumns(value_columns)
        return keyed.select(
            "msg_key",
            "arrived_at",
            *[measured(name).alias(name) for name in value_columns],
        )

    def aggregates(self) -> list[Column]:
        return [
            F.expr(f"{agg}(value_{field}) AS {agg}_{field}")
            for field in self.fields
            for agg in ("count", "avg")
        ]

    def result(self) -> DataFrame:
        field_structs = [
            F.expr(
                f"struct({field} AS field_no, count_{field} AS value_count, avg_{field} AS moving_avg)"
            )
            for field in self.fields
        ]
        unpivoted = self.table.read().select(
            "msg_key", "window_end", F.inline(F.array(*field_structs))
        )
        non_empty = unpivoted.filter("value_count > 0")
        return non_empty.select(
            "msg_key", "field_no", "window_end", "value_count", "moving_avg"
        )


class Throughput(WindowAggregationJob):
    """Counts messages and bytes per topic and slot, with the rate, invalid message counts and a running total."""

    name = "throughput"
    group = ("topic",)
    default_window = SINGLE_SLOT_WINDOW
    end_column = "slot_end"
    schema = (
        "topic STRING, slot_end TIMESTAMP, message_count BIGINT, malformed_count BIGINT, "
        "unkeyed_count BIGINT, value_bytes BIGINT, per_second DOUBLE"
    )

    def values(self, messages: DataFrame) -> DataFrame:
        return parsing.validate(messages).selectExpr(
            "topic",
            "arrived_at",
            "well_formed",
            "msg_key IS NULL AS unkeyed",
            "coalesce(octet_length(msg_value), 0) AS bytes",
        )

    def aggregates(self) -> list[Column]:
        return [
            F.expr("count(*) AS message_count"),
            F.expr("count_if(NOT well_formed) AS malformed_count"),
            F.expr("count_if(unkeyed) AS unkeyed_count"),
            F.expr("sum(bytes) AS value_bytes"),
            F.expr(f"count(*) / {self.window.length.total_seconds()}D AS per_second"),
        ]

    def result(self) -> DataFrame:
        slots = OrderedRows.of(self.table.read(), ["topic"], ["slot_end"])
        with_previous_total = slots.with_earlier(
            earlier=("sum", "message_count")
        ).rows()
        running_total = F.expr("coalesce(earlier, 0) + message_count")
        return with_previous_total.withColumn("running_count", running_total).drop(
            "earlier"
        )


class ReportingStations(WindowAggregationJob):
    """Estimates the distinct station count per topic. A sudden drop indicates a network outage."""

    name = "reporting_stations"
    group = ("topic",)
    schema = "topic STRING, window_end TIMESTAMP, message_count BIGINT, station_estimate BIGINT"
    # 2**14 registers give a standard error of 0.8% in at most 16 KB per window.
    _SKETCH_BITS = 14
    # A task with more windows than this falls back to sort-based aggregation. This many sketches use up to 64 MB.
    _SKETCHES_IN_MEMORY = 4096

    def tuning(self) -> dict[str, str]:
        return {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
                self._SKETCHES_IN_MEMORY
            )
        }

    def values(self, messages: DataFrame) -> DataFrame:
        # Hash the station ID first: HLL sketches ignore the empty string, which is a valid ID.
        station_hash = F.xxhash64(field_text("msg_value", 0)).alias("station")
        return (
            parsing.validate(messages)
            .filter("well_formed")
            .select("topic", "arrived_at", station_hash)
        )

    def aggregates(self) -> list[Column]:
        sketch = F.hll_sketch_agg("station", self._SKETCH_BITS)
        return [
            F.expr("count(*) AS message_count"),
            F.hll_sketch_estimate(sketch).alias("station_estimate"),
        ]
