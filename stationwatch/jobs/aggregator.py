"""Compute monthly temperature statistics on demand and upsert them."""

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas, scratch
from stationwatch.metrics import RunMetrics
from stationwatch.operators import monthly
from stationwatch.schemas import LOG_ORDER, READING_KEY, STATION_MONTH_KEY
from stationwatch.sources.stores import Stores, create_parquet_stores
from stationwatch.sources.tables import UpsertTable, TableLayout

log = logging.getLogger(__name__)


class MonthlyAggregator:
    """Maintains the monthly statistics table, `table`.

    Each run replaces only the station-months it computes, so reruns are safe. Rows are
    timestamped with `run_time`, which defaults to the write time.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        run_time: datetime | None = None,
        stores: Stores | None = None,
    ):
        self.table = (stores or create_parquet_stores(spark, home)).monthly
        rejected_layout = TableLayout(f"{schemas.REQUESTS_SCHEMA}, refusal STRING")
        self.refused_requests = UpsertTable(
            spark, f"{home}/refused_requests", rejected_layout, ("request_id",)
        )
        self.run_time = run_time

    def aggregate_month(self, readings: DataFrame, year: int, month: int) -> RunMetrics:
        """Upsert one month's statistics for every station with temperature readings in that month."""
        if not isinstance(year, int) or not isinstance(month, int):
            raise TypeError(
                f"year and month must be integers, not {year!r} and {month!r}"
            )
        return self.aggregate(
            monthly.filter_by_month(readings, year, month), f"{year}-{month:02d}"
        )

    def aggregate(
        self, readings: DataFrame, run_name: str = "all months"
    ) -> RunMetrics:
        """Compute and upsert statistics for every station-month in the readings."""
        start_time = time.monotonic()
        observation = Observation()
        total_readings = F.expr("coalesce(sum(reading_count), 0) AS readings")
        written_count = self._store(
            monthly.compute_monthly_statistics(readings).observe(
                observation, total_readings
            )
        )
        reading_count = observation.get["readings"] if written_count else 0
        metrics = RunMetrics(
            "aggregator", run_name, reading_count, time.monotonic() - start_time
        )
        log.info("%s", metrics)
        return metrics

    def serve(self, requests: DataFrame, readings: DataFrame) -> DataFrame:
        """Process queued requests in one pass and write invalid ones to `refused_requests`.

        Returns the upserted rows with the request count for each month.
        """
        validated_requests = monthly.validate_requests(requests)
        if rejected_count := self.refused_requests.write(
            validated_requests.filter("refusal IS NOT NULL")
        ):
            log.warning(
                "refused %d requests; see %s",
                rejected_count,
                self.refused_requests.path,
            )
        months = monthly.get_requested_months(validated_requests)
        statistics = monthly.compute_monthly_statistics(
            monthly.prune_to_months(readings, months)
        )
        return self.keep(statistics.join(months, ["year", "month"]))

    def refresh(self, parsed_messages: DataFrame, readings: DataFrame) -> DataFrame:
        """Recompute only the station-months affected by new messages.

        Returns the upserted rows with a change_kind of insert or update.
        """
        changes = scratch.materialize(
            parsed_messages.select(*READING_KEY, "temperature", *LOG_ORDER)
        )
        existing_keys = self.table.read().selectExpr(
            *STATION_MONTH_KEY, "'update' AS change_kind"
        )
        statistics = monthly.recompute_affected_months(changes, readings)
        joined_df = statistics.join(existing_keys, list(STATION_MONTH_KEY), "left")
        return self.keep(joined_df.fillna("insert", ["change_kind"]))

    def keep(self, statistics: DataFrame) -> DataFrame:
        """Upsert statistics and return them with any extra columns, materialized to avoid recomputation."""
        statistics = scratch.materialize(statistics)
        self._store(statistics)
        return statistics

    def _store(self, statistics: DataFrame) -> int:
        update_time = F.lit(self.run_time) if self.run_time else F.current_timestamp()
        return self.table.write(statistics.withColumn("update_time", update_time))
