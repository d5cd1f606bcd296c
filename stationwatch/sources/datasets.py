"""Readers for the Parquet tables that describe one station network."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationwatch import schemas

MESSAGE_LOG = "weather_messages"
FEED_FILES = "feed_files"


@dataclass(frozen=True)
class Dataset:
    """Typed readers for ``<folder>/<table>.parquet``. Each table is a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def messages(self) -> DataFrame:
        """Read the archived message log, in no particular order."""
        return self._scan(MESSAGE_LOG, schemas.MESSAGES_SCHEMA)

    def readings(self) -> DataFrame:
        """Read the stored readings, one row per reading key."""
        return self._scan("stored_readings", schemas.READINGS_SCHEMA)

    def monthly(self) -> DataFrame:
        """Read the monthly statistics written by previous runs."""
        return self._scan("monthly_temperature", schemas.MONTHLY_SCHEMA)

    def files(self) -> DataFrame:
        """Read the feeder's input, one row per file."""
        return self._scan(FEED_FILES, schemas.FILES_SCHEMA)

    def stations(self) -> DataFrame:
        """Read the station list, with areas and locations."""
        return self._scan("weather_stations", schemas.STATIONS_SCHEMA)

    def reviews(self) -> DataFrame:
        """Read the manual reviews that label stored temperatures as faulty or valid."""
        return self._scan("reading_reviews", schemas.REVIEWS_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the queued requests for the monthly aggregator."""
        return self._scan("month_requests", schemas.REQUESTS_SCHEMA)

    def consumer_offsets(self) -> DataFrame:
        """Read the offsets committed by consumers of the message log."""
        return self._scan("consumer_offsets", schemas.CONSUMER_OFFSETS_SCHEMA)

    def archived_temperatures(self) -> DataFrame:
        """Read the temperatures of historical station-months, restored from an archive."""
        return self._scan("archived_temperatures", schemas.ARCHIVED_TEMPERATURES_SCHEMA)

    def events(self) -> DataFrame:
        """Read a keyed, non-weather time series, inferring the schema from its files."""
        return self.spark.read.parquet(self.path("events"))

    def _scan(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
