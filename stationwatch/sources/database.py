"""Shared tables backed by a database whose inserts are upserts by primary key, such as Cassandra.

The tables must exist, and the database's Spark connector must be on the classpath. The database has
last-write-wins semantics, so readings must be written in log order, as the analyzer does.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.operators.ordering import keep_max_per_key
from stationwatch.schemas import LOG_ORDER, READING_KEY
from stationwatch.settings import DatabaseSettings
from stationwatch.sources.stores import Stores


class DatabaseTable:
    """A database table. Writes are idempotent, so labels are ignored."""

    def __init__(
        self, spark: SparkSession, settings: DatabaseSettings, name: str, schema: str
    ):
        self.spark = spark
        self.connector = settings.connector
        self.options = {**settings.options, "table": name}
        self.columns = list(schemas.parse_column_types(schema))

    def write(self, df: DataFrame, label: str | None = None) -> int:
        observation = Observation()
        df = df.select(*self.columns).observe(observation, F.expr("count(*) AS rows"))
        df.write.format(self.connector).options(**self.options).mode("append").save()
        return observation.get["rows"]

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(self.connector)
            .options(**self.options)
            .load()
            .select(*self.columns)
        )


class DatabaseReadings(DatabaseTable):
    """Database-backed readings store."""

    def upsert(self, parsed_messages: DataFrame, label: str | None = None) -> None:
        self.write(keep_max_per_key(parsed_messages, READING_KEY, LOG_ORDER), label)

    def readings(self) -> DataFrame:
        return self.read()


def create_database_stores(spark: SparkSession, settings: DatabaseSettings) -> Stores:
    """Return the three shared tables, using the table names configured in `settings`."""
    return Stores(
        readings=DatabaseReadings(
            spark, settings, settings.readings_table, schemas.READINGS_SCHEMA
        ),
        averages=DatabaseTable(
            spark, settings, settings.averages_table, schemas.AVERAGES_SCHEMA
        ),
        monthly=DatabaseTable(
            spark, settings, settings.monthly_table, schemas.MONTHLY_SCHEMA
        ),
    )
