"""Configuration options and defaults for the feeder and the analyzer."""

import re
import tomllib
from dataclasses import dataclass, field
from datetime import timedelta

from stationwatch.functions.bands import BANDS
from stationwatch.functions.clock import SlidingWindow
from stationwatch.functions.lines import TEMPERATURE_FIELD, require_numeric_field

MAIN_TOPIC = "weather.rawdata"
ALERT_TOPIC = "weather.abnormal"
TOPIC_PARTITIONS = 3

SLOT = timedelta(seconds=2)
MOVING_WINDOW = SlidingWindow(length=3 * SLOT, slide=SLOT)


def parse_topic_names(topics: str) -> list[str]:
    """Return the sorted, distinct names in a comma-separated topic list."""
    return sorted(set(topics.split(",")))


def is_valid_topic_name(topic: str) -> bool:
    """Return whether the name is valid, without escaping, as both a Kafka topic and a directory name."""
    return bool(re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]{0,248}", topic))


def validate_topic_name(topic: str) -> str:
    """Return the topic name, or raise ValueError if it is invalid."""
    if not is_valid_topic_name(topic):
        raise ValueError(
            f"{topic!r} is not a topic name: use letters, digits, '.', '_' and '-'"
        )
    return topic


@dataclass(frozen=True)
class FeederSettings:
    """Settings for publishing lines. The message key is `key` if set, else the value at `key_field`."""

    topic: str = MAIN_TOPIC
    key: str | None = None
    folder: str = "samples"
    key_field: int = 0

    def __post_init__(self) -> None:
        validate_topic_name(self.topic)
        if self.key_field < 0:
            raise ValueError("key_field counts from 0")


@dataclass(frozen=True)
class AnalyzerSettings:
    """Input, moving-average and alerting settings for the analyzer.

    `window` and `slide` are measured in batches of `batch_seconds`. `max_rate` limits the messages
    read per second from each partition. With `measured_only`, missing-value sentinels, NaN and
    infinities are excluded from averages and alerts.
    """

    topics: str = MAIN_TOPIC
    alert_topic: str = ALERT_TOPIC
    metric_field: int = TEMPERATURE_FIELD
    batch_seconds: float = 2.0
    window: int = 3
    slide: int = 1
    threshold: float = 0.3
    band: str = "relative"
    measured_only: bool = False
    max_rate: int = 5000

    def __post_init__(self) -> None:
        validate_topic_name(self.alert_topic)
        require_numeric_field(self.metric_field)
        if self.band not in BANDS:
            raise ValueError(f"band must be one of {', '.join(BANDS)}")
        if self.threshold < 0:
            raise ValueError("threshold must not be negative")
        if self.sliding_window.slots < 1 or self.batch_cap < 1:
            raise ValueError("max_rate must allow at least one message per batch")

    @property
    def batch(self) -> timedelta:
        return timedelta(seconds=self.batch_seconds)

    @property
    def sliding_window(self) -> SlidingWindow:
        return SlidingWindow(self.window * self.batch, self.slide * self.batch)

    @property
    def batch_cap(self) -> int:
        """Maximum messages per partition in a micro-batch, which is triggered once per slide interval."""
        return int(self.max_rate * self.batch_seconds * self.slide)


@dataclass(frozen=True)
class DatabaseSettings:
    """Database settings for the shared tables: Spark connector, connector options and table names."""

    connector: str = "org.apache.spark.sql.cassandra"
    options: dict[str, str] = field(default_factory=dict)
    readings_table: str = "readings"
    averages_table: str = "moving_average"
    monthly_table: str = "monthly_temperature"


@dataclass(frozen=True)
class Settings:
    """Top-level deployment configuration.

    Checkpoints are stored under `home`, along with the shared tables (unless `database` is set) and
    topics (unless `brokers` points to a Kafka cluster). `kafka_options` is passed to the Kafka connector.
    """

    home: str | None = None
    brokers: str | None = None
    topic_partitions: int = TOPIC_PARTITIONS
    kafka_options: dict[str, str] = field(default_factory=dict)
    database: DatabaseSettings | None = None
    feeder: FeederSettings = FeederSettings()
    analyzer: AnalyzerSettings = AnalyzerSettings()

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Override defaults from a TOML file with optional [database], [feeder] and [analyzer] sections."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        section_types = {
            "database": DatabaseSettings,
            "feeder": FeederSettings,
            "analyzer": AnalyzerSettings,
        }
        sections = {
            name: section_type(**config[name])
            for name, section_type in section_types.items()
            if name in config
        }
        return cls(**config | sections)
