"""Publish lines from station files as keyed messages."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from stationwatch.metrics import RunMetrics
from stationwatch.operators import feed
from stationwatch.session import cached, run_concurrently
from stationwatch.settings import FeederSettings
from stationwatch.sources.tables import TableLayout, AppendOnlyTable
from stationwatch.sources.topics import Topics, create_folder_topics

log = logging.getLogger(__name__)

ORDER_BY_NAME = ("file_name", "line_no")
ORDER_BY_MODIFIED_TIME = ("modified_at", *ORDER_BY_NAME)


class Feeder:
    """Publishes files to a topic and records those aborted by a malformed line in `stopped_files`."""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        settings: FeederSettings = FeederSettings(),
        topics: Topics | None = None,
    ):
        self.spark = spark
        self.topics = topics or create_folder_topics(spark, home)
        self.settings = settings
        layout = TableLayout(
            "file_name STRING, modified_at TIMESTAMP, stop_line BIGINT"
        )
        self.stopped_files = AppendOnlyTable(spark, f"{home}/stopped_files", layout)

    def send(
        self,
        files: DataFrame,
        order_by: tuple[str, ...] = ORDER_BY_NAME,
        label: str | None = None,
    ) -> RunMetrics:
        """Publish the files' lines, sorted by `order_by` within each key. A label makes this idempotent."""
        start_time = time.monotonic()
        chunks = feed.split_files(files, self.settings)
        messages = feed.to_messages(chunks, self.settings)
        with cached(chunks):
            published_count, stopped_count = run_concurrently(
                self.spark,
                lambda: self.topics.publish(
                    self.settings.topic, messages, order_by, label
                ),
                lambda: self.stopped_files.write(
                    chunks.filter("stop_line IS NOT NULL"), label
                ),
            )
        if stopped_count:
            log.warning(
                "a faulty line stopped %d files; see %s",
                stopped_count,
                self.stopped_files.path,
            )
        metrics = RunMetrics(
            "feeder",
            self.settings.topic,
            published_count,
            time.monotonic() - start_time,
        )
        log.info("%s", metrics)
        return metrics

    def published(self) -> DataFrame:
        """Read the topic's messages with their source file and line number."""
        return self.topics.read(self.settings.topic, *feed.ORIGIN_HEADERS)
