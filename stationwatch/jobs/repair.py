"""Reprocess quarantined messages, republishing those that had only formatting errors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.lines import (
    TEMPERATURE_FIELD,
    field_number,
    field_text,
    is_well_formed,
    mended,
)
from stationwatch.functions.tuning import with_pushdown_barrier
from stationwatch.schemas import LOG_ORDER
from stationwatch.session import cached
from stationwatch.sources.tables import TableLayout, AppendOnlyTable
from stationwatch.sources.topics import Topics, create_folder_topics

log = logging.getLogger(__name__)

_MESSAGE_KEY_COLUMNS = ["topic", "msg_partition", "msg_offset"]
# Headers that link a repaired message to the original it replaces.
_SOURCE_COLUMNS = [
    "source_arrived_at",
    "source_topic",
    "source_partition",
    "source_offset",
]


class Repairer:
    """Repairs and republishes malformed messages, tracking outcomes in `repaired` and `unrepairable`."""

    def __init__(self, spark: SparkSession, home: str, topics: Topics | None = None):
        self.topics = topics or create_folder_topics(spark, home)
        self.repaired = AppendOnlyTable(
            spark,
            f"{home}/repairs/repaired",
            TableLayout(f"{schemas.MESSAGES_SCHEMA}, run BIGINT"),
        )
        self.unrepairable = AppendOnlyTable(
            spark, f"{home}/repairs/unrepairable", TableLayout(schemas.MESSAGES_SCHEMA)
        )
        self._published = AppendOnlyTable(
            spark, f"{home}/repairs/published", TableLayout("run BIGINT")
        )

    def work_off(self, malformed_df: DataFrame) -> int:
        """Repair malformed messages not processed by an earlier run and return the number published.

        Repairs are persisted before publishing. After a failure, the next run replays the same messages
        under the same label, so a topic that tracks labels receives no duplicates.
        """
        processed_keys = (
            self.repaired.read()
            .select(_MESSAGE_KEY_COLUMNS)
            .union(self.unrepairable.read().select(_MESSAGE_KEY_COLUMNS))
        )
        unprocessed_df = malformed_df.join(
            processed_keys, _MESSAGE_KEY_COLUMNS, "left_anti"
        )
        attempts_df = unprocessed_df.withColumn(
            "mend", with_pushdown_barrier(mended("msg_value"))
        )
        attempts_df = attempts_df.withColumn("succeeds", is_well_formed("mend"))
        run_id = self._published.read().count() + 1
        with cached(attempts_df):
            self.unrepairable.write(attempts_df.filter("NOT succeeds"))
            repaired_df = attempts_df.filter("succeeds").withColumns(
                {"msg_value": F.col("mend"), "run": F.lit(run_id)}
            )
            self.repaired.write(repaired_df, f"run{run_id}")
        return self._publish(run_id)

    def report(self) -> DataFrame:
        """Return every processed message with its status and, if repaired, its corrected value."""
        repaired_df = self.repaired.read().select(
            *_MESSAGE_KEY_COLUMNS,
            "msg_key",
            F.lit("repaired").alias("status"),
            F.col("msg_value").alias("repaired_value"),
            field_text("msg_value", 0).alias("wsid"),
            field_number("msg_value", TEMPERATURE_FIELD).alias("temperature"),
        )
        unrepairable_df = self.unrepairable.read().selectExpr(
            *_MESSAGE_KEY_COLUMNS, "msg_key", "'unrepairable' AS status"
        )
        return repaired_df.unionByName(unrepairable_df, allowMissingColumns=True)

    def _publish(self, run_id: int) -> int:
        pending_df = self.repaired.read().filter(F.col("run") == run_id)
        source_headers = [
            F.col(column).alias(header)
            for column, header in zip(LOG_ORDER, _SOURCE_COLUMNS)
        ]
        published_count = 0
        for (topic,) in pending_df.select("topic").distinct().toLocalIterator():
            messages = pending_df.filter(F.col("topic") == topic).select(
                "msg_key", "msg_value", *source_headers
            )
            published_count += self.topics.publish(
                topic, messages, _SOURCE_COLUMNS, f"repair{run_id}"
            )
        self._published.write(
            pending_df.sparkSession.range(run_id, run_id + 1, 1, 1).toDF("run")
        )
        log.info("published %d repaired messages", published_count)
        return published_count
