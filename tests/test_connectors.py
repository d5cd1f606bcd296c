"""Test file-backed topics, Kafka topics and database stores. No real broker or database is used."""

import pytest

from stationwatch import schemas
from stationwatch.deployment import Deployment
from stationwatch.operators import parsing
from stationwatch.settings import AnalyzerSettings, DatabaseSettings, Settings
from stationwatch.sources.topics import KafkaTopics, create_folder_topics
from tests.stand_ins import FakeKafkaDataSource, FakeCassandraDataSource
from tests.support import create_df, line, make_message, collect_sorted_rows

OUTGOING_SCHEMA = "msg_key STRING, msg_value STRING, place BIGINT"


def test_folder_topic_partitions_by_key_and_preserves_order_across_publishers(
    spark, home
):
    for seq_numbers in ([2, 0, 1], [4, 3]):
        messages_df = create_df(
            spark,
            [(key, "text", seq_no) for seq_no in seq_numbers for key in ("A", None)],
            OUTGOING_SCHEMA,
        )
        assert create_folder_topics(spark, home).publish(
            "news", messages_df, ["place"]
        ) == 2 * len(seq_numbers)
    published_df = create_folder_topics(spark, home).read("news", "place BIGINT")
    rows = collect_sorted_rows(
        published_df, "msg_key", "msg_partition", "msg_offset", "place"
    )
    assert [row[3] for row in rows] == [0, 1, 2, 3, 4] * 2
    assert len({row[:2] for row in rows}) == 2 and len({row[1:3] for row in rows}) == 10


@pytest.mark.parametrize("name", ["", "../outside", "a b", "_hidden", "*"])
def test_rejects_unsafe_topic_names(spark, home, name):
    with pytest.raises(ValueError, match="not a topic name"):
        create_folder_topics(spark, home).subscribe(name)


def test_kafka_preserves_order_and_headers_and_respects_rate_limit(
    spark, home, monkeypatch
):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopics, "connector", FakeKafkaDataSource.name())
    analyzer_settings = AnalyzerSettings(topics="news", max_rate=1)
    deployment = Deployment(
        spark,
        Settings(
            home,
            brokers=f"{home}/broker",
            topic_partitions=1,
            analyzer=analyzer_settings,
        ),
    )
    messages_df = create_df(
        spark,
        [("é", f"line {seq_no}", seq_no) for seq_no in (2, 0, 1)],
        OUTGOING_SCHEMA,
    )
    assert deployment.topics.publish("news", messages_df, ["place"]) == 3
    published_df = deployment.topics.read("news", "place BIGINT")
    assert collect_sorted_rows(
        published_df, "msg_offset", "msg_key", "msg_value", "place"
    ) == [(seq_no, "é", f"line {seq_no}", seq_no) for seq_no in range(3)]

    batches = []
    writer = deployment.messages(deployment.analyzer()).rows.writeStream.option(
        "checkpointLocation", f"{home}/progress"
    )
    streaming_query = writer.foreachBatch(
        lambda batch_df, _: batches.append(sorted(batch_df.collect()))
    ).start()
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert [[row.msg_value for row in batch] for batch in batches] == [
        ["line 0", "line 1"],
        ["line 2"],
    ]


def test_aggregator_reads_and_writes_database_tables(spark, home):
    spark.dataSource.register(FakeCassandraDataSource)
    options = {
        "keyspace": f"{home}/database",
        "readings.schema": schemas.READINGS_SCHEMA,
        "readings.key": " ".join(schemas.READING_KEY),
        "monthly_temperature.schema": schemas.MONTHLY_SCHEMA,
        "monthly_temperature.key": " ".join(schemas.STATION_MONTH_KEY),
    }
    deployment = Deployment(
        spark,
        Settings(
            home, database=DatabaseSettings(FakeCassandraDataSource.name(), options)
        ),
    )
    messages = [
        make_message(n, n, "A", line("A", hour, value))
        for n, hour, value in [(2, 0, 1), (1, 0, 9), (3, 1, 3)]
    ]
    deployment.stores.readings.upsert(
        parsing.parse(create_df(spark, messages, schemas.MESSAGES_SCHEMA))
    )
    assert (
        deployment.aggregator()
        .aggregate_month(deployment.stores.readings.readings(), 2008, 3)
        .records
        == 2
    )
    assert collect_sorted_rows(
        deployment.stores.monthly.read(), "wsid", "high", "low", "variance"
    ) == [("A", 3.0, 1.0, 1.0)]
