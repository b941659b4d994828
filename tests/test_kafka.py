"""Test jobs on Kafka URIs with a fake connector and placeholder brokers."""

import json
import sys
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import datasource

from fleetlens import schemas
from fleetlens.sources.tables import Load
from fleetlens.sources.topics import KafkaTopic, open_topic
from fleetlens.streaming.alerts import AlertRouting
from tests.building import make_dataframe, payload

BROKERS = "one.example:9092,two.example:9092"
SENT_AT = datetime(2025, 4, 12, 8, 30, 0, 500_000, timezone.utc)
# Each record is (key, value, partition, offset, timestamp).
PENDING_RECORDS = [
    (None, payload(violation_code=4).encode(), 3, 7, SENT_AT),
    ("é".encode(), payload().encode(), 0, 7, SENT_AT),
]


class FakeKafkaDataSource(datasource.DataSource):
    """Serve `PENDING_RECORDS` as topic `iot` and write published records to the `spool` path."""

    @classmethod
    def name(cls):
        return "stand_in_for_kafka"

    def schema(self):
        return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

    def reader(self, schema):
        assert self.options["kafka.bootstrap.servers"] == BROKERS
        assert self.options["subscribe"] == "iot"
        return FakeKafkaReader()

    def simpleStreamReader(self, schema):
        assert (self.options["subscribe"], self.options["startingOffsets"]) == (
            "iot",
            "earliest",
        )
        assert self.options["maxOffsetsPerTrigger"] == "500"
        return FakeKafkaStreamReader()

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(f"{self.options['spool']}/{self.options['topic']}")


class FakeKafkaReader(datasource.DataSourceReader):
    def read(self, partition):
        return iter(PENDING_RECORDS)


class FakeKafkaStreamReader(datasource.SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"read": 0}

    def read(self, start):
        return iter(PENDING_RECORDS[start["read"] :]), {"read": len(PENDING_RECORDS)}

    def readBetweenOffsets(self, start, end):
        return iter(PENDING_RECORDS[start["read"] : end["read"]])


class FakeKafkaWriter(datasource.DataSourceWriter):
    def __init__(self, prefix: str):
        self.prefix = prefix

    def write(self, rows):
        for row in rows:
            record = json.dumps(row.asDict(), default=list)
            Path(f"{self.prefix}-{uuid.uuid4()}").write_text(record)
        return datasource.WriterCommitMessage()


@pytest.fixture(scope="module")
def connected(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaDataSource)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KafkaTopic, "CONNECTOR", FakeKafkaDataSource.name())
        yield spark


def test_kafka_records_are_mapped_to_topic_schema(connected):
    topic_df = open_topic(connected, f"kafka://{BROKERS}/iot").read()
    assert (
        topic_df.dtypes
        == make_dataframe(connected, schemas.TEXT_TOPIC_SCHEMA, []).dtypes
    )
    arrived_at = SENT_AT.replace(tzinfo=None)
    assert sorted(topic_df.collect()) == [
        (700_000, arrived_at, "é", payload()),
        (700_003, arrived_at, None, payload(violation_code=4)),
    ]


def test_alerts_are_routed_between_kafka_topics(connected, tmp_path):
    job = AlertRouting(
        connected,
        topic=f"kafka://{BROKERS}/iot",
        alert_topic=f"kafka://{BROKERS}/alert?spool={tmp_path}",
        checkpoint=f"{tmp_path}/checkpoint",
        batch_limit=500,
    )
    job.start(until_caught_up=True).awaitTermination()
    [published] = [json.loads(path.read_text()) for path in tmp_path.glob("alert-*")]
    assert published["key"] is None
    assert json.loads(published["value"]) == json.loads(payload(violation_code=4))


def test_binary_topic_preserves_keys_and_payloads(connected, tmp_path):
    topic_df = open_topic(connected, f"kafka://{BROKERS}/iot", binary=True).read()
    assert min(topic_df.collect())[2:] == ("é", payload().encode())

    photo_df = make_dataframe(
        connected, "msg_key STRING, payload BINARY", [("7", b"\xff\xd8\x00")]
    )
    image_topic = open_topic(
        connected, f"kafka://{BROKERS}/images?spool={tmp_path}", binary=True
    )
    image_topic.publish(photo_df, Load("job"))
    [published] = [json.loads(path.read_text()) for path in tmp_path.glob("images-*")]
    assert published == {"key": "7", "value": [0xFF, 0xD8, 0]}


def test_publishing_requires_checkpoint(connected):
    job = AlertRouting(
        connected,
        topic=f"kafka://{BROKERS}/iot",
        alert_topic=f"kafka://{BROKERS}/alert",
    )
    with pytest.raises(ValueError, match="checkpoint"):
        job.start()


def test_kafka_uri_requires_topic(spark):
    with pytest.raises(ValueError, match="topic"):
        open_topic(spark, f"kafka://{BROKERS}")
