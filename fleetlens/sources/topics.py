"""Topics: streams of `msg_offset`, `arrived_at`, `msg_key` and `payload`.

A topic is backed by Kafka or a directory of Parquet files. Both expose the same schema to jobs.
"""

from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.clock import utc_wall_clock
from fleetlens.sources.files import read_files, stream_files
from fleetlens.sources.locations import Location
from fleetlens.sources.tables import AppendTable, Load

KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    def subscribe(self, limit: int | None = None) -> DataFrame:
        """Stream records from the earliest offset, with `limit` capping each micro-batch."""

    def read(self) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""

    def publish(self, df: DataFrame, load: Load) -> None:
        """Publish records with a `payload` and an optional `msg_key`."""


def open_topic(spark: SparkSession, address: str, binary: bool = False) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name[?option=value]` or in a directory."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, address, binary)
    return FolderTopic(spark, address, binary)


def create_topic(spark: SparkSession, address: str, binary: bool = False) -> Topic:
    """Open a topic for publishing, creating any directory up front so consumers can subscribe."""
    if not address.startswith(KAFKA_SCHEME):
        Location(spark, address).create_folder()
    return open_topic(spark, address, binary)


class FolderTopic:
    """A Parquet-backed topic for one producer at a time. Publishing is idempotent per load."""

    def __init__(self, spark: SparkSession, path: str, binary: bool = False):
        self.schema = (
            schemas.BINARY_TOPIC_SCHEMA if binary else schemas.TEXT_TOPIC_SCHEMA
        )
        self.table = AppendTable(spark, path, self.schema)

    def subscribe(self, limit: int | None = None) -> DataFrame:
        return stream_files(self.table.root, self.schema, limit=limit)

    def read(self) -> DataFrame:
        return read_files(self.table.root, self.schema)

    def publish(self, df: DataFrame, load: Load) -> None:
        """Append records, preserving any existing `msg_offset` for traceability to the source.

        Other records need a unique, zero-based `position`, added to the topic's next offset.
        """
        if "msg_offset" not in df.columns:
            df = df.withColumn("msg_offset", F.col("position") + self._next_offset())
        timestamped_df = _ensure_msg_key(df).withColumn(
            "arrived_at", utc_wall_clock(F.current_timestamp())
        )
        self.table.append(timestamped_df, load)

    def _next_offset(self) -> int:
        """Return the next unused offset.

        Offsets increase across loads, so only each writer's latest load normally needs reading.
        """
        latest_loads = {load.writer: load for load in self.table.loads()}
        max_offset = (
            _get_max_offset(self.table.read_loads(latest_loads.values()))
            if latest_loads
            else None
        )
        if max_offset is None:
            max_offset = _get_max_offset(self.table.read())
        return 0 if max_offset is None else max_offset + 1


class KafkaTopic:
    """A Kafka topic using Spark's connector. Retried batches are resent (at-least-once)."""

    CONNECTOR = "kafka"
    RECORDS_PER_BATCH = 100_000_000
    # Kafka offsets are per partition, so the last digits of `msg_offset` encode the partition.
    MAX_PARTITIONS = 100_000

    def __init__(self, spark: SparkSession, address: str, binary: bool = False):
        parts = urlsplit(address)
        self.spark = spark
        self.name = parts.path.strip("/")
        self.options = {
            "kafka.bootstrap.servers": parts.netloc,
            **dict(parse_qsl(parts.query)),
        }
        self.payload_type = "binary" if binary else "string"
        if not (parts.netloc and self.name):
            raise ValueError(
                "a Kafka address needs servers and a topic: kafka://host:port/name"
            )

    def subscribe(self, limit: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format(self.CONNECTOR).option(
            "startingOffsets", "earliest"
        )
        reader = reader.option("maxOffsetsPerTrigger", limit or self.RECORDS_PER_BATCH)
        return self.from_connector(
            reader.options(subscribe=self.name, **self.options).load()
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.CONNECTOR).options(
            subscribe=self.name, **self.options
        )
        return self.from_connector(reader.load())

    def publish(self, df: DataFrame, load: Load) -> None:
        writer = self.to_connector(df).write.format(self.CONNECTOR).mode("append")
        writer.options(topic=self.name, **self.options).save()

    def from_connector(self, df: DataFrame) -> DataFrame:
        """Convert Kafka connector rows to the topic schema."""
        return df.select(
            (F.col("offset") * self.MAX_PARTITIONS + F.col("partition")).alias(
                "msg_offset"
            ),
            utc_wall_clock(F.col("timestamp")).alias("arrived_at"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast(self.payload_type).alias("payload"),
        )

    def to_connector(self, df: DataFrame) -> DataFrame:
        """Convert topic records to the Kafka connector's `key` and `value` columns."""
        return _ensure_msg_key(df).select("msg_key", "payload").toDF("key", "value")


def _get_max_offset(df: DataFrame) -> int | None:
    return df.agg(F.max("msg_offset")).first()[0]


def _ensure_msg_key(df: DataFrame) -> DataFrame:
    if "msg_key" in df.columns:
        return df
    return df.withColumn("msg_key", F.lit(None).cast("string"))
