"""Tables bootstrapped from the lake and then upserted from the telemetry topic."""

from abc import abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.functions.messages import drone_bucket, is_failure
from fleetlens.functions.numbers import sum_columns
from fleetlens.operators.decoding import decode_valid_messages
from fleetlens.operators.lake import compute_daily_totals, get_latest_per_drone
from fleetlens.sources.lake import read_lake
from fleetlens.sources.tables import Load, SnapshotTable
from fleetlens.streaming.job import StreamJob


@dataclass(kw_only=True)
class SeededJob(StreamJob):
    """A job that seeds `output` from the lake, then merges in each micro-batch's aggregates."""

    lake: str
    topic: str
    table: str
    interval: float = 60
    output: SnapshotTable = field(init=False, repr=False)

    rereads_batch = False

    @abstractmethod
    def summarise(self, messages: DataFrame, streamed: bool) -> DataFrame:
        """Aggregate only the given messages into output table rows."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge a union of partial aggregates into output table rows."""

    @property
    def home(self) -> str:
        return self.table

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        if not self.output.latest_snapshot():
            self.output.publish(
                self.summarise(read_lake(self.spark, self.lake), streamed=False)
            )
        return super().start(until_caught_up)

    def source(self) -> DataFrame:
        messages = decode_valid_messages(self.subscribe(self.topic))
        return messages.select("msg_offset", *schemas.MESSAGE_FIELDS)

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self.output.merge(self.summarise(batch_df, streamed=True), load, self.combine)


@dataclass(kw_only=True)
class StatusUpsert(SeededJob):
    """Upsert the latest message per drone. Late-arriving messages never overwrite newer ones."""

    buckets: int = 16

    def __post_init__(self):
        schema = f"{schemas.MESSAGE_SCHEMA}, source STRING, msg_offset BIGINT, failed BOOLEAN, bucket INT"
        self.output = SnapshotTable(self.spark, self.table, schema, "bucket")

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        self.require_unchanged("buckets")
        return super().start(until_caught_up)

    def summarise(self, messages: DataFrame, streamed: bool) -> DataFrame:
        tagged_df = messages.withColumn(
            "source", F.lit("stream" if streamed else "lake")
        )
        bucket = drone_bucket(self.buckets)
        return get_latest_per_drone(tagged_df).withColumns(
            {"failed": is_failure(), "bucket": bucket}
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return get_latest_per_drone(partials_df)

    def result(self) -> DataFrame:
        return self.output.read().drop("bucket")


@dataclass(kw_only=True)
class DailyTotalsUpsert(SeededJob):
    """Upsert totals per day and drone. A late message updates only its own day's partition."""

    COUNTS = ("messages", "violations", "alerts", "failures", "from_loads")

    def __post_init__(self):
        counts_ddl = ", ".join(f"{name} BIGINT" for name in self.COUNTS)
        schema = f"day DATE, drone_id DOUBLE, {counts_ddl}"
        self.output = SnapshotTable(self.spark, self.table, schema, "day")

    def summarise(self, messages: DataFrame, streamed: bool) -> DataFrame:
        from_loads = F.col("messages") if streamed else F.lit(0).cast("bigint")
        return compute_daily_totals(messages).withColumn("from_loads", from_loads)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("day", "drone_id").agg(*sum_columns(*self.COUNTS))

    def result(self) -> DataFrame:
        return self.output.read()
