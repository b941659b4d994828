"""End-to-end pipelines of streaming jobs that are linked by topics and share an output root."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar, TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.messages import ALERT_CODES
from fleetlens.functions.photos import OBJECT_SUFFIX, size_and_md5
from fleetlens.operators.alerts import RECIPIENT, SENDER, count_by_route
from fleetlens.operators.decoding import decode_messages
from fleetlens.operators.fleet import fleet_report
from fleetlens.sources.objects import IGNORED_NAMES
from fleetlens.sources.topics import open_topic
from fleetlens.streaming.alerts import AlertRouting, PhotoOutbox
from fleetlens.streaming.history import HistoryArchive, HistoryLoad, HistoryPublish
from fleetlens.streaming.job import StreamJob
from fleetlens.streaming.photos import ImageStore, PhotoPublish
from fleetlens.streaming.telemetry import LogReplay, TelemetryIngest

Job = TypeVar("Job", bound=StreamJob)


@dataclass(kw_only=True)
class Flow(ABC):
    """Base pipeline. Each stage has its own checkpoint, so it can stop and resume independently."""

    spark: SparkSession = field(kw_only=False, repr=False)
    output: str
    batch_limit: int | None = None
    stages: list[StreamJob] = field(default_factory=list, init=False)

    # Whether each stage consumes the previous stage's output.
    chained: ClassVar[bool] = True

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the flow's result, based on the data its stages have written so far."""

    def start(self, until_caught_up: bool = False) -> list[StreamingQuery]:
        """Start or resume all stages concurrently."""
        return [stage.start(until_caught_up) for stage in self.stages]

    def follow(self) -> None:
        """Run until every stage has been stopped or has failed."""
        _await_all(self.start())

    def catch_up(self) -> DataFrame:
        """Process all available data through every stage, stop, and return `result()`."""
        if self.chained:
            for stage in self.stages:
                stage.start(until_caught_up=True).awaitTermination()
        else:
            _await_all(self.start(until_caught_up=True))
        return self.result()

    def path(self, name: str) -> str:
        """Return the path of the named output under the flow's output root."""
        return f"{self.output}/{name}"

    def add_stage(self, job_cls: type[Job], **kwargs) -> Job:
        """Create a job as the next stage, with its checkpoint under the flow's output root."""
        checkpoint = self.path(f"checkpoints/{job_cls.__name__}")
        stage = job_cls(
            self.spark, checkpoint=checkpoint, batch_limit=self.batch_limit, **kwargs
        )
        self.stages.append(stage)
        return stage


@dataclass(kw_only=True)
class Fanout(Flow):
    """Run ingestion and alert routing concurrently, each consuming every record of one topic."""

    topic: str
    alert_topic: str | None = None
    codes: tuple[float, ...] = ALERT_CODES

    chained = False

    def __post_init__(self):
        lake = self.path("lake")
        quarantine = self.path("quarantine")
        self.ingest = self.add_stage(
            TelemetryIngest, topic=self.topic, lake=lake, quarantine=quarantine
        )
        alert_topic = self.alert_topic or self.path("alert_topic")
        self.routing = self.add_stage(
            AlertRouting, topic=self.topic, alert_topic=alert_topic, codes=self.codes
        )

    def result(self) -> DataFrame:
        """Return record counts per route for the source topic and for each output."""
        null_col = F.lit(None)
        dfs_by_location = {
            "records": decode_messages(open_topic(self.spark, self.topic).read()),
            "in_lake": self.ingest.result().withColumn("reject_reason", null_col),
            "in_quarantine": self.ingest.rejects.read().withColumn(
                "violation_code", null_col
            ),
            "in_alert_topic": decode_messages(self.routing.result()),
        }
        return count_by_route(dfs_by_location, self.codes)


@dataclass(kw_only=True)
class LogsToReport(Flow):
    """Ingest a folder of drone logs into the lake via a topic, and build the fleet report."""

    folder: str
    topic: str | None = None
    ignore: tuple[str, ...] = IGNORED_NAMES

    def __post_init__(self):
        topic = self.topic or self.path("topic")
        self.replay = self.add_stage(
            LogReplay, folder=self.folder, topic=topic, ignore=self.ignore
        )
        lake = self.path("lake")
        quarantine = self.path("quarantine")
        self.ingest = self.add_stage(
            TelemetryIngest, topic=topic, lake=lake, quarantine=quarantine
        )

    def result(self) -> DataFrame:
        return fleet_report(self.ingest.result())


@dataclass(kw_only=True)
class AlertsToOutbox(Flow):
    """Route a topic's alerts to the alert topic, then write notifications with photos attached."""

    topic: str
    photos: str
    alert_topic: str | None = None
    codes: tuple[float, ...] = ALERT_CODES
    sender: str = SENDER
    recipient: str = RECIPIENT

    def __post_init__(self):
        alert_topic = self.alert_topic or self.path("alert_topic")
        self.routing = self.add_stage(
            AlertRouting, topic=self.topic, alert_topic=alert_topic, codes=self.codes
        )
        self.mailing = self.add_stage(
            PhotoOutbox,
            topic=alert_topic,
            photos=self.photos,
            outbox=self.path("outbox"),
            sender=self.sender,
            recipient=self.recipient,
        )

    def result(self) -> DataFrame:
        return self.mailing.result()


@dataclass(kw_only=True)
class PhotosToStore(Flow):
    """Publish the photos referenced by a topic's messages to the image topic, then store them."""

    topic: str
    photos: str
    image_topic: str | None = None
    suffix: str = OBJECT_SUFFIX

    def __post_init__(self):
        image_topic = self.image_topic or self.path("image_topic")
        self.publishing = self.add_stage(
            PhotoPublish,
            topic=self.topic,
            photos=self.photos,
            image_topic=image_topic,
            missing=self.path("missing"),
        )
        self.store = self.add_stage(
            ImageStore, topic=image_topic, root=self.path("store"), suffix=self.suffix
        )

    def result(self) -> DataFrame:
        """Return each stored object's size, MD5 digest and publish count (`sent`)."""
        objects_df = self.store.result().select("object_name", *size_and_md5("content"))
        object_name = F.concat("msg_key", F.lit(self.suffix)).alias("object_name")
        counts_df = (
            self.publishing.result()
            .groupBy(object_name)
            .agg(F.count("*").alias("sent"))
        )
        return objects_df.join(counts_df, "object_name")


@dataclass(kw_only=True)
class HistoryFilesToTable(Flow):
    """Load a folder of history files into a typed table via a topic and the archive."""

    folder: str
    topic: str | None = None
    ignore: tuple[str, ...] = IGNORED_NAMES

    def __post_init__(self):
        topic = self.topic or self.path("topic")
        archive = self.path("archive")
        self.publishing = self.add_stage(
            HistoryPublish, folder=self.folder, topic=topic, ignore=self.ignore
        )
        self.archiving = self.add_stage(HistoryArchive, topic=topic, archive=archive)
        table = self.path("table")
        quarantine = self.path("quarantine")
        self.loading = self.add_stage(
            HistoryLoad, archive=archive, table=table, quarantine=quarantine
        )

    def result(self) -> DataFrame:
        return self.loading.result()


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any.

    Spark logs each failure immediately, even though raising it is deferred.
    """
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise failures[0]
