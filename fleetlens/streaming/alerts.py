"""Streaming jobs that filter alerts from telemetry and convert them to notifications.

Notifications are written to an outbox table, from which any mailer can deliver them.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.messages import ALERT, ALERT_CODES, ROUTES, has_photo_id
from fleetlens.operators.alerts import RECIPIENT, SENDER, notifications, route_records
from fleetlens.operators.decoding import decode_messages
from fleetlens.sources.photos import open_photos
from fleetlens.sources.scratch import cached
from fleetlens.sources.tables import AppendTable, Load
from fleetlens.sources.topics import create_topic
from fleetlens.streaming.job import StreamJob

BATCH_COUNTS_SCHEMA = "batch BIGINT, alert BIGINT, non_alert BIGINT, corrupt BIGINT"
OUTBOX_SCHEMA = (
    "msg_offset BIGINT, sender STRING, recipient STRING, subject STRING, body STRING"
)
ATTACHMENT_SCHEMA = (
    "drone_id DOUBLE, time DOUBLE, image DOUBLE, photo_status STRING, photo BINARY"
)

log = logging.getLogger(__name__)


@dataclass(kw_only=True)
class AlertRouting(StreamJob):
    """Re-encode messages matching the alert `codes` and publish them to the alert topic.

    Per-batch counts of alerts, non-alerts and corrupt records are logged, and also written to the
    `counts` path if one is set.
    """

    topic: str
    alert_topic: str
    codes: tuple[float, ...] = ALERT_CODES
    counts: str | None = None

    rereads_batch = False

    def __post_init__(self):
        self.output = create_topic(self.spark, self.alert_topic)

    @property
    def home(self) -> str:
        return self.alert_topic

    def source(self) -> DataFrame:
        return self.subscribe(self.topic).select("msg_offset", "payload")

    def process(self, batch_df: DataFrame, load: Load) -> None:
        route = F.col("route")
        with cached(route_records(batch_df, self.codes)) as routed_df:
            self.output.publish(routed_df.filter(route == ALERT), load)
            counts_df = routed_df.agg(
                *(F.count_if(route == name).alias(name) for name in ROUTES)
            )
            log.info("batch %d routed: %s", load.number, counts_df.first().asDict())
            if self.counts:
                metrics_df = counts_df.withColumn(
                    "batch", F.lit(load.number).cast("bigint")
                )
                AppendTable(self.spark, self.counts, BATCH_COUNTS_SCHEMA).append(
                    metrics_df, load
                )

    def result(self) -> DataFrame:
        return self.output.read()


@dataclass(kw_only=True)
class AlertOutbox(StreamJob):
    """Write one notification per alert topic record, regardless of its payload."""

    topic: str
    outbox: str
    sender: str = SENDER
    recipient: str = RECIPIENT

    rereads_batch = False

    def __post_init__(self):
        self.mails = AppendTable(self.spark, self.outbox, OUTBOX_SCHEMA)

    @property
    def home(self) -> str:
        return self.outbox

    def source(self) -> DataFrame:
        return self.subscribe(self.topic).select("msg_offset", "payload")

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self.mails.append(notifications(batch_df, self.sender, self.recipient), load)

    def result(self) -> DataFrame:
        return self.mails.read()


@dataclass(kw_only=True)
class PhotoOutbox(AlertOutbox):
    """Write notifications with each alert's photo attached. A missing photo does not delay them."""

    photos: str

    rereads_batch = True

    def __post_init__(self):
        self.mails = AppendTable(
            self.spark, self.outbox, f"{OUTBOX_SCHEMA}, {ATTACHMENT_SCHEMA}"
        )

    def source(self) -> DataFrame:
        return decode_messages(super().source())

    def process(self, batch_df: DataFrame, load: Load) -> None:
        status = (
            F.when(~has_photo_id(), "none")
            .when(F.isnull("photo"), "missing")
            .otherwise("attached")
        )
        enriched_df = open_photos(self.spark, self.photos).attach(batch_df)
        super().process(enriched_df.withColumn("photo_status", status), load)
