"""Streaming jobs that monitor each drone's alerts, battery level and inactivity."""

import json
from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import (
    arrival_lag_seconds,
    arrival_micros,
    has_valid_time,
    utc_day,
)
from fleetlens.functions.json_text import message_to_json
from fleetlens.functions.messages import ALERT_CODES, drone_bucket, is_alert
from fleetlens.operators import watching
from fleetlens.operators.decoding import (
    decode_messages_with_field,
    decode_valid_messages,
)
from fleetlens.sources.scratch import cached, spooled
from fleetlens.sources.tables import NULL_PARTITION, AppendTable, Load, SnapshotTable
from fleetlens.sources.topics import KAFKA_SCHEME, open_topic
from fleetlens.streaming.job import UNLIMITED_BATCH_SIZE, StreamJob

_STEPS_PER_BATCH = 10**9


class OutOfOrderError(RuntimeError):
    """A record arrived after later offsets for the same drone were already processed."""


@dataclass(kw_only=True)
class StatefulDroneJob(StreamJob):
    """Base job that processes each drone's records in offset order and writes to an `outbox`.

    Input files may be out of offset order, so the whole backlog is staged and processed in steps:
    offset ranges of at most `batch_limit` records. Each step rewrites only the affected state
    `buckets`, and commits the state last so that it is safe to retry.

    Notifications can't be retracted, so a record that arrives behind its drone's state fails the
    job with `OutOfOrderError`. To recover, reprocess from the beginning into a new outbox.
    """

    topic: str
    outbox: str
    batch_limit: int = 100_000_000
    buckets: int = 16

    outbox_schema: ClassVar[str]
    state_schema: ClassVar[str]
    rereads_batch = False

    def __post_init__(self):
        self.notifications = AppendTable(self.spark, self.outbox, self.outbox_schema)
        self.states = SnapshotTable(
            self.spark,
            f"{self.outbox}/_state/{type(self).__name__}",
            f"{self.state_schema}, last_offset BIGINT, bucket INT",
            "bucket",
        )

    @abstractmethod
    def relevant(self, records_df: DataFrame) -> DataFrame:
        """Select the topic records and columns that this job's rule needs."""

    @abstractmethod
    def notify(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the outbox rows for one step."""

    @abstractmethod
    def states_after(
        self, df: DataFrame, state_df: DataFrame, outbox_df: DataFrame
    ) -> DataFrame:
        """Return the state after one step, for its drones and all others in `state_df`."""

    @property
    def home(self) -> str:
        return self.outbox

    def source(self) -> DataFrame:
        self.require_unchanged("buckets")
        limit = (
            self.batch_limit
            if self.topic.startswith(KAFKA_SCHEME)
            else UNLIMITED_BATCH_SIZE
        )
        return self.relevant(open_topic(self.spark, self.topic).subscribe(limit))

    def process(self, batch_df: DataFrame, load: Load) -> None:
        # Sort by offset so each step's filter can skip the other steps' row groups.
        with spooled(batch_df.sortWithinPartitions("msg_offset")) as staged_df:
            first_step = Load(load.writer, load.number * _STEPS_PER_BATCH)
            for number, offsets in enumerate(
                self._steps(staged_df, first_step), first_step.number
            ):
                if not self.states.has(step := Load(load.writer, number)):
                    self._advance(
                        staged_df.filter(F.col("msg_offset").between(*offsets)), step
                    )

    def result(self) -> DataFrame:
        return self.notifications.read()

    def _steps(self, staged_df: DataFrame, first_step: Load) -> list[tuple[int, int]]:
        """Return a batch's offset ranges, fixed once it starts even if `batch_limit` changes."""
        plan_key = f"steps-{first_step.number}"
        if saved_plan := self.recall(plan_key):
            return json.loads(saved_plan)
        count, *bounds = staged_df.agg(
            F.count("*"), F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if count <= self.batch_limit or self.notifications.has(first_step):
            return [bounds] if count else []
        ranges = watching.split_offset_ranges(staged_df, *bounds, self.batch_limit)
        return json.loads(self.remember(plan_key, json.dumps(ranges)))

    def _advance(self, df: DataFrame, step: Load) -> None:
        bucket = drone_bucket(self.buckets).alias("bucket")
        affected_buckets = self.states.partitions_of(df.select(bucket))
        stored_df = self.states.read(affected_buckets)
        offsets_df = watching.update_last_offsets(df, stored_df)
        state_df = stored_df.drop("last_offset", "bucket")
        if self.states.latest_snapshot() and (
            late := offsets_df.dropna(subset="behind").first()
        ):
            raise OutOfOrderError(
                f"offset {late.behind} of drone {late.drone_id} came too late"
            )
        with cached(self.notify(df, state_df)) as outbox_df:
            self.notifications.append(outbox_df, step)
            state_df = self.states_after(df, state_df, outbox_df).join(
                offsets_df, "drone_id"
            )
            self.states.publish(
                state_df.select("*", bucket), step, replacing=affected_buckets
            )


@dataclass(kw_only=True)
class AlertThrottle(StatefulDroneJob):
    """Limit each drone to one alert per `wait` seconds of arrival time; count suppressed alerts."""

    codes: tuple[float, ...] = ALERT_CODES
    wait: int = 600

    outbox_schema = (
        "msg_offset BIGINT, drone_id DOUBLE, time DOUBLE, held_back BIGINT, body STRING"
    )
    state_schema = watching.THROTTLE_STATE_SCHEMA

    def relevant(self, records_df: DataFrame) -> DataFrame:
        alerts_df = decode_messages_with_field(records_df, "violation_code").filter(
            is_alert(self.codes)
        )
        arrival = arrival_micros().alias("arrived_us")
        body = message_to_json().alias("body")
        return alerts_df.select("msg_offset", "drone_id", "time", arrival, body)

    def notify(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        return watching.throttle_alerts(df, state_df, self.wait)

    def states_after(
        self, df: DataFrame, state_df: DataFrame, outbox_df: DataFrame
    ) -> DataFrame:
        return watching.update_throttle_states(df, state_df, outbox_df)


@dataclass(kw_only=True)
class BatteryAlerts(StatefulDroneJob):
    """Notify once when a drone's battery is depleted and once when it recovers."""

    outbox_schema = (
        "msg_offset BIGINT, drone_id DOUBLE, time DOUBLE, battery DOUBLE, temperature DOUBLE,"
        " event STRING"
    )
    state_schema = watching.BATTERY_STATE_SCHEMA

    def relevant(self, records_df: DataFrame) -> DataFrame:
        messages_df = decode_valid_messages(records_df).filter(has_valid_time())
        return messages_df.select(
            "msg_offset", "drone_id", "time", "battery", "temperature"
        )

    def notify(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        return watching.detect_battery_events(df, state_df)

    def states_after(
        self, df: DataFrame, state_df: DataFrame, outbox_df: DataFrame
    ) -> DataFrame:
        return watching.update_battery_states(df, state_df)


@dataclass(kw_only=True)
class SilentDrones(StreamJob):
    """Record ongoing inactivity gaps over `patience` seconds and close them when contact resumes.

    The table has one row per drone contact session, flagged `silent` once the fleet's latest event
    time passes the session's timeout. It is partitioned by the day the drone resumed, so a batch
    rewrites only the open rows and the partitions from its earliest message onward.
    """

    topic: str
    table: str
    patience: int = 300
    min_lag: float = -60
    max_lag: float = 600

    def __post_init__(self):
        schema = f"{watching.CONTACT_SESSION_SCHEMA}, resumed_time DOUBLE, silent BOOLEAN, resumed_day DATE"
        self.contacts = SnapshotTable(self.spark, self.table, schema, "resumed_day")

    @property
    def home(self) -> str:
        return self.table

    def source(self) -> DataFrame:
        messages_df = decode_valid_messages(self.subscribe(self.topic))
        on_time_df = messages_df.filter(
            arrival_lag_seconds().between(self.min_lag, self.max_lag)
        )
        return on_time_df.select(
            "msg_offset",
            "drone_id",
            "time",
            "drone_latitude",
            "drone_longitude",
            "battery",
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        first_day = batch_df.agg(utc_day(F.min("time")).cast("string")).first()[0]
        days = self.contacts.partitions()
        affected_partitions = [
            day for day in days if day == NULL_PARTITION or day >= first_day
        ]
        stored_df = self.contacts.read(affected_partitions)
        with cached(
            watching.update_contact_sessions(batch_df, stored_df, self.patience)
        ) as sessions_df:
            max_event_time = sessions_df.agg(F.max("last_time")).first()[0]
            resumed_time = F.col("resumed_time")
            is_silent = resumed_time.isNotNull() | (
                max_event_time - F.col("last_time") > self.patience
            )
            flagged_df = sessions_df.withColumns(
                {"silent": is_silent, "resumed_day": utc_day(resumed_time)}
            )
            self.contacts.publish(flagged_df, load, replacing=affected_partitions)

    def result(self) -> DataFrame:
        gaps_df = self.contacts.read().filter("silent")
        return gaps_df.drop("first_time", "last_offset", "silent", "resumed_day")
