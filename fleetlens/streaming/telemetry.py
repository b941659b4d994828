"""Jobs that publish drone messages to the telemetry topic and ingest them into the lake."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.clock import (
    DAY,
    arrival_day,
    arrival_lag_seconds,
    message_day,
    utc_day,
)
from fleetlens.functions.json_text import message_to_json
from fleetlens.functions.messages import ALERT_CODES, is_alert, is_valid, topic_key
from fleetlens.operators.decoding import MALFORMED, decode_messages, repair_messages
from fleetlens.operators.lake import lowest_offset, synthetic_offset, find_new_messages
from fleetlens.session import get_parallelism
from fleetlens.sources.files import read_files, stream_files
from fleetlens.sources.lake import DAY_COLUMNS, Lake
from fleetlens.sources.locations import Location
from fleetlens.sources.tables import AppendTable, Load
from fleetlens.sources.text_files import with_line_positions
from fleetlens.sources.topics import create_topic
from fleetlens.streaming.job import FolderJob, StreamJob


@dataclass(kw_only=True)
class LinePublish(FolderJob):
    """Publish the lines of a folder's files to a topic as unkeyed records."""

    topic: str

    rereads_batch = False
    has_header: ClassVar[bool] = False

    def __post_init__(self):
        self.output = create_topic(self.spark, self.topic)

    @property
    def home(self) -> str:
        return self.topic

    def source(self) -> DataFrame:
        return self.files.stream_lines(self.batch_limit, not self.has_header).drop(
            "file_name"
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self.output.publish(with_line_positions(batch_df, self.has_header), load)

    def result(self) -> DataFrame:
        return self.output.read()


@dataclass(kw_only=True)
class LogReplay(LinePublish):
    """Publish every line of a folder of drone logs to a topic, unchanged and without validation.

    With `key_by_drone`, valid messages are keyed by drone ID so Kafka preserves per-drone order.
    """

    key_by_drone: bool = False

    def process(self, batch_df: DataFrame, load: Load) -> None:
        lines_df = with_line_positions(batch_df)
        if self.key_by_drone:
            lines_df = decode_messages(lines_df).select(*lines_df.columns, topic_key())
        self.output.publish(lines_df, load)


@dataclass(kw_only=True)
class TelemetryIngest(StreamJob):
    """Append a topic's valid messages to the lake, both raw and parsed, and quarantine the rest.

    The lake is partitioned by arrival day, so past partitions get no new rows and can be compacted.
    """

    topic: str
    lake: str
    quarantine: str
    interval: float = 3

    def __post_init__(self):
        schema = f"{schemas.LAKE_WITH_PAYLOAD_SCHEMA}, arrival_day DATE"
        self.messages = AppendTable(
            self.spark, self.lake, schema, "arrival_day", gather=False
        )
        self.messages.root.create_folder()
        self.rejects = AppendTable(
            self.spark, self.quarantine, schemas.QUARANTINE_SCHEMA
        )

    @property
    def home(self) -> str:
        return self.lake

    def source(self) -> DataFrame:
        records_df = self.subscribe(self.topic).withColumn("arrival_day", arrival_day())
        return decode_messages(records_df.drop("arrived_at"))

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self.messages.append(batch_df.filter(is_valid()), load)
        self.rejects.append(batch_df.filter(~is_valid()), load)

    def result(self) -> DataFrame:
        return Lake(self.spark, self.lake).read(schemas.LAKE_WITH_PAYLOAD_SCHEMA)


@dataclass(kw_only=True)
class DedupIngest(StreamJob):
    """Ingest a topic into the lake, deduplicating messages that are sent more than once.

    Messages whose lag is outside `min_lag` to `max_lag` seconds go to the `late` table. Each batch
    is deduplicated against stored rows in the time ranges it covers, not against watermarked state:
    arrival times are only roughly ordered, and a watermark would silently drop late records.
    """

    topic: str
    lake: str
    quarantine: str
    late: str
    min_lag: float = -60
    max_lag: float = DAY
    interval: float = 60

    def __post_init__(self):
        self.messages = AppendTable(
            self.spark, self.lake, schemas.LAKE_BY_DAY_SCHEMA, "day", ["time"]
        )
        self.rejects = AppendTable(
            self.spark, self.quarantine, schemas.QUARANTINE_SCHEMA
        )
        self.untimely = AppendTable(self.spark, self.late, schemas.LATE_MESSAGE_SCHEMA)

    @property
    def home(self) -> str:
        return self.lake

    def source(self) -> DataFrame:
        return _decode_for_caching(self.subscribe(self.topic)).withColumn(
            "lag", arrival_lag_seconds()
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        is_on_time = F.col("lag").between(self.min_lag, self.max_lag)
        day = utc_day(F.col("time"))
        on_time_df = batch_df.filter(is_on_time).withColumn("day", day)
        lake = Lake(self.spark, self.lake)
        batch_partitions = {
            f"day={value}" for value in self.messages.partitions_of(on_time_df)
        }
        stored_df = lake.read(
            schemas.LAKE_SCHEMA,
            [name for name in lake.days() if name in batch_partitions],
        )
        self.messages.append(
            find_new_messages(on_time_df, stored_df).withColumn("day", day), load
        )
        self.untimely.append(batch_df.filter(~is_on_time), load)
        self.rejects.append(batch_df.filter(~is_valid()), load)

    def result(self) -> DataFrame:
        return _read_lake_with_day(self.spark, self.lake)


@dataclass(kw_only=True)
class RawLakeUpgrade(StreamJob):
    """Convert a lake of raw key and JSON pairs into a typed lake partitioned by day.

    The raw lake is never modified, and later runs convert only new files. Raw rows have no
    offsets, so messages are assigned negative synthetic offsets.
    """

    raw_lake: str
    lake: str
    quarantine: str

    def __post_init__(self):
        self.messages = AppendTable(
            self.spark, self.lake, schemas.LAKE_BY_DAY_SCHEMA, "day"
        )
        self.rejects = AppendTable(
            self.spark,
            self.quarantine,
            "msg_key STRING, payload STRING, reject_reason STRING",
        )
        self._lowest_offset = 0
        self._seen_loads: set[Load] | None = None

    @property
    def home(self) -> str:
        return self.lake

    def source(self) -> DataFrame:
        raw_location = Location(self.spark, self.raw_lake)
        raw_df = stream_files(
            raw_location, schemas.RAW_LAKE_SCHEMA, limit=self.batch_limit
        )
        return _decode_for_caching(raw_df.toDF("msg_key", "payload"))

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self._lowest_offset = min(
            self._lowest_offset, lowest_offset(self._unseen_rows())
        )
        derived_cols = {
            "msg_offset": synthetic_offset(self._lowest_offset),
            "day": message_day(),
        }
        self.messages.append(
            batch_df.filter(is_valid()).withColumns(derived_cols), load
        )
        self.rejects.append(batch_df.filter(~is_valid()), load)

    def result(self) -> DataFrame:
        return _read_lake_with_day(self.spark, self.lake)

    def _unseen_rows(self) -> DataFrame:
        """Read the whole lake on a run's first batch, then only loads added since the last call."""
        previous_loads, self._seen_loads = self._seen_loads, set(self.messages.loads())
        return (
            self.result()
            if previous_loads is None
            else self.messages.read_loads(self._seen_loads - previous_loads)
        )


@dataclass(kw_only=True)
class LogBackfill(FolderJob):
    """Backfill the lake with missing messages from a folder of drone logs.

    These have no topic offsets, so they get negative synthetic offsets below all existing ones.
    """

    lake: str
    quarantine: str
    interval: float = 600

    def __post_init__(self):
        self.messages = _get_shared_lake_table(self.spark, self.lake)
        self.rejects = AppendTable(
            self.spark,
            self.quarantine,
            "file_name STRING, payload STRING, reject_reason STRING",
        )

    @property
    def home(self) -> str:
        return self.lake

    def source(self) -> DataFrame:
        lines_df = self.files.stream_lines(self.batch_limit).drop("split")
        # Log files vary widely in size, so repartition before parsing to avoid skew.
        return _decode_for_caching(lines_df.repartition(get_parallelism(self.spark)))

    def process(self, batch_df: DataFrame, load: Load) -> None:
        stored_df = Lake(self.spark, self.lake).read(schemas.LAKE_SCHEMA)
        valid_df = batch_df.filter(is_valid()).withColumn(
            "msg_offset", F.lit(None).cast("bigint")
        )
        # Sort so that a retried task assigns the same offset to each message.
        new_df = find_new_messages(valid_df, stored_df).sortWithinPartitions(
            *schemas.MESSAGE_FIELDS
        )
        derived_cols = {
            "msg_offset": synthetic_offset(lowest_offset(stored_df)),
            **_day_columns(),
        }
        self.messages.append(new_df.withColumns(derived_cols), load)
        self.rejects.append(batch_df.filter(~is_valid()), load)

    def result(self) -> DataFrame:
        """Return the rows that this job has inserted."""
        return _read_rows_by_writer(self.messages, self.writer)


@dataclass(kw_only=True)
class QuarantineRecovery(StreamJob):
    """Win back quarantined messages whose only faults are quoted numbers or miscased names.

    They go to the lake, and the alerts among them to `alert_topic`. The quarantine is only read;
    `unrecovered` gives what is left of it.
    """

    quarantine: str
    lake: str
    alert_topic: str
    codes: tuple[float, ...] = ALERT_CODES
    interval: float = 60

    def __post_init__(self):
        self.messages = _get_shared_lake_table(self.spark, self.lake)
        self.alerts = create_topic(self.spark, self.alert_topic)

    @property
    def home(self) -> str:
        return self.lake

    def source(self) -> DataFrame:
        folder = Location(self.spark, self.quarantine)
        if folder.values_of("snapshot"):
            raise ValueError(
                f"{self.quarantine} is a listing, not an ingest job's quarantine"
            )
        rejects_df = stream_files(
            folder, schemas.QUARANTINE_SCHEMA, limit=self.batch_limit
        )
        well_formed_df = rejects_df.filter(F.col("reject_reason") != MALFORMED)
        return repair_messages(well_formed_df).select(
            "msg_offset", *schemas.MESSAGE_FIELDS
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self.messages.append(batch_df.withColumns(_day_columns()), load)
        alerts_df = batch_df.filter(is_alert(self.codes))
        self.alerts.publish(
            alerts_df.select("msg_offset", message_to_json().alias("payload")), load
        )

    def result(self) -> DataFrame:
        """Return the recovered messages with an `alerted` flag."""
        recovered_df = _read_rows_by_writer(self.messages, self.writer).drop(
            *DAY_COLUMNS
        )
        return recovered_df.withColumn("alerted", is_alert(self.codes))

    def unrecovered(self) -> DataFrame:
        """Return the quarantined records that have not been recovered, with their reject reason."""
        rejects_df = read_files(
            Location(self.spark, self.quarantine), schemas.QUARANTINE_SCHEMA
        )
        return rejects_df.join(self.result(), "msg_offset", "left_anti")


def _get_shared_lake_table(spark: SparkSession, lake: str) -> AppendTable:
    """Return a table that appends to another job's lake using its existing partition layout.

    Appended rows should include the columns from `_day_columns`.
    """
    root = Location(spark, lake)
    if root.values_of("snapshot"):
        raise ValueError(
            f"{lake} is a compacted copy; add to the lake it was made from"
        )
    root.create_folder()
    day_col = Lake(spark, lake).day_column
    return AppendTable(
        spark,
        lake,
        f"{schemas.LAKE_SCHEMA}, {day_col} DATE" if day_col else schemas.LAKE_SCHEMA,
        day_col,
    )


def _day_columns() -> dict[str, Column]:
    return {"day": message_day(), "arrival_day": utc_day(F.unix_timestamp())}


def _read_rows_by_writer(table: AppendTable, writer_id: str) -> DataFrame:
    return table.read_loads(
        [load for load in table.loads() if load.writer == writer_id]
    )


def _read_lake_with_day(spark: SparkSession, lake: str) -> DataFrame:
    Location(spark, lake).create_folder()
    return Lake(spark, lake).read(schemas.LAKE_SCHEMA).withColumn("day", message_day())


def _decode_for_caching(records: DataFrame) -> DataFrame:
    """Decode records, keeping the raw payload only for rejected rows to reduce the cache size."""
    return decode_messages(records).withColumn(
        "payload", F.when(~is_valid(), F.col("payload"))
    )
