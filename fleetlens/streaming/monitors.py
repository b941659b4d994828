"""Jobs that incrementally update reports and windowed counts.

The reports are streaming aggregates in Spark's state store. They overwrite their table on every
batch, including replayed ones, because Spark only commits state when the batch is consumed.

The windowed jobs merge each batch's counts into the affected day partitions of a table. They hold
no other state and need no watermark: a record is counted whenever it is delivered, and the table
also includes windows that are still open.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.clock import HOUR, arrival_lag_seconds, utc_day
from fleetlens.functions.numbers import percent, sum_columns
from fleetlens.operators import fleet, sketches, windows
from fleetlens.operators.decoding import (
    decode_messages_with_field,
    decode_valid_messages,
)
from fleetlens.sources.tables import AppendTable, Load, SnapshotTable, create_empty_df
from fleetlens.streaming.job import PREVIEW_RECORDS, StreamJob


@dataclass(kw_only=True)
class Monitor(StreamJob):
    """A job that maintains one snapshot table, `output`, from one topic."""

    topic: str
    table: str
    output: SnapshotTable = field(init=False, repr=False)

    @property
    def home(self) -> str:
        return self.table

    def result(self) -> DataFrame:
        return self.output.read().drop("day")


@dataclass(kw_only=True)
class LiveFleetReport(Monitor):
    """Refresh the five fleet metrics after each batch, from running counts per drone and code."""

    output_mode = "complete"

    def __post_init__(self):
        self.output = SnapshotTable(self.spark, self.table, fleet.REPORT_SCHEMA)

    def source(self) -> DataFrame:
        return fleet.aggregate_fleet_counts(
            decode_valid_messages(self.subscribe(self.topic))
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self.output.publish(fleet.build_report_from_counts(batch_df))

    def result(self) -> DataFrame:
        """Return the stored report or, before the first batch, the report for empty input."""
        if self.output.latest_snapshot():
            return self.output.read()
        return fleet.fleet_report(create_empty_df(self.spark, schemas.MESSAGE_SCHEMA))


@dataclass(kw_only=True)
class HeavyAddresses(Monitor):
    """Track addresses found in at least `min_share` of history records, using a compact sketch."""

    min_share: float = 0.0045

    output_mode = "complete"
    rereads_batch = False

    def __post_init__(self):
        self.output = SnapshotTable(
            self.spark, self.table, sketches.HEAVY_ADDRESSES_SCHEMA
        )

    def source(self) -> DataFrame:
        return sketches.build_address_summary(
            self.subscribe(self.topic), self.min_share
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        self.output.publish(sketches.find_frequent_addresses(batch_df, self.min_share))


@dataclass(kw_only=True)
class BatchMonitor(Monitor):
    """Track the record count and the first records of each `period`-second arrival window."""

    period: int = 10

    def __post_init__(self):
        schema = (
            "batch_start BIGINT, first_offset BIGINT, last_offset BIGINT, records BIGINT,"
            " head ARRAY<STRUCT<msg_offset: BIGINT, payload: STRING>>, day DATE"
        )
        self.output = SnapshotTable(self.spark, self.table, schema, "day")

    def source(self) -> DataFrame:
        return self.subscribe(self.topic)

    def process(self, batch_df: DataFrame, load: Load) -> None:
        day = utc_day(F.col("batch_start"))

        def merge_summaries(df: DataFrame) -> DataFrame:
            return windows.combine_arrival_batches(df, PREVIEW_RECORDS).withColumn(
                "day", day
            )

        summary_df = windows.summarize_arrival_batches(
            batch_df, self.period, PREVIEW_RECORDS
        )
        self.output.merge(summary_df.withColumn("day", day), load, merge_summaries)

    def result(self) -> DataFrame:
        return (
            super().result().withColumn("preview", F.col("head.payload")).drop("head")
        )


@dataclass(kw_only=True)
class ViolationWindows(Monitor):
    """Count violations per code in tumbling event-time windows of `window` seconds.

    Violations whose lag is outside `min_lag` to `max_lag` seconds go to the `late` table instead.
    """

    late: str
    window: int = HOUR
    min_lag: float = -60
    max_lag: float = 600

    def __post_init__(self):
        schema = "window_start BIGINT, violation_code DOUBLE, violations BIGINT, with_photo BIGINT"
        self.output = SnapshotTable(
            self.spark, self.table, f"{schema}, day DATE", "day"
        )
        self.untimely = AppendTable(self.spark, self.late, schemas.LATE_MESSAGE_SCHEMA)

    def source(self) -> DataFrame:
        violations_df = decode_messages_with_field(
            self.subscribe(self.topic), "violation_code"
        )
        return violations_df.withColumn("lag", arrival_lag_seconds()).select(
            *self.untimely.schema.names
        )

    def process(self, batch_df: DataFrame, load: Load) -> None:
        def merge_counts(df: DataFrame) -> DataFrame:
            agg_exprs = sum_columns("violations", "with_photo")
            return df.groupBy("day", "window_start", "violation_code").agg(*agg_exprs)

        is_on_time = F.col("lag").between(self.min_lag, self.max_lag)
        counts_df = windows.count_violations_by_window(
            batch_df.filter(is_on_time), self.window
        )
        self.output.merge(
            counts_df.withColumn("day", utc_day(F.col("window_start"))),
            load,
            merge_counts,
        )
        self.untimely.append(batch_df.filter(~is_on_time), load)


@dataclass(kw_only=True)
class FailureRate(Monitor):
    """Track the failure rate per weather band in sliding windows starting every `slide` seconds.

    Only messages whose lag is between `min_lag` and `max_lag` seconds are counted.
    """

    window: int = HOUR
    slide: int = 900
    min_lag: float = -60
    max_lag: float = 600

    rereads_batch = False

    def __post_init__(self):
        metric_fields = "messages BIGINT, failures BIGINT, failure_pct DOUBLE"
        schema = f"window_start BIGINT, band STRING, {metric_fields}, day DATE"
        self.output = SnapshotTable(self.spark, self.table, schema, "day")

    def source(self) -> DataFrame:
        messages_df = decode_valid_messages(self.subscribe(self.topic))
        on_time_df = messages_df.filter(
            arrival_lag_seconds().between(self.min_lag, self.max_lag)
        )
        return on_time_df.select("time", "temperature", "battery")

    def process(self, batch_df: DataFrame, load: Load) -> None:
        derived_cols = {
            "failure_pct": percent("failures", "messages"),
            "day": utc_day(F.col("window_start")),
        }

        def merge_counts(df: DataFrame) -> DataFrame:
            totals_df = df.groupBy("window_start", "band").agg(
                *sum_columns("messages", "failures")
            )
            return totals_df.withColumns(derived_cols)

        counts_df = windows.count_failures_by_window(batch_df, self.window, self.slide)
        self.output.merge(counts_df.withColumns(derived_cols), load, merge_counts)
