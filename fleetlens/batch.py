"""Batch jobs that read stored data, write their output and return it as read back from storage.

Tables are published as snapshots: a rerun replaces the previous result, and an interrupted run
leaves it intact. Exports and models go to a new directory and are never overwritten or deleted.
"""

import json
import logging
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.clock import message_day
from fleetlens.functions.delimited import format_flat_record
from fleetlens.functions.json_text import message_to_json
from fleetlens.functions.messages import (
    COLD_BELOW,
    HOT_ABOVE,
    is_valid,
    is_violation,
    has_photo_id,
)
from fleetlens.functions.photos import size_bytes
from fleetlens.models import DEFAULT_SPLIT_TIME, code_suggestion, failure_risk, forecast
from fleetlens.operators import fleet, sketches
from fleetlens.operators.decoding import decode_flat_records, get_rejected_records
from fleetlens.operators.lake import (
    deduplicate_messages,
    has_expired,
    compute_hourly_retention,
    build_hourly_summaries,
)
from fleetlens.operators.tracks import status_history
from fleetlens.sources.files import read_files
from fleetlens.sources.lake import Lake, read_flat_store, read_lake, read_lake_records
from fleetlens.sources.locations import Location
from fleetlens.sources.objects import IGNORED_NAMES, scan_objects
from fleetlens.sources.photos import open_photos
from fleetlens.sources.scratch import materialize
from fleetlens.sources.tables import AppendTable, Load, SnapshotTable
from fleetlens.sources.topics import open_topic

PACKED_FILES_PER_PAGE = 100

log = logging.getLogger(__name__)


def report_lake(
    spark: SparkSession,
    *,
    lake: str,
    first: str | None = None,
    last: str | None = None,
    cold_below: float = COLD_BELOW,
    hot_above: float = HOT_ABOVE,
) -> DataFrame:
    """Build the fleet report from a typed or raw lake, optionally limited to a date range."""
    records = read_lake_records(spark, lake, first, last)
    thresholds = {"cold_below": cold_below, "hot_above": hot_above}
    if "reject_reason" in records.columns:
        return _build_fleet_report(
            records, is_valid(), "%d raw rows were not valid messages", **thresholds
        )
    return fleet.fleet_report(records, **thresholds)


def report_flat_store(spark: SparkSession, *, store: str) -> DataFrame:
    """Build the fleet report from flat records and log the number of malformed lines."""
    records = decode_flat_records(read_flat_store(spark, store))
    return _build_fleet_report(
        records, F.col("well_formed"), "%d lines were not well-formed"
    )


def quarantine_rejects(
    spark: SparkSession, *, topic: str, quarantine: str
) -> DataFrame:
    """Quarantine the invalid records currently in a topic, each with its reject reason."""
    return _publish_table(
        get_rejected_records(open_topic(spark, topic).read()), quarantine
    )


def export_json(spark: SparkSession, *, lake: str, folder: str) -> DataFrame:
    """Export the lake as JSON lines that decode to exactly the same messages."""
    read_lake(spark, lake).select(message_to_json()).write.text(folder)
    return spark.read.schema("line STRING").text(folder)


def export_flat(spark: SparkSession, *, lake: str, folder: str) -> DataFrame:
    """Export the lake as flat records. Offsets are included in the result but not in the files."""
    lines_df = read_lake(spark, lake).select(
        "msg_offset", format_flat_record().alias("line")
    )
    lines_df.select("line").write.text(folder)
    return lines_df


def compact_lake(spark: SparkSession, *, lake: str, compacted: str) -> DataFrame:
    """Write a compacted, deduplicated lake, partitioned by day and sorted by drone and time."""
    if f"{Location(spark, compacted).uri}/".startswith(f"{Location(spark, lake).uri}/"):
        raise ValueError("the compacted copy must be kept outside the lake")
    messages_df = read_lake(spark, lake)
    deduplicated_df = deduplicate_messages(messages_df).withColumn("day", message_day())

    def validate_row_count(written_df: DataFrame) -> None:
        actual = written_df.agg(F.zeroifnull(F.sum("copies"))).first()[0]
        expected = messages_df.count()
        if actual != expected:
            raise RuntimeError(
                f"the compacted lake stands for {actual} of {expected} rows"
            )

    table = SnapshotTable(
        spark, compacted, deduplicated_df.schema, "day", sort_by=("drone_id", "time")
    )
    table.publish(deduplicated_df, check=validate_row_count)
    return table.read()


def merge_days(spark: SparkSession, *, lake: str, first: str, last: str) -> DataFrame:
    """Compact the small files in a date range in place, without deduplicating.

    Concurrent appends are safe. Superseded loads remain on disk but are no longer read.
    """

    def validate_row_count(
        source_df: DataFrame, written_df: DataFrame, _: Location
    ) -> None:
        if (actual := written_df.count()) != (expected := source_df.count()):
            raise RuntimeError(f"the merged days hold {actual} of {expected} rows")

    lake_table = Lake(spark, lake)
    days = lake_table.days(first, last)
    lake_table.rewrite(days, lambda df, _: df, validate_row_count)
    return lake_table.read(schemas.LAKE_SCHEMA, days)


def expire_messages(
    spark: SparkSession, *, lake: str, summaries: str, cutoff: float
) -> DataFrame:
    """Replace routine messages before `cutoff` with hourly summaries in a day-partitioned lake.

    Violations, failures and messages with a photo are retained. A single atomic rename commits
    the summaries with the rewritten partitions, and only then are they copied to their table, so
    an interrupted run never loses or double-counts a row. Returns the retained and summarised
    totals per drone and hour.

    Superseded loads are no longer part of the lake, but their files must be deleted manually.
    """
    is_expired = has_expired(cutoff)
    staging_subdir = "_summaries/hourly"

    def roll_up_expired(df: DataFrame, staging_dir: Location) -> DataFrame:
        build_hourly_summaries(df.filter(is_expired)).write.parquet(
            (staging_dir / staging_subdir).path
        )
        return df.filter(~is_expired)

    def validate_row_count(
        source_df: DataFrame, retained_df: DataFrame, staging_dir: Location
    ) -> None:
        hourly_df = read_files(
            staging_dir / staging_subdir, schemas.HOURLY_SUMMARY_SCHEMA
        )
        actual = (
            retained_df.count()
            + hourly_df.agg(F.zeroifnull(F.sum("expired"))).first()[0]
        )
        if actual != (expected := source_df.count()):
            raise RuntimeError(
                f"kept and summarised rows stand for {actual} of {expected}"
            )

    lake_table = Lake(spark, lake)
    summary_table = AppendTable(spark, summaries, schemas.HOURLY_SUMMARY_SCHEMA)
    last_day = datetime.fromtimestamp(cutoff, timezone.utc).date().isoformat()
    lake_table.rewrite(
        lake_table.days(last=last_day), roll_up_expired, validate_row_count
    )
    for rewrite_id in lake_table.rewrites:
        if (
            hourly_dir := lake_table.rewrite_folder(rewrite_id) / staging_subdir
        ).exists():
            summary_table.append(
                read_files(hourly_dir, schemas.HOURLY_SUMMARY_SCHEMA),
                Load("Expiry", rewrite_id),
            )
    return compute_hourly_retention(
        lake_table.read(schemas.LAKE_SCHEMA), summary_table.read()
    )


def pack_files(
    spark: SparkSession,
    *,
    folder: str,
    table: str,
    ignore: tuple[str, ...] = IGNORED_NAMES,
) -> DataFrame:
    """Pack a directory of small files into a Parquet table, which is far cheaper to scan and audit.

    The table is sorted by name and uses small pages, so point lookups can skip most of the data.
    """
    files_df = scan_objects(spark, folder, ignore)
    files_df.write.option(
        "parquet.page.row.count.limit", PACKED_FILES_PER_PAGE
    ).parquet(table)
    return spark.read.schema(schemas.BINARY_FILES_SCHEMA).parquet(table)


def build_tickets(
    spark: SparkSession, *, lake: str, photos: str, table: str
) -> DataFrame:
    """Build one ticket per distinct violation, with its `photo` or the reason it has none."""
    violations_df = materialize(
        deduplicate_messages(read_lake(spark, lake).filter(is_violation()))
    )
    evidence_status = (
        F.when(~has_photo_id(), "none")
        .when(F.isnull("photo"), "missing")
        .when(size_bytes("photo") == 0, "empty")
        .otherwise("photo")
    )
    tickets_df = (
        open_photos(spark, photos)
        .attach(violations_df)
        .select(
            F.col("msg_offset").alias("ticket_id"),
            "drone_id",
            "time",
            "drone_latitude",
            "drone_longitude",
            "violation_code",
            "image",
            evidence_status.alias("evidence"),
            F.when(size_bytes("photo") > 0, F.md5("photo")).alias("photo_md5"),
            "photo",
        )
    )
    return _publish_table(tickets_df, table)


def build_status_history(spark: SparkSession, *, lake: str, table: str) -> DataFrame:
    """Publish each drone's status history as time intervals."""
    return _publish_table(status_history(read_lake(spark, lake)), table)


def summarise_activity(spark: SparkSession, *, lake: str, table: str) -> DataFrame:
    """Store daily sketches of drones and blocks, and estimate daily and weekly distinct counts."""
    return sketches.estimate_active_fleet(
        _publish_table(
            sketches.build_daily_activity_sketches(read_lake(spark, lake)), table
        )
    )


def estimate_activity(
    spark: SparkSession, *, table: str, first: str, last: str
) -> DataFrame:
    """Estimate distinct drones and blocks for a date range using only the stored sketches."""
    sketch_table = SnapshotTable(spark, table, sketches.ACTIVITY_SCHEMA)
    if not sketch_table.latest_snapshot():
        raise FileNotFoundError(f"there are no daily sketches at {table}")
    return sketches.estimate_active_between(
        sketch_table.read(), *map(date.fromisoformat, (first, last))
    )


def model_failure_risk(
    spark: SparkSession, *, lake: str, folder: str, split: float = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Train a battery failure risk model on readings before `split` and score the rest."""
    examples_df = materialize(failure_risk.label_examples(read_lake(spark, lake)))
    training_df = failure_risk.training_examples(examples_df, split)
    model_path = f"{folder}/model"
    failure_risk.train(training_df, model_path)
    scored_df = failure_risk.score(
        examples_df.filter(F.col("time") >= split), model_path
    )
    scored_df = _publish_table(scored_df, f"{folder}/scores")
    _write_metrics(spark, folder, failure_risk.evaluate(scored_df, training_df))
    return scored_df


def model_usual_codes(
    spark: SparkSession, *, lake: str, folder: str, split: float = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Train a location-based violation code model on data before `split` and score the rest."""
    examples_df = code_suggestion.build_examples(read_lake(spark, lake))
    model_path = f"{folder}/model"
    code_suggestion.train(examples_df.filter(F.col("time") < split), model_path)
    scored_df = code_suggestion.score(
        examples_df.filter(F.col("time") >= split), model_path
    )
    scored_df = _publish_table(scored_df, f"{folder}/scores")
    _write_metrics(spark, folder, code_suggestion.evaluate(scored_df, model_path))
    return scored_df


def forecast_violations(
    spark: SparkSession,
    *,
    lake: str,
    folder: str,
    split: float = DEFAULT_SPLIT_TIME,
    days: int = 14,
) -> DataFrame:
    """Forecast daily violations per code for `days` days, starting on the date of `split`."""
    forecast_df = forecast.forecast_violations(read_lake(spark, lake), split, days)
    forecast_df = _publish_table(forecast_df, f"{folder}/forecast")
    _write_metrics(spark, folder, forecast.evaluate(forecast_df))
    return forecast_df


def _build_fleet_report(
    records: DataFrame, is_usable: Column, log_template: str, **thresholds: float
) -> DataFrame:
    # Group invalid records under a null drone_id so they are counted in the same scan.
    keyed_df = records.withColumn("drone_id", F.when(is_usable, F.col("drone_id")))
    counts_df = materialize(fleet.aggregate_fleet_counts(keyed_df, **thresholds))
    invalid_count = (
        counts_df.filter(F.isnull("drone_id"))
        .agg(F.zeroifnull(F.sum("messages")))
        .first()[0]
    )
    log.log(
        logging.WARNING if invalid_count else logging.INFO, log_template, invalid_count
    )
    return fleet.build_report_from_counts(counts_df.filter(F.isnotnull("drone_id")))


def _publish_table(df: DataFrame, path: str) -> DataFrame:
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.publish(df)
    return table.read()


def _write_metrics(
    spark: SparkSession, folder: str, metrics: dict[str, float | None]
) -> None:
    log.info("measures of %s: %s", folder, metrics)
    Location(spark, f"{folder}/measures.json").write_text(json.dumps(metrics, indent=2))
