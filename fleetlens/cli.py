"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens import batch
from fleetlens.plans.catalog import QUERIES
from fleetlens.session import build_session
from fleetlens.streaming import (
    alerts,
    drones,
    flows,
    history,
    monitors,
    photos,
    telemetry,
    upserts,
)

STREAM_JOBS = {
    "replay-logs": telemetry.LogReplay,
    "ingest": telemetry.TelemetryIngest,
    "dedup-ingest": telemetry.DedupIngest,
    "upgrade-raw-lake": telemetry.RawLakeUpgrade,
    "backfill-logs": telemetry.LogBackfill,
    "recover": telemetry.QuarantineRecovery,
    "route-alerts": alerts.AlertRouting,
    "outbox": alerts.AlertOutbox,
    "photo-outbox": alerts.PhotoOutbox,
    "publish-history": history.HistoryPublish,
    "archive-history": history.HistoryArchive,
    "load-history": history.HistoryLoad,
    "publish-lake": photos.DronePublish,
    "publish-photos": photos.PhotoPublish,
    "store-images": photos.ImageStore,
    "sync-bucket": photos.BucketSync,
    "match-photos": photos.PhotoMatch,
    "live-report": monitors.LiveFleetReport,
    "monitor-batches": monitors.BatchMonitor,
    "violation-windows": monitors.ViolationWindows,
    "failure-rate": monitors.FailureRate,
    "heavy-addresses": monitors.HeavyAddresses,
    "throttle-alerts": drones.AlertThrottle,
    "battery-alerts": drones.BatteryAlerts,
    "silent-drones": drones.SilentDrones,
    "upsert-status": upserts.StatusUpsert,
    "daily-totals": upserts.DailyTotalsUpsert,
    "fanout": flows.Fanout,
    "logs-to-report": flows.LogsToReport,
    "alerts-to-outbox": flows.AlertsToOutbox,
    "photos-to-store": flows.PhotosToStore,
    "history-to-table": flows.HistoryFilesToTable,
}

BATCH_JOBS = {
    "report": batch.report_lake,
    "report-flat": batch.report_flat_store,
    "rejects": batch.quarantine_rejects,
    "export-json": batch.export_json,
    "export-flat": batch.export_flat,
    "compact": batch.compact_lake,
    "merge-days": batch.merge_days,
    "expire": batch.expire_messages,
    "pack": batch.pack_files,
    "tickets": batch.build_tickets,
    "status-history": batch.build_status_history,
    "activity": batch.summarise_activity,
    "activity-between": batch.estimate_activity,
    "failure-risk": batch.model_failure_risk,
    "usual-codes": batch.model_usual_codes,
    "forecast": batch.forecast_violations,
}

# Printed results are sorted by whichever of these columns they contain.
SORT_COLUMNS = ("question", "label", "rank", "failure_rank", "place", "dock")

# Help text for job parameters. A parameter name has the same meaning in every job.
OPTION_HELP = {
    "topic": "topic: a folder, or kafka://host:port/name",
    "alert_topic": "topic of alerts",
    "image_topic": "topic of photos",
    "lake": "Parquet lake of messages",
    "raw_lake": "Parquet lake of raw key and JSON pairs",
    "compacted": "where the compacted lake is kept",
    "store": "flat records: a folder of text, or a .parquet table",
    "photos": "photos: a folder of <image>.jpg, or a .parquet table",
    "folder": "folder of the files that the job reads, or new folder for those it writes",
    "output": "folder for everything that the flow writes",
    "table": "where the job's table is kept",
    "archive": "CSV archive of history lines",
    "outbox": "table of notifications",
    "quarantine": "table of invalid records",
    "late": "table of messages outside the lag limits",
    "missing": "table of messages whose photo is missing",
    "counts": "table of each batch's counts",
    "root": "folder or bucket of the stored photos",
    "manifest": "table of the stored photos, which also keeps the job's position",
    "ignore": "names of files to skip, with * and ? as wildcards",
    "key_by_drone": "key each message by its drone, so that Kafka keeps each drone's order",
    "suffix": "ending of the stored photos' names",
    "checkpoint": "where the position is kept, if not inside the main output",
    "interval": "seconds between batches",
    "batch_limit": "most files in one batch; records for Kafka and for jobs that go by offset",
    "preview_chars": "characters of each previewed record that go to the log",
    "buckets": "parts of the per-drone table; a batch rewrites only those that it touches",
    "codes": "violation codes that are alerts",
    "sender": "address that notifications come from",
    "recipient": "address that notifications go to",
    "min_lag": "fewest seconds from a message's time to its arrival",
    "max_lag": "most seconds from a message's time to its arrival",
    "window": "length of a window in seconds",
    "slide": "seconds from the start of one window to the next",
    "period": "seconds of arrivals in one row of the log",
    "patience": "seconds to wait for the next message or the photo",
    "wait": "seconds between two alerts of a drone",
    "min_share": "share of all lines from which an address is listed",
    "cold_below": "degrees below which the weather is cold",
    "hot_above": "degrees above which the weather is hot",
    "summaries": "table of hourly summaries of the expired messages",
    "cutoff": "epoch second before which routine messages expire",
    "split": "epoch second before which the model learns",
    "days": "days to forecast",
    "first": "first day, as YYYY-MM-DD",
    "last": "last day, as YYYY-MM-DD",
}


def run_query(spark: SparkSession, *, name: str, data: str) -> DataFrame:
    """Run a named query on a dataset directory."""
    return QUERIES[name](spark, data)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_job_summary(job),
            description=inspect.getdoc(job),
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, once=True)
        runtime_group = subparser.add_argument_group("running")
        runtime_group.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
        runtime_group.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        runtime_group.add_argument(
            "--save", help="new folder that gets the whole result as Parquet"
        )
        if name in STREAM_JOBS:
            runtime_group.add_argument(
                "--once",
                action="store_true",
                default=False,
                help="stop when nothing is waiting",
            )
        return subparser

    for name, job in (STREAM_JOBS | BATCH_JOBS).items():
        subparser = add_command(name, job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)

    query_help = "\n".join(
        f"  {name}: {_get_job_summary(query)}" for name, query in QUERIES.items()
    )
    subparser = add_command("query", run_query, epilog=f"queries:\n{query_help}")
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    subparser.add_argument("--data", required=True, help="folder of <table>.parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Streaming jobs run until stopped unless `--once` is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)

    spark = build_session(args.master)
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(args.job)
    }
    df_or_stream = args.job(spark, **job_kwargs)
    if not args.once:
        df_or_stream.follow()
        return
    result_df = (
        df_or_stream if isinstance(df_or_stream, DataFrame) else df_or_stream.catch_up()
    )
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    if args.show:
        sort_columns = [name for name in SORT_COLUMNS if name in result_df.columns]
        (result_df.orderBy(*sort_columns) if sort_columns else result_df).show(
            args.show, truncate=60
        )


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=OPTION_HELP[parameter.name])
        return
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    parser.add_argument(
        flag,
        type=next(iter(typing.get_args(parameter.annotation)), parameter.annotation),
        nargs="*" if typing.get_origin(parameter.annotation) is tuple else None,
        required=required,
        default=default,
        help=OPTION_HELP[parameter.name]
        + ("" if default is None else " (default: %(default)s)"),
    )
