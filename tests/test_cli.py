"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from fleetlens import cli, schemas
from fleetlens.plans.catalog import QUERIES
from tests.building import append_parquet_file, payload, records
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("command", [*cli.STREAM_JOBS, *cli.BATCH_JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: fleetlens {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, interval",
    [
        ("ingest --topic t --lake l --quarantine q", 3),
        ("archive-history --topic t --archive a", 3),
        ("route-alerts --topic t --alert-topic a", 10),
        ("store-images --topic t --root r", 10),
        ("store-images --topic t --root r --interval 0.5", 0.5),
    ],
)
def test_stream_jobs_default_to_running_indefinitely_at_their_trigger_interval(
    line, interval
):
    options = cli.build_parser().parse_args(line.split())
    assert (options.interval, options.once) == (interval, False)


@pytest.mark.parametrize(
    "page, names",
    [("README.md", cli.STREAM_JOBS | cli.BATCH_JOBS), ("QUERIES.md", QUERIES)],
)
def test_all_jobs_and_queries_are_documented(page, names):
    text = (Path(__file__).parents[1] / page).read_text(encoding="utf-8")
    assert [name for name in names if f"`{name}`" not in text] == []


def test_options_are_parsed_to_expected_types():
    line = "route-alerts --topic t --alert-topic a --codes 4 7.5 --batch-limit 9 --once"
    options = cli.build_parser().parse_args(line.split())
    assert (options.codes, options.batch_limit, options.once) == ([4, 7.5], 9, True)


def test_ingest_report_and_query_end_to_end(spark, tmp_path, capsys):
    # The truncated record is synthetic test data.
    payloads = [payload(battery=0), payload(), "{"]
    topic_path = append_parquet_file(
        tmp_path / "topic", schemas.TEXT_TOPIC_SCHEMA, records(payloads)
    )
    lake_path = f"{tmp_path}/telemetry_lake.parquet"
    output_path = f"{tmp_path}/saved"
    cli.main(
        [
            "ingest",
            "--topic",
            topic_path,
            "--lake",
            lake_path,
            "--quarantine",
            f"{output_path}-not",
            "--once",
        ]
    )
    cli.main(["report", "--lake", lake_path])
    assert "low_battery" in capsys.readouterr().out

    cli.main(
        ["query", "low_battery_share", "--data", str(tmp_path), "--save", output_path]
    )
    assert_same_rows(spark.read.parquet(output_path), [(1, 2, 50)])
