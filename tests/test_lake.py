"""Test all lake storage layouts. Invalid records are synthetic."""

import pytest

from fleetlens import batch, schemas
from fleetlens.functions.clock import message_day
from fleetlens.operators.lake import find_new_messages
from fleetlens.plans.fleet import low_battery_share
from fleetlens.sources.lake import read_lake, read_lake_records
from fleetlens.sources.photos import open_photos
from fleetlens.sources.tables import AppendTable, Load
from fleetlens.streaming import telemetry
from fleetlens.streaming.telemetry import LogBackfill, RawLakeUpgrade, TelemetryIngest
from tests.building import (
    START_EPOCH_SECONDS,
    write_files,
    append_parquet_file,
    make_dataframe,
    make_lake_rows,
    make_message,
    payload,
    records,
)
from tests.comparing import assert_same_rows

SATURDAY, SUNDAY = "2025-04-12", "2025-04-13"


def test_named_queries_read_only_latest_compacted_copy(spark, tmp_path):
    lake_path = append_parquet_file(
        tmp_path / "lake",
        schemas.LAKE_SCHEMA,
        make_lake_rows([make_message(battery=0), make_message()]),
    )
    for _ in range(2):
        batch.compact_lake(
            spark, lake=lake_path, compacted=f"{tmp_path}/telemetry_lake.parquet"
        )
    assert_same_rows(low_battery_share(spark, str(tmp_path)), [(1, 2, 50)])


def test_raw_lake_report_matches_typed_lake_report(spark, tmp_path, caplog):
    fields = {"battery": 0, "violation_code": 4}
    raw_path = append_parquet_file(
        tmp_path / "raw é",
        schemas.RAW_LAKE_SCHEMA,
        [(None, payload(**fields)), ("k", "{")],
    )
    typed_path = append_parquet_file(
        tmp_path / "typed",
        schemas.LAKE_SCHEMA,
        make_lake_rows([make_message(**fields)]),
    )
    expected = batch.report_lake(spark, lake=typed_path).collect()
    assert_same_rows(batch.report_lake(spark, lake=raw_path), expected)
    assert "1 raw rows were not valid" in caplog.text
    assert read_lake(spark, raw_path).count() == 1


def test_table_without_lake_schema_raises(spark, tmp_path):
    topic_path = append_parquet_file(
        tmp_path / "topic", schemas.TEXT_TOPIC_SCHEMA, records([payload()])
    )
    with pytest.raises(ValueError, match="neither a typed nor a raw lake"):
        batch.report_lake(spark, lake=topic_path)


def test_day_partitions_are_compacted_between_ingests_and_pruned_on_read(
    spark, tmp_path
):
    lake_path = f"{tmp_path}/lake"
    job = TelemetryIngest(
        spark, topic=f"{tmp_path}/topic", lake=lake_path, quarantine=f"{tmp_path}/bad"
    )

    def ingest(first_offset: int) -> None:
        duplicates = records([payload(battery=0)] * 2, first_offset)
        append_parquet_file(tmp_path / "topic", schemas.TEXT_TOPIC_SCHEMA, duplicates)
        job.catch_up()

    for first_offset in (0, 10, 86_400):
        ingest(first_offset)
    assert (
        len(
            batch.merge_days(
                spark, lake=lake_path, first=SATURDAY, last=SATURDAY
            ).inputFiles()
        )
        == 1
    )
    ingest(20)

    uncompacted_rows = job.messages.read().drop("arrival_day").collect()
    assert (
        len(uncompacted_rows) == 8
        and len(read_lake(spark, lake_path).inputFiles()) == 3
    )
    assert_same_rows(job.result(), uncompacted_rows)
    assert (
        batch.report_lake(spark, lake=lake_path).filter("question = 4").first().n == 8
    )
    [input_file] = read_lake_records(spark, lake_path, first=SUNDAY).inputFiles()
    assert f"arrival_day={SUNDAY}" in input_file

    logs_dir = write_files(
        tmp_path / "logs", {"a": f"{payload(battery=0)}\n{payload()}"}
    )
    backfill = LogBackfill(
        spark, folder=logs_dir, lake=lake_path, quarantine=f"{tmp_path}/bad_lines"
    )
    assert backfill.catch_up().count() == 1
    assert (
        batch.merge_days(
            spark, lake=lake_path, first=SATURDAY, last="9999-12-31"
        ).count()
        == 9
    )


def test_expiry_counts_each_row_once_across_failures_and_cutoffs(
    spark, tmp_path, monkeypatch
):
    routine_messages = [
        make_message(time=START_EPOCH_SECONDS + hour * 3600, battery=hour + 1)
        for hour in (0, 0, 1, 30, 60)
    ]
    events = [
        make_message(battery=0),
        make_message(image=7),
        make_message(violation_code=0),
        make_message(time=-1),
    ]
    messages_df = make_dataframe(
        spark, schemas.LAKE_SCHEMA, make_lake_rows(routine_messages + events)
    ).withColumn("day", message_day())
    job_paths = {"lake": f"{tmp_path}/lake", "summaries": f"{tmp_path}/summaries"}
    AppendTable(spark, job_paths["lake"], schemas.LAKE_BY_DAY_SCHEMA, "day").append(
        messages_df, Load("Copy")
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AppendTable, "append", lambda *_: 1 / 0)
        batch.expire_messages(spark, **job_paths, cutoff=START_EPOCH_SECONDS + 1)
    expected = [
        (1, -1, 1, 0, None, None, None),
        (1, START_EPOCH_SECONDS, 3, 2, 1, 15, 15),
        (1, START_EPOCH_SECONDS + 3600, 0, 1, 2, 15, 15),
        (1, START_EPOCH_SECONDS + 30 * 3600, 0, 1, 31, 15, 15),
        (1, START_EPOCH_SECONDS + 60 * 3600, 1, 0, None, None, None),
    ]
    for _ in range(2):
        assert_same_rows(
            batch.expire_messages(
                spark, **job_paths, cutoff=START_EPOCH_SECONDS + 50 * 3600
            ),
            expected,
        )
    assert read_lake(spark, job_paths["lake"]).count() == 5


def test_late_message_does_not_cause_full_day_scan(spark, tmp_path, capsys):
    stored_messages = [
        make_message(time=START_EPOCH_SECONDS + seconds)
        for seconds in (10, 40_000, 80_000)
    ]
    lake_path = append_parquet_file(
        tmp_path / "lake", schemas.LAKE_SCHEMA, make_lake_rows(stored_messages)
    )
    incoming_df = make_dataframe(
        spark,
        schemas.LAKE_SCHEMA,
        make_lake_rows([stored_messages[0], stored_messages[2]]),
    )
    new_messages_df = find_new_messages(incoming_df, read_lake(spark, lake_path))
    new_messages_df.explain("formatted")
    assert "LessThanOrEqual(time,1.74441601E9)" in capsys.readouterr().out
    assert new_messages_df.isEmpty()


def test_upgrade_scans_each_load_once_for_offsets(spark, tmp_path, monkeypatch):
    for _ in range(4):
        raw_path = append_parquet_file(
            tmp_path / "raw", schemas.RAW_LAKE_SCHEMA, [(None, payload())]
        )
    row_counts = []
    original_lowest_offset = telemetry.lowest_offset
    monkeypatch.setattr(
        telemetry,
        "lowest_offset",
        lambda df: row_counts.append(df.count()) or original_lowest_offset(df),
    )
    job_paths = {"lake": f"{tmp_path}/lake", "quarantine": f"{tmp_path}/bad"}
    upgraded_df = RawLakeUpgrade(
        spark, raw_lake=raw_path, batch_limit=1, **job_paths
    ).catch_up()
    assert row_counts == [0, 1, 1, 1]
    assert upgraded_df.select("msg_offset").distinct().count() == 4


def test_small_batch_pushes_down_photo_name_filter(spark, tmp_path, capsys):
    photos_table = append_parquet_file(
        tmp_path / "photos.parquet", schemas.BINARY_FILES_SCHEMA, [("7.jpg", b"x")]
    )
    messages_df = make_dataframe(
        spark,
        schemas.LAKE_SCHEMA,
        make_lake_rows([make_message(image=7), make_message(image=8)]),
    )
    open_photos(spark, photos_table).attach(messages_df).explain("formatted")
    assert "In(file_name, [7.jpg,8.jpg])" in capsys.readouterr().out
