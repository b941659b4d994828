"""Test job side outputs, options and reruns on real directories. Corrupt input is synthetic."""

import hashlib
import json
import logging
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetlens import batch, schemas
from fleetlens.sources.lake import read_lake
from fleetlens.streaming import (
    alerts,
    drones,
    flows,
    history,
    monitors,
    photos,
    telemetry,
)
from tests.building import (
    START_EPOCH_SECONDS,
    write_files,
    append_parquet_file,
    epoch_to_datetime,
    make_lake_rows,
    make_message,
    payload,
    records,
    values,
)
from tests.comparing import assert_same_rows
from tests.stopping import run_with_injected_failures


@pytest.fixture
def paths(tmp_path):
    """Return a factory for path kwargs that maps each name to a subdirectory of `tmp_path`."""
    return lambda *names: {name: str(tmp_path / name) for name in names}


def send_payloads(base_dir: Path, payloads: list, first_offset: int = 0) -> None:
    append_parquet_file(
        base_dir / "topic", schemas.TEXT_TOPIC_SCHEMA, records(payloads, first_offset)
    )


def test_ingest_quarantines_invalid_rows_logs_previews_and_skips_empty_batches(
    spark, tmp_path, paths, caplog
):
    caplog.set_level(logging.INFO, "fleetlens")
    send_payloads(tmp_path, [payload()] * 12 + [None, payload(image="1"), "{}"])
    send_payloads(tmp_path, [])
    job = telemetry.TelemetryIngest(
        spark, **paths("topic", "lake", "quarantine"), batch_limit=1
    )

    assert job.catch_up().count() == 12
    rejected_df = job.rejects.read().select("msg_offset", "reject_reason")
    assert_same_rows(
        rejected_df, [(12, "malformed"), (13, "wrong_type"), (14, "missing_field")]
    )
    assert len(job.messages.loads()) == 1
    assert caplog.text.count("TelemetryIngest batch") == 10


def test_recovery_is_idempotent_and_skips_ambiguous_records(spark, tmp_path, paths):
    recoverable = [
        payload(violation_code="4"),
        payload(time="1.7E9").replace("battery", "BATTERY"),
    ]
    unrecoverable = [
        payload(battery=text) for text in (" 4", "NaN", "", "04", "4d")
    ] + ["{}", "{"]
    send_payloads(tmp_path, [*recoverable, *unrecoverable, payload()])
    telemetry.TelemetryIngest(spark, **paths("topic", "lake", "quarantine")).catch_up()
    job = telemetry.QuarantineRecovery(
        spark, **paths("quarantine", "lake", "alert_topic")
    )

    recovered_df = run_with_injected_failures(job.catch_up).select(
        "msg_offset", "time", "alerted"
    )
    assert_same_rows(recovered_df, [(0, START_EPOCH_SECONDS, True), (1, 1.7e9, False)])
    [alert] = job.alerts.read().collect()
    assert json.loads(alert.payload) == json.loads(payload(violation_code=4))
    assert job.unrecovered().count() == len(unrecoverable)
    assert read_lake(spark, job.lake).count() == 3


def test_routing_accepts_custom_codes_and_records_batch_counts(spark, tmp_path, paths):
    codes = (4, 2, 7.5, None, "2")
    send_payloads(
        tmp_path, [payload(violation_code=code, firmware="2.1") for code in codes]
    )
    job = alerts.AlertRouting(
        spark, **paths("topic", "alert_topic", "counts"), codes=(2, 7.5)
    )

    published = [
        json.loads(record.payload) for record in sorted(job.catch_up().collect())
    ]
    assert published == [json.loads(payload(violation_code=code)) for code in (2, 7.5)]
    assert_same_rows(spark.read.parquet(job.counts).drop("load"), [(0, 2, 2, 1)])


def test_outbox_accepts_custom_sender_and_recipient(spark, tmp_path, paths):
    send_payloads(tmp_path, [" é ", "", None])
    addresses = {"sender": "a@example.org", "recipient": "b@example.org"}
    emails_df = alerts.AlertOutbox(
        spark, **paths("topic", "outbox"), **addresses
    ).catch_up()
    bodies = enumerate([" é ", "", None])
    assert_same_rows(
        emails_df,
        [
            (offset, *addresses.values(), "ALERT! DRONE !", body)
            for offset, body in bodies
        ],
    )


def test_consumers_stop_and_resume_independently(spark, tmp_path, paths):
    send_payloads(tmp_path, [payload(violation_code=4)])
    flow = flows.Fanout(spark, **paths("topic", "output"))
    assert [stage.interval for stage in flow.stages] == [3, 10]
    flow.ingest.interval = flow.routing.interval = 0.1
    ingest_query, routing_query = flow.start()
    try:
        routing_query.processAllAvailable()
        routing_query.stop()
        send_payloads(tmp_path, [payload(violation_code=4), "{"], first_offset=1)
        ingest_query.processAllAvailable()
    finally:
        routing_query.stop()
        ingest_query.stop()
    assert flow.routing.result().count() == 1
    expected = [
        ("alert", 2, 2, 0, 2),
        ("non_alert", 0, 0, 0, 0),
        ("corrupt", 1, 0, 1, 0),
    ]
    assert_same_rows(flow.catch_up(), expected)


def test_consumer_failure_does_not_block_other_consumer(
    spark, tmp_path, paths, monkeypatch
):
    send_payloads(tmp_path, [payload(violation_code=4)])
    flow = flows.Fanout(spark, **paths("topic", "output"))
    monkeypatch.setattr(flow.ingest, "process", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        flow.catch_up()
    assert flow.routing.result().count() == 1


def test_log_replay_publishes_each_line_exactly_once(spark, tmp_path, paths):
    write_files(
        tmp_path / "folder", {"a.jsonl": ' é \r\n\n"x\ry\n', "b c.jsonl": "y", "d": ""}
    )
    run_with_injected_failures(
        telemetry.LogReplay(spark, **paths("folder", "topic")).catch_up
    )
    write_files(tmp_path / "folder", {"e.jsonl": "z\n"})
    topic_df = telemetry.LogReplay(spark, **paths("folder", "topic")).catch_up()
    lines = [" é ", "", '"x', "y", "y", "z"]
    assert_same_rows(
        topic_df.select("msg_key", "payload"), [(None, line) for line in lines]
    )


def test_log_replay_reads_special_file_names_and_preserves_bom(spark, tmp_path, paths):
    file_names = ["_a", ".a", "_b=1", "é 7 +%41#?.jsonl", "12:30.jsonl", "[x]"]
    files = {name: f"\ufeff{name}\n\ufeffagain\nend" for name in file_names} | {
        "bare": "\ufeff"
    }
    write_files(tmp_path / "folder", files | {"_SUCCESS": "x", "upload.partial": "x"})
    job = telemetry.LogReplay(spark, **paths("folder", "topic"))
    job.catch_up()
    lines = [(line,) for content in files.values() for line in content.split("\n")]
    assert_same_rows(job.catch_up().select("payload"), lines)
    assert job.files.skipped == {"_SUCCESS", "upload.partial"}


def test_running_job_discovers_hidden_file_and_drops_header(spark, tmp_path, paths):
    write_files(tmp_path / "folder", {})
    job = history.HistoryPublish(spark, **paths("folder", "topic"), interval=0.2)
    query = job.start()
    deadline = time.monotonic() + 60
    try:
        Path(write_files(tmp_path, {"new": "header\nline"}), "new").rename(
            tmp_path / "folder/_late"
        )
        while not job.output.table.loads() and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    assert_same_rows(job.result().select("payload"), [("line",)])


def test_log_replay_can_key_by_drone(spark, tmp_path, paths):
    write_files(tmp_path / "folder", {"a": f"{payload(drone_id=7)}\n{{"})
    topic_df = telemetry.LogReplay(
        spark, **paths("folder", "topic"), key_by_drone=True
    ).catch_up()
    expected = [("7.0", payload(drone_id=7)), (None, "{")]
    assert_same_rows(topic_df.select("msg_key", "payload"), expected)


def test_history_publish_drops_only_header_across_input_splits(spark, tmp_path, paths):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    data_lines = ["", "header", *map(str, range(300))]
    files = {
        "long": "\r\n".join(["header " * 20, *data_lines]),
        "bare": "header",
        "blank": "\n\n",
    }
    write_files(
        tmp_path / "folder", files | {f"copy-{i}": "header\nsame" for i in range(20)}
    )
    topic_df = history.HistoryPublish(session, **paths("folder", "topic")).catch_up()
    assert_same_rows(
        topic_df.select("payload"),
        [(line,) for line in [*data_lines, "", *["same"] * 20]],
    )
    ordered_payloads = [record.payload for record in sorted(topic_df.collect())]
    assert list(filter(str.isdigit, ordered_payloads)) == data_lines[2:]


def test_logs_to_report_recovers_from_failures_at_each_stage(spark, tmp_path, paths):
    text = "\n".join([payload(battery=0), payload(), "", "{}"])
    write_files(tmp_path / "folder", {"one.jsonl": text, "copy.jsonl": text})
    flow = flows.LogsToReport(spark, **paths("folder", "output"))
    report_df = run_with_injected_failures(flow.catch_up)
    assert_same_rows(
        report_df.filter("question = 4"), [(4, "low_battery", 2, 50, False)]
    )
    assert flow.ingest.rejects.read().count() == 4


def test_history_files_to_table_recovers_from_failures_at_each_stage(
    spark, tmp_path, paths
):
    write_files(
        tmp_path / "folder",
        {"t.csv": '1;1;header;1\n 7 ; 1 ; "a", é\\ ; 4\n\n8;0;;\n9;1\n'},
    )
    flow = flows.HistoryFilesToTable(spark, **paths("folder", "output"))
    assert_same_rows(
        run_with_injected_failures(flow.catch_up),
        [(7, 1, '"a", é\\', 4), (8, 0, None, None)],
    )
    assert_same_rows(flow.loading.rejects.read(), [(None, None), (None, "9;1")])


def test_drone_publish_sends_stored_messages_with_photos(spark, tmp_path, paths):
    messages = [make_message(image=image) for image in (7, 7, 8, 9, 7.5, None)]
    append_parquet_file(
        tmp_path / "lake", schemas.LAKE_SCHEMA, make_lake_rows(messages)
    )
    write_files(tmp_path / "photos", {"7.jpg": b"\xff", "8.jpg": b"", "09.jpg": b"x"})
    job_paths = paths("lake", "photos", "topic", "image_topic", "missing")
    job = photos.DronePublish(spark, **job_paths)

    images_df = run_with_injected_failures(job.catch_up).drop("arrived_at")
    assert_same_rows(images_df, [(0, "7", b"\xff"), (1, "7", b"\xff"), (2, "8", b"")])
    assert_same_rows(job.unillustrated.read().select("image"), [(9,), (7.5,)])
    published = [
        json.loads(record.payload) for record in sorted(job.telemetry.read().collect())
    ]
    assert [make_message(**fields) for fields in published] == messages


def test_image_store_keeps_highest_offset_and_quarantines_invalid_keys(
    spark, tmp_path, paths
):
    def publish_images(*rows: tuple) -> None:
        topic_rows = [
            (offset, epoch_to_datetime(START_EPOCH_SECONDS), key, content)
            for offset, key, content in rows
        ]
        append_parquet_file(tmp_path / "topic", schemas.BINARY_TOPIC_SCHEMA, topic_rows)

    publish_images(
        (5, "7", b"new"),
        (4, "7", b"old"),
        (3, "8", b"old"),
        (6, "../9", b"x"),
        (7, "7", None),
    )
    job = photos.ImageStore(spark, **paths("topic", "root"), suffix=".jpg")
    job.catch_up()
    publish_images((1, "7", b"older"), (8, "8", b""))
    job.catch_up()

    stored_files = {path.name: path.read_bytes() for path in tmp_path.rglob("*.jpg")}
    assert stored_files == {"7.jpg": b"new", "8.jpg": b""}
    rejected_df = job.rejects.read().select("msg_offset", "reject_reason")
    assert_same_rows(rejected_df, [(6, "bad_key"), (7, "no_payload")])
    with pytest.raises(ValueError):
        photos.ImageStore(spark, **paths("topic", "root"), suffix="/../x")


def test_synced_bucket_contains_only_photos(spark, tmp_path, paths):
    write_files(tmp_path / "root", {"1.png": b"stays", "2.png": b"same"})
    images = [(5, "2", b"same"), (6, "_3", b""), (7, "../4", b"x")]
    rows = [
        (offset, epoch_to_datetime(START_EPOCH_SECONDS), key, content)
        for offset, key, content in images
    ]
    append_parquet_file(tmp_path / "topic", schemas.BINARY_TOPIC_SCHEMA, rows)
    job = photos.BucketSync(spark, **paths("topic", "root", "manifest", "quarantine"))

    expected = [
        ("1.png", None, "kept"),
        ("2.png", 5, "overwritten"),
        ("_3.png", 6, "created"),
    ]
    assert_same_rows(run_with_injected_failures(job.catch_up).drop("content"), expected)
    stored_files = {
        path.name: path.read_bytes() for path in (tmp_path / "root").iterdir()
    }
    assert stored_files == {"1.png": b"stays", "2.png": b"same", "_3.png": b""}
    with pytest.raises(ValueError, match="outside"):
        photos.ImageStore(spark, **paths("topic"), root="s3a://photos")


def test_late_and_future_messages_are_routed_to_side_tables(spark, tmp_path, paths):
    lags = (-61, -60, 600, 601, 86_400, 86_401)
    payloads = [
        payload(time=START_EPOCH_SECONDS + offset - lag, violation_code=1)
        for offset, lag in enumerate(lags)
    ]
    send_payloads(tmp_path, [*payloads, "{"])
    ingest_job = telemetry.DedupIngest(
        spark, **paths("topic", "lake", "quarantine", "late")
    )
    window_job = monitors.ViolationWindows(
        spark, **paths("topic", "table"), late=f"{tmp_path}/aside"
    )
    ingest_job.catch_up()
    window_job.catch_up()

    assert_same_rows(ingest_job.untimely.read().select("lag"), [(-61,), (86_401,)])
    assert_same_rows(
        ingest_job.rejects.read().select("payload", "reject_reason"),
        [("{", "malformed")],
    )
    assert_same_rows(
        window_job.untimely.read().select("lag"), [(-61,), (601,), (86_400,), (86_401,)]
    )


def test_silence_is_recorded_while_open_and_updated_on_resume(spark, tmp_path, paths):
    job = drones.SilentDrones(spark, **paths("topic", "table"))

    def send_and_get_silences(drone_id: int, seconds: int):
        send_payloads(
            tmp_path,
            [payload(drone_id=drone_id, time=START_EPOCH_SECONDS + seconds)],
            first_offset=seconds,
        )
        return job.catch_up().select("drone_id", "last_time", "resumed_time")

    assert_same_rows(send_and_get_silences(1, 0), [])
    assert_same_rows(send_and_get_silences(2, 301), [(1, START_EPOCH_SECONDS, None)])
    assert_same_rows(
        send_and_get_silences(1, 400),
        [(1, START_EPOCH_SECONDS, START_EPOCH_SECONDS + 400)],
    )
    assert_same_rows(send_and_get_silences(1, 200), [])


def send_alerts(base_dir: Path, *offsets: int) -> None:
    """Publish alerts for one drone, one hour per offset, with zero battery at even offsets."""
    rows = []
    for offset in offsets:
        event_time = START_EPOCH_SECONDS + 3600 * offset
        alert_json = payload(violation_code=4, time=event_time, battery=offset % 2)
        rows.append((offset, epoch_to_datetime(event_time), None, alert_json))
    append_parquet_file(base_dir / "topic", schemas.TEXT_TOPIC_SCHEMA, rows)


@pytest.mark.parametrize(
    "watch, limit, steps, notified",
    [(drones.AlertThrottle, 2, 2, [1, 2, 3]), (drones.BatteryAlerts, 1, 3, [2, 3])],
)
def test_backlog_is_processed_in_offset_order(
    spark, tmp_path, paths, watch, limit, steps, notified
):
    send_alerts(tmp_path, 3)
    send_alerts(tmp_path, 1, 2)
    job = watch(spark, **paths("topic", "outbox"), batch_limit=limit)
    assert (
        sorted(
            row.msg_offset for row in run_with_injected_failures(job.catch_up).collect()
        )
        == notified
    )
    assert len(job.notifications.loads()) == steps
    assert len(job.states.partitions()) == 1


def test_stateful_job_raises_on_out_of_order_offset_or_changed_bucket_count(
    spark, tmp_path, paths
):
    send_alerts(tmp_path, 3)
    drones.BatteryAlerts(spark, **paths("topic", "outbox")).catch_up()
    send_alerts(tmp_path, 2)
    with pytest.raises(
        StreamingQueryException, match="offset 2 of drone 1.0 came too late"
    ):
        drones.BatteryAlerts(spark, **paths("topic", "outbox")).catch_up()
    with pytest.raises(ValueError, match="buckets 16"):
        drones.BatteryAlerts(spark, **paths("topic", "outbox"), buckets=64).catch_up()


def test_upgraded_lake_can_be_backfilled(spark, tmp_path, paths):
    raw_rows = [
        (None, payload()),
        ("k", payload()),
        (None, payload(time=-1)),
        ("k", "[]"),
    ]
    append_parquet_file(tmp_path / "raw_lake", schemas.RAW_LAKE_SCHEMA, raw_rows)
    upgrade = telemetry.RawLakeUpgrade(spark, **paths("raw_lake", "lake", "quarantine"))
    run_with_injected_failures(upgrade.catch_up)
    days_df = upgrade.catch_up().selectExpr("CAST(day AS STRING)")
    assert_same_rows(days_df, [("2025-04-12",), ("2025-04-12",), (None,)])
    assert_same_rows(upgrade.rejects.read(), [("k", "[]", "malformed")])

    lines = [
        payload(),
        payload(battery=1),
        payload(battery=1.0, extra=1),
        payload(time=-1),
        "{",
    ]
    write_files(tmp_path / "folder", {"dock 1.jsonl": "\n".join(lines)})
    job_paths = paths("folder", "lake") | {"quarantine": f"{tmp_path}/bad_lines"}
    backfill = telemetry.LogBackfill(spark, **job_paths)
    inserted_df = run_with_injected_failures(backfill.catch_up).select(
        *schemas.MESSAGE_FIELDS
    )
    assert_same_rows(inserted_df, [values(make_message(battery=1))])
    assert_same_rows(backfill.rejects.read(), [("dock 1.jsonl", "{", "malformed")])

    fresh_backfill = telemetry.LogBackfill(spark, **job_paths, **paths("checkpoint"))
    assert fresh_backfill.catch_up().isEmpty()
    offsets = [row.msg_offset for row in read_lake(spark, backfill.lake).collect()]
    assert len(offsets) == len(set(offsets)) == 4


def test_compaction_deduplicates_and_writes_one_file_per_day(spark, tmp_path, paths):
    unique_messages = [
        make_message(),
        make_message(battery=1),
        make_message(time=START_EPOCH_SECONDS + 86_400),
        make_message(time=-1),
    ]
    for _ in range(3):
        append_parquet_file(
            tmp_path / "lake", schemas.LAKE_SCHEMA, make_lake_rows(unique_messages)
        )
    for _ in range(2):
        compacted_df = batch.compact_lake(spark, **paths("lake", "compacted"))
    assert len(compacted_df.inputFiles()) == 3
    assert_same_rows(
        read_lake(spark, f"{tmp_path}/compacted"), make_lake_rows(unique_messages)
    )


def test_mixing_lake_with_compacted_copy_raises(spark, tmp_path):
    lake_path = append_parquet_file(
        tmp_path / "lake", schemas.LAKE_SCHEMA, make_lake_rows([make_message()])
    )
    for overlapping_path in (lake_path, f"{lake_path}/compacted"):
        with pytest.raises(ValueError, match="outside the lake"):
            batch.compact_lake(spark, lake=lake_path, compacted=overlapping_path)

    batch.compact_lake(spark, lake=lake_path, compacted=f"{lake_path}-compacted")
    append_parquet_file(
        tmp_path / "lake-compacted/load=job-0",
        schemas.LAKE_SCHEMA,
        make_lake_rows([make_message()]),
    )
    with pytest.raises(ValueError, match="appended"):
        read_lake(spark, f"{lake_path}-compacted")


def test_build_tickets_attaches_photos_and_is_idempotent(spark, tmp_path, paths):
    violations = [
        make_message(violation_code=1, image=image) for image in (7, 7, 8, 9, None)
    ]
    append_parquet_file(
        tmp_path / "lake", schemas.LAKE_SCHEMA, make_lake_rows(violations)
    )
    photos_dir = write_files(tmp_path / "photos", {"7.jpg": b"\xff", "8.jpg": b""})
    photos_table = f"{tmp_path}/photos.parquet"
    batch.pack_files(spark, folder=photos_dir, table=photos_table)
    expected = [
        (0, "photo", hashlib.md5(b"\xff").hexdigest(), b"\xff"),
        (2, "empty", None, b""),
        (3, "missing", None, None),
        (4, "none", None, None),
    ]
    for source in (photos_dir, photos_table):
        tickets_df = batch.build_tickets(spark, **paths("lake", "table"), photos=source)
        assert_same_rows(
            tickets_df.select("ticket_id", "evidence", "photo_md5", "photo"), expected
        )


def test_flat_export_report_matches_lake_report(spark, tmp_path, paths):
    messages = [
        make_message(battery=0, temperature=-3),
        make_message(drone_id=2, violation_code=4, image=1),
    ]
    lake_path = append_parquet_file(
        tmp_path / "lake", schemas.LAKE_SCHEMA, make_lake_rows(messages)
    )
    batch.export_flat(spark, **paths("lake", "folder"))
    flat_report_df = batch.report_flat_store(spark, store=f"{tmp_path}/folder")
    assert_same_rows(flat_report_df, batch.report_lake(spark, lake=lake_path).collect())
