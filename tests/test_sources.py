"""Tests for tables, topics and object stores. Broker addresses and edge-case text are synthetic."""

import itertools
import os
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.sources import objects
from fleetlens.sources.files import VERBATIM_CSV
from fleetlens.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_run_folder,
    get_checkpoint_dir,
)
from fleetlens.sources.tables import (
    NULL_PARTITION,
    RETENTION_SECONDS_KEY,
    AppendTable,
    Load,
    SnapshotTable,
)
from fleetlens.sources.topics import create_topic, open_topic
from tests.building import write_files, make_dataframe
from tests.comparing import assert_same_rows

COUNTS = "n BIGINT, day DATE"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def counts(spark, *rows):
    raw_df = make_dataframe(
        spark, "n BIGINT, day STRING", [(n, day and str(day)) for n, day in rows]
    )
    return raw_df.withColumn("day", F.to_date("day"))


def add_up(parts):
    return parts.groupBy("day").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_append_is_idempotent_per_load(spark, tmp_path, partition_by):
    table = AppendTable(spark, str(tmp_path / "table"), COUNTS, partition_by)
    assert table.read().isEmpty()
    first = [(1, MONDAY), (2, None)]
    second = [(3, MONDAY)]
    for rows, load in (
        (first, Load("a-b", 9)),
        (first, Load("a-b", 9)),
        (second, Load("c", 9)),
    ):
        table.append(counts(spark, *rows), load)

    assert table.loads() == [Load("a-b", 9), Load("c", 9)]
    assert_same_rows(table.read(), first + second)
    assert_same_rows(table.read_loads([Load("c", 9)]), second)
    assert_same_rows(
        spark.read.parquet(table.root.path).select("n", "day"), first + second
    )
    if partition_by:
        assert_same_rows(table.read([NULL_PARTITION, "2000-01-01"]), [(2, None)])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), COUNTS, "day")
    table.publish(counts(spark, (1, MONDAY), (2, TUESDAY)))
    monday_files = table.read([str(MONDAY)]).inputFiles()
    for _ in range(2):
        table.merge(counts(spark, (10, TUESDAY), (20, None)), Load("job", 0), add_up)

    assert_same_rows(table.read(), [(1, MONDAY), (12, TUESDAY), (20, None)])
    assert table.read([str(MONDAY)]).inputFiles() == monday_files


def test_publish_is_atomic_on_write_or_validation_failure(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), COUNTS, "day")
    table.publish(counts(spark, (1, MONDAY)))

    def fail_validation(staged_df):
        assert_same_rows(staged_df, [(2, TUESDAY)])
        raise ValueError("does not add up")

    with pytest.raises(ValueError):
        table.publish(counts(spark, (2, TUESDAY)), check=fail_validation)
    with pytest.raises(PySparkException):
        table.publish(counts(spark, (2, TUESDAY)).filter("assert_true(n = 1) IS NULL"))
    assert_same_rows(table.read(), [(1, MONDAY)])


@pytest.mark.parametrize("retention, left", [(0, "124"), (3600, "1234")])
def test_table_deletes_only_its_own_expired_snapshots(spark, tmp_path, retention, left):
    spark = spark.newSession()
    spark.conf.set(RETENTION_SECONDS_KEY, retention)
    SnapshotTable(spark, str(tmp_path), COUNTS, "day").publish(
        counts(spark, (0, MONDAY))
    )
    table = SnapshotTable(spark, str(tmp_path), COUNTS, "day")
    for batch_id, day in enumerate((MONDAY, TUESDAY, TUESDAY)):
        table.merge(counts(spark, (1, day)), Load("job", batch_id), add_up)

    assert sorted(table.root.values_of("snapshot")) == list(left)
    assert_same_rows(table.read(), [(1, MONDAY), (2, TUESDAY)])


def test_csv_archive_round_trips_arbitrary_text(spark, tmp_path):
    alphabet = [*' ,;"\\\n\r\t#aé😀\0', chr(0xFEFF)]
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [*zip(texts, reversed(texts)), (None, None), ("null", "x" * 100_000)]
    schema = "msg_key STRING, payload STRING"
    archive = AppendTable(spark, str(tmp_path), schema, file_format=VERBATIM_CSV)
    archive.append(make_dataframe(spark, schema, rows), Load("job"))
    assert_same_rows(archive.read(), rows)


def test_topic_offsets_increase_across_loads(spark, tmp_path):
    topic = create_topic(spark, str(tmp_path / "topic"))
    loads = {
        "a": Load("two", 0),
        "b": Load("one", 0),
        "c": Load("two", 1),
        "d": Load("one", 1),
    }
    for payload, load in loads.items():
        topic.publish(
            make_dataframe(
                spark, "position BIGINT, payload STRING", [(0, payload), (5, payload)]
            ),
            load,
        )

    records = sorted(topic.read().collect())
    assert "".join(record.payload for record in records) == "aabbccdd"
    assert len({record.msg_offset for record in records}) == 8
    since_epoch = records[-1].arrived_at - datetime(1970, 1, 1)
    assert since_epoch.total_seconds() == pytest.approx(
        os.path.getmtime(tmp_path), abs=600
    )


def test_reading_missing_topic_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_topic(spark, str(tmp_path / "misspelt")).read()


def test_objects_are_written_overwritten_and_fetched(spark, tmp_path):
    root = write_files(tmp_path / "my store é", {"old": b"to be replaced"})
    contents = [("old", b"\xff\x00"), ("empty", b""), ("packed.gz", b"plain")]
    files_df = make_dataframe(spark, schemas.BINARY_FILES_SCHEMA, contents)
    assert objects.write_objects(files_df, root, "file_name", "content").count() == 3
    assert [
        (name, (Path(root) / name).read_bytes()) for name, _ in contents
    ] == contents

    expected = [
        *contents,
        contents[0],
        ("absent", None),
        (None, None),
        ("n" * 300, None),
    ]
    names_df = make_dataframe(spark, "file_name STRING", expected)
    assert_same_rows(
        objects.fetch_objects(names_df, root, "file_name", "content"), expected
    )


def test_remote_store_round_trips_with_concurrent_requests(tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    filesystem_stub = SimpleNamespace(from_uri=lambda _: (store, "bucket"))
    monkeypatch.setattr(objects, "fs", SimpleNamespace(FileSystem=filesystem_stub))
    names = [str(index) for index in range(600)]
    batch = pa.record_batch(
        {"name": names, "content": [name.encode() for name in names]}
    )

    store_config = objects._StoreConfig("remote:")
    written = list(
        objects._write_batches(store_config, "name", "content", True, [batch])
    )
    fetched = objects._fetch_batches(store_config, "name", "content", written)
    assert pa.Table.from_batches(fetched).to_pydict() == batch.to_pydict()


def test_s3_store_uses_session_config(spark, monkeypatch):
    session = spark.newSession()
    # These endpoints and credentials are dummy values.
    session.conf.set("fs.s3a.endpoint", "all.example")
    session.conf.set("fs.s3a.bucket.photos.endpoint", "photos.example")
    session.conf.set("fs.s3a.access.key", "made-up-id")
    session.conf.set("fs.s3a.secret.key", "made-up-secret")
    monkeypatch.setattr(objects, "fs", SimpleNamespace(S3FileSystem=dict))

    store_config = objects._resolve_store_config(session, "s3a://photos/fleet/")
    credentials = {"access_key": "made-up-id", "secret_key": "made-up-secret"}
    assert store_config.open() == (
        {"endpoint_override": "photos.example", **credentials},
        "photos/fleet",
    )
    assert "made-up-secret" not in repr(store_config)


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    files_df = make_dataframe(
        spark, schemas.BINARY_FILES_SCHEMA, [("../outside", b"x")]
    )
    with pytest.raises(PySparkException, match="not a plain object name"):
        objects.write_objects(
            files_df, str(tmp_path / "store"), "file_name", "content"
        ).collect()
    assert not (tmp_path / "outside").exists()


def test_scan_objects_includes_empty_and_hidden_files(spark, tmp_path, caplog):
    files = {
        "7.jpg": b"\xff",
        "8.jpg": b"",
        "7 (copie) +é%20.jpg": b"x",
        "_8.jpg": b"y",
        ".a": b"",
    }
    root = write_files(tmp_path, files | {"_SUCCESS": b"", ".partial": b"x"})
    assert_same_rows(objects.scan_objects(spark, root), files.items())
    assert "skipped 2 files" in caplog.text


def test_materialize_uses_reliable_checkpoint(spark):
    get_checkpoint_dir(spark)
    sc = spark.sparkContext
    checkpoint_dir = Path(sc.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    persisted_before = set(sc._jsc.getPersistentRDDs())
    materialized_df = materialize(spark.range(10).select(F.rand()))

    assert set(checkpoint_dir.iterdir()) - checkpoints_before
    assert set(sc._jsc.getPersistentRDDs()) <= persisted_before
    assert materialized_df.collect() == materialized_df.collect()


def test_new_run_dir_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: "hdfs:///shared/"},
        sparkContext=SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: "hdfs:///shared/app"
        ),
    )
    assert new_run_folder(session, "job").startswith("hdfs:///shared/fleetlens/job-")


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))
