"""Tests for streaming files that arrive with out-of-order modification times."""

import os
import time

import pytest

from fleetlens.sources.files import MAX_FILE_AGE_KEY, TEXT, stream_files
from fleetlens.sources.locations import Location

SECONDS_PER_DAY = 86_400


@pytest.mark.parametrize(
    ("max_age", "expected"),
    [(None, ["backdated", "first", "late"]), ("30d", ["first", "late"])],
)
def test_backdated_file_is_read_unless_max_age_is_set(
    spark, tmp_path, request, max_age, expected
):
    if max_age:
        spark.conf.set(MAX_FILE_AGE_KEY, max_age)
        request.addfinalizer(lambda: spark.conf.unset(MAX_FILE_AGE_KEY))
    source_dir = tmp_path / "topic"
    collected_rows = []
    source_dir.mkdir()

    def add_file(name: str, days_old: int) -> None:
        staging_path = tmp_path / name
        staging_path.write_text(name)
        os.utime(staging_path, (time.time() - days_old * SECONDS_PER_DAY,) * 2)
        staging_path.rename(source_dir / name)

    add_file("first", days_old=0)
    lines_df = stream_files(Location(spark, str(source_dir)), "value STRING", TEXT)
    writer = lines_df.writeStream.foreachBatch(
        lambda batch_df, _: collected_rows.extend(batch_df.collect())
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    request.addfinalizer(query.stop)
    query.processAllAvailable()
    add_file("backdated", days_old=400)
    add_file("late", days_old=10)
    # Wait twice: the first call may return after a file listing that began before the files arrived.
    query.processAllAvailable()
    query.processAllAvailable()
    assert sorted(row.value for row in collected_rows) == expected
