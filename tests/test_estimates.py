"""Tests that sketch estimates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from fleetlens import batch, schemas
from fleetlens.plans import estimates
from fleetlens.plans import sql_parts as sql
from fleetlens.sources.dataset import table_path
from fleetlens.streaming.monitors import HeavyAddresses
from tests.building import append_parquet_file, records
from tests.comparing import run_sql
from tests.stopping import run_with_injected_failures

SIGHTINGS_SQL = f"""
    SELECT {sql.DAY_EXPR}, drone_id, CASE WHEN {sql.HAS_VALID_POSITION}
        THEN (floor(drone_latitude * 1000), floor(drone_longitude * 1000))::VARCHAR END
    FROM telemetry_lake WHERE {sql.HAS_VALID_TIME}
"""


def approx_active_count(sightings, start_date, end_date):
    rows_in_range = [row for row in sightings if start_date <= row[0] <= end_date]
    exact_counts = [
        len({row[column] for row in rows_in_range} - {None}) for column in (1, 2)
    ]
    return pytest.approx(exact_counts, rel=0.05, abs=2)


def assert_rank_within_error(
    sorted_values: list[float], estimate: float, percentile: int, error: float
) -> None:
    assert estimate in sorted_values
    assert (
        100 * bisect_left(sorted_values, estimate) / len(sorted_values)
        <= percentile + error
    )
    assert (
        100 * bisect_right(sorted_values, estimate) / len(sorted_values)
        >= percentile - error
    )


def test_active_drone_and_block_counts_are_within_tolerance(spark, any_data):
    sightings = run_sql(SIGHTINGS_SQL, any_data)
    rows = estimates.approx_active_fleet(spark, any_data).collect()
    assert sorted(row.day for row in rows) == sorted({day for day, _, _ in sightings})
    for day, *counts in rows:
        assert counts[:2] == approx_active_count(sightings, day, day)
        assert counts[2:] == approx_active_count(sightings, day - timedelta(6), day)


def test_stored_sketches_support_date_range_queries(spark, sample_data, tmp_path):
    lake_path = table_path(sample_data, "telemetry_lake")
    sketch_path = str(tmp_path)
    daily_rows = sorted(
        batch.summarise_activity(spark, lake=lake_path, table=sketch_path).collect()
    )
    start_date = daily_rows[3].day
    end_date = daily_rows[20].day
    actual = batch.estimate_activity(
        spark, table=sketch_path, first=str(start_date), last=str(end_date)
    ).first()
    assert list(actual) == approx_active_count(
        run_sql(SIGHTINGS_SQL, sample_data), start_date, end_date
    )


def test_sensor_percentiles_are_within_rank_error(spark, any_data):
    query = f"""
        SELECT {sql.HEMISPHERE_EXPR}, list(battery ORDER BY battery),
            list(temperature ORDER BY temperature)
        FROM telemetry_lake GROUP BY 1
    """
    readings_by_hemisphere = {
        hemisphere: readings for hemisphere, *readings in run_sql(query, any_data)
    }
    rows = estimates.approx_sensor_quantiles(spark, any_data).collect()
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == len(readings_by_hemisphere) * 2 * 7
    )
    for row in rows:
        sorted_values = readings_by_hemisphere[row.hemisphere][
            ("battery", "temperature").index(row.sensor)
        ]
        assert row.messages == len(sorted_values)
        assert_rank_within_error(sorted_values, row.estimate, row.p, error=0.1)


def test_lag_percentiles_are_within_rank_error(spark, any_data):
    query = f"""
        SELECT arrived_at::DATE, list_sort(list({sql.LAG_EXPR}))
        FROM {sql.STREAMED_MESSAGES_SQL} WHERE {sql.HAS_VALID_TIME} GROUP BY 1
    """
    lags_by_day = dict(run_sql(query, any_data))
    rows = estimates.approx_arrival_lag(spark, any_data).collect()
    assert len({row[:2] for row in rows}) == len(rows) == len(lags_by_day) * 4
    for row in rows:
        assert row.messages == len(lags_by_day[row.day])
        assert_rank_within_error(lags_by_day[row.day], row.lag_s, row.p, error=0.2)


def test_finds_heavy_hitters_when_address_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    # The addresses and malformed lines are synthetic test data.
    exact_counts = Counter({"1 rue é": 33_000, "2 rue b": 500, "3 rue c": 399})
    exact_counts.update(
        f"{number} impasse" for number in range(100_000 - exact_counts.total())
    )
    lines = [f"7;1; {address.upper()} ;" for address in exact_counts.elements()] + [
        "7;1;;4",
        "7",
        None,
    ]
    random.Random(12).shuffle(lines)
    job = HeavyAddresses(spark, topic=f"{tmp_path}/topic", table=f"{tmp_path}/table")
    append_parquet_file(
        tmp_path / "topic", schemas.TEXT_TOPIC_SCHEMA, records(lines[:60_000])
    )
    job.catch_up()
    append_parquet_file(
        tmp_path / "topic", schemas.TEXT_TOPIC_SCHEMA, records(lines[60_000:], 60_000)
    )

    rows = run_with_injected_failures(job.catch_up).collect()
    assert {row.address for row in rows} == {"1 rue é", "2 rue b"}
    for row in rows:
        assert row.total == 100_000
        assert abs(row.estimate - exact_counts[row.address]) <= 100
