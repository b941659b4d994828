"""Test the physical plan properties that queries need to perform well at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from fleetlens.plans.catalog import QUERIES


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, columns, pushed",
    [
        ("top_violation", {"violation_code"}, "IsNotNull(violation_code)"),
        ("failures_by_temperature", {"battery", "temperature"}, "EqualTo(battery,0.0)"),
        ("failures_per_drone", {"drone_id", "battery"}, ""),
        (
            "violation_trend",
            {"time", "violation_code"},
            "GreaterThanOrEqual(time,1.0E9)",
        ),
        (
            "missing_photos",
            {"msg_offset", "violation_code", "image", "file_name"},
            "IsNotNull",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, odd_data, capsys, name, columns, pushed
):
    plan = get_query_plan(QUERIES[name](spark, odd_data), capsys)
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns
    assert pushed in " ".join(re.findall(r"PushedFilters: (.*)", plan))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("telemetry_decode", 0),
        ("history_decode", 0),
        ("flat_import", 0),
        ("flat_export", 0),
        ("sensor_range_audit", 1),
        ("ingest_quality_daily", 2),
        ("approx_sensor_quantiles", 2),
        ("approx_arrival_lag", 2),
        ("position_jumps", 3),
        ("flight_sessions", 3),
        ("failure_episodes", 3),
        ("battery_drain_model", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, odd_data, capsys, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, odd_data), capsys)
    assert count_operators("Scan parquet", plan) == 1
    assert count_operators("Exchange", plan) == shuffles
    assert not re.search("Python|Arrow|Pandas|SinglePartition|Join|Coalesce", plan)


def test_fleet_report_reuses_exchange(spark, odd_data, capsys):
    report_df = QUERIES["fleet_report"](spark, odd_data)
    report_df.collect()
    assert "ReusedExchange" in get_query_plan(report_df, capsys)


def test_filters_do_not_duplicate_json_parsing(spark, odd_data, capsys):
    plan = get_query_plan(QUERIES["approx_arrival_lag"](spark, odd_data), capsys)
    assert (
        plan.count("from_json(") == 2
    ), "one parse for all records, one for the doubtful ones"


@pytest.mark.parametrize("name", ["violation_review_sample", "history_top_addresses"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, odd_data, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, odd_data), capsys)
    assert re.search(r"row_number\(\), \d+, Partial", plan)
