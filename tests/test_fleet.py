"""Tests for the five fleet report metrics, using datasets small enough to verify by hand."""

from fleetlens import batch
from fleetlens.operators import fleet
from tests.building import write_files, lake, make_message
from tests.comparing import assert_same_rows

SAMPLE_MESSAGES = [
    make_message(drone_id=1, temperature=31),
    make_message(drone_id=1, battery=0, temperature=20.5),
    make_message(drone_id=1, violation_code=10),
    make_message(
        drone_id=2, battery=0.04, temperature=-4, violation_code=9, drone_latitude=-5
    ),
    make_message(drone_id=2, battery=-1, image=3),
    make_message(
        drone_id=2.5, battery=0, temperature=9.5, violation_code=10, drone_latitude=0
    ),
    make_message(
        drone_id=2.5, battery=0, temperature=10, violation_code=9, drone_latitude=-1
    ),
    make_message(
        drone_id=2.5, battery=0, temperature=20, violation_code=0, drone_latitude=-999
    ),
]


def test_fleet_report_on_sample_messages(spark):
    expected = [
        (1, "0.000000", 1, 20, False),
        (1, "9.000000", 2, 40, True),
        (1, "10.000000", 2, 40, False),
        (2, "Hemisphere_nord", 1, 20, False),
        (2, "Hemisphere_sud", 3, 60, True),
        (3, "Cold", 1, None, True),
        (3, "Hot", 1, None, False),
        (4, "low_battery", 4, 50, False),
        (5, "id:1.000000", 1, None, False),
        (5, "id:2.000000", 0, None, False),
        (5, "id:2.500000", 3, None, False),
    ]
    assert_same_rows(fleet.fleet_report(lake(spark, SAMPLE_MESSAGES)), expected)


def test_individual_metrics_on_sample_messages(spark):
    messages_df = lake(spark, SAMPLE_MESSAGES)
    expected_shares = [(0, 1, 20, False), (9, 2, 40, True), (10, 2, 40, False)]
    expected_by_hemisphere = [
        ("Hemisphere_nord", 1, 20, False),
        ("Hemisphere_sud", 3, 60, True),
    ]
    expected_by_temperature = [("Cold", 1, True), ("Hot", 1, False)]
    assert_same_rows(fleet.compute_violation_share(messages_df), expected_shares)
    assert_same_rows(
        fleet.count_violations_by_hemisphere(messages_df), expected_by_hemisphere
    )
    assert_same_rows(
        fleet.failures_by_temperature(messages_df), expected_by_temperature
    )
    assert_same_rows(fleet.low_battery_share(messages_df), [(4, 8, 50)])
    assert_same_rows(fleet.failures_per_drone(messages_df), [(1, 1), (2, 0), (2.5, 3)])


def test_report_flags_no_top_category_without_violations_or_failures(spark):
    expected = [
        (2, "Hemisphere_nord", 0, None, False),
        (2, "Hemisphere_sud", 0, None, False),
        (3, "Cold", 0, None, False),
        (3, "Hot", 0, None, False),
        (4, "low_battery", 0, 0, False),
        (5, "id:1.000000", 0, None, False),
    ]
    assert_same_rows(fleet.fleet_report(lake(spark, [make_message()])), expected)


def test_temperature_thresholds_are_configurable(spark):
    report_df = fleet.fleet_report(
        lake(spark, SAMPLE_MESSAGES), cold_below=0, hot_above=15
    )
    assert_same_rows(
        report_df.filter("question = 3").select("label", "n"), [("Cold", 0), ("Hot", 2)]
    )


def test_equal_failure_ratios_share_a_rank(spark):
    counts_by_drone = {1: (1, 3), 2: (2, 6), 3: (1, 2), 4: (0, 1)}
    messages = [
        make_message(drone_id=drone_id, battery=0 if index < num_failures else 50)
        for drone_id, (num_failures, num_messages) in counts_by_drone.items()
        for index in range(num_messages)
    ]
    ranks_df = fleet.build_drone_scorecard(lake(spark, messages)).select(
        "drone_id", "failure_rank"
    )
    assert_same_rows(ranks_df, [(3, 1), (1, 2), (2, 2), (4, 4)])


def test_flat_store_report_logs_malformed_line_count(spark, tmp_path, caplog):
    # The blank and truncated lines are synthetic test data.
    store_path = write_files(
        tmp_path, {"week.txt": "7;1;2;3;0.0;4;None;None\n\n7;1;2;3;0.0\n"}
    )
    report_df = batch.report_flat_store(spark, store=store_path)
    assert_same_rows(
        report_df.filter("question = 4"), [(4, "low_battery", 1, 100, False)]
    )
    assert "2 lines were not well-formed" in caplog.text
