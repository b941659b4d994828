"""Test queries on small synthetic inputs against hand-computed results."""

from datetime import date

from fleetlens import schemas
from fleetlens.operators import alerts, flights, photos, radio, violations
from tests.building import (
    START_EPOCH_SECONDS,
    make_dataframe,
    epoch_to_datetime,
    lake,
    make_message,
    payload,
)
from tests.comparing import assert_same_rows


def make_track(elapsed_seconds, **fields) -> list[dict]:
    return [
        make_message(time=START_EPOCH_SECONDS + elapsed, **fields)
        for elapsed in elapsed_seconds
    ]


def test_alert_timeliness_deduplicates_by_first_arrival(spark):
    alert_a = payload(violation_code=4)
    alert_b = payload(violation_code=4, drone_id=2)
    arrivals = [
        (5, alert_a),
        (500, alert_a),
        (10, payload()),
        (61, alert_b),
        (90_000, alert_b),
    ]
    rows = [
        (offset, epoch_to_datetime(START_EPOCH_SECONDS + delay), None, text)
        for offset, (delay, text) in enumerate(arrivals)
    ]
    timeliness_df = alerts.compute_alert_timeliness(
        make_dataframe(spark, schemas.TEXT_TOPIC_SCHEMA, rows)
    )
    assert_same_rows(timeliness_df, [(date(2025, 4, 12), 2, 0, 1, 61, 50)])


def test_dropout_is_detected_when_airframes_share_drone_id(spark):
    dropout_track = make_track([0, 60, 120, 180, 780, 840], drone_id=1000)
    distant_track = make_track(range(30, 900, 60), drone_id=1000, drone_latitude=-20.0)
    zones_df = radio.find_dead_zones(lake(spark, dropout_track + distant_track)).drop(
        "assured_pct"
    )
    assert_same_rows(zones_df, [(4850, 225, 5, 5, 1, 600, 20, 1)])


def test_repeated_dropouts_rank_above_single_visit_dropout(spark):
    single_dropout = make_track([0, 200], drone_id=1, drone_latitude=10.0)
    repeated_dropouts = make_track(
        [cycle * 260 + offset for cycle in range(10) for offset in (0, 60)], drone_id=2
    )
    zones_df = radio.find_dead_zones(
        lake(spark, single_dropout + repeated_dropouts)
    ).select("dropouts", "steps", "rank")
    assert_same_rows(zones_df, [(9, 19, 1), (1, 1, 2)])


def test_radio_loss_counts_distinct_valid_lines(spark):
    lines = [payload(), payload(), payload(battery=1), "{", payload(drone_id=2)]
    logs_df = make_dataframe(
        spark, schemas.TEXT_FILES_SCHEMA, [("dock.jsonl", "\n".join(lines))]
    )
    lake_df = lake(
        spark, [make_message(), make_message(drone_id=2), make_message(drone_id=3)]
    )
    assert_same_rows(
        radio.compute_radio_loss(logs_df, lake_df), [(1, 2, 1, 50), (2, 1, 0, 0)]
    )


def test_patrol_yield_groups_by_local_solar_hour(spark):
    east = [
        make_message(drone_longitude=45.0, violation_code=code) for code in (4, None)
    ]
    west = [make_message(drone_longitude=-1.0, battery=0), make_message(time=-1.0)]
    hourly_yield_df = violations.compute_patrol_yield(lake(spark, east + west))
    assert_same_rows(hourly_yield_df, [(5, 3, 2, 1, 1, 0, 50), (4, 23, 1, 0, 0, 1, 0)])


def test_reused_evidence_ignores_resent_violations(spark):
    resent = [make_message(violation_code=1, image=7)] * 2 + [make_message(image=7)]
    reused = [
        make_message(drone_id=code, violation_code=code, image=8) for code in (1, 2)
    ]
    assert_same_rows(
        photos.find_reused_evidence(lake(spark, resent + reused)), [(8, 2, 2, True, 3)]
    )


def test_flight_endurance_censors_flights_at_landing(spark):
    def make_flight(drone_id: int, minutes: int, final_battery: float) -> list[dict]:
        track_end = make_track([60 * minutes], drone_id=drone_id, battery=final_battery)
        return make_track([0], drone_id=drone_id) + track_end

    messages = (
        make_flight(1, 2, 0)
        + make_flight(2, 3, 50)
        + make_flight(3, 5, 0)
        + make_flight(4, 5, 50)
    )
    survival_df = flights.estimate_flight_endurance(
        lake(spark, messages + make_track([0, 60], drone_id=5, battery=0))
    )
    assert_same_rows(
        survival_df,
        [
            ("Mild", 2, 4, 1, 0, 0.75),
            ("Mild", 3, 3, 0, 1, 0.75),
            ("Mild", 5, 2, 1, 1, 0.375),
        ],
    )


def test_patrol_gaps_combine_visits_from_all_drones(spark):
    block_visits = make_track([0, 900, 1900]) + make_track(
        [4900], drone_id=2, violation_code=1
    )
    gaps_df = flights.compute_patrol_gaps(
        lake(spark, block_visits + make_track([5000], drone_latitude=1.0))
    )
    assert_same_rows(
        gaps_df,
        [(48_500, 2250, 3, 1, 2000, 3000, 100), (1000, 2250, 1, 0, None, None, 0)],
    )
