"""Test that models beat their baselines on held-out data without data leakage."""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens import batch
from fleetlens.models import (
    DEFAULT_SPLIT_TIME,
    anomalies,
    failure_odds,
    forecast,
    segments,
)
from fleetlens.plans import estimates
from fleetlens.plans import sql_parts as sql
from fleetlens.sources.dataset import read_table, table_path
from tests.building import (
    METRES_PER_DEGREE,
    START_EPOCH_SECONDS,
    lake,
    write_lake_dataset,
    make_message,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

OUTCOMES_SQL = f"""
    WITH readings AS MATERIALIZED {sql.READINGS_SQL}
    SELECT msg_offset, drone_id, EXISTS (
        SELECT 1 FROM readings later WHERE later.drone_id = now.drone_id AND later.battery = 0
            AND later.time BETWEEN now.time AND now.time + 600
    ) AS fails
    FROM readings now WHERE battery > 0 AND battery <= 100 AND time >= {DEFAULT_SPLIT_TIME}
"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def read_metrics(model_dir) -> dict:
    return json.loads((model_dir / "measures.json").read_text())


def test_failure_risk_beats_baselines(spark, sample_data, tmp_path):
    lake_path = table_path(sample_data, "telemetry_lake")
    scored_pdf = batch.model_failure_risk(
        spark, lake=lake_path, folder=str(tmp_path)
    ).toPandas()
    metrics = read_metrics(tmp_path)

    assert scored_pdf.risk.between(0, 1).all()
    assert metrics["auc"] == pytest.approx(
        area_under_roc(scored_pdf.risk, scored_pdf.fails), abs=0.002
    )
    assert metrics["baseline_auc"] == pytest.approx(
        area_under_roc(-scored_pdf.battery, scored_pdf.fails)
    )
    assert metrics["mse"] == pytest.approx(
        ((scored_pdf.risk - scored_pdf.fails) ** 2).mean()
    )
    assert metrics["auc"] >= metrics["baseline_auc"] - 0.03
    assert metrics["mse"] < metrics["baseline_mse"]


def test_failure_risk_labels_edge_case_readings(spark, odd_data):
    scored_df = estimates.failure_risk_model(spark, odd_data)
    assert_matches_sql(scored_df.drop("risk"), OUTCOMES_SQL, odd_data)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_failure_risk_does_not_leak_future_readings(spark, tmp_path):
    def predict_risk(future_battery: float) -> float:
        times = range(DEFAULT_SPLIT_TIME - 6000, DEFAULT_SPLIT_TIME + 1, 60)
        past_messages = [
            make_message(time=time, battery=(2 - i) % 30)
            for i, time in enumerate(times)
        ]
        future_message = make_message(
            time=DEFAULT_SPLIT_TIME + 60, battery=future_battery
        )
        data_dir = write_lake_dataset(
            tmp_path / str(future_battery), [*past_messages, future_message]
        )
        return min(estimates.failure_risk_model(spark, data_dir).collect()).risk

    assert predict_risk(0) == pytest.approx(predict_risk(50))


def test_failure_odds_match_newtons_method(spark, any_data):
    reference_sql = """
        SELECT 1, greatest(10 - temperature, 0), greatest(temperature - 20, 0), battery = 0
        FROM telemetry_lake WHERE temperature BETWEEN -60 AND 90
    """
    rows = np.array(run_sql(reference_sql, any_data), float)
    features, labels, coefficients = rows[:, :3], rows[:, 3], np.zeros(3)
    for _ in range(50):
        risk = 1 / (1 + np.exp(-features @ coefficients))
        coefficients += np.linalg.solve(
            features.T * (risk * (1 - risk)) @ features, features.T @ (labels - risk)
        )

    expected = [
        (*term, len(rows), labels.sum())
        for term in zip(failure_odds.TERMS, coefficients)
    ]
    assert_same_rows(estimates.failure_odds_by_temperature(spark, any_data), expected)


@pytest.mark.parametrize(
    "failed, survived, exists",
    [
        ([0, 15, 30], [0, 15, 30], True),
        ([5, 25], [0, 15, 30], True),
        ([], [0, 15, 30], False),
        ([0, 15], [0, 15], False),
        ([0, 15], [0, 15, 30], False),
        ([0, 30], [5, 15, 25], False),
        ([0, 30], [0, 30], False),
    ],
)
def test_finite_mle_requires_class_overlap_in_every_direction(failed, survived, exists):
    def to_features(temperatures: list[float]) -> list[tuple[float, float]]:
        return [
            (max(10 - degrees, 0), max(degrees - 20, 0)) for degrees in temperatures
        ]

    assert (
        failure_odds.has_finite_mle(to_features(failed), to_features(survived))
        == exists
    )


def test_failure_odds_are_null_without_finite_mle(spark):
    messages = [
        make_message(temperature=0, battery=0),
        make_message(),
        make_message(temperature=30),
    ]
    odds_df = failure_odds.failure_odds(lake(spark, messages))
    assert_same_rows(odds_df, [(term, None, 3, 1) for term in failure_odds.TERMS])


def test_suggested_codes_beat_majority_class_baseline(spark, sample_data, tmp_path):
    lake_path = table_path(sample_data, "telemetry_lake")
    scored_pdf = batch.model_usual_codes(
        spark, lake=lake_path, folder=str(tmp_path)
    ).toPandas()
    metrics = read_metrics(tmp_path)

    assert scored_pdf.msg_offset.is_unique and scored_pdf.confidence.between(0, 1).all()
    is_correct = scored_pdf.suggested_code == scored_pdf.violation_code
    assert metrics["accuracy"] == pytest.approx(is_correct.mean())
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.05


def test_unseen_location_falls_back_to_most_frequent_code(spark, tmp_path):
    train_messages = [make_message(violation_code=2, drone_latitude=10)] * 3 + [
        make_message(violation_code=5)
    ] * 2
    test_messages = [
        make_message(violation_code=9, time=DEFAULT_SPLIT_TIME, drone_latitude=latitude)
        for latitude in (48.5, -60)
    ]
    cases = (
        ("trained", train_messages + test_messages, [5, 2]),
        ("untrained", test_messages, [None, None]),
    )
    for name, messages, expected in cases:
        scored_df = estimates.violation_code_suggestion(
            spark, write_lake_dataset(tmp_path / name, messages)
        )
        assert [row.suggested_code for row in sorted(scored_df.collect())] == expected


def test_forecast_beats_seasonal_naive_baseline(spark, sample_data, tmp_path):
    lake_path = table_path(sample_data, "telemetry_lake")
    forecast_df = batch.forecast_violations(spark, lake=lake_path, folder=str(tmp_path))
    reference_sql = f"""
        WITH v AS (SELECT violation_code, {sql.DAY_EXPR} AS seen FROM telemetry_lake), days AS (
            SELECT DISTINCT violation_code, unnest(range(14))::INT AS ahead
            FROM v WHERE seen < DATE '2025-04-14'
        )
        SELECT violation_code, DATE '2025-04-14' + ahead AS day,
            count(*) FILTER (seen = DATE '2025-04-14' + ahead) AS actual,
            count(*) FILTER (seen = DATE '2025-04-07' + ahead % 7) AS baseline
        FROM days JOIN v USING (violation_code) GROUP BY violation_code, ahead
    """
    assert_matches_sql(forecast_df.drop("forecast"), reference_sql, sample_data)
    metrics = read_metrics(tmp_path)
    total_abs_error = sum(
        abs(row.forecast - row.actual) for row in forecast_df.collect()
    )
    assert metrics["forecast_error"] == pytest.approx(total_abs_error)
    assert total_abs_error < metrics["baseline_error"]


def test_forecast_does_not_leak_held_out_days(spark, odd_data):
    messages_df = read_table(spark, odd_data, "telemetry_lake")
    train_only_forecast_df = forecast.forecast_violations(
        messages_df.where(F.col("time") < DEFAULT_SPLIT_TIME)
    )
    rows = forecast.forecast_violations(messages_df).drop("actual").collect()
    assert rows and all(0 <= row.forecast < math.inf for row in rows)
    assert_same_rows(train_only_forecast_df.drop("actual"), rows)


def test_segments_converge_and_are_no_worse_than_quartile_baseline(spark, any_data):
    segments_df = estimates.drone_segments(spark, any_data)
    reference_sql = """
        SELECT drone_id, avg((battery = 0)::INT) AS failure_share,
            count(violation_code) / count(*) AS violation_share,
            avg((temperature < 10)::INT) AS cold_share, avg((temperature > 20)::INT) AS hot_share
        FROM telemetry_lake GROUP BY drone_id HAVING count(*) >= 20
    """
    assert_matches_sql(segments_df.drop("segment"), reference_sql, any_data)

    rows = np.array(sorted(segments_df.collect()))
    features = rows[:, 1:5] / rows[:, 1:5].std(axis=0)
    labels = rows[:, 5].astype(int)
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), labels - 1]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    for feature in features.T:
        quartiles = np.array_split(features[np.argsort(feature, kind="stable")], 4)
        assert (
            assigned_sq_distances.sum()
            <= sum(len(group) * group.var(axis=0).sum() for group in quartiles) + 1e-9
        )


def test_segment_count_is_limited_by_distinct_feature_vectors(spark):
    battery_by_drone = {1: 0, 2: 50, 3: 0}
    messages = [
        make_message(drone_id=drone_id, battery=level)
        for drone_id, level in battery_by_drone.items()
    ] * 20
    segments_df = segments.segment_drones(
        lake(spark, [*messages, make_message(drone_id=4)])
    )
    assert_same_rows(
        segments_df.select("drone_id", "segment"), [(1, 1), (2, 2), (3, 1)]
    )


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng, messages = random.Random(13), []
    for drone_id in range(40):
        for minute in range(20):
            metres_north = minute * 300 + rng.uniform(0, 50)
            battery = 90 - minute * 2 + rng.random()
            time = START_EPOCH_SECONDS + minute * 60 + rng.uniform(0, 5)
            metres_north += 40_000 * (drone_id == 1 and minute == 10)
            battery += 30 * (drone_id == 2 and minute > 10)
            time += 800 * (drone_id == 3 and minute > 10)
            fields = {
                "time": time,
                "battery": battery,
                "drone_latitude": metres_north / METRES_PER_DEGREE,
            }
            messages.append(make_message(drone_id=drone_id, **fields))

    top_anomalies_df = anomalies.flight_anomaly_scores(lake(spark, messages)).where(
        "rank <= 3"
    )
    expected = [(1, "top_speed"), (2, "largest_rise"), (3, "longest_pause")]
    assert_same_rows(top_anomalies_df.select("drone_id", "main_reason"), expected)


def test_anomaly_scores_are_finite_for_edge_case_flights(spark, odd_data):
    scored_pdf = estimates.flight_anomaly_scores(spark, odd_data).toPandas()
    assert (
        scored_pdf.readings.sum()
        == run_sql(f"SELECT count(*) FROM {sql.READINGS_SQL}", odd_data)[0][0]
    )
    assert np.isfinite(scored_pdf.score).all()
    assert (
        scored_pdf["rank"] == scored_pdf.score.rank(method="min", ascending=False)
    ).all()
