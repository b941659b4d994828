"""Approximate queries and models. These have no reference SQL; tests check their error bounds."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens import batch
from fleetlens.models import anomalies, failure_odds, segments
from fleetlens.operators import sketches
from fleetlens.sources.dataset import read_table, table_path
from fleetlens.sources.scratch import new_run_folder
from fleetlens.streaming.monitors import HeavyAddresses


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active drones and patrolled blocks per day and trailing week, within 5%."""
    lake_path = table_path(data_dir, "telemetry_lake")
    run_dir = new_run_folder(spark, "daily_activity")
    return batch.summarise_activity(spark, lake=lake_path, table=run_dir)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of battery and temperature in each hemisphere."""
    return sketches.estimate_sensor_quantiles(
        read_table(spark, data_dir, "telemetry_lake")
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag percentiles, for tuning the streaming jobs' lag thresholds."""
    return sketches.estimate_arrival_lag_quantiles(
        read_table(spark, data_dir, "iot_topic")
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses in at least 0.5% of history stream records, using a frequent-items sketch."""
    topic = table_path(data_dir, "history_topic")
    run_dir = new_run_folder(spark, "heavy_addresses")
    return HeavyAddresses(spark, topic=topic, table=run_dir).catch_up()


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out readings for the risk of battery depletion within ten minutes."""
    lake_path = table_path(data_dir, "telemetry_lake")
    run_dir = new_run_folder(spark, "failure_risk")
    scored = batch.model_failure_risk(spark, lake=lake_path, folder=run_dir)
    return scored.select("msg_offset", "drone_id", "fails", "risk")


def failure_odds_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each degree of cold or heat raises the odds of battery depletion."""
    return failure_odds.failure_odds(read_table(spark, data_dir, "telemetry_lake"))


def violation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily violations per code two weeks ahead, for staff planning."""
    lake_path = table_path(data_dir, "telemetry_lake")
    run_dir = new_run_folder(spark, "forecast")
    return batch.forecast_violations(spark, lake=lake_path, folder=run_dir)


def violation_code_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most common violation code at each held-out report's location."""
    lake_path = table_path(data_dir, "telemetry_lake")
    run_dir = new_run_folder(spark, "usual_codes")
    return batch.model_usual_codes(spark, lake=lake_path, folder=run_dir)


def drone_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drones into four segments by failures, violations and weather."""
    return segments.segment_drones(read_table(spark, data_dir, "telemetry_lake"))


def flight_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flights by anomaly score, based on track, battery and reporting features."""
    return anomalies.flight_anomaly_scores(
        read_table(spark, data_dir, "telemetry_lake")
    )
