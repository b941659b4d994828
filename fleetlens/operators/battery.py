"""Battery drain rates and failure episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.messages import (
    has_valid_temperature,
    is_failure,
    temperature_band,
)
from fleetlens.operators.sequences import (
    SequenceSpec,
    with_running_aggregates,
    log_scale_slice,
    find_runs,
)
from fleetlens.operators.tracks import drone_time_sequence, readings, with_next_reading
from fleetlens.sources.scratch import materialize

# Consecutive readings whose interval is in this range are treated as uninterrupted flight.
MIN_STEP_SECONDS = 30
MAX_STEP_SECONDS = 120


def failure_episodes(messages: DataFrame) -> DataFrame:
    """Return one row per run of empty-battery readings, with the prior level and recovery time."""
    states = readings(messages, "battery", "temperature").withColumn(
        "failed", is_failure()
    )
    outages = find_runs(states, drone_time_sequence(), "failed").filter("failed")
    return outages.select(
        "drone_id",
        F.col("time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        F.col("length").alias("readings"),
        temperature_band().alias("band"),
        F.col("before.battery").alias("battery_before"),
        F.col("after.time").alias("recovered_time"),
    )


def compute_drain_rates(messages: DataFrame) -> DataFrame:
    """Return each reading's `temperature` and `drain` until the next one, in percent per minute."""
    battery = F.col("battery")
    next_battery = F.col("next.battery")
    seconds = F.col("next.time") - F.col("time")
    is_discharging = (next_battery > 0) & (next_battery <= battery) & (battery <= 100)
    return (
        with_next_reading(
            readings(messages, "battery", "temperature"), MAX_STEP_SECONDS, "battery"
        )
        .filter((seconds >= MIN_STEP_SECONDS) & is_discharging)
        .withColumn("drain", (battery - next_battery) * 60 / seconds)
        .select("drone_id", "temperature", "drain")
    )


def aggregate_drain_by_temperature(messages: DataFrame) -> DataFrame:
    """Compute the mean and exact median drain per temperature band.

    Spark's built-in median collects a group's distinct values in a single task. To avoid that,
    this counts the values, ranks them in slices and selects the middle ones by rank.
    """
    drain = F.col("drain")
    count = F.col("count")
    steps = F.col("steps")
    value_counts = materialize(
        compute_drain_rates(messages)
        .withColumn("band", temperature_band())
        .groupingSets(
            [["band", "drain"], ["band", "drone_id"]], "band", "drain", "drone_id"
        )
        .count()
    )
    step_count = F.sum(F.when(drain.isNotNull(), count))
    band_stats = value_counts.groupBy("band").agg(
        step_count.alias("steps"),
        F.count("drone_id").alias("drones"),
        (F.sum(drain * count) / step_count).alias("mean_drain"),
    )
    spec = SequenceSpec(["band"], ["drain"], log_scale_slice("drain"))
    ranked = with_running_aggregates(
        value_counts.filter(drain.isNotNull()), spec, sums={"below": count}
    )
    is_median_rank = (steps / 2).between(F.col("below"), F.col("below") + count)
    # Safe to broadcast: there are at most three bands.
    return (
        ranked.join(F.broadcast(band_stats), "band")
        .filter(is_median_rank)
        .groupBy(*band_stats.columns)
        .agg(F.avg(drain).alias("median_drain"))
    )


def fit_drain_regressions(messages: DataFrame, min_steps: int = 30) -> DataFrame:
    """Fit a linear regression of drain on temperature per drone; high drain indicates wear."""
    drain = F.col("drain")
    temperature = F.col("temperature")
    moments = (
        compute_drain_rates(messages)
        .filter(has_valid_temperature())
        .groupBy("drone_id")
        .agg(
            F.count("*").alias("steps"),
            (F.min(temperature) < F.max(temperature)).alias("varied"),
            F.avg(temperature).alias("mean_temperature"),
            F.avg(drain).alias("mean_drain"),
            F.var_pop(temperature).alias("temperature_variance"),
            F.var_pop(drain).alias("drain_variance"),
            F.covar_pop(drain, temperature).alias("covariance"),
        )
    )
    slope = F.try_divide("covariance", "temperature_variance")
    residual_variance = F.col("drain_variance") - slope * F.col("covariance")
    return moments.filter((F.col("steps") >= min_steps) & F.col("varied")).select(
        "drone_id",
        "steps",
        slope.alias("slope"),
        (F.col("mean_drain") + slope * (15 - F.col("mean_temperature"))).alias(
            "drain_at_15"
        ),
        F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
    )
