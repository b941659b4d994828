"""Detect flights with anomalous track, battery or reporting behaviour.

Each feature's baseline is estimated from its median and interquartile range, which are robust to
outliers. A flight's score is the Euclidean norm of its robust z-scores, so every score can be
attributed to individual features.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.flights import build_flight_profiles
from fleetlens.operators.sequences import rank_descending
from fleetlens.sources.scratch import materialize

# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Feature:
    """A flight feature, compared on a log scale with a spread of at least `min_spread`.

    Without this lower bound, any deviation from a near-constant feature would score as infinite.
    """

    name: str
    aspect: str
    min_spread: float


FEATURES = (
    Feature("mean_speed", "track", 0.3),
    Feature("top_speed", "track", 0.3),
    Feature("no_fix_share", "track", 0.03),
    Feature("mean_drain", "battery", 0.15),
    Feature("largest_drop", "battery", 0.3),
    Feature("largest_rise", "battery", 0.5),
    Feature("mean_interval", "reporting", 0.15),
    Feature("longest_pause", "reporting", 0.4),
    Feature("duration", "reporting", 0.5),
)
ASPECTS = tuple(dict.fromkeys(feature.aspect for feature in FEATURES))


def flight_features(messages: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each flight, in metres, seconds and percent (drain is per minute)."""
    duration = F.col("end_time") - F.col("start_time")
    derived_cols = {
        "mean_speed": F.try_divide(
            "distance_m", F.col("last_fix.time") - F.col("first_fix.time")
        ),
        "no_fix_share": F.col("unplaced") / F.col("readings"),
        "mean_drain": F.try_divide(
            (F.col("start_battery") - F.col("end_battery")) * 60, duration
        ),
        "largest_rise": F.greatest("largest_rise", F.lit(0.0)),
        "mean_interval": F.try_divide(duration, F.col("readings") - 1),
        "duration": duration,
    }
    feature_names = [feature.name for feature in FEATURES]
    flights = build_flight_profiles(messages).withColumns(derived_cols)
    return flights.select(
        "drone_id", "start_time", "end_time", "readings", *feature_names
    )


def fit_baselines(flights: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the median and IQR-based spread of each log-scaled feature."""
    quartile_exprs = [
        F.percentile_approx(_log_scale(feat), [0.25, 0.5, 0.75]) for feat in FEATURES
    ]
    baselines = {}
    for feature, quartiles in zip(FEATURES, flights.agg(*quartile_exprs).first()):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        baselines[feature.name] = median, max(
            (q3 - q1) / NORMAL_IQR, feature.min_spread
        )
    return baselines


def score_flights(
    flights: DataFrame, baselines: dict[str, tuple[float, float]]
) -> DataFrame:
    """Add per-aspect scores, an overall `score` and the most anomalous feature (`main_reason`)."""

    def abs_z_score(feature: Feature) -> Column:
        median, spread = baselines[feature.name]
        return F.zeroifnull(F.abs(_log_scale(feature) - median) / spread).alias(
            feature.name
        )

    def l2_norm(aspects: Collection[str]) -> Column:
        squares = (
            F.pow(f"off.{feat.name}", 2) for feat in FEATURES if feat.aspect in aspects
        )
        return F.sqrt(sum(squares))

    reasons = [
        F.expr(f"struct(off.{name} AS size, '{name}' AS name)") for name in baselines
    ]
    return flights.withColumn("off", F.struct(*map(abs_z_score, FEATURES))).select(
        *flights.columns,
        *(l2_norm([aspect]).alias(f"{aspect}_score") for aspect in ASPECTS),
        l2_norm(ASPECTS).alias("score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )


def flight_anomaly_scores(messages: DataFrame) -> DataFrame:
    """Return each flight's features, scores and inspection `rank` (most anomalous ranked first)."""
    flights = materialize(flight_features(messages))
    scored = materialize(score_flights(flights, fit_baselines(flights)))
    flight_key = F.xxhash64("drone_id", "start_time")
    ranked = rank_descending(
        scored.withColumn("flight", flight_key), "score", "rank", "flight"
    )
    return ranked.drop("flight")


def _log_scale(feature: Feature) -> Column:
    """Clip extreme and non-finite values, then apply asinh, a log scale defined for all reals."""
    value, limit = F.col(feature.name), 1e12
    return F.asinh(
        F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
    )
