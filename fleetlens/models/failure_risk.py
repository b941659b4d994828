"""Predict the probability that an in-flight drone's battery runs out within ten minutes.

The model is a logistic regression, piecewise linear in battery level, with interaction terms
between extreme temperature and low battery. All features come from the current reading.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import messages as rules
from fleetlens.models import DEFAULT_SPLIT_TIME
from fleetlens.operators.sequences import preceding_frame
from fleetlens.operators.tracks import readings, with_next_reading
from fleetlens.sources.scratch import materialize

HORIZON_SECONDS = 600
BATTERY_KNOTS = (10, 15, 20, 25, 30, 40, 100)
LOW_BATTERY = 30
SCORE_STEPS = 100_000


def label_examples(messages: DataFrame, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """Label each in-flight reading with whether the drone `fails` within `horizon` seconds."""
    readings_df = readings(messages, "msg_offset", "battery", "temperature")
    return (
        with_next_reading(readings_df, horizon, matching=rules.is_failure())
        .filter((F.col("battery") > 0) & (F.col("battery") <= 100))
        .withColumn("fails", F.isnotnull("next"))
        .drop("next")
    )


def training_examples(
    examples: DataFrame, split_time: float = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Return the examples whose outcome was known before `split_time`."""
    return examples.filter(F.col("time") + HORIZON_SECONDS < split_time)


def train(examples: DataFrame, path: str) -> None:
    """Fit the model and save it to `path`, which must not already exist.

    Examples are binned by rounded battery level and temperature to bound the training set size.
    """
    bins = F.round("battery").alias("battery"), F.round(_imputed_temperature()).alias(
        "temperature"
    )
    counts = examples.groupBy(*bins).agg(
        F.avg(F.col("fails").cast("double")).alias("label"),
        F.count("*").alias("weight"),
    )
    # A pseudo-observation with label 0.5 keeps the coefficients finite when a class is missing.
    prior = examples.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "1D", "15D", "0.5D", "1L"
    )
    binned = materialize(counts.union(prior).withColumn("features", _feature_vector()))
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-4, tol=1e-3
    )
    estimator.fit(binned).save(path)


def score(examples: DataFrame, path: str) -> DataFrame:
    """Add a `risk` column predicted by the model saved at `path`."""
    model = GeneralizedLinearRegressionModel.load(path).setPredictionCol("risk")
    return model.transform(examples.withColumn("features", _feature_vector())).drop(
        "features"
    )


def evaluate(scored: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC and mean squared error of the model and its baselines.

    The AUC baseline ranks by lowest battery; the MSE baseline predicts the training failure rate.
    """
    label = F.col("fails").cast("double")
    base_rate = training.select(F.avg(label)).scalar()
    mse_df = scored.withColumn("base_rate", base_rate).agg(
        F.avg((F.col("risk") - label) ** 2).alias("mse"),
        F.avg((F.col("base_rate") - label) ** 2).alias("baseline_mse"),
    )

    scores_by_metric = F.create_map(
        F.lit("auc"), F.col("risk"), F.lit("baseline_auc"), 1 - F.col("battery") / 100
    )
    positives = F.col("failed")
    negatives = F.col("survived")
    negatives_below = F.sum(negatives).over(
        preceding_frame(Window.partitionBy("measure").orderBy("step"))
    )
    auc_df = (
        scored.select("fails", F.explode(scores_by_metric).alias("measure", "score"))
        .groupBy("measure", F.round(F.col("score") * SCORE_STEPS).alias("step"))
        .agg(F.sum(label).alias("failed"), F.sum(1 - label).alias("survived"))
        .withColumn(
            "pairs_won", positives * (F.zeroifnull(negatives_below) + negatives / 2)
        )
        .groupBy("measure")
        .agg(F.try_divide(F.sum("pairs_won"), F.sum(positives) * F.sum(negatives)))
    )
    return (
        {"auc": None, "baseline_auc": None}
        | dict(auc_df.collect())
        | mse_df.first().asDict()
    )


def _imputed_temperature() -> Column:
    """Return the temperature, imputing invalid readings with a mild value (`COLD_BELOW`)."""
    return F.when(rules.has_valid_temperature(), F.col("temperature")).otherwise(
        rules.COLD_BELOW
    )


def _feature_vector() -> Column:
    def hinge(knot: float) -> Column:
        return F.greatest(knot - F.col("battery"), F.lit(0.0)) / 10

    is_low_battery = (F.col("battery") < LOW_BATTERY).cast("double")
    weather = [
        F.when(rules.has_valid_temperature(), degrees / 10).otherwise(0.0)
        for degrees in (rules.degrees_of_cold(), rules.degrees_of_heat())
    ]
    terms = [
        *map(hinge, BATTERY_KNOTS),
        *weather,
        *(is_low_battery * term for term in weather),
    ]
    return array_to_vector(F.array(*terms))
