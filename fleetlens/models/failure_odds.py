"""Logistic regression of failure on degrees of cold and of heat."""

from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import messages as rules
from fleetlens.functions.numbers import sum_columns
from fleetlens.sources.scratch import materialize

TERMS = ("intercept", "cold", "heat")


def failure_odds(messages: DataFrame) -> DataFrame:
    """Return the maximum-likelihood `coefficient` of each term, in log odds per degree.

    Coefficients are null if no unique finite estimate exists. Messages are pre-aggregated by
    temperature, so the fit iterates over distinct temperatures rather than individual messages.
    """
    counts = materialize(
        messages.filter(rules.has_valid_temperature())
        .groupBy(
            rules.degrees_of_cold().alias("cold"), rules.degrees_of_heat().alias("heat")
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(rules.is_failure()).alias("failures"),
        )
    )
    point = F.struct("cold", "heat")
    failures = F.col("failures")
    outcomes = {"failed": failures > 0, "survived": failures < F.col("messages")}
    extremes = [
        F.array_compact(
            F.array(F.min(F.when(cond, point)), F.max(F.when(cond, point)))
        ).alias(name)
        for name, cond in outcomes.items()
    ]
    band_key = F.signum(F.col("heat") - F.col("cold"))
    bands = (
        counts.groupBy(band_key)
        .agg(*sum_columns("messages", "failures"), *extremes)
        .collect()
    )

    mle_exists = has_finite_mle(
        failed=[point for band in bands for point in band.failed],
        survived=[point for band in bands for point in band.survived],
    )
    coefficients = _fit(counts) if mle_exists else [None] * len(TERMS)
    rows = [
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in zip(TERMS, coefficients)
    ]
    totals = [
        F.lit(sum(band[name] for band in bands)).cast("bigint").alias(name)
        for name in ("messages", "failures")
    ]
    single_row_df = messages.sparkSession.range(0, 1, numPartitions=1)
    return single_row_df.select(F.inline(F.array(*rows)), *totals)


def has_finite_mle(
    failed: list[tuple[float, float]], survived: list[tuple[float, float]]
) -> bool:
    """Check whether the (cold, heat) points have a unique finite maximum-likelihood estimate.

    One exists unless the outcomes are separable, meaning some coefficient direction decreases no
    point's likelihood (Albert and Anderson, 1984). Such directions form a cone whose edges are each
    perpendicular to two points, so only those candidates are checked. Points within a temperature
    band are collinear, so each band's endpoints are sufficient.
    """
    signed_points = [
        sign * np.array([1, Fraction(cold), Fraction(heat)], dtype=object)
        for sign, points in ((1, failed), (-1, survived))
        for cold, heat in points
    ]
    edges = [
        edge for pair in combinations(signed_points, 2) if any(edge := np.cross(*pair))
    ]
    margins = ([point @ edge for point in signed_points] for edge in edges)
    return bool(edges) and all(min(margin) < 0 < max(margin) for margin in margins)


def _fit(counts: DataFrame) -> list[float]:
    examples = counts.select(
        array_to_vector(F.array("cold", "heat")).alias("features"),
        (F.col("failures") / F.col("messages")).alias("label"),
        "messages",
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="messages", tol=1e-9, maxIter=100
    )
    model = estimator.fit(examples)
    return [model.intercept, *model.coefficients.toArray().tolist()]
