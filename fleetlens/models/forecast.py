"""Forecast daily violations per code as fleet-wide weekly seasonality times each code's share.

Individual codes are too sparse to estimate their own seasonality, so it is pooled across the fleet.
Both factors are exponentially weighted averages that favour recent weeks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import DAY
from fleetlens.models import DEFAULT_SPLIT_TIME
from fleetlens.operators.violations import count_daily_violations
from fleetlens.sources.scratch import materialize

HALF_LIFE_WEEKS = 8


def forecast_violations(
    messages: DataFrame, split_time: float = DEFAULT_SPLIT_TIME, days: int = 14
) -> DataFrame:
    """Forecast `days` days starting on the date of `split_time`, for codes seen before that date.

    Each row has the `forecast`, the `actual` count and a seasonal naive `baseline`: the count on
    the same weekday in the week before the split.
    """
    first_day = int(split_time // DAY)
    day_offset = F.col("ahead")
    violations = F.col("violations")
    counts = count_daily_violations(messages).withColumn(
        "ahead", F.unix_date("day") - first_day
    )
    counts = materialize(counts)

    week_offset = F.floor(day_offset / 7)
    weighted = F.when(
        day_offset < 0, violations * F.pow(2.0, week_offset / HALF_LIFE_WEEKS)
    )
    by_weekday = [
        F.sum(F.when(F.pmod(day_offset, F.lit(7)) == day, weighted)) for day in range(7)
    ]
    # Exclude weeks with no reports: they indicate an inactive fleet rather than zero violations.
    active_weeks = F.sum_distinct(F.pow(2.0, week_offset / HALF_LIFE_WEEKS))
    seasonality = counts.filter(day_offset < 0).select(
        F.array(
            *(
                F.zeroifnull(total) / F.sum(weighted) / active_weeks
                for total in by_weekday
            )
        )
    )

    recent = F.when(day_offset.between(-7, days - 1), F.struct(day_offset, violations))
    code_stats = counts.groupBy("violation_code").agg(
        F.sum(weighted).alias("volume"),
        F.map_from_entries(F.collect_list(recent)).alias("counts"),
    )
    weekday = F.pmod(day_offset, F.lit(7))
    return (
        code_stats.filter(F.isnotnull("volume"))
        .withColumn("pattern", seasonality.scalar())
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            "violation_code",
            F.date_from_unix_date(day_offset + first_day).alias("day"),
            F.zeroifnull(F.try_element_at("counts", day_offset)).alias("actual"),
            F.zeroifnull(F.try_element_at("counts", weekday - 7)).alias("baseline"),
            (F.col("volume") * F.get("pattern", weekday)).alias("forecast"),
        )
    )


def evaluate(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total actual count and the total absolute error of the forecast and baseline."""
    errors = [
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return forecast.agg(F.sum("actual").alias("actual"), *errors).first().asDict()
