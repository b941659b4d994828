"""Aggregations for the five fleet questions, plus a combined report and breakdowns.

1. Which violation is the most common?
2. Are there more violations in the north or in the south?
3. Do drones fail more in cold or in hot weather?
4. What share of messages reports an empty battery?
5. How many failures did each drone report?

These metrics count messages, including duplicates, rather than drones or outages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import messages as rules
from fleetlens.functions.clock import message_day
from fleetlens.functions.messages import (
    COLD,
    HOT,
    NORTH,
    SOUTH,
    is_failure,
    is_violation,
)
from fleetlens.functions.numbers import most_frequent, percent, sum_columns
from fleetlens.operators.sequences import rank_descending
from fleetlens.sources.scratch import materialize

REPORT_SCHEMA = "question INT, label STRING, n BIGINT, pct DOUBLE, winner BOOLEAN"

# Rows present in every report, as (question, label, count column).
_FIXED_ROWS = (
    (2, NORTH, "north"),
    (2, SOUTH, "south"),
    (3, COLD, "cold"),
    (3, HOT, "hot"),
    (4, "low_battery", "failures"),
)


def label_messages(messages: DataFrame) -> DataFrame:
    """Add the report's dimensions and flags to each message, for ad hoc analysis of the lake."""
    return messages.withColumns(
        {
            "hemisphere": rules.hemisphere(),
            "band": rules.temperature_band(),
            "is_violation": is_violation(),
            "is_alert": rules.is_alert(),
            "is_failure": is_failure(),
            "names_photo": rules.has_photo_id(),
        }
    )


def count_violations_by_code(messages: DataFrame) -> DataFrame:
    """Count `violations` per violation code."""
    violations = messages.filter(is_violation())
    return violations.groupBy("violation_code").agg(F.count("*").alias("violations"))


def compute_violation_share(messages: DataFrame) -> DataFrame:
    """Compute each code's count and percentage of violations; `is_top` ties go to the lowest."""
    code = F.col("violation_code")
    violations = F.col("violations")
    counts = count_violations_by_code(messages)
    overall = F.struct(
        F.sum(violations).alias("total"), most_frequent(code, violations).alias("top")
    )
    return counts.withColumn("overall", counts.select(overall).scalar()).select(
        code,
        violations,
        percent(violations, "overall.total").alias("pct"),
        (code == F.col("overall.top")).alias("is_top"),
    )


def count_violations_by_hemisphere(messages: DataFrame) -> DataFrame:
    """Count violations per hemisphere. Those on the equator count only in the `pct` denominator."""
    counts = _compare_label_counts(
        messages.filter(is_violation()), rules.hemisphere(), NORTH, SOUTH
    )
    return counts.toDF("hemisphere", "violations", "pct", "is_top")


def failures_by_temperature(
    messages: DataFrame,
    cold_below: float = rules.COLD_BELOW,
    hot_above: float = rules.HOT_ABOVE,
) -> DataFrame:
    """Count failures in the cold and hot bands, excluding those in mild weather."""
    band = rules.temperature_band(cold_below, hot_above)
    counts = _compare_label_counts(messages.filter(is_failure()), band, COLD, HOT)
    return counts.drop("pct").toDF("band", "failures", "is_top")


def _compare_label_counts(
    df: DataFrame, label: Column, first: str, second: str
) -> DataFrame:
    """Return exactly two rows of label, count, percent of total and `is_top`; `first` wins ties."""
    counts = df.agg(
        F.count_if(label == first).alias("first"),
        F.count_if(label == second).alias("second"),
        F.count("*").alias("total"),
    )

    def make_row(name: str, count: Column, is_top: Column) -> Column:
        share = percent(count, "total").alias("pct")
        return F.struct(
            F.lit(name).alias("label"), count.alias("n"), share, is_top.alias("is_top")
        )

    n_first = F.col("first")
    n_second = F.col("second")
    rows = make_row(first, n_first, (n_first > 0) & (n_first >= n_second)), make_row(
        second, n_second, n_second > n_first
    )
    return counts.select(F.inline(F.array(*rows)))


def low_battery_share(messages: DataFrame) -> DataFrame:
    """Return one row with the failure count, total message count and failure percentage."""
    counts = messages.agg(
        F.count_if(is_failure()).alias("low_battery"), F.count("*").alias("messages")
    )
    return counts.withColumn("pct", percent("low_battery", "messages"))


def failures_per_drone(messages: DataFrame) -> DataFrame:
    """Count failures per drone, including drones with none."""
    return messages.groupBy("drone_id").agg(F.count_if(is_failure()).alias("failures"))


def get_top_label(counts: DataFrame, label_col: str, count_col: str) -> DataFrame:
    """Return the label with the highest count (smallest on ties), or no row if all are zero."""
    candidates = counts.filter(F.col(count_col) > 0).select(label_col, count_col)
    return candidates.orderBy(F.desc(count_col), label_col).limit(1)


def fleet_report(messages: DataFrame, **temperature_thresholds: float) -> DataFrame:
    """Answer all five questions in a single scan, returning rows that match `REPORT_SCHEMA`."""
    return build_report_from_counts(
        aggregate_fleet_counts(messages, **temperature_thresholds)
    )


def aggregate_fleet_counts(
    messages: DataFrame,
    cold_below: float = rules.COLD_BELOW,
    hot_above: float = rules.HOT_ABOVE,
) -> DataFrame:
    """Aggregate the report's counts by drone and violation code. Supports streaming input."""
    hemisphere = rules.hemisphere()
    band = rules.temperature_band(cold_below, hot_above)
    violation, failure = is_violation(), is_failure()
    return messages.groupBy("drone_id", "violation_code").agg(
        F.count("*").alias("messages"),
        F.count_if(violation & (hemisphere == NORTH)).alias("north"),
        F.count_if(violation & (hemisphere == SOUTH)).alias("south"),
        F.count_if(failure).alias("failures"),
        F.count_if(failure & (band == COLD)).alias("cold"),
        F.count_if(failure & (band == HOT)).alias("hot"),
    )


def build_report_from_counts(fleet_counts: DataFrame) -> DataFrame:
    """Build the report from the output of `aggregate_fleet_counts`."""
    question, n = F.col("question"), F.col("n")
    counts = _aggregate_report_counts(fleet_counts)
    sort_key = F.when(n > 0, F.struct(-n, "tie_break", "label"))
    winners = [F.min(F.when(question == q, sort_key))["label"] for q in (1, 2, 3)]
    overall = F.struct(
        F.sum(F.when(question == 1, n)).alias("violations"),
        F.array(*winners).alias("winners"),
    )
    violations = F.col("overall.violations")
    messages = F.col("messages")
    denominator = F.when(question <= 2, violations).when(question == 4, messages)
    return counts.withColumn("overall", counts.select(overall).scalar()).select(
        question,
        "label",
        n,
        percent(n, denominator).alias("pct"),
        F.col("label")
        .eqNullSafe(F.get("overall.winners", question - 1))
        .alias("winner"),
    )


def _aggregate_report_counts(fleet_counts: DataFrame) -> DataFrame:
    def make_row(
        question: int, label: Column, count: Column, tie_break: Column
    ) -> Column:
        return F.struct(
            F.lit(question).alias("question"),
            label.alias("label"),
            count.alias("n"),
            tie_break.alias("tie_break"),
        )

    code = F.col("violation_code")
    zero = F.lit(0).cast("bigint")
    no_tie_break = F.lit(0.0)
    rows = F.array(
        F.when(
            is_violation(),
            make_row(1, F.format_string("%.6f", code), F.col("messages"), code),
        ),
        *(
            make_row(q, F.lit(label), F.col(name), no_tie_break)
            for q, label, name in _FIXED_ROWS
        ),
        make_row(
            5, F.format_string("id:%.6f", "drone_id"), F.col("failures"), no_tie_break
        ),
    )
    defaults = F.array(
        *(make_row(q, F.lit(label), zero, no_tie_break) for q, label, _ in _FIXED_ROWS)
    )
    one_row = fleet_counts.sparkSession.range(0, 1, numPartitions=1)
    return (
        fleet_counts.select(F.inline(rows), "messages")
        .filter(F.col("question").isNotNull())
        .unionByName(one_row.select(F.inline(defaults), zero.alias("messages")))
        .groupBy("question", "label")
        .agg(*sum_columns("n", "messages"), F.min("tie_break").alias("tie_break"))
    )


def build_fleet_cube(messages: DataFrame) -> DataFrame:
    """Build a cube of counts by week, hemisphere and temperature band; label subtotals 'ALL'."""
    day = message_day()
    dimensions = {
        "week": F.coalesce(
            F.date_sub(day, F.weekday(day)).cast("string"), F.lit("undated")
        ),
        "hemisphere": rules.hemisphere(),
        "band": rules.temperature_band(),
    }
    # Pre-aggregate per drone, because the cube expands each input row into eight.
    per_drone = messages.withColumns(dimensions).groupBy(*dimensions, "drone_id")
    return (
        per_drone.agg(*rules.message_counts())
        .cube(*dimensions)
        .agg(
            *sum_columns("messages"),
            F.count_distinct("drone_id").alias("drones"),
            *sum_columns("violations", "alerts", "failures"),
        )
        .fillna("ALL", list(dimensions))
        .withColumn("failure_pct", percent("failures", "messages"))
    )


def build_drone_scorecard(messages: DataFrame) -> DataFrame:
    """Summarize each drone's activity in one row, ranked by descending failure rate."""
    dimensions = ("violation_code", "image", "day")
    dimension_counts = (
        messages.withColumns({"day": message_day(), "failed": is_failure()})
        .groupingSets(
            [["drone_id", dim] for dim in dimensions], "drone_id", *dimensions
        )
        .agg(
            (F.grouping("violation_code") == 0).alias("by_code"),
            F.count("*").alias("messages"),
            F.count_if("failed").alias("failures"),
        )
    )

    def sum_if(condition: Column, count_col: str = "messages") -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    scorecards = dimension_counts.groupBy("drone_id").agg(
        sum_if(F.col("by_code")).alias("messages"),
        sum_if(is_violation()).alias("violations"),
        sum_if(rules.is_alert()).alias("alerts"),
        sum_if(F.col("by_code"), "failures").alias("failures"),
        F.count("image").alias("photos"),
        F.count("day").alias("active_days"),
        most_frequent(F.col("violation_code"), F.col("messages")).alias("top_code"),
    )
    scorecards = materialize(
        scorecards.withColumn("failure_pct", percent("failures", "messages"))
    )
    return rank_descending(
        scorecards, "failure_pct", "failure_rank", spread_by="drone_id"
    )
