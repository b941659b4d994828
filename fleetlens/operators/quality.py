"""Data quality metrics for ingestion: rejects, resends, schema drift and out-of-range values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import json_text
from fleetlens.functions.clock import arrival_day, arrival_lag_seconds, has_valid_time
from fleetlens.functions.messages import has_valid_temperature, is_valid
from fleetlens.functions.numbers import percent
from fleetlens.operators.decoding import REJECT_REASONS, decode_messages
from fleetlens.schemas import MESSAGE_FIELDS


def ingest_quality_daily(
    topic: DataFrame, late_threshold_seconds: float = 600
) -> DataFrame:
    """Count valid, rejected (by reason), resent and late records per arrival day.

    Grouping sets compute the daily counts and each distinct message's first arrival day in a
    single pass. A day's resend count is its valid records minus its first arrivals.
    """
    outcome_cols = ["arrival", "reject_reason"]
    day = arrival_day()
    counts = (
        decode_messages(topic)
        .withColumns(
            {
                "arrival": day,
                "day": day,
                "is_late": arrival_lag_seconds() > late_threshold_seconds,
            }
        )
        .groupingSets(
            [outcome_cols, list(MESSAGE_FIELDS)], *outcome_cols, *MESSAGE_FIELDS
        )
        .agg(
            F.min_by("day", "msg_offset").alias("day"),
            F.count("*").alias("rows"),
            F.count_if("is_late").alias("late_rows"),
        )
    )

    def sum_if(condition: Column, count_col: str = "rows") -> Column:
        return F.sum(
            F.when(F.isnotnull("arrival") & condition, F.col(count_col)).otherwise(0)
        )

    record_count = sum_if(F.lit(True))
    valid_count = sum_if(is_valid())
    return counts.groupBy("day").agg(
        record_count.alias("records"),
        valid_count.alias("valid"),
        *(
            sum_if(F.col("reject_reason") == reason).alias(reason)
            for reason in REJECT_REASONS
        ),
        percent(record_count - valid_count, record_count).alias("reject_pct"),
        (valid_count - F.count("drone_id")).alias("resent"),
        sum_if(is_valid(), "late_rows").alias("late"),
    )


def profile_json_fields(topic: DataFrame) -> DataFrame:
    """Return the record count and first and last day seen for each top-level JSON field and type."""
    members = F.col("members")
    keys = members["key"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), member["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    unique_members = F.when(
        has_duplicate_keys, F.filter(members, is_last_occurrence)
    ).otherwise(members)
    field = F.substr("key", F.lit(len(json_text.STRING_MARKER) + 1))
    return (
        topic.withColumn("members", json_text.parse_marked_members(F.col("payload")))
        .select(arrival_day().alias("day"), F.inline(unique_members))
        .groupBy("key", json_text.marked_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumns({"field": field, "known": field.isin(*MESSAGE_FIELDS)})
        .select("field", "json_type", "records", "known", "first_day", "last_day")
    )


def sensor_range_audit(messages: DataFrame) -> DataFrame:
    """Report each drone's failed range checks with their count, percentage and first offset."""
    latitude = F.col("drone_latitude")
    longitude = F.col("drone_longitude")
    failure_conditions = {
        "latitude": F.abs(latitude) > 90,
        "longitude": F.abs(longitude) > 180,
        "no_fix": (latitude == 0) & (longitude == 0),
        "clock": ~has_valid_time(),
        "battery": ~F.col("battery").between(0, 100),
        "temperature": ~has_valid_temperature(),
    }
    findings = [
        F.struct(
            F.lit(check_name).alias("problem"),
            F.count_if(condition).alias("affected"),
            percent(F.count_if(condition), F.count("*")).alias("pct"),
            F.min(F.when(condition, F.col("msg_offset"))).alias("first_offset"),
        )
        for check_name, condition in failure_conditions.items()
    ]
    return (
        messages.groupBy("drone_id")
        .agg(F.array(*findings).alias("findings"))
        .select("drone_id", F.inline("findings"))
        .filter(F.col("affected") > 0)
    )
