"""Time-window aggregations whose per-batch results can be merged into overall totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import MICROS, arrival_micros, period_start
from fleetlens.functions.messages import is_failure, temperature_band
from fleetlens.functions.numbers import sum_columns


def count_violations_by_window(violations: DataFrame, window_seconds: int) -> DataFrame:
    """Count violations, in total and with a photo, per code and tumbling event-time window."""
    window_start = period_start(F.col("time"), window_seconds).alias("window_start")
    return violations.groupBy(window_start, "violation_code").agg(
        F.count("*").alias("violations"), F.count("image").alias("with_photo")
    )


def count_failures_by_window(
    messages: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Count messages and failures per temperature band and sliding event-time window.

    Messages are pre-aggregated per slide interval, so only the counts are exploded into windows.
    """
    if window_seconds % slide_seconds:
        raise ValueError("a window's length must be a multiple of its slide")
    slide_start = F.col("step")
    window_starts = F.explode(
        F.sequence(
            slide_start - window_seconds + slide_seconds,
            slide_start,
            F.lit(slide_seconds),
        )
    )
    return (
        messages.withColumn("step", period_start(F.col("time"), slide_seconds))
        .groupBy(slide_start, temperature_band().alias("band"))
        .agg(F.count("*").alias("messages"), F.count_if(is_failure()).alias("failures"))
        .withColumn("window_start", window_starts)
        .groupBy("window_start", "band")
        .agg(*sum_columns("messages", "failures"))
    )


def summarize_arrival_batches(
    records: DataFrame, window_seconds: int, preview_size: int
) -> DataFrame:
    """Return the offset range, count and first `preview_size` records per arrival-time window."""
    bucketed = records.withColumn(
        "batch_start", period_start(arrival_micros() / MICROS, window_seconds)
    )
    batch_stats = bucketed.groupBy("batch_start").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("records"),
    )
    row_num = F.row_number().over(
        Window.partitionBy("batch_start").orderBy("msg_offset")
    )
    previews = (
        bucketed.withColumn("turn", row_num)
        .filter(F.col("turn") <= preview_size)
        .groupBy("batch_start")
        .agg(
            F.sort_array(F.collect_list(F.struct("msg_offset", "payload"))).alias(
                "head"
            )
        )
    )
    return batch_stats.join(previews, "batch_start")


def combine_arrival_batches(summaries: DataFrame, preview_size: int) -> DataFrame:
    """Merge a small number of partial `summarize_arrival_batches` results by window."""
    preview = F.slice(F.sort_array(F.flatten(F.collect_list("head"))), 1, preview_size)
    return summaries.groupBy("batch_start").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        *sum_columns("records"),
        preview.alias("head"),
    )
