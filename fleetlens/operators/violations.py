"""Violation aggregates by time, location and data source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import DAY, HOUR, has_valid_time, message_day, utc_day
from fleetlens.functions.geo import block, has_valid_position
from fleetlens.functions.messages import is_violation, message_counts
from fleetlens.functions.numbers import most_frequent, percent
from fleetlens.operators.decoding import decode_flat_records, decode_history

CELL_COLUMNS = ["cell_y", "cell_x"]


def count_daily_violations(messages: DataFrame) -> DataFrame:
    """Count violations per code and day."""
    violations = messages.filter(is_violation() & has_valid_time())
    grouped = violations.groupBy("violation_code", message_day().alias("day"))
    return grouped.agg(F.count("*").alias("violations"))


def violation_trend(messages: DataFrame) -> DataFrame:
    """Compute daily counts per code, with rolling 7-day totals and week-over-week change."""
    day_window = Window.partitionBy("violation_code").orderBy(F.unix_date("day"))
    total = F.sum("violations")
    trend = count_daily_violations(messages).withColumns(
        {
            "day_pct": percent("violations", total.over(Window.partitionBy("day"))),
            "last_7": total.over(day_window.rangeBetween(-6, 0)),
            "previous_7": F.zeroifnull(total.over(day_window.rangeBetween(-13, -7))),
        }
    )
    change = F.col("last_7") - F.col("previous_7")
    return trend.withColumn("change_pct", percent(change, "previous_7"))


def compute_patrol_yield(messages: DataFrame) -> DataFrame:
    """Compute the violation rate per local `weekday` (Monday is 0) and `hour`.

    Messages have no time zone, so local time is the solar time at the drone's longitude.
    """
    local_time = F.col("time") + F.col("drone_longitude") * (DAY / 360)
    hour = F.pmod(F.floor(local_time / HOUR), F.lit(24)).cast("int")
    return (
        messages.filter(has_valid_time() & has_valid_position())
        .groupBy(F.weekday(utc_day(local_time)).alias("weekday"), hour.alias("hour"))
        .agg(*message_counts())
        .withColumn("violation_pct", percent("violations", "messages"))
    )


def count_violations_per_block(messages: DataFrame) -> DataFrame:
    """Count violations per street block, omitting blocks with none."""
    violations = messages.filter(is_violation() & has_valid_position()).withColumns(
        block()
    )
    return violations.groupBy(*CELL_COLUMNS).agg(F.count("*").alias("violations"))


def find_violation_hotspots(messages: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` blocks by violation count, with summary statistics for each.

    Statistics are computed only for the top blocks, so `top_n` bounds the broadcast size.
    """
    sort_order = (F.desc("violations"), *CELL_COLUMNS)
    top_blocks = (
        count_violations_per_block(messages)
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
    )
    hotspot_cols = [*CELL_COLUMNS, "place", "violations"]
    dimensions = ("violation_code", "reporter")
    return (
        messages.filter(has_valid_position())
        .withColumns({**block(), "reporter": F.when(is_violation(), F.col("drone_id"))})
        .join(F.broadcast(top_blocks), CELL_COLUMNS)
        .groupingSets(
            [[*hotspot_cols, dim] for dim in dimensions], *hotspot_cols, *dimensions
        )
        .agg(
            (F.grouping("violation_code") == 0).alias("by_code"),
            F.count("*").alias("rows"),
        )
        .groupBy(*hotspot_cols)
        .agg(
            F.sum(F.when(F.col("by_code"), F.col("rows"))).alias("messages"),
            F.count("reporter").alias("drones"),
            most_frequent(F.col("violation_code"), F.col("rows")).alias("top_code"),
        )
        .select(*CELL_COLUMNS, "place", "messages", "violations", "drones", "top_code")
    )


def count_violations_by_source(
    messages: DataFrame, flat_store: DataFrame, history: DataFrame
) -> DataFrame:
    """Count violations per drone and code in the lake, the flat store and the history."""

    def tag_source(df: DataFrame, source: str) -> DataFrame:
        return df.select("drone_id", "violation_code", F.lit(source).alias("store"))

    sources = ("in_lake", "in_flat", "in_history")
    return (
        tag_source(messages, "in_lake")
        .union(
            tag_source(decode_flat_records(flat_store).filter("well_formed"), "in_flat")
        )
        .union(tag_source(decode_history(history).filter("well_formed"), "in_history"))
        .filter(is_violation())
        .groupBy("drone_id", "violation_code")
        .agg(
            *(F.count_if(F.col("store") == source).alias(source) for source in sources),
            F.count("*").alias("total"),
        )
    )


def sample_violations_for_review(
    messages: DataFrame, per_code: int = 50, seed: int = 1
) -> DataFrame:
    """Take a stratified sample of up to `per_code` violations per code, with a sampling `weight`.

    Selects the rows with the smallest MD5 of `<seed>:<msg_offset>`, so the sample is reproducible.
    """
    columns = ("msg_offset", "violation_code", "drone_id", "time", "image")
    violations = messages.filter(is_violation()).select(*columns).distinct()
    sample_hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col("msg_offset").cast("string")))
    row_num = F.row_number().over(
        Window.partitionBy("violation_code").orderBy(sample_hash, "msg_offset")
    )
    # Spark pushes the row_number limit down into each task, before the shuffle.
    sampled = violations.withColumn("turn", row_num).filter(F.col("turn") <= per_code)
    populations = violations.groupBy("violation_code").agg(
        F.count("*").alias("population")
    )
    weight = (F.col("population") / F.least("population", F.lit(per_code))).alias(
        "weight"
    )
    return sampled.join(populations, "violation_code").select(
        *columns, "population", weight
    )
