"""Radio link analysis: message loss per drone and coverage dead zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.delimited import split_lines
from fleetlens.functions.geo import block, distance_m, gps_fix, has_valid_position
from fleetlens.functions.numbers import percent
from fleetlens.operators.decoding import decode_valid_messages
from fleetlens.operators.flights import FLIGHT_GAP_SECONDS
from fleetlens.operators.joins import join_skewed
from fleetlens.operators.lake import find_new_messages
from fleetlens.operators.sequences import rank_descending
from fleetlens.operators.tracks import MAX_SPEED, readings, with_next_reading
from fleetlens.schemas import MESSAGE_FIELDS
from fleetlens.session import get_parallelism
from fleetlens.sources.scratch import materialize

# Drones report about once a minute in flight, so a gap longer than this means a missed report.
DROPOUT_SECONDS = 150
# Gives grid cells about a kilometre wide.
DISTRICTS_PER_DEGREE = 100
# An id counts as shared by several airframes if more than this fraction of its moves are too fast.
SHARED_ID_JUMP_RATIO = 0.25
# The z-score for a 95% confidence interval.
CONFIDENCE_Z = 1.96

_POSITION_COLUMNS = ("drone_latitude", "drone_longitude")


def compute_radio_loss(logs: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the distinct messages in each drone's log files and those missing from `stored`."""
    # File sizes can be heavily skewed, so repartition the lines before parsing.
    lines = logs.select(F.explode(split_lines(F.col("content"))).alias("payload"))
    messages = decode_valid_messages(
        lines.repartition(get_parallelism(logs.sparkSession))
    )
    logged = materialize(messages.select(*MESSAGE_FIELDS).distinct())
    lost = find_new_messages(
        logged.withColumn("msg_offset", F.lit(None).cast("bigint")), stored
    )
    return (
        logged.select("drone_id", F.lit(False).alias("is_loss"))
        .union(lost.select("drone_id", F.lit(True)))
        .groupBy("drone_id")
        .agg(
            F.count_if(~F.col("is_loss")).alias("logged"),
            F.count_if("is_loss").alias("lost"),
        )
        .withColumn("lost_pct", percent("lost", "logged"))
    )


def find_dead_zones(
    messages: DataFrame, dropout_seconds: int = DROPOUT_SECONDS
) -> DataFrame:
    """Rank the districts that have mid-flight reporting gaps longer than `dropout_seconds`.

    `steps` counts a district's readings that are followed by another in the same flight, and
    `shared_steps` counts the subset whose drone id is shared by several airframes. Shared ids are
    tracked separately per square degree so that an airframe elsewhere does not mask a dropout.

    `assured_pct` is the lower bound of the 95% Wilson interval for `dropout_pct`. It determines
    `rank`, so one dropout in a rarely visited district does not outrank many on a regular route.
    """
    positions = materialize(readings(messages, *_POSITION_COLUMNS))
    positions = join_skewed(
        positions,
        _find_shared_drone_ids(positions),
        "drone_id",
        spread_by="time",
        how="left",
    )
    region = F.when(
        F.col("shared") & has_valid_position(), F.struct(*block(1).values())
    )
    airframe_positions = positions.withColumn(
        "drone_key", F.xxhash64("drone_id", region)
    )
    gap_seconds = F.col("next.time") - F.col("time")
    districts = (
        with_next_reading(airframe_positions, FLIGHT_GAP_SECONDS)
        .filter(has_valid_position() & gap_seconds.isNotNull())
        .withColumns(block(DISTRICTS_PER_DEGREE))
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("*").alias("steps"),
            F.count("shared").alias("shared_steps"),
            F.count_if(gap_seconds > dropout_seconds).alias("dropouts"),
            F.max(gap_seconds).alias("longest_pause"),
        )
        .filter(F.col("dropouts") > 0)
        .withColumn("dropout_pct", percent("dropouts", "steps"))
        .withColumn(
            "assured_pct", 100 * _wilson_lower_bound(F.col("dropouts"), F.col("steps"))
        )
    )
    return rank_descending(
        materialize(districts), "assured_pct", "rank", spread_by="cell_x"
    )


def _find_shared_drone_ids(positions: DataFrame) -> DataFrame:
    moves = with_next_reading(
        positions.filter(has_valid_position()), FLIGHT_GAP_SECONDS, *_POSITION_COLUMNS
    ).dropna(subset="next")
    exceeds_max_speed = distance_m(gps_fix(), F.col("next")) > MAX_SPEED * (
        F.col("next.time") - F.col("time")
    )
    is_shared = F.count_if(exceeds_max_speed) > SHARED_ID_JUMP_RATIO * F.count("*")
    return moves.groupBy("drone_id").agg(is_shared.alias("shared")).filter("shared")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z = CONFIDENCE_Z
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
