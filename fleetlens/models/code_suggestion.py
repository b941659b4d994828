"""Predict the most likely violation code by location, to flag reports with unexpected codes.

The model is a lookup table of the most frequent code per grid cell, at resolutions from half a
block to the whole globe. Each report uses the prediction from its highest-confidence cell, so
locations with little or no history fall back to a coarser grid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import has_valid_time
from fleetlens.functions.geo import block, has_valid_position
from fleetlens.functions.messages import is_violation
from fleetlens.functions.numbers import most_frequent
from fleetlens.operators.joins import join_skewed

# Cells per degree; 0 gives a single global cell.
GRID_RESOLUTIONS = (2000, 1000, 400, 50, 0)
# Pseudocount added to each cell's total, which lowers confidence for cells with few reports.
CONFIDENCE_SMOOTHING = 2

_MODEL_SCHEMA = "cell STRUCT<grid: INT, y: BIGINT, x: BIGINT>, suggested_code DOUBLE, confidence DOUBLE"


def build_examples(messages: DataFrame) -> DataFrame:
    """Return deduplicated violations that have a valid time and position."""
    valid_violations = messages.filter(
        is_violation() & has_valid_time() & has_valid_position()
    )
    columns = (
        "msg_offset",
        "violation_code",
        "time",
        "drone_latitude",
        "drone_longitude",
    )
    return valid_violations.select(*columns).distinct()


def train(violations: DataFrame, path: str) -> None:
    """Fit the model and save it to `path`, which must not already exist."""
    report_count = F.col("count")
    (
        _explode_grid_cells(violations)
        .groupBy("cell", "violation_code")
        .count()
        .groupBy("cell")
        .agg(
            most_frequent(F.col("violation_code"), report_count).alias(
                "suggested_code"
            ),
            (F.max(report_count) / (F.sum(report_count) + CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
        .write.parquet(path)
    )


def score(violations: DataFrame, path: str) -> DataFrame:
    """Return each violation's `suggested_code` and `confidence` using the model at `path`."""
    cells = _explode_grid_cells(violations).select(
        "msg_offset", "violation_code", "cell"
    )
    ranking_key = F.struct(F.zeroifnull("confidence"), "cell.grid")
    return (
        join_skewed(
            cells,
            _load_model(violations, path),
            "cell",
            spread_by="msg_offset",
            how="left",
        )
        .groupBy("msg_offset", "violation_code")
        .agg(
            F.max_by("suggested_code", ranking_key).alias("suggested_code"),
            F.max("confidence").alias("confidence"),
        )
    )


def evaluate(scored: DataFrame, path: str) -> dict[str, float | None]:
    """Return the accuracy of the model and of a majority-class baseline."""
    majority_code = (
        _load_model(scored, path)
        .filter("cell.grid = 0")
        .select("suggested_code")
        .scalar()
    )
    accuracy_exprs = [
        F.avg((F.col(prediction_col) == F.col("violation_code")).cast("double")).alias(
            name
        )
        for name, prediction_col in (
            ("accuracy", "suggested_code"),
            ("baseline_accuracy", "usual"),
        )
    ]
    return (
        scored.withColumn("usual", majority_code).agg(*accuracy_exprs).first().asDict()
    )


def _load_model(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)


def _explode_grid_cells(violations: DataFrame) -> DataFrame:
    y, x = block(F.col("grid")).values()
    exploded = violations.withColumn("grid", F.explode(F.lit(list(GRID_RESOLUTIONS))))
    return exploded.withColumn("cell", F.struct("grid", y.alias("y"), x.alias("x")))
