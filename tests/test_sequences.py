"""Check that bucketed sequence operators match a sequential scan in plain Python."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import sequences, tracks
from fleetlens.operators.spacing import throttle_events
from tests.building import make_dataframe
from tests.comparing import assert_same_rows

SCHEMA = "drone_id BIGINT, time BIGINT, value BIGINT"


@pytest.fixture(scope="module")
def walks() -> dict[int, list[tuple[int, int]]]:
    """Return ordered (time, value) readings per drone: volatile, stable across buckets, one row."""
    rng = random.Random(2)
    volatile = [
        (time, rng.randrange(2)) for time in sorted(rng.sample(range(-50, 400), 200))
    ]
    stable = [(time, time // 170) for time in sorted(rng.sample(range(400), 60))]
    return {1: volatile, 2: stable, 3: [(5, 1)]}


@pytest.fixture
def rows(spark, walks):
    records = [
        (drone_id, *reading)
        for drone_id, readings in walks.items()
        for reading in readings
    ]
    return make_dataframe(spark, SCHEMA, random.Random(3).sample(records, len(records)))


@pytest.fixture(params=[1, 16, 10_000])
def ordering(spark, request):
    return sequences.SequenceSpec(
        ["drone_id"], ["time"], F.floor(F.col("time") / request.param)
    )


def test_filter_with_previous(rows, walks, ordering):
    increases_df = sequences.filter_with_previous(
        rows, ordering, F.col("value") > F.col("previous.value")
    )
    expected = [
        (drone_id, *current, previous)
        for drone_id, readings in walks.items()
        for previous, current in itertools.pairwise(readings)
        if current[1] > previous[1]
    ]
    assert_same_rows(increases_df, expected)


def test_find_runs(rows, walks, ordering):
    expected = []
    for drone_id, readings in walks.items():
        runs = [
            list(run)
            for _, run in itertools.groupby(readings, key=lambda reading: reading[1])
        ]
        for previous_run, run, next_run in zip(
            [[None], *runs], runs, [*runs[1:], [None]]
        ):
            expected.append(
                (drone_id, *run[0], len(run), run[-1], previous_run[-1], next_run[0])
            )
    assert_same_rows(sequences.find_runs(rows, ordering, "value"), expected)


def test_with_running_aggregates(rows, walks, ordering):
    value_col = F.col("value")
    result_df = sequences.with_running_aggregates(
        rows, ordering, sums={"sum": value_col}, maxima={"most": value_col}
    )
    expected = []
    for drone_id, readings in walks.items():
        for index, reading in enumerate(readings):
            preceding = [value for _, value in readings[:index]]
            expected.append(
                (drone_id, *reading, sum(preceding), max(preceding, default=None))
            )
    assert_same_rows(result_df, expected)


def test_rank_descending(spark):
    scores = [0.0, 0.0, 1e-310, 1e-9, 0.5, 0.5, 0.5000001, 3.0, 1e300]
    scores_df = make_dataframe(
        spark, "id BIGINT, score DOUBLE", list(enumerate(scores))
    )
    expected = [
        (index, score, 1 + sum(other > score for other in scores))
        for index, score in enumerate(scores)
    ]
    assert_same_rows(
        sequences.rank_descending(scores_df, "score", "rank", "id"), expected
    )


@pytest.mark.parametrize("reach", [120, 5000])
def test_with_next_reading_crosses_hour_boundaries(spark, reach):
    rng = random.Random(4)
    readings = [
        (time * 60, rng.randrange(6)) for time in sorted(rng.sample(range(900), 500))
    ]
    df = make_dataframe(
        spark,
        SCHEMA.replace("drone_id", "drone_key"),
        [(1, *reading) for reading in readings],
    )
    result_df = tracks.with_next_reading(df, reach, matching=F.col("value") == 0)
    match_times = [time for time, value in readings if value == 0]
    expected = [
        (time, min((ts for ts in match_times if 0 < ts - time <= reach), default=None))
        for time, _ in readings
    ]
    assert_same_rows(result_df.select("time", "next.time"), expected)


@pytest.mark.parametrize("gaps_per_block", [1, 3, 64])
def test_throttle_events_enforces_minimum_gap(rows, walks, gaps_per_block):
    expected = []
    for drone_id, readings in walks.items():
        emitted = readings[:1]
        for reading in readings:
            if reading[0] >= emitted[-1][0] + 7:
                emitted.append(reading)
        expected += [(drone_id, *reading) for reading in emitted]
    assert_same_rows(
        throttle_events(rows, "drone_id", "time", 7, gaps_per_block), expected
    )


def test_throttle_events_preserves_state_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    events_df = session.range(400).selectExpr("id % 2 AS key", "id AS tick")
    expected = [(key, tick) for key in (0, 1) for tick in range(key, 400, 8)]
    assert_same_rows(
        throttle_events(events_df, "key", "tick", 7, gaps_per_block=4), expected
    )
