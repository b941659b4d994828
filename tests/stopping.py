"""Fault injection helpers that simulate crashes at critical points in streaming jobs."""

import threading
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.locations import Location
from fleetlens.streaming.job import StreamJob

INJECTED_FAILURE_MESSAGE = "stopped by the test"

_thread_state = threading.local()


def run_with_injected_failures(catch_up: Callable[[], DataFrame]) -> DataFrame:
    """Retry `catch_up` until it succeeds, injecting two failures into each job it starts.

    The first failure occurs right after the job's first write. The second occurs after the
    whole micro-batch is written but before Spark commits it.
    """
    attempts = _thread_state.attempts = Counter()
    try:
        while True:
            try:
                result_df = catch_up()
            except StreamingQueryException as exc:
                if INJECTED_FAILURE_MESSAGE not in str(exc):
                    raise
            else:
                assert min(attempts.values()) > 2
                return result_df
    finally:
        _thread_state.attempts = None


def install_failure_hooks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Install the hooks used by `run_with_injected_failures`. Other jobs are unaffected."""
    original_start = StreamJob.start
    original_handle = StreamJob._handle
    original_move = Location.move_to

    def start_with_attempt_counter(job: StreamJob, until_caught_up: bool = False):
        job.attempts = getattr(_thread_state, "attempts", None)
        return original_start(job, until_caught_up)

    def handle_and_inject_failure(
        job: StreamJob, batch_df: DataFrame, batch_id: int
    ) -> None:
        _thread_state.attempt = None
        if job.attempts is not None:
            job.attempts[type(job)] += 1
            _thread_state.attempt = job.attempts[type(job)]
        original_handle(job, batch_df, batch_id)
        if _thread_state.attempt in (1, 2):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    def move_and_inject_failure(source: Location, target: Location) -> None:
        original_move(source, target)
        if getattr(_thread_state, "attempt", None) == 1:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(StreamJob, "start", start_with_attempt_counter)
    monkeypatch.setattr(StreamJob, "_handle", handle_and_inject_failure)
    monkeypatch.setattr(Location, "move_to", move_and_inject_failure)


def simulate_executor_loss(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Drop all shuffle output and cached blocks after each write and each checkpoint."""
    java_context = spark.sparkContext._jsc
    env = java_context.sc().env()

    def with_executor_loss(method):
        def wrapper(*args):
            result = method(*args)
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs()):
                env.blockManager().master().removeRdd(rdd_id, True)
            return result

        return wrapper

    for cls, method_name in (
        (Location, "move_to"),
        (type(spark.range(0)), "checkpoint"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
