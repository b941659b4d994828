"""Event throttling that enforces a minimum time gap between retained events.

Whether an event is retained depends on all earlier events, so a sequential scan would send a hot
key through a single task. Instead, time is split into blocks. For each event at which the scan
could enter a block, the corresponding exit event is precomputed. Only these (entry, exit)
transitions are chained per key, and the blocks are then scanned in parallel from their actual
entry points.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAPS_PER_BLOCK = 64


def throttle_events(
    events: DataFrame,
    key_col: str,
    time_col: str,
    gap: int,
    gaps_per_block: int = GAPS_PER_BLOCK,
) -> DataFrame:
    """Keep the first event per key, then each event at least `gap` after the last retained one.

    `key_col` must be numeric, and `time_col` must be a BIGINT that is unique within each key.
    """
    bucketed = events.withColumn(
        "_block", F.col(time_col) - F.pmod(time_col, F.lit(gap * gaps_per_block))
    )

    event_times = bucketed.select(
        key_col,
        "_block",
        F.col(time_col).alias("_entry"),
        F.col(time_col).alias("_exit"),
    )
    transitions = (
        event_times.repartition(key_col, "_block")
        .sortWithinPartitions(key_col, "_entry")
        .mapInArrow(partial(_compute_block_transitions, gap), event_times.schema)
    )
    selected_transitions = (
        transitions.repartition(key_col)
        .sortWithinPartitions(key_col, "_entry")
        .mapInArrow(
            partial(_throttle_partition, gap, (key_col, "_entry", "_exit")),
            event_times.schema,
        )
    )
    return (
        bucketed.join(selected_transitions, [key_col, "_block"])
        .filter(F.col(time_col).between(F.col("_entry"), F.col("_exit")))
        .repartition(key_col, "_block")
        .sortWithinPartitions(key_col, time_col)
        .select(*events.columns)
        .mapInArrow(
            partial(_throttle_partition, gap, (key_col, time_col, time_col)),
            events.schema,
        )
    )


def _compute_block_transitions(
    gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each candidate entry point of a block to the last timestamp retained in that block."""
    for batch in _align_batches_to_blocks(batches):
        keys, block_starts, times = (column.to_numpy() for column in batch.columns[:3])
        is_new_block = _change_mask(keys) | _change_mask(block_starts)

        # Cap time deltas at one gap so that all blocks fit on one monotonic axis.
        axis = np.cumsum(
            np.where(is_new_block, gap, np.minimum(np.diff(times, prepend=0), gap))
        )
        next_idx = np.searchsorted(axis, axis + gap)
        block_ids = np.r_[np.cumsum(is_new_block), 0]
        exit_idx = np.where(
            block_ids[next_idx] == block_ids[:-1], next_idx, np.arange(len(times))
        )
        while not np.array_equal(jump_idx := exit_idx[exit_idx], exit_idx):
            exit_idx = jump_idx

        # A cooldown carried over from an earlier block expires within this block's first gap.
        is_entry_candidate = is_new_block | (np.roll(times, 1) < block_starts + gap)
        yield batch.set_column(3, "_exit", pa.array(times[exit_idx])).filter(
            is_entry_candidate
        )


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align sorted batches to block boundaries, buffering only the last block of each batch."""
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        keys, block_starts = (column.to_numpy() for column in batch.columns[:2])
        last_block_idx = np.flatnonzero(
            _change_mask(keys) | _change_mask(block_starts)
        )[-1]
        if last_block_idx:
            yield batch[:last_block_idx]
        buffered = [batch[last_block_idx:]]
    yield from buffered


def _change_mask(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]]


def _throttle_partition(
    gap: int, columns: tuple[str, str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep sorted (key, start, end) rows starting at least `gap` after the last kept row's end."""
    last_kept = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*last_kept, batch])
        keys, starts, ends = (batch[name].to_numpy() for name in columns)

        # Convert timestamps to ranks so that all keys fit on one monotonic axis.
        _, ranks = np.unique(np.r_[starts, ends + max(gap, 1)], return_inverse=True)
        axis, cooldown_ends = ranks.reshape(2, -1) + np.cumsum(
            _change_mask(keys)
        ) * len(ranks)
        next_idx = np.r_[np.searchsorted(axis, cooldown_ends), len(batch)]
        keep_idx = np.zeros(1, np.int64)
        while keep_idx[-1] < len(batch):
            keep_idx = np.r_[keep_idx, next_idx[keep_idx]]
            next_idx = next_idx[next_idx]
        batch = batch.take(keep_idx[keep_idx < len(batch)])
        yield batch[len(last_kept) :]
        last_kept = [batch[len(batch) - 1 :]]
