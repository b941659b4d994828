"""Shared classifier utilities: bounded training samples, an optimiser and distributed scoring."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import BATCH_BYTES, bounded_slices
from fleetlens.llm.frames import text_bytes, limit_arrow_batch_size, wide_hash
from fleetlens.sources.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Materialize up to `max_rows` labelled documents as `key`, `text` (binary) and `label`.

    Documents are sampled by a hash of `doc_id`, so the result is independent of partitioning. Only
    the sampled labels are broadcast. Null IDs and labels other than 0 or 1 are ignored. Conflicting
    labels for an ID resolve to 1, and rows are deduplicated on text and label.
    """
    limit_arrow_batch_size(docs.sparkSession)
    label_value = F.col(label_col).cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label_value.isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max(label_value).alias("label"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    dedup_key = wide_hash(F.xxhash64("text"), F.xxhash64("label"))
    sample = labelled_docs.select(
        dedup_key.alias("key"), text_bytes().alias("text"), "label"
    )
    sample = materialize(sample.dropDuplicates(["key"]))
    if sample.count() <= max_rows:
        return sample
    # A doc_id can match multiple texts, so reapply the limit after the join.
    return sample.join(
        F.broadcast(sample.select("key").orderBy("key").limit(max_rows)), "key"
    )


def score_column(
    score_fn: Callable[[list[bytes]], np.ndarray],
    column: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `score_fn` to a text column in size-limited batches, treating null text as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        chunks = [
            score_fn(texts[rows].to_pylist())
            for rows in bounded_slices(texts, batch_bytes)
        ]
        return pa.array(np.concatenate([np.empty(0), *chunks]))

    return scores(text_bytes(column))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weight arrays in place."""

    def __init__(self, weights: list[np.ndarray]):
        self._weights = weights
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each weight array."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, mean, mean_sq, grad in zip(
            self._weights, self._means, self._squares, gradients
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad * grad - mean_sq)
            param -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-8)
