"""Document quality classification with a small byte-level convolutional network.

Bytes are embedded and convolved with learned filters. Each filter's activations are max-pooled over
128-byte chunks with 50% overlap. A hidden layer scores each chunk, and the length-weighted mean of
the chunk logits gives one probability per document. The network needs no tokenizer, so it is
language-agnostic and operates directly on raw markup, symbols and repetition.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from fleetlens.llm.training import Adam, sample_labelled_docs, score_column, sigmoid

STRIDE = 64
CHUNK_SIZE = 2 * STRIDE
FILTER_WIDTH = 4
EMBEDDING_SIZE = 4
FILTERS = 32
HIDDEN_UNITS = 24

# This byte never occurs in UTF-8, so it is safe to use as padding.
_PADDING = b"\xff"
_CHUNK_INPUT_BYTES = CHUNK_SIZE + FILTER_WIDTH - 1
_STRIDES_PER_BATCH = 48
_DOCUMENTS_PER_STEP = 48
_STEP_CHUNKS = 4
_LEARNING_RATE = 0.02


class QualityModel(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability of label 1, using the full text as the only input.

        Null text is treated as empty, and identical texts get identical scores.
        """
        return score_column(self.probabilities, column)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Score texts. Overlapping chunks reuse pooled halves, so each byte is convolved once."""
        sizes = np.array([len(text) for text in texts])
        n_chunks = np.maximum(-(-sizes // STRIDE) - 1, 1)
        # Pad each text with an extra stride so that filters do not read into the next text.
        n_strides = n_chunks + 2
        padded = (
            text.ljust(count * STRIDE, _PADDING)
            for text, count in zip(texts, n_strides)
        )
        data = np.frombuffer(b"".join(padded), np.uint8)
        rows = np.lib.stride_tricks.sliding_window_view(
            data, STRIDE + FILTER_WIDTH - 1
        )[::STRIDE]
        batches = np.split(
            rows, range(_STRIDES_PER_BATCH, len(rows), _STRIDES_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(batch)[1].max(axis=0) for batch in batches]
        )

        text_idx = segment_ids(n_chunks)
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = lengths_to_offsets(n_strides)[text_idx] + chunk_idx
        lengths = np.minimum(sizes[text_idx] - chunk_idx * STRIDE, CHUNK_SIZE)
        _, activations = self._judge(
            np.maximum(pooled[starts], pooled[starts + 1]), lengths
        )
        weights = np.maximum(lengths, 1)
        logits = np.bincount(
            text_idx, weights * (activations @ self.output)
        ) / np.bincount(text_idx, weights)
        return sigmoid(logits + self.bias).round(6)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean log loss gradients for padded chunks of shape (document, chunk, byte)."""
        rows = chunks.reshape(-1, _CHUNK_INPUT_BYTES)
        lengths = (rows[:, :CHUNK_SIZE] != _PADDING[0]).sum(axis=1)
        windows, feature_maps = self._responses(rows)
        max_idx = feature_maps.argmax(axis=0)
        features, activations = self._judge(feature_maps.max(axis=0), lengths)
        weights = np.maximum(lengths, 1).reshape(len(labels), -1)
        weights = weights / weights.sum(axis=1, keepdims=True)
        logits = (weights * (activations @ self.output).reshape(weights.shape)).sum(
            axis=1
        ) + self.bias

        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_chunks = (grad_logits[:, None] * weights).ravel()
        grad_hidden = np.outer(grad_chunks, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden[:FILTERS].T
        # Max pooling propagates the gradient only to each filter's argmax window.
        chunk_idx = np.arange(len(rows))[:, None]
        grad_filters = np.einsum("cfi,cf->if", windows[max_idx, chunk_idx], grad_pooled)
        byte_ids = rows[
            chunk_idx[..., None], max_idx[..., None] + np.arange(FILTER_WIDTH)
        ].ravel()
        grad_bytes = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [np.bincount(byte_ids, grad, 256) for grad in grad_bytes.T], axis=1
        )
        return [
            grad_embedding,
            grad_filters,
            features.T @ grad_hidden,
            grad_chunks @ activations,
            grad_logits.sum(),
        ]

    def _responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded byte windows and convolution outputs, indexed by (position, row)."""
        byte_ids = np.lib.stride_tricks.sliding_window_view(
            rows.T, FILTER_WIDTH, axis=0
        )
        windows = self.embedding.take(byte_ids, axis=0).reshape(*byte_ids.shape[:2], -1)
        feature_maps = windows.reshape(-1, len(self.filters)) @ self.filters
        return windows, feature_maps.reshape(*byte_ids.shape[:2], FILTERS)

    def _judge(
        self, pooled: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden layer's inputs and activations. The inputs include a length feature
        because short chunks and repetitive chunks have similarly low pooled values."""
        length_feature = np.log((CHUNK_SIZE + 1) / (lengths + 1))
        features = np.column_stack([pooled - 1, length_feature, np.ones(len(pooled))])
        return features, np.maximum(features @ self.hidden, 0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 8_000,
    max_chunks: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train the network on documents labelled 0 or 1 in `labels` (`doc_id` and the `label` column).

    Training uses at most `max_rows` documents and `max_chunks` evenly spaced chunks per document
    (17 MB by default). Scoring uses every chunk. See `sample_labelled_docs` for how irregular
    labels and rows are handled. Other columns are ignored. If there are no labelled documents,
    every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    sample = sample_labelled_docs(docs, labels, label, max_rows)
    table = sample.select(
        "key", "label", _sample_chunks(max_chunks).alias("chunks")
    ).toArrow()
    if not table.num_rows:
        return model
    targets, n_chunks, chunks = _training_arrays(table.sort_by("key"))
    offsets = lengths_to_offsets(n_chunks)
    # Oversample single-chunk texts, which are rare and the hardest to classify.
    weights = np.where(n_chunks == 1, 4.0, 1.0) / np.sqrt(np.bincount(targets)[targets])
    batches = rng.choice(
        len(targets), (steps, _DOCUMENTS_PER_STEP), p=weights / weights.sum()
    )
    optimiser = Adam(list(model))
    for step, batch in enumerate(batches):
        chunk_idx = rng.integers(n_chunks[batch, None], size=(len(batch), _STEP_CHUNKS))
        gradients = model.gradients(
            chunks[offsets[batch, None] + chunk_idx], targets[batch]
        )
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return model


def _init_model(rng: np.random.Generator) -> QualityModel:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    fan_in = FILTER_WIDTH * EMBEDDING_SIZE
    return QualityModel(
        embedding=sample_normal(1, 256, EMBEDDING_SIZE),
        filters=sample_normal(0.5 * fan_in**-0.5, fan_in, FILTERS),
        hidden=sample_normal(FILTERS**-0.5, FILTERS + 2, HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        bias=np.zeros(1),
    )


def _sample_chunks(max_chunks: int) -> Column:
    last_idx = F.greatest(F.ceil(F.length("text") / STRIDE) - 2, F.lit(0))
    n_intervals = F.least(last_idx, F.lit(max_chunks - 1))

    def extract_chunk(sample_idx: Column) -> Column:
        start = (
            F.floor(sample_idx * last_idx / F.greatest(n_intervals, F.lit(1))) * STRIDE
        )
        return F.substring("text", start.cast("int") + 1, _CHUNK_INPUT_BYTES)

    return F.transform(F.sequence(F.lit(0), n_intervals), extract_chunk)


def _training_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the labels, the chunk count per document, and all chunks as rows of padded bytes."""
    chunk_lists = table["chunks"].combine_chunks()
    padded = b"".join(
        chunk.ljust(_CHUNK_INPUT_BYTES, _PADDING)
        for chunk in chunk_lists.flatten().to_pylist()
    )
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, _CHUNK_INPUT_BYTES)
    return table["label"].to_numpy(), chunk_lists.value_lengths().to_numpy(), chunks
