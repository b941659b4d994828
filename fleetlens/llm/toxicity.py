"""Toxicity classifier regularized to reduce bias against identity terms.

Toxic text often names its target, so a standard classifier learns to treat the identity term itself
as toxic. To counter this, each labelled sentence containing an identity term is paired with
counterfactuals that substitute the other terms in its category, and the squared logit difference is
added to the loss (Garg et al., "Counterfactual fairness in text classification through robustness",
2019). The model is a sparse logistic regression on word counts, stem counts and text length.
"""

import itertools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    PUNCTUATION_TABLE,
    GOLDEN_RATIO_64,
    TokenizedTexts,
    bounded_batches,
    sliding_uint64_view,
    list_array,
    segment_ids,
    run_bounds,
    split_words,
)
from fleetlens.llm.training import Adam, sample_labelled_docs, score_column, sigmoid

# Identity terms by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    ("mexican", "chinese", "indian", "american", "french", "german", "spanish"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)

# Prefix stems let the model generalize across inflections of a word.
STEM_BYTES = (4, 5, 6, 7)

_SENTENCE_END = re.compile(rb"[.!?\n]+")
_MAX_SENTENCE_WORDS = 200
_SWAPS_PER_BATCH = 2_000
_COUNT_BATCH_BYTES = 1 << 21
_PREFILTER_BITS = 18
_NO_STEM = 0
_SPARSE_VECTOR_SCHEMA = "ARRAY<STRUCT<feature: INT, value: DOUBLE>>"
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.15
_L1_PENALTY = 0.3
_L2_PENALTY = 0.3


class ToxicityModel(NamedTuple):
    """Model parameters: sorted feature hashes, their weights and the `_length_terms` weights."""

    features: np.ndarray
    weights: np.ndarray
    length_weights: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability that the text is toxic, using all its words and no other input.

        Null text is treated as empty, and identical texts get identical scores.
        """
        return score_column(self.probabilities, column)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the toxicity probability of each text."""
        words = split_words(texts, PUNCTUATION_TABLE)
        word_logits = _Sparse.of_words(words, self.features).times(self.weights)
        return sigmoid(
            word_logits
            + (_length_terms(words.counts) * self.length_weights).sum(axis=1)
        )


class _Sparse(NamedTuple):
    """Sparse text-by-feature matrix in coordinate (COO) format, sorted in row-major order."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_words(cls, words: TokenizedTexts, features: np.ndarray) -> "_Sparse":
        """Build a matrix holding log2(1 + count) for each text and feature."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        shift = 64 - _PREFILTER_BITS
        prefilter[features >> shift] = True
        cells = []
        for hashes in _feature_hashes(words):
            word_idx = np.flatnonzero(prefilter[hashes >> shift])
            columns = np.minimum(
                np.searchsorted(features, hashes[word_idx]), len(features) - 1
            )
            rows = np.searchsorted(words.first, word_idx, side="right") - 1
            cells.append(
                (rows * len(features) + columns)[features[columns] == hashes[word_idx]]
            )
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        shape = len(words.counts), len(features)
        return cls(*np.divmod(cells, max(len(features), 1)), np.log2(1 + counts), shape)

    @classmethod
    def from_lists(cls, lists: pa.ChunkedArray, width: int) -> "_Sparse":
        lists = lists.combine_chunks()
        columns, values = (field.to_numpy() for field in lists.flatten().flatten())
        rows = segment_ids(lists.value_lengths().to_numpy())
        return cls(rows, columns.astype(np.intp), values, (len(lists), width))

    def to_lists(self) -> pa.ListArray:
        fields = [self.columns.astype(np.int32), self.values]
        offsets = np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        return list_array(
            offsets, pa.StructArray.from_arrays(fields, ["feature", "value"])
        )

    def pair_differences(self) -> "_Sparse":
        """Return each odd-indexed row minus the preceding row."""
        width = max(self.shape[1], 1)
        cells, inverse = np.unique(
            self.rows // 2 * width + self.columns, return_inverse=True
        )
        signed_values = np.where(self.rows % 2, self.values, -self.values)
        values = np.bincount(inverse, signed_values).astype(float)
        shape = self.shape[0] // 2, self.shape[1]
        return _Sparse(
            *np.divmod(cells[values != 0], width), values[values != 0], shape
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    max_rows: int = 20_000,
    max_features: int = 1_000,
    max_swaps: int = 100_000,
) -> ToxicityModel:
    """Train on up to `max_rows` full documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    `fairness` weights a sentence's mean squared logit difference relative to a document's log loss;
    0 disables the penalty. Features are counted in Spark. The driver collects only per-document
    counts of the top `max_features` features and the `max_swaps` most frequent distinct
    counterfactual feature deltas.

    See `sample_labelled_docs` for how invalid and duplicate rows are handled. Other columns are
    ignored. If there are no labelled documents, the model scores every text as non-toxic.
    """
    sample = sample_labelled_docs(docs, labels, label, max_rows)
    features = _select_features(sample, max_features)
    examples = _build_examples(sample, features).toArrow().sort_by("key")
    swaps = _build_counterfactuals(sample, features, identity_terms)
    swaps = swaps.orderBy(F.desc("sentences"), "change", "choices").limit(max_swaps)
    return _fit_model(features, examples, swaps.toArrow(), fairness)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns."""
    return docs.filter(model.score() < threshold)


def _feature_hashes(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield word hashes, then stem hashes for each stem length (`_NO_STEM` for shorter words)."""
    yield words.hashes().view(np.int64)
    prefixes = sliding_uint64_view(words.data)[words.starts]
    for size in STEM_BYTES:
        stems = (prefixes & np.uint64(256**size - 1)) * GOLDEN_RATIO_64
        yield np.where(words.lengths >= size, stems.view(np.int64), _NO_STEM)


def _length_terms(word_counts: np.ndarray) -> np.ndarray:
    """Return an intercept and a sqrt(length) term that offsets chance matches in longer texts."""
    return np.column_stack([np.ones(len(word_counts)), np.sqrt(word_counts / 400)])


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in toxic documents, by log-likelihood ratio."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, limit=_COUNT_BATCH_BYTES):
            for label in (0, 1):
                texts = (
                    batch["text"].filter(batch["label"].to_numpy() == label).to_pylist()
                )
                hashes, doc_freqs = _document_frequencies(
                    split_words(texts, PUNCTUATION_TABLE)
                )
                yield pa.record_batch(
                    {"hash": hashes, "n": doc_freqs, "toxic": doc_freqs * label}
                )

    base_rate = sample.agg(
        (F.count_if(F.col("label") == 1) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    doc_count = F.col("n")
    toxic_count = F.col("toxic")
    log_likelihood_ratio = sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (doc_count * prior))
        for observed, prior in (
            (toxic_count, base_rate),
            (doc_count - toxic_count, 1 - base_rate),
        )
    )
    top_features = (
        sample.mapInArrow(count_features, "hash BIGINT, n BIGINT, toxic BIGINT")
        .groupBy("hash")
        .agg(F.sum(doc_count).alias("n"), F.sum(toxic_count).alias("toxic"))
        .filter(toxic_count > doc_count * base_rate)
        .orderBy(log_likelihood_ratio.desc(), "hash")
        .limit(max_features)
    )
    return np.sort(np.array([row.hash for row in top_features.collect()], np.int64))


def _document_frequencies(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature hashes and the number of texts containing each."""
    hashes = np.column_stack(list(_feature_hashes(words)))
    distinct_hashes = [np.empty(0, np.int64)]
    for doc_hashes in np.split(hashes, words.first[1:-1]):
        doc_hashes = np.sort(doc_hashes[doc_hashes != _NO_STEM])
        distinct_hashes.append(doc_hashes[run_bounds(doc_hashes)[:-1]])
    return np.unique(np.concatenate(distinct_hashes), return_counts=True)


def _build_examples(sample: DataFrame, features: np.ndarray) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            words = split_words(batch["text"].to_pylist(), PUNCTUATION_TABLE)
            columns = {
                "n_words": words.counts,
                "has": _Sparse.of_words(words, features).to_lists(),
            }
            yield pa.record_batch(
                {"key": batch["key"], "label": batch["label"], **columns}
            )

    return sample.mapInArrow(
        vectorize, f"key BINARY, label INT, n_words BIGINT, has {_SPARSE_VECTOR_SCHEMA}"
    )


def _build_counterfactuals(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate identity term swaps by feature delta (`change`) and number of possible substitutes
    (`choices`), with the occurrence count in `sentences`."""
    categories = [
        [term.encode().lower() for term in category] for category in identity_terms
    ]
    substitutes = {
        term: set(category) - {term} for category in categories for term in category
    }

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        swaps = (
            swap for text in texts for swap in _swap_identity_terms(text, substitutes)
        )
        while chunk := list(itertools.islice(swaps, _SWAPS_PER_BATCH)):
            sentences = [sentence for *pair, _ in chunk for sentence in pair]
            words = split_words(sentences, PUNCTUATION_TABLE)
            deltas = _Sparse.of_words(words, features).pair_differences().to_lists()
            yield pa.record_batch(
                {"change": deltas, "choices": [count for *_, count in chunk]}
            )

    deltas = sample.mapInArrow(
        compute_deltas, f"change {_SPARSE_VECTOR_SCHEMA}, choices BIGINT"
    ).filter("size(change) > 0")
    return deltas.groupBy("change", "choices").agg(F.count("*").alias("sentences"))


def _swap_identity_terms(
    text: bytes, substitutes: dict[bytes, set[bytes]]
) -> Iterator[tuple]:
    """Yield (sentence, counterfactual, number of substitutes) for each identity term swap."""
    if substitutes.keys().isdisjoint(text.translate(PUNCTUATION_TABLE).split()):
        return
    for words in _split_sentences(text):
        for term in substitutes.keys() & words:
            for substitute in substitutes[term]:
                swapped = (substitute if word == term else word for word in words)
                yield b" ".join(words), b" ".join(swapped), len(substitutes[term])


def _split_sentences(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of each sentence, in chunks of at most `_MAX_SENTENCE_WORDS`."""
    for sentence in _SENTENCE_END.split(text):
        words = sentence.translate(PUNCTUATION_TABLE).split()
        for start in range(0, len(words), _MAX_SENTENCE_WORDS):
            yield words[start : start + _MAX_SENTENCE_WORDS]


def _fit_model(
    features: np.ndarray, examples: pa.Table, swaps: pa.Table, fairness: float
) -> ToxicityModel:
    """Fit with non-negative feature weights, so adding benign words cannot mask toxicity.

    To address class imbalance, toxic documents are weighted by the square root of the
    negative-to-positive ratio. Combined with L2 regularization, this spreads weight across all
    predictive words rather than only those needed to fit the sample.
    """
    matrix = _Sparse.from_lists(examples["has"], len(features))
    deltas = _Sparse.from_lists(swaps["change"], len(features))
    penalties = (
        2 * fairness * swaps["sentences"].to_numpy() / swaps["choices"].to_numpy()
    )
    lengths = _length_terms(examples["n_words"].to_numpy())
    labels = examples["label"].to_numpy()
    imbalance_ratio = (len(labels) - labels.sum() + 1) / (labels.sum() + 1)
    sample_weights = np.where(labels == 1, np.sqrt(imbalance_ratio), 1)

    model = ToxicityModel(features, np.zeros(len(features)), np.array([-2.0, 0.0]))
    weights = model.weights
    length_weights = model.length_weights
    optimiser = Adam([weights, length_weights])
    for step in range(_TRAINING_STEPS):
        errors = sample_weights * (
            sigmoid(matrix.times(weights) + lengths @ length_weights) - labels
        )
        fairness_grad = deltas.transposed_times(penalties * deltas.times(weights))
        grad = (
            matrix.transposed_times(errors)
            + fairness_grad
            + _L1_PENALTY
            + _L2_PENALTY * weights
        )
        optimiser.step(
            [grad, errors @ lengths], _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        )
        np.maximum(weights, 0, out=weights)
        # Length alone must never increase the toxicity score.
        length_weights[1] = min(length_weights[1], 0)
    return model
