"""Tests for the byte-level quality classifier. Low-quality examples are deliberately corrupted."""

import random

import numpy as np
import pytest

from fleetlens.llm import quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    table,
    with_conflicting_columns,
)


def example(rng: random.Random, is_high_quality: bool) -> str:
    words = random_words(rng, rng.randrange(40, 200))
    corrupted_texts = [
        " ## ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 30)),
    ]
    return " ".join(words) if is_high_quality else rng.choice(corrupted_texts)


def make_labels_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, doc_id="int64", quality="int32"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, example(rng, doc_id % 3 > 0)) for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)] + [
        (900, 1),
        (901, None),
    ]
    return quality.fit_quality(
        make_documents_df(spark, rows), make_labels_df(spark, labels), steps=300
    )


def test_classifies_unseen_texts_accurately(model):
    rng = random.Random(2)
    labels = np.arange(200) % 2 > 0
    scores = model.probabilities(
        [example(rng, is_high_quality).encode() for is_high_quality in labels]
    )
    assert np.mean((scores >= 0.7) == labels) >= 0.97


def test_scoring_does_not_truncate_long_texts(model):
    clean_text = " ".join(random_words(random.Random(3), 20_000))
    scores = model.probabilities(
        [clean_text.encode(), (clean_text + " ## x" * 400_000).encode()]
    )
    assert scores[0] > 0.7 > 0.3 > scores[1]


def test_score_is_independent_of_other_rows_in_batch(spark, model):
    scored_rows = (
        make_documents_df(spark, EDGE_CASE_ROWS).select("text", model.score()).collect()
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for text, score in scored_rows:
        assert score == pytest.approx(
            model.probabilities([(text or "").encode()])[0], abs=1e-5
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    shapes = [(256, 4), (16, 32), (34, 24), (24,), (1,)]
    model = quality.QualityModel(*(rng.normal(0, 0.3, shape) for shape in shapes))
    text = bytes(rng.integers(97, 123, 100).tolist())
    chunk = np.frombuffer(text.ljust(131, b"\xff"), np.uint8)[None, None]
    for weights, gradient in zip(model, model.gradients(chunk, np.ones(1))):
        step = 1e-3 * np.sign(gradient) / weights.size**0.5
        losses = []
        for delta in (step, -2 * step):
            weights += delta
            losses.append(-np.log(model.probabilities([text])[0]))
        weights += step
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.sum(gradient * step), rel=0.05
        )


def test_scores_default_to_half_without_training_labels(spark):
    model = quality.fit_quality(make_documents_df(spark, []), make_labels_df(spark, []))
    assert list(model.probabilities([b"", b"text"])) == [0.5, 0.5]
    assert make_documents_df(spark, []).select(model.score()).collect() == []
