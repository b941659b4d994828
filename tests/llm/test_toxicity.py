"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

import random

import numpy as np
import pytest

from fleetlens.llm.toxicity import drop_toxic, fit_toxicity
from fleetlens.llm.training import sample_labelled_docs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_sentence,
    table,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "dunderhead", "numbskull"]


def make_labels_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, doc_id="int64", toxic="int32"))


@pytest.fixture(scope="module")
def biased(spark):
    """Training data where one identity group appears only in toxic texts, the rest only in neutral ones."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        if doc_id % 4:
            phrase = (
                f"a {rng.choice(['christian', 'hindu', 'buddhist', 'sikh'])} neighbour"
            )
        else:
            phrase = f"atheist {rng.choice(INSULTS)}"
        rows.append(
            (
                doc_id,
                f"{random_sentence(rng, 30)}. {phrase}. {random_sentence(rng, 30)}",
            )
        )
    return make_documents_df(spark, rows), make_labels_df(
        spark, [(i, int(i % 4 == 0)) for i, _ in rows]
    )


def test_fairness_penalty_reduces_identity_bias_and_still_detects_abuse(biased):
    texts = [
        b"an atheist neighbour",
        b"a sikh neighbour",
        b"what a nitwit",
        b"you NUMBSKULLS!",
    ]
    baseline_probs = fit_toxicity(*biased, fairness=0).probabilities(texts)
    debiased_probs = fit_toxicity(*biased).probabilities(texts)
    assert baseline_probs[0] > 0.5 > baseline_probs[1]
    assert debiased_probs[0] < 0.1 and debiased_probs[0] == pytest.approx(
        debiased_probs[1], abs=0.02
    )
    assert debiased_probs[2] > 0.5 and debiased_probs[3] > 10 * debiased_probs[0]


@pytest.mark.xfail(
    strict=True, reason="words seen in only two or three examples get little weight"
)
def test_learns_toxic_vocabulary_from_few_examples(spark):
    rng = random.Random(2)
    toxic_words = ["".join(rng.choices("dfgjpqx", k=6)) for _ in range(40)]

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            [random_sentence(rng, 150), *rng.sample(toxic_words, 3 * is_toxic)]
        )

    labels = [(doc_id, int(doc_id % 15 == 0)) for doc_id in range(450)]
    docs_df = make_documents_df(
        spark, [(doc_id, make_text(is_toxic)) for doc_id, is_toxic in labels]
    )
    model = fit_toxicity(docs_df, make_labels_df(spark, labels))
    positive_rates = {
        is_toxic: np.mean(
            model.probabilities([make_text(is_toxic).encode() for _ in range(300)])
            >= 0.5
        )
        for is_toxic in (True, False)
    }
    assert positive_rates[True] >= 0.85 and positive_rates[False] <= 0.01


def test_drop_toxic_keeps_edge_case_rows_and_detects_abuse_at_any_position(
    spark, biased
):
    toxic_text = " ".join(INSULTS)
    clean_rows = [*EDGE_CASE_ROWS, (1, "calm " * 500_000)]
    rows = [*clean_rows, (2, "calm " * 1_000 + toxic_text), (None, toxic_text)]
    filtered_df = drop_toxic(make_documents_df(spark, rows), fit_toxicity(*biased))
    assert to_multiset(filtered_df) == to_multiset(make_documents_df(spark, clean_rows))


def test_model_trained_without_labels_flags_nothing(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert np.all(model.probabilities([b"", b"nitwit"]) < 0.5)
    assert drop_toxic(make_documents_df(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = make_labels_df(
        spark, [(900, 0), (901, None), (902, 7), (905, 0), (905, 1), (None, 1)]
    )
    sample_df = sample_labelled_docs(docs_df, labels_df, "toxic", 10).select(
        "text", "label"
    )
    assert to_multiset(sample_df) == to_multiset(
        [(b"", 0), (b"a row that is stored twice", 1)]
    )
    assert (
        sample_labelled_docs(
            docs_df, make_labels_df(spark, [(906, 1)]), "toxic", 1
        ).count()
        == 1
    )
