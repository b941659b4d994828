"""Tests for the license scan against a brute-force comparison of blocks and templates."""

import random

import pytest

from fleetlens.llm import licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    tokenize_words,
    random_words,
    random_sentence,
)


def tokens(words: list[str]) -> set:
    return set(zip(words, words[1:]))


def make_corrupted_notices(count: int) -> list[tuple]:
    """Generate documents containing license notices with some words randomly replaced."""
    rng, rows = random.Random(1), []
    for doc_id in range(count):
        words = []
        for _, notice in rng.sample(licenses.TEMPLATES, 3):
            words += random_words(rng, rng.randrange(50))
            words += [
                word if rng.random() > 0.08 else "blot" for word in notice.split()
            ]
        rows.append((doc_id, rng.choice([" ", "\n", ", "]).join(words)))
    return rows


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_block_filters_have_no_false_negatives(spark, containment):
    rows = make_corrupted_notices(80)
    stride = licenses.block_stride(licenses.TEMPLATES)
    expected = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        for start in range(0, len(words), stride):
            block_bigrams = tokens(words[start : start + 2 * stride + 1])
            for template_id, (label, notice) in enumerate(licenses.TEMPLATES):
                template_bigrams = tokens(tokenize_words(notice))
                if (
                    score := len(block_bigrams & template_bigrams)
                    / len(template_bigrams)
                ) >= containment:
                    expected.append((doc_id, start, template_id, label, score))
    matches_df = licenses.find_matching_blocks(
        make_documents_df(spark, rows), containment=containment
    )
    assert to_multiset(matches_df) == to_multiset(expected)


def test_phrases_are_counted_and_templates_add_labels(spark):
    filler = random_sentence(random.Random(2), 200_000)
    rows = [
        (1, "CC BY-NC. Under the MIT\nLicense; cc by nc"),
        (
            2,
            "Permission is hereby granted, free of charge, to any user obtaining a copy",
        ),
        (3, "under the mit licenses, or under the mİt license"),
        (4, f"{filler} Apache License, Version 2.0. All rights reserved."),
    ]
    expected_unmatched = [
        (doc_id, len(tokenize_words(text)), 0, None, None, "", "", 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        licenses.scan_licenses(
            make_documents_df(spark, rows + rows[:1] + EDGE_CASE_ROWS)
        )
    ) == to_multiset(
        [
            *[(1, 10, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)] * 2,
            (2, 13, 0, None, None, "", "mit", 10 / 12),
            (3, 9, 0, None, None, "", "", 0.0),
            (
                4,
                200_008,
                1,
                200_000,
                200_000,
                "apache-2",
                "all-rights-reserved,apache-2",
                1.0,
            ),
            *expected_unmatched,
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        licenses.scan_licenses(make_documents_df(spark, []), templates=[("mit", "MIT")])
