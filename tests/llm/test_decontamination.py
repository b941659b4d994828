"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import math
import random

import pytest

from fleetlens.llm import decontamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    tokenize_words,
    random_sentence,
    table,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items: list[tuple]):
    return with_conflicting_columns(table(spark, items, item_id="int64", text="string"))


def window_matches_passage(
    window: list[str], passage: list[str], containment: float
) -> bool:
    ngram_size = min(3, len(window))
    matches = [
        window[i : i + ngram_size] == passage[i : i + ngram_size]
        for i in range(len(window) - ngram_size + 1)
    ]
    return len(passage) == len(window) and sum(matches) >= math.ceil(
        containment * len(matches)
    )


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], containment: float
) -> list[tuple]:
    windows = [
        (item_id, words[start : start + 10])
        for item_id, text in items
        if (words := tokenize_words(text))
        for start in range(max(len(words) - 9, 1))
    ]
    results = []
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words)):
                if window_matches_passage(
                    window, words[start : start + len(window)], containment
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_item_ids - {None})),
            )
        )
    return results


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    items = list(
        enumerate(" ".join(rng.choices("abcde", k=size)) for size in (4, 9, 10, 11, 25))
    )
    items += [
        (20, "Word!"),
        (21, "one id"),
        (None, "stored twice"),
        (22, None),
        (23, "..."),
    ]
    items.append(items[3])
    rows = []
    for doc_id in range(60):
        words = rng.choices("abcde", k=rng.randrange(15))
        words += (
            rng.choice(items[:5])[1]
            .upper()
            .split()[rng.randrange(2) : rng.randrange(8, 26)]
        )
        rows.append(
            (doc_id, ", ".join(words + rng.choices("abcde", k=rng.randrange(3))))
        )
    return rows + EDGE_CASE_ROWS, items


def collect_contamination(spark, rows: list[tuple], items: list[tuple], **options):
    result = decontamination.find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), **options
    )
    return to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result.collect()
    )


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_prefix_filter_has_no_false_negatives(spark, containment):
    rows, items = make_contaminated_corpus()
    expected = to_multiset(brute_force_contamination(rows, items, containment))
    assert (
        collect_contamination(spark, rows, items, containment=containment) == expected
    )


def test_saturated_bit_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 6)
    rows, items = make_contaminated_corpus()
    assert collect_contamination(spark, rows, items) == to_multiset(
        brute_force_contamination(rows, items, 1.0)
    )


def test_detects_contamination_at_end_of_long_document(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"{random_sentence(random.Random(2), 300_000)} {item}")]
    assert collect_contamination(spark, rows, [(7, item)]) == to_multiset(
        [(1, 300_011, 11, (7,))]
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows, items = make_contaminated_corpus()
    clean_rows = [
        row
        for row, result in zip(rows, brute_force_contamination(rows, items, 1.0))
        if not result[2]
    ]
    decontaminated_df = decontamination.drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert to_multiset(decontaminated_df) == to_multiset(
        make_documents_df(spark, clean_rows)
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_contamination(spark, [(1, "two words")], []) == to_multiset(
        [(1, 2, 0, ())]
    )
    assert not collect_contamination(spark, [], [(1, "two words")])
