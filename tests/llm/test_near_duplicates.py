"""Tests for MinHash near-duplicate detection against a brute-force all-pairs reference."""

import itertools
import random

import numpy as np
import pytest

from fleetlens.llm import chosen_path
from fleetlens.llm.confirmation import CandidateVerifier
from fleetlens.llm.near_duplicates import NearDuplicateDetector
from fleetlens.llm.shingle_sets import ShingleSets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_words,
    random_sentence,
    min_id_per_component,
    table,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(
    rows: list[tuple], width: int, threshold_percent: int = 80
):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]
    component_ids = min_id_per_component(ids, edges)
    return to_multiset(
        (doc_id, len(s), component_id, doc_id == component_id)
        for doc_id, s, component_id in zip(ids, shingle_sets, component_ids)
    )


def apply_random_edits(
    rng: random.Random, words: list[str], edit_count: int
) -> list[str]:
    words = list(words)
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def make_near_duplicate_texts(
    rng: random.Random, cluster_count: int, cluster_size: int, max_edits: int
) -> list[str]:
    """Generate near-duplicate clusters by randomly editing copies of earlier texts."""
    texts = []
    for _ in range(cluster_count):
        cluster = [random_words(rng, rng.randrange(60, 140))]
        while len(cluster) < cluster_size:
            source = rng.choice([cluster[0], rng.choice(cluster)])
            cluster.append(apply_random_edits(rng, source, rng.randint(0, max_edits)))
        texts += map(" ".join, cluster)
    return texts


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_minhash_agreement_estimates_jaccard_similarity(size):
    texts = [
        " ".join(
            f"w{pair}x{n}" for n in range(offset, size * 9 // 10 + offset)
        ).encode()
        for pair in range(50)
        for offset in (0, size // 10)
    ]
    signatures = ShingleSets.of(texts, 1).minwise_tokens()
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (
        np.mean(agreement) == pytest.approx(0.8, abs=0.015)
        and np.std(agreement) < 0.032
    )


def test_higher_recall_requires_more_trees():
    assert (
        1
        < chosen_path.required_tree_count(0.8, 0.9)
        < chosen_path.required_tree_count(0.8, 0.999)
        < 16
    )


@pytest.mark.parametrize("width, percent", [(4, 80), (5, 60)])
def test_components_match_brute_force(spark, width, percent):
    rows = [
        *enumerate(make_near_duplicate_texts(random.Random(1), 60, 5, 4)),
        *EDGE_CASE_ROWS,
        (None, "WORD"),
    ]
    components_df = NearDuplicateDetector(width, percent).groups(
        make_documents_df(spark, rows)
    )
    assert to_multiset(components_df) == brute_force_near_duplicates(
        rows, width, percent
    )


def test_splitting_large_and_shared_passage_clusters_preserves_components(spark):
    rng = random.Random(2)
    passage = random_sentence(rng, 70)
    shared_passage_texts = [
        f"{passage} {text}" for text in make_near_duplicate_texts(rng, 100, 2, 5)
    ]
    rows = list(
        enumerate(
            make_near_duplicate_texts(rng, 1, 250, 3)
            + shared_passage_texts
            + [passage] * 100
        )
    )
    components_df = NearDuplicateDetector(4, node_size=60, slice_size=40).groups(
        make_documents_df(spark, rows)
    )
    assert to_multiset(components_df) == brute_force_near_duplicates(rows, 4)


def test_prunes_candidates_that_only_share_a_passage(spark):
    passage = " ".join(f"common{n}" for n in range(100))
    unique_word_counts = [2, 23, 24, *[30] * 50]
    rows = [
        (
            member,
            0,
            3,
            " ".join([passage, *(f"own{member}x{n}" for n in range(count))]).encode(),
        )
        for member, count in enumerate(unique_word_counts)
    ]
    members_df = table(
        spark, rows, member="int64", cluster="int64", slices="int64", text="binary"
    )
    assert to_multiset(
        CandidateVerifier(1, 80, 20).hopeful(members_df).select("member")
    ) == to_multiset([(0,), (1,)])


def test_chain_forms_one_component_across_slices(spark):
    """Each text matches only its immediate neighbours, so every edge is required."""
    words = [f"link{n}" for n in range(1000)]
    rows = [(n, 0, " ".join(words[8 * n : 8 * n + 100]).encode()) for n in range(100)]
    members_df = table(spark, rows, member="int64", cluster="int64", text="binary")
    edges = CandidateVerifier(1, 80, slice_size=5).edges(members_df).collect()
    assert min_id_per_component(list(range(100)), edges) == [0] * 100


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    prefix = random_sentence(rng, 100_000)
    texts = ["a b c d", "a b c d e", "k l m n o p q", "k l m n o p q r s"]
    long_suffix = " ".join(map(str, range(9000)))
    rows = list(enumerate([*texts, prefix, f"{prefix} end", f"{prefix} {long_suffix}"]))
    components_df = NearDuplicateDetector(1).groups(make_documents_df(spark, rows))
    assert [row.component_id for row in components_df.sort("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_drop_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_sentence(random.Random(4), 100)
    rows = [(5, text), (2, f"{text} more"), (None, text), *EDGE_CASE_ROWS]
    expected = [rows[1], *dict.fromkeys(EDGE_CASE_ROWS)]
    assert to_multiset(
        NearDuplicateDetector().drop(make_documents_df(spark, rows))
    ) == to_multiset(make_documents_df(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().groups(make_documents_df(spark, [])).collect() == []
