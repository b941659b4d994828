"""Tests for embedding near-duplicate detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm.embeddings import find_near_duplicate_vectors
from tests.llm.corpora import (
    to_multiset,
    min_id_per_component,
    table,
    with_conflicting_columns,
)


def collect_near_duplicates(spark, rows, **options):
    vectors_df = with_conflicting_columns(
        table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()))
    )
    return to_multiset(find_near_duplicate_vectors(vectors_df, **options))


@pytest.mark.parametrize(
    "dims, tile_rows", [(64, 8_192), (64, 40), (21, 100), (3, 50), (300, 200)]
)
def test_near_duplicates_match_brute_force(spark, dims, tile_rows):
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(150, dims))
    # Many pairs are near the threshold. One cluster has a third of the rows; some are duplicates.
    vectors = centroids[np.r_[rng.integers(150, size=600), np.zeros(300, int)]]
    vectors = vectors + rng.normal(scale=0.23, size=vectors.shape)
    vectors = np.vstack(
        [vectors, vectors[:40], vectors[:1] * np.arange(1, 200)[:, None]]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = min_id_per_component(
        list(range(len(vectors))), zip(*np.nonzero(np.triu(adjacency, 1)))
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]
    assert collect_near_duplicates(
        spark, enumerate(vectors), tile_rows=tile_rows
    ) == to_multiset(expected)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows += [(23, [-1.0, 0.0])] * 2
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 0, 22, True),
    ]
    expected += [(23, 1, 23, True)] * 2 + [
        (i, 0, i, True) for i in range(len(invalid_vectors))
    ]
    assert collect_near_duplicates(
        spark, [*enumerate(invalid_vectors), *rows]
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert not collect_near_duplicates(spark, [])
