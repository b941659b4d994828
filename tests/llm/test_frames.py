"""Tests for joining documents to a key table, above and below the broadcast threshold."""

import pytest

from fleetlens.llm import frames
from fleetlens.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df


@pytest.mark.parametrize(
    "limit", [1, 20, 1_000], ids=["full filter", "filter", "broadcast"]
)
def test_join_result_is_independent_of_broadcast_threshold(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(600)] + EDGE_CASE_ROWS
    selected_rows = set(rows[::3])
    keys_df = materialize(
        make_documents_df(spark, selected_rows).select(frames.row_key().alias("wanted"))
    )

    def run_join(how: str):
        joined_df = frames.join_by_key(
            make_documents_df(spark, rows), frames.row_key(), keys_df, how
        )
        return to_multiset(joined_df.drop("wanted"))

    expected_matches = to_multiset(
        make_documents_df(spark, [row for row in rows if row in selected_rows])
    )
    assert run_join("inner") == run_join("left_semi") == expected_matches
    assert (
        run_join("left_anti")
        == to_multiset(make_documents_df(spark, rows)) - expected_matches
    )
