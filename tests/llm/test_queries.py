"""Tests for the named corpus queries on the sample dataset."""

import html
import re

import duckdb
import pytest

from fleetlens.llm import queries
from fleetlens.llm.__main__ import main
from tests.llm.corpora import to_multiset


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
    ],
    ids=["contamination", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_data}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        result = query(spark, sample_data)
        assert result.columns == expected.columns
        assert to_multiset(result) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_accuracy_on_held_out_documents(spark, sample_data, query, label):
    labels_df = queries.read_corpus_table(spark, sample_data, "labels")
    predictions = (
        query(spark, sample_data).where("held_out").join(labels_df, "doc_id").toPandas()
    )
    is_correct = predictions.predicted == predictions[label]
    assert (
        is_correct.mean() >= 0.95
        and is_correct.groupby(predictions[label]).mean().min() >= 0.6
    )


def test_extracts_full_article_from_each_page(spark, sample_data):
    expected = []
    for page in queries.read_corpus_table(spark, sample_data, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(queries.page_main_text(spark, sample_data)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (
            queries.license_scan,
            "n_words n_base first_word last_word base_labels labels score",
        ),
        (queries.repeated_passages, "n_bytes n_removed n_spans kept_sha256"),
        (queries.document_shards, "size text_crc32 law shard slot grown_shard"),
        (queries.near_duplicate_documents, "n_shingles component_id kept"),
        (queries.token_round_trip, "n_tokens ids_sha256 decoded_sha256"),
    ],
)
def test_returns_one_row_per_document(spark, sample_data, query, columns):
    result = query(spark, sample_data)
    assert result.columns == ["doc_id", *columns.split()]
    docs_df = queries.read_corpus_table(spark, sample_data, "documents")
    assert to_multiset(row[:1] for row in result.collect()) == to_multiset(
        docs_df.select("doc_id")
    )


def test_license_scan_runs_no_python_on_executors(
    spark, sample_data, capsys, monkeypatch
):
    monkeypatch.setattr("fleetlens.llm.licenses.materialize", lambda df: df)
    queries.license_scan(spark, sample_data).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plan)


def test_cli_saves_query_result(spark, sample_data, tmp_path):
    main(
        ["embedding_duplicates", "--data", sample_data, "--save", f"{tmp_path}/groups"]
    )
    expected_ids_df = queries.read_corpus_table(
        spark, sample_data, "embeddings"
    ).select("vec_id")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/groups").select("vec_id")
    ) == to_multiset(expected_ids_df)
