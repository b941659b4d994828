"""Tests for the corpus pipeline on a synthetic corpus with one data quality issue per stage."""

import random
import string

import corpus_pipeline
from fleetlens.llm import bpe
from fleetlens.llm.queries import default_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_sentence,
    table,
)
from tests.stopping import simulate_executor_loss


def corpus(spark, directory, rows, labels, benchmark_items) -> str:
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": table(spark, labels, doc_id="int64", toxic="int32"),
        "benchmark": table(spark, benchmark_items, item_id="int64", text="string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_each_stage_removes_only_targeted_content_despite_executor_loss(
    spark, tmp_path, monkeypatch
):
    simulate_executor_loss(spark, monkeypatch)
    rng = random.Random(1)
    clean_rows = [(doc_id, random_sentence(rng, 120)) for doc_id in range(60)]
    toxic_rows = [
        (doc_id, f"{random_sentence(rng, 120)} nitwit numbskull")
        for doc_id in range(100, 130)
    ]
    duplicate_rows = [(200, clean_rows[0][1]), (201, f"{clean_rows[1][1]} and more")]
    passage = f"[{random_sentence(rng, 80)}]"
    benchmark_text = random_sentence(rng, 15)
    unique_rows = [
        (300, random_sentence(rng, 100) + "A"),
        (301, random_sentence(rng, 100) + "B"),
    ]
    repeated_passage_rows = [
        (doc_id, text + passage) for doc_id, text in unique_rows
    ] + [(302, passage)]
    contaminated_rows = [(400, f"{random_sentence(rng, 50)} {benchmark_text.title()}")]
    labels = [(doc_id, 0) for doc_id in range(50)] + [
        (doc_id, 1) for doc_id in range(100, 125)
    ]
    rows = (
        clean_rows
        + toxic_rows
        + duplicate_rows
        + repeated_passage_rows
        + contaminated_rows
        + EDGE_CASE_ROWS
    )

    result = corpus_pipeline.run(
        spark, corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    )
    expected_docs_df = make_documents_df(
        spark, [*clean_rows, *unique_rows, *dict.fromkeys(EDGE_CASE_ROWS)]
    )
    assert to_multiset(result.drop("decoded_sha256")) == to_multiset(
        bpe.encode(expected_docs_df, default_vocabulary())
    )


def test_repeated_passage_removal_uses_word_count_not_byte_length(spark):
    rng = random.Random(2)
    many_short_words, few_long_words = (
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=word_length))
            for _ in range(word_count)
        )
        for word_count, word_length in ((51, 3), (40, 11))
    )
    unchanged_rows = [(3, f"E{few_long_words}F"), (4, f"G{few_long_words}H")]
    docs_df = make_documents_df(
        spark,
        [(1, f"A{many_short_words}B"), (2, f"C{many_short_words}D"), *unchanged_rows],
    )
    result = corpus_pipeline.remove_repeated_passages(spark, docs_df, "")
    assert to_multiset(result) == to_multiset(
        make_documents_df(spark, [(1, "AB"), (2, "CD"), *unchanged_rows])
    )


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    data_dir = corpus(spark, tmp_path, [], [], [])
    docs_df = make_documents_df(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs_df, data_dir)
        assert result.collect() == []
        assert result.dtypes == docs_df.dtypes or name == "bpe_encoding"
