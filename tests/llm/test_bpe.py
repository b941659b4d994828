"""Tests for byte-pair encoding and decoding, using the `tokenizers` library as the reference."""

import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fleetlens.llm import bpe
from fleetlens.llm.queries import TOKENIZER_FILE, default_vocabulary
from fleetlens.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_sentence,
    table,
)

EDGE_CASE_TEXTS = [
    "It's THEY'RE we'll 'd ''s 1234 3.5% a_b",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| é<|endoftext|>́",
    "ΟΔΟΣ Σ İstanbul ǅ é ́x ﬁ ² ½  \u0085\u001c ​﻿ ſ µ ª",
    "aaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!!!!!! hahahahahahahahaha ......... 😂😂😂😂😂",
    " ".join(f"x{chr(code_point)}y {chr(code_point)}" for code_point in range(0x250)),
    "z" * 100_001,
]


def random_unicode(rng: random.Random) -> str:
    upper_bounds = (0x80, 0x80, 0x400, 0x3000, 0x20000)
    code_points = (rng.randrange(rng.choice(upper_bounds)) for _ in range(200))
    return "".join(
        chr(code_point)
        for code_point in code_points
        if not 0xD800 <= code_point < 0xE000
    )


def test_encode_and_decode_match_reference_tokenizer(spark, sample_data):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentence(rng, 100_000),
        *(random_unicode(rng) for _ in range(200)),
    ]
    sample_df = spark.read.parquet(f"{sample_data}/documents.parquet").select(
        "doc_id", "text"
    )
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *sample_df.collect()]
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), decoded))

    docs_df = make_documents_df(spark, rows)
    vocabulary = default_vocabulary()
    assert to_multiset(
        bpe.encode(docs_df, vocabulary, with_decoded=True)
    ) == to_multiset(expected)
    assert to_multiset(
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    ) == to_multiset(expected)


def test_encode_and_decode_handle_empty_and_null_input(spark):
    vocabulary = default_vocabulary()
    assert bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []
    assert bpe.encode(
        make_documents_df(spark, [(1, None)]), vocabulary, True
    ).first() == (1, 0, b"", "")
    assert (
        bpe.decode(table(spark, [(None,)], ids="binary"), vocabulary).first().decoded
        == ""
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        )
