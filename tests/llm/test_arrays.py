"""Tests for the rebatching, word tokenization and hashing helpers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import arrays
from tests.llm.corpora import tokenize_words

relaxed_settings = settings(deadline=None, database=None)


@relaxed_settings
@given(st.lists(st.text(max_size=60), max_size=5))
def test_split_words_matches_regex_tokenizer(texts):
    words = arrays.split_words(
        [text.encode() for text in texts], arrays.PUNCTUATION_TABLE
    )
    assert list(words.counts) == [len(tokenize_words(text)) for text in texts]
    assert [word.decode() for word in words.data.split()] == tokenize_words(
        " ".join(texts)
    )


@relaxed_settings
@given(st.lists(st.text("ab\0", min_size=1, max_size=30), min_size=1))
def test_only_equal_words_have_equal_hashes(words):
    hashes = arrays.split_words(
        [" ".join(words).encode()], arrays.WHITESPACE_TABLE
    ).hashes()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@relaxed_settings
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_no_group_spans_two_batches(keys, batch_size):
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_group(batches, "key")
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
