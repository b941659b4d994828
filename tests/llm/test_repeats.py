"""Tests for suffix-array deduplication, checked against a brute-force sliding-window count."""

import itertools
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import repeats, suffix_runs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_sentence,
    table,
)


def brute_force_repeats(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[offset : offset + length] for offset in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(itertools.chain(*windows))
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        repeat_mask = bytearray(len(text))
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[offset : offset + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        results.append(
            (
                doc_id,
                sum(is_repeat for is_repeat, _ in itertools.groupby(repeat_mask)),
                retained_bytes,
            )
        )
    return Counter(results)


def cut(spark, rows: list[tuple], **options) -> Counter:
    result_df = repeats.find_repeats(make_documents_df(spark, rows), **options)
    return to_multiset(result_df.selectExpr("doc_id", "size(spans)", "kept"))


def make_repetitive_corpus(length: int, num_docs: int) -> list[tuple]:
    """Build documents from shared excerpts, random text and periodic text, sized around `length`."""
    rng = random.Random(length)
    source = "".join(rng.choices("abé", k=12 * length))

    def make_segment() -> str:
        size = rng.choice(
            [length // 2, 3 * length // 4, length - 1, length, 2 * length]
        )
        offset = rng.randrange(len(source))
        noise = "".join(rng.choices("abc", k=size))
        return rng.choice(
            [
                source[offset : offset + size],
                noise,
                noise,
                (noise[: offset % 9] * size)[:size],
            ]
        )

    return [
        (i, "".join(make_segment() for _ in range(rng.randrange(7))))
        for i in range(num_docs)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=7).map(str.encode)).map(sorted), max_size=6
    )
)
def test_loser_tree_yields_sorted_suffixes_with_common_prefix_lengths(runs):
    packed = [
        suffix_runs.pack_run((suffix, suffix[::-1]) for suffix in run) for run in runs
    ]
    merged = sorted(itertools.chain(*runs))
    assert list(
        suffix_runs.merge_runs([suffix_runs.unpack_run(run) for run in packed])
    ) == [
        (len(os.path.commonprefix([previous, suffix])), suffix, suffix[::-1])
        for previous, suffix in zip([b"", *merged], merged)
    ]


def test_loser_tree_skips_known_prefixes_when_comparing(monkeypatch):
    suffixes = [b"x" * 300 + b"%04d" % i for i in range(800)]
    packed = [
        suffix_runs.pack_run((suffix, b"") for suffix in suffixes[i::8])
        for i in range(8)
    ]
    original_common_prefix = suffix_runs.common_prefix
    match_lengths = []

    def common_prefix_spy(a: bytes, b: bytes, known_length: int) -> int:
        match_lengths.append(original_common_prefix(a, b, known_length) - known_length)
        return known_length + match_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert (
        len(list(suffix_runs.merge_runs(list(map(suffix_runs.unpack_run, packed)))))
        == 800
    )
    assert sum(match_lengths) <= 7 * 300 + 4 * 800


@pytest.mark.parametrize("length", [8, 37, 400])
def test_removes_exactly_the_repeated_bytes(spark, length):
    rows = make_repetitive_corpus(length, 300) + EDGE_CASE_ROWS
    assert cut(spark, rows, length=length) == brute_force_repeats(rows, length)


def test_reanchors_high_frequency_passages(spark):
    rng = random.Random(3)
    passages = [random_sentence(rng, 90), "".join(rng.choices("abc", k=399))]
    rows = [
        (
            i,
            f"{random_sentence(rng, 60)}{rng.choice(passages)}{random_sentence(rng, 60)}",
        )
        for i in range(60)
    ]
    rows += rows[:20]
    assert cut(spark, rows, crowd=3) == brute_force_repeats(rows, 400)


def test_finds_complete_repeats_in_long_and_periodic_texts(spark):
    unique_text = random_sentence(random.Random(4), 300_000)
    passage = "".join(random.Random(5).choices("XYZ", k=400))
    rows = [
        (1, "a" * 3_000_000),
        (2, f"<{'ha ' * 500_000}>"),
        (3, unique_text + passage),
        (4, passage),
    ]
    expected = [(1, 1, b""), (2, 1, b"<>"), (3, 1, unique_text.encode()), (4, 1, b"")]
    assert cut(spark, rows) == Counter(expected)


def test_strip_repeats_respects_character_boundaries_and_preserves_columns(spark):
    passage = "a passage that stands twice"
    rows = [
        (1, f"x{passage}é.", 0),
        (2, f"y{passage}è!", 0),
        (3, passage, 0),
        (4, None, 7),
    ]
    docs_df = table(spark, rows, doc_id="int64", text="string", cut="int64")
    assert to_multiset(
        repeats.strip_repeats(docs_df, 20, length_column="cut")
    ) == to_multiset([(1, "x.", 2), (2, "y!", 2), (4, None, 7)])


def test_min_words_applies_to_spaced_and_unspaced_scripts(spark):
    rng = random.Random(6)
    below_min, at_min = (
        " ".join(f"{rng.random():.6f}" for _ in range(num_words))
        for num_words in (9, 10)
    )
    cjk_text = "".join(chr(0x4E00 + rng.randrange(5_000)) for _ in range(40))
    unchanged_rows = [
        (1, f"a{below_min}b"),
        (2, f"c{below_min}d"),
        (3, " " * 100),
        *EDGE_CASE_ROWS,
    ]
    rows = [
        (4, f"e{at_min}f"),
        (5, f"g{at_min}h"),
        (6, f"i{cjk_text}j"),
        (7, f"k{cjk_text}l"),
    ]
    result_df = repeats.strip_repeats(
        make_documents_df(spark, unchanged_rows + rows), 20, min_words=10
    )
    stripped_rows = [(4, "ef"), (5, "gh"), (6, "ij"), (7, "kl")]
    assert to_multiset(result_df) == to_multiset(
        make_documents_df(spark, unchanged_rows + stripped_rows)
    )


def test_removes_repeats_meeting_min_words_regardless_of_byte_length(spark):
    rng, rows, expected = random.Random(7), [], []
    for num_words, max_word_length in itertools.product((49, 50, 51, 70), (1, 2, 3, 5)):
        word_lengths = rng.choices(range(1, max_word_length + 1), k=num_words)
        passage = " ".join(
            "".join(rng.choices("0123456789", k=size)) for size in word_lengths
        )
        # Test the passage on its own, concatenated with long words, and embedded in prose.
        prose_context = random_sentence(rng, 80) + "(", ")" + random_sentence(rng, 80)
        for prefix, suffix in [("", ""), ("x" * 30, "y" * 30), prose_context]:
            rows.append((len(rows), prefix + passage + suffix))
            expected.append(
                rows[-1] if num_words < 50 else (rows[-1][0], prefix + suffix)
            )
    result_df = repeats.strip_repeats(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), 200, min_words=50
    )
    assert to_multiset(result_df) == to_multiset(
        make_documents_df(spark, [row for row in expected if row[1]] + EDGE_CASE_ROWS)
    )


def test_removes_only_the_repeat_from_long_text_of_single_letter_words(spark):
    rng = random.Random(8)
    unique_text = " ".join(rng.choices("abcd", k=300_000))
    passage = " ".join(rng.choices("XYZ", k=50))
    docs_df = make_documents_df(
        spark, [(1, unique_text + passage), (2, f"<{passage}>")]
    )
    result_df = repeats.strip_repeats(docs_df, 200, min_words=50)
    assert to_multiset(result_df) == to_multiset(
        make_documents_df(spark, [(1, unique_text), (2, "<>")])
    )


def test_empty_table_has_no_repeats(spark):
    assert not cut(spark, [])
