"""Tests for main-text extraction. All pages and hosts are synthetic."""

import random

import numpy as np
import pytest

from fleetlens.llm.extraction import MainTextExtractor, build_suffix_array
from fleetlens.llm.markup import CHROME, extract_blocks
from tests.llm.corpora import (
    to_multiset,
    random_sentence,
    table,
    with_conflicting_columns,
)

BANNER = "We are the best site in town and we have been so for many years"


def extract(spark, rows: list[tuple], **options):
    pages_df = with_conflicting_columns(
        table(spark, rows, page_id="int64", url="string", html="string")
    )
    return to_multiset(
        MainTextExtractor(**options).extract(pages_df).select("page_id", "text")
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>one\n  <b>t</b>wo &amp; &#233;<p>three<br>four",
            ["one two & é", "three", "four"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>c --><style>p{}</style>x",
            ["x"],
        ),
        (
            "<nav>n</nav><header>h</header><p>x</p><aside>a</aside><form>f</form><footer>",
            ["x"],
        ),
        (
            "<div class='top ad-slot'>a</div><p>x<div id=comments><article>c</article></div>",
            ["x"],
        ),
        (
            "<div>elsewhere</div><article><header><h1>T</h1>by me</header>x</article>",
            ["T", "x"],
        ),
        ("<form><main><p>x</p><aside>a</aside></main></form>", ["x"]),
        (
            "<ul><li><a href=/>Home</a><li><a href=/b>Shop</a></ul><p>see <a>this</a>",
            ["see this"],
        ),
        ("<p class=notice>n<p>x<span hidden>h</span><button>b</button> y", ["x y"]),
        ('<div class="has-sidebar"><p title="a > b">1 < 2</i></div></div>', ["1 < 2"]),
        ("<p>cut off <a href='", ["cut off"]),
    ],
)
def test_parses_html_into_content_blocks(page, expected):
    assert [
        block.text for block in extract_blocks(page) if block.zone != CHROME
    ] == expected


@pytest.mark.parametrize("depth", [1, 5, 8])
def test_suffix_array_is_sorted(depth):
    tokens = np.random.default_rng(0).integers(3, size=500)
    suffix_array, ranks = build_suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffix_array]
    assert prefixes == sorted(prefixes)
    assert (
        len(set(ranks))
        == len(set(prefixes))
        == len(set(zip(ranks[suffix_array], prefixes)))
    )


@pytest.mark.parametrize("part_bytes", [1_000, 1_000_000])
def test_removes_unmarked_host_boilerplate_regardless_of_partitioning(
    spark, part_bytes
):
    rng, rows, expected = random.Random(1), [], []
    text_at_threshold = random_sentence(rng, 12)
    text_below_threshold = random_sentence(rng, 12)
    for page_id in range(200):
        content = [
            random_sentence(rng, 30),
            *[text_below_threshold] * (page_id < 79),
            random_sentence(rng, 3),
        ]
        blocks = [BANNER, *content, *[text_at_threshold] * (page_id >= 120)]
        rows.append(
            (page_id, f"https://big.example/{page_id}", "<div>".join(["", *blocks]))
        )
        expected.append((page_id, "\n".join(content)))
    rows.append((999, "https://other.example/", f"<div>{BANNER}<div>alone"))
    expected.append((999, f"{BANNER}\nalone"))
    assert extract(spark, rows, part_bytes=part_bytes) == to_multiset(expected)


def test_removes_article_text_only_if_shared_by_nearly_all_articles(spark):
    rng, rows, expected = random.Random(2), [], []
    quotation = random_sentence(rng, 40)
    for page_id in range(10):
        content = [random_sentence(rng, 20), *[quotation] * (page_id < 7)]
        rows.append(
            (
                page_id,
                "http://NEWS.example:80/",
                "<p>".join(["<article>", *content, BANNER]),
            )
        )
        expected.append((page_id, "\n".join(content)))
    assert extract(spark, rows) == to_multiset(expected)


def test_removes_unmarked_teasers_and_comments_around_article(spark):
    rng, rows, expected = random.Random(5), [], []
    layouts = [
        "<div class=q><p>{}</div><div class=z><h1>{}</h1><p>{}<p>{}<ul><li>{}</ul></div>",
        "<p>{}<h1>{}</h1><p class=l>{}<div class=s1><p>{}</div><div class=s2><p>{}</div>",
        "<main><div><p>{}</div><h1>{}</h1><article><p>{}<section><p>{}</section><p>{}</article>",
    ]
    for page_id, layout in enumerate(layouts):
        teaser, *article = (
            random_sentence(rng, word_count) for word_count in (15, 5, 10, 80, 6)
        )
        comments = "".join(
            f"<div class=k><p>{random_sentence(rng, 50)}</div>" for _ in range(5)
        )
        page = f"{layout.format(teaser, *article)}<div class=w>{comments}</div>"
        rows.append((page_id, f"https://site{page_id}.example/", page))
        expected.append((page_id, "\n".join(article)))
    assert extract(spark, rows) == to_multiset(expected)


def test_returns_one_row_per_edge_case_page(spark):
    long_text = random_sentence(random.Random(3), 300_000)
    duplicate_text = random_sentence(random.Random(4), 50)
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (None, None, "<p>no id"),
        (3, "https://a.example/", f"<p>{long_text}"),
        *[(4, "https://b.example/", f"<p>{duplicate_text}")] * 2,
        (5, "https://b.example/", f"<!-- a copy --><p>{duplicate_text}"),
    ]
    expected_texts = [
        "",
        "",
        "no id",
        long_text,
        duplicate_text,
        duplicate_text,
        duplicate_text,
    ]
    assert extract(spark, rows) == to_multiset(
        (row[0], text) for row, text in zip(rows, expected_texts)
    )
    assert not extract(spark, [])
