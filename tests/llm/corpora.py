"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key group piece row cut found spans kept words member node label score shard slot ids digest "
    "count host part place arc rank lot vector c0 odd.name".split()
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "word"),
    (904, "ÉTÉ été K İ 日本語 🙂\x00end"),
    (905, "a row that is stored twice"),
    (905, "a row that is stored twice"),
    (906, "one id"),
    (906, "with two texts"),
    (None, "a text without an id"),
    (None, None),
]


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    syllables = "ka lo mi ne ru sa té vo wy zu bra chen".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def table(spark: SparkSession, rows: Iterable[tuple], **column_types) -> DataFrame:
    """Build a DataFrame of up to three partitions with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(table(spark, rows, doc_id="int64", text="string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def tokenize_words(text: str | None) -> list[str]:
    """Split text on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def min_id_per_component(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
