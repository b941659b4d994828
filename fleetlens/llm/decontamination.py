"""Benchmark decontamination using a prefix-filtered set similarity join against the corpus.

Each window of a benchmark item is represented as a set of (shingle, offset) pairs, ordered by
corpus frequency. A passage that meets the containment threshold must contain one of the window's
rarest shingles, its prefix (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity
joins in data cleaning", 2006), so only prefix shingles are joined. Length and positional filters
prune the candidates, and the rest are verified against the actual words.

The corpus is scanned but never shuffled: a bounded-size bitmap filter drops nearly all non-matching
shingles map-side, regardless of benchmark size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    bounded_batches,
    shingle_hashes,
    split_words,
)
from fleetlens.llm.frames import (
    join_by_key,
    row_key,
    text_bytes,
    unique_column_name,
    limit_arrow_batch_size,
)
from fleetlens.operators.joins import join_skewed
from fleetlens.sources.scratch import materialize

SHINGLE_WORDS = 3
# Filters use 256 bits per shingle, capped at 32 MB. Hitting the cap only adds false positives.
MAX_FILTER_BITS = 28

_PROBES_PER_BATCH = 50_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, containment: float = 1.0
) -> DataFrame:
    """Find the word spans in each row of `docs` that match `benchmark` (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A passage
    of the same length matches if at least `containment` of the window's shingles appear at the same
    offsets; 1 requires an exact match. Returns one row per input row with `doc_id`, `n_words`,
    `n_hit` (words covered by a match), `spans` (matches as word offsets, `start` and exclusive
    `end`) and the sorted, distinct `item_ids`.

    Null texts are treated as empty. Items with a null id produce matches but are omitted from
    `item_ids`. Rows with null or duplicate ids are evaluated independently, other columns are
    ignored, and either input may be empty.
    """
    matches, doc_lengths = _find_occurrences(docs, benchmark, window, containment)
    matches_by_doc = matches.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    spans, item_ids = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    joined = doc_lengths.join(matches_by_doc, "key", "left")
    return joined.select(
        "doc_id", "n_words", _count_covered_words(spans).alias("n_hit"), spans, item_ids
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, containment: float = 1.0
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag, preserving all columns."""
    matches, _ = _find_occurrences(docs, benchmark, window, containment)
    matched_keys = matches.select(
        F.col("key").alias(unique_column_name(docs, "key"))
    ).distinct()
    return join_by_key(docs, row_key(), materialize(matched_keys), "left_anti")


class _ShingleFilter(NamedTuple):
    """Bitmap filter indexed by the top bits of a shingle hash, plus the shingle widths in words."""

    bits: np.ndarray
    shift: np.uint64
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        count, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        hash_bits = min(count.bit_length() + 8, MAX_FILTER_BITS)
        bit_indices = shingles.select(
            F.shiftrightunsigned("shingle", 64 - hash_bits).alias("bit")
        )
        cells = bit_indices.groupBy(F.shiftright("bit", 6).alias("cell"))
        cells = cells.agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
        ).toArrow()
        bitmap = np.zeros(1 << (hash_bits - 6), "<i8")
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(bitmap.view(np.uint8), np.uint64(64 - hash_bits), widths)

    def passing(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, first-word indices and hashes of shingles that pass, per width."""
        word_hashes = words.hashes()
        for width in self.widths:
            hashes = shingle_hashes(word_hashes, width)
            bit_idx = (hashes >> self.shift).view(np.int64)
            word_idx = np.flatnonzero(self.bits[bit_idx >> 3] != 0)
            word_idx = word_idx[
                (self.bits[bit_idx[word_idx] >> 3] >> (bit_idx[word_idx] & 7)) & 1 == 1
            ]
            text_idx = np.searchsorted(words.first, word_idx, side="right") - 1
            in_bounds = word_idx + width <= words.first[text_idx + 1]
            yield text_idx[in_bounds], word_idx[in_bounds], hashes[
                word_idx[in_bounds]
            ].view(np.int64)


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window: int, containment: float
) -> tuple[DataFrame, DataFrame]:
    """Return the matches (`key`, `start`, `end`, `item_id`) and each document's `n_words`."""
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window must be positive, and containment above 0 and at most 1"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        row_key().alias("key"), F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    windows = _build_benchmark_windows(benchmark, window)
    min_overlap = F.ceil(F.round(F.size("shingles") * containment, 9)).cast("int")
    windows = materialize(windows.withColumn("needed", min_overlap))
    prefixes = materialize(_build_prefix_index(windows, texts))
    scanned = materialize(_build_probes(texts, _ShingleFilter.of(prefixes), window))

    is_probe = F.isnotnull("shingle")
    probes = scanned.filter(is_probe).withColumn("lot", F.hash("key", "position"))
    start = F.col("position") - F.col("offset")
    window_size = F.size("words")
    long_enough = F.col("n_words") >= window_size
    in_bounds = (start >= 0) & (start + window_size <= F.col("n_words"))
    candidates = join_skewed(probes, prefixes, "shingle", spread_by="lot")
    # A probe's context starts `window - 1` words before it, clamped to the start of the text.
    passage_offset = F.least("position", F.lit(window - 1)) - F.col("offset")
    passage = F.slice(
        F.split("around", " "),
        F.greatest(passage_offset, F.lit(0)).cast("int") + 1,
        window_size,
    )
    matches = (
        candidates.filter(long_enough & in_bounds)
        .withColumn("same", F.zip_with("words", passage, lambda a, b: a.eqNullSafe(b)))
        .filter(
            _count_matching_shingles(F.col("same"), F.col("width")) >= F.col("needed")
        )
        .select("key", start, start + window_size, F.explode_outer("item_ids"))
        .toDF("key", "start", "end", "item_id")
    )
    return matches, scanned.filter(~is_probe).select("key", "doc_id", "n_words")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct window: its id, `words`, `shingles`, `width` and `item_ids`."""

    @F.arrow_udf("ARRAY<STRUCT<spelled: BINARY, width: INT, shingles: ARRAY<BIGINT>>>")
    def extract_windows(items: pa.Array) -> pa.Array:
        fields = {
            "spelled": pa.binary(),
            "width": pa.int32(),
            "shingles": pa.list_(pa.int64()),
        }
        windows = [list(_item_windows(item, window)) for item in items.to_pylist()]
        return pa.array(windows, pa.list_(pa.struct(fields)))

    return (
        benchmark.select("item_id", F.inline(extract_windows(text_bytes())))
        .groupBy(
            F.split(F.col("spelled").cast("string"), " ").alias("words"),
            "width",
            "shingles",
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("window", F.monotonically_increasing_id())
    )


def _item_windows(item: bytes, window: int) -> Iterator[tuple[bytes, int, np.ndarray]]:
    words = split_words([item], PUNCTUATION_TABLE)
    tokens = words.data.split()
    window_size = min(window, len(tokens))
    width = min(SHINGLE_WORDS, window_size)
    hashes = shingle_hashes(words.hashes(), width).view(np.int64)
    for i in range(len(tokens) - window_size + 1 if tokens else 0):
        yield b" ".join(tokens[i : i + window_size]), width, hashes[
            i : i + window_size - width + 1
        ]


def _build_prefix_index(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Explode each window into one row per prefix `shingle`, with its `offset`."""
    exploded_shingles = F.posexplode("shingles").alias("offset", "shingle")
    shingles = windows.select("window", "width", exploded_shingles)
    shingle_filter = _ShingleFilter.of(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            words = split_words(batch["text"].to_pylist(), PUNCTUATION_TABLE)
            for *_, hashes in shingle_filter.passing(words):
                yield pa.record_batch(
                    [*np.unique(hashes, return_counts=True)], ["shingle", "n"]
                )

    counts = texts.select("text").mapInArrow(count_shingles, "shingle BIGINT, n BIGINT")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    with_counts = join_skewed(
        shingles, counts, "shingle", spread_by="window", how="left"
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("n", "shingle", "offset")))
    prefix = F.slice("by_rarity", 1, F.size("by_rarity") - F.col("needed") + 1)
    return (
        windows.join(
            with_counts.groupBy("window").agg(by_rarity.alias("by_rarity")), "window"
        )
        .select("words", "width", "needed", "item_ids", F.inline(prefix))
        .filter(F.isnotnull("n"))
        .drop("n")
    )


def _build_probes(
    texts: DataFrame, prefix_filter: _ShingleFilter, window: int
) -> DataFrame:
    """Return each `shingle` that passes the filter, with its `position` and context (`around`).

    Also emits one null-shingle row per text, which avoids a second scan to get word counts.
    """

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            words = split_words(batch["text"].to_pylist(), PUNCTUATION_TABLE)
            doc_cols = [batch["key"], batch["doc_id"], pa.array(words.counts)]
            null_cols = (
                pa.nulls(len(batch), dtype) for dtype in ("int64", "int64", "binary")
            )
            yield pa.record_batch([*doc_cols, *null_cols], names)
            for candidates in prefix_filter.passing(words):
                for start in range(0, len(candidates[0]), _PROBES_PER_BATCH):
                    text_idx, word_idx, hashes = (
                        a[start : start + _PROBES_PER_BATCH] for a in candidates
                    )
                    context_starts = np.maximum(
                        word_idx - window + 1, words.first[text_idx]
                    )
                    context_ends = np.minimum(
                        word_idx + window, words.first[text_idx + 1]
                    )
                    contexts = [
                        b" ".join(words.spelled(*span))
                        for span in zip(context_starts, context_ends)
                    ]
                    probe_doc_cols = [column.take(text_idx) for column in doc_cols]
                    yield pa.record_batch(
                        [
                            *probe_doc_cols,
                            hashes,
                            word_idx - words.first[text_idx],
                            contexts,
                        ],
                        names,
                    )

    names = ["key", "doc_id", "n_words", "shingle", "position", "around"]
    types = ["BINARY", "BIGINT", "BIGINT", "BIGINT", "BIGINT", "BINARY"]
    probes = texts.mapInArrow(emit_probes, ", ".join(map(" ".join, zip(names, types))))
    return probes.withColumn("around", F.col("around").cast("string"))


def _count_matching_shingles(word_matches: Column, width: Column) -> Column:
    """Count the `width`-word shingles that match in full, given per-word match flags."""
    starts = F.sequence(F.lit(1), F.size(word_matches) - width + 1)
    return F.size(
        F.filter(starts, lambda start: F.array_min(F.slice(word_matches, start, width)))
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of sorted spans."""

    def make_state(total: Column, end: Column) -> Column:
        return F.struct(
            total.cast("long").alias("total"), end.cast("long").alias("end")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return make_state(
            acc["total"] + end - F.greatest(acc["end"], span["start"]), end
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["total"]
