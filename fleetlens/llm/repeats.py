"""Suffix-array dedup: removes every long passage that stands twice, by a distributed merge sort.

1. Each text names its anchors (`anchors.py`), a sample of its suffixes that no repeat can avoid.
2. Fingerprints of the suffixes' first bytes are counted. A suffix whose start is unique has no part
   in a repeat and is not sent (Bingmann, Sanders and Schimek, "Communication-efficient string
   sorting", 2020). A collision of fingerprints only sends more.
3. Tasks sort the other suffixes into runs, one per bucket, and exchange them front-coded.
4. Each bucket merges its runs with a loser tree (`suffix_runs.py`). That gives its part of the
   sparse suffix array with all common prefix lengths, from which the repeats are read off.

Equal suffixes leave a task only once, so many copies of a text make no bucket large. Where one key
has too many different contexts for a bucket, those contexts are anchored anew with a longer key.
"""

import bisect
import itertools
import math
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.anchors import MAX_LENGTH, find_anchors
from fleetlens.llm.arrays import (
    WHITESPACE_TABLE,
    bounded_batches,
    list_array,
    lengths_to_offsets,
    run_bounds,
    shingle_starts,
    split_words,
)
from fleetlens.llm.frames import row_key, text_bytes, limit_arrow_batch_size
from fleetlens.llm.suffix_runs import (
    Entry,
    common_prefix,
    merge_runs,
    pack_run,
    unpack_run,
)
from fleetlens.operators.joins import join_skewed
from fleetlens.session import get_parallelism
from fleetlens.sources.scratch import materialize

RUN_BYTES = 24 << 20
BUCKET_BYTES = 24 << 20
SKEW_THRESHOLD = 20_000

_MIN_LENGTH = 8
# A piece is a full text, identified by its row key, or a substring, identified by its packed span.
_PIECE_SCHEMA = "piece BINARY, text BINARY"
_KEY_BYTES = 16
_LOCATION_FORMAT = f"<{_KEY_BYTES}si"
_SPAN_FORMAT = f"<{_KEY_BYTES}sii"
_PLACE_BYTES = struct.calcsize(_LOCATION_FORMAT)
_SPAN_BYTES = struct.calcsize(_SPAN_FORMAT)
_NO_LOCATION = struct.pack(_LOCATION_FORMAT, b"", -1)
_POSITION_FIELDS = ("start", "anchor", "end", "reach")
_SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT>>"
_SPANS_PER_BATCH = 100_000
# A long run of non-whitespace counts as several words, to support scripts written without spaces.
_WORD = re.compile(rb"\S{1,40}(?!\S)|\S{4}")


def find_repeats(
    docs: DataFrame, length: int = 400, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Find all substrings of at least `length` bytes that repeat within or across texts.

    Adds `spans`, the maximal repeated byte ranges as `start` and exclusive `end`, and `kept`, the
    remaining bytes. Every occurrence is removed, and matches never cross text boundaries. `crowd`
    is the maximum number of contexts a task compares per key; it does not affect the result.

    Returns one row per input row. Null texts are treated as empty, ids may be null or non-unique,
    and duplicate rows count as repeated texts. Existing `spans` or `kept` columns are replaced and
    all others are preserved. Empty input produces empty output.
    """
    docs = docs.drop("spans", "kept")
    with_spans = _with_repeat_spans(docs, length, crowd, whole_characters=False)
    new_cols = F.col("cut.spans"), F.coalesce("cut.kept", text_bytes())
    return with_spans.select(*_internal_column_names(docs), *new_cols).toDF(
        *docs.columns, "spans", "kept"
    )


def strip_repeats(
    docs: DataFrame,
    length: int = 400,
    length_column: str | None = None,
    crowd: int = SKEW_THRESHOLD,
    min_words: int = 0,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each `text`, keeping the same columns.

    `min_words` treats languages consistently regardless of word length: spans with fewer words are
    kept, and repeats with at least that many are removed even if shorter than `length` bytes.

    A character is removed entirely if any of its bytes is, and a document is dropped if only
    whitespace remains. If `docs` has `length_column`, it is set to the character count of each
    shortened text. Rows without repeats are unchanged, including those with null or blank text.
    """
    names = _internal_column_names(docs)
    text = F.col("cut.kept").cast("string")
    updates = {"text": F.coalesce(text, "text")}
    if length_column in docs.columns:
        name = names[docs.columns.index(length_column)]
        dtype = docs.schema[length_column].dataType
        updates[name] = F.coalesce(F.length(text).cast(dtype), name)
    with_spans = _with_repeat_spans(
        docs, length, crowd, whole_characters=True, min_words=min_words
    )
    retained = with_spans.filter(text.isNull() | text.rlike(r"\S"))
    return retained.withColumns(updates).select(*names).toDF(*docs.columns)


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        "text" if name.lower() == "text" else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]


def _with_repeat_spans(
    docs: DataFrame, length: int, crowd: int, whole_characters: bool, min_words: int = 0
) -> DataFrame:
    """Apply internal column names and add a `cut` struct: `spans` and `kept` (null if no spans)."""
    if not _MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from {_MIN_LENGTH} to {MAX_LENGTH}")
    limit_arrow_batch_size(docs.sparkSession)
    # Both joins with these rows need all their columns, so Spark shuffles the texts only once.
    pieces = docs.select(row_key(), "*").toDF("piece", *_internal_column_names(docs))
    pieces = pieces.withColumn("text", F.col("text").cast("string"))
    spans = _find_repeated_spans(pieces, length, _key_lengths(length), crowd)
    min_length = max(2 * min_words - 1, _MIN_LENGTH)
    if min_words and min_length < length:
        short_word_pieces = materialize(_short_word_pieces(pieces, length, min_words))
        spans = spans.union(
            _find_repeated_spans(
                short_word_pieces, min_length, _key_lengths(min_length), crowd
            )
        )
    spans = spans.groupBy("piece").agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    text_col = F.when(F.isnotnull("found"), text_bytes())
    result_col = _remove_spans(text_col, F.col("found"), whole_characters, min_words)
    return pieces.join(spans, "piece", "left").withColumn("cut", result_col)


def _key_lengths(length: int) -> list[int]:
    """Return the initial anchor key length, followed by longer ones for skewed keys."""
    initial = max(length // 4, _MIN_LENGTH)
    return sorted({initial, length - length // 9, length - length // 64, length})


def _short_word_pieces(pieces: DataFrame, length: int, min_words: int) -> DataFrame:
    """Return, as pieces, the regions where fewer than `length` bytes overlap `min_words` words.

    Only these need to be searched for shorter repeats, which takes more anchors per byte. They are
    usually few, so they are rebalanced by size instead of keeping one partition per input split.
    """

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            keys, texts = batch["piece"].to_pylist(), batch["text"].to_pylist()
            rows = [
                (
                    struct.pack(_SPAN_FORMAT, keys[text_idx], start, end),
                    texts[text_idx][start:end],
                )
                for text_idx, start, end in _short_word_spans(texts, length, min_words)
            ]
            if rows:
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows))), ["piece", "text"]
                )

    texts = pieces.select("piece", text_bytes().alias("text"))
    return texts.mapInArrow(extract_pieces, _PIECE_SCHEMA).hint("rebalance", "piece")


def _short_word_spans(
    texts: list[bytes], length: int, min_words: int
) -> list[list[int]]:
    """Return [text index, start, end] per short-word region. Regions never overlap or touch."""
    words = split_words(texts, WHITESPACE_TABLE)
    first_word = shingle_starts(words, min_words)
    # A substring may include as little as one byte each of its first and last words.
    inner_start = words.starts[first_word] + words.lengths[first_word] - 1
    inner_end = words.starts[first_word + min_words - 1] + 1
    short_shingles = np.flatnonzero(inner_end - inner_start < length)
    text_idx = (
        np.searchsorted(words.first, first_word[short_shingles], side="right") - 1
    )
    # Each text is preceded by a space in the word buffer.
    offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    starts = np.maximum(inner_end[short_shingles] - length, offsets[text_idx])
    ends = np.minimum(inner_start[short_shingles] + length, offsets[text_idx + 1] - 1)
    is_first = np.ones(len(short_shingles), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    text_idx = text_idx[is_first]
    starts = starts[is_first]
    ends = ends[np.roll(is_first, -1)]
    return np.column_stack(
        [text_idx, starts - offsets[text_idx], ends - offsets[text_idx]]
    ).tolist()


def _find_repeated_spans(
    pieces: DataFrame, length: int, key_lengths: list[int], crowd: int
) -> DataFrame:
    """Return possibly overlapping spans, by row key, covering all repeats in the pieces' `text`."""
    key_length, *longer_key_lengths = key_lengths
    anchors = _extract_anchors(pieces, length, key_length)
    occurrences = F.sum(F.when(F.col("reach") > 0, 2).otherwise(1))
    is_skewed = (F.count("*") > crowd) & F.lit(bool(longer_key_lengths))
    shared_fingerprints = materialize(
        anchors.groupBy("print", "context")
        .agg(occurrences.alias("n"))
        .groupBy("print")
        .agg(F.sum("n").alias("n"), is_skewed.alias("crowded"))
        .filter(F.col("n") > 1)
    )
    num_suffixes, has_skew = shared_fingerprints.agg(
        F.sum("n"), F.bool_or("crowded")
    ).first()
    anchors = anchors.withColumn("lot", F.hash("piece", "anchor"))
    candidates = join_skewed(
        anchors, shared_fingerprints.drop("n"), "print", spread_by="lot"
    )
    candidates = candidates.groupBy("piece").agg(
        F.sort_array(F.collect_set(F.struct(*_POSITION_FIELDS, "crowded"))).alias(
            "anchors"
        )
    )
    # Sort deterministically so that a retried task produces the same runs.
    with_anchors = pieces.join(
        materialize(candidates), "piece", "left"
    ).sortWithinPartitions("piece")

    min_buckets = math.ceil((num_suffixes or 0) * 1.5 * length / BUCKET_BYTES)
    runs = _build_sorted_runs(
        with_anchors, max(min_buckets, get_parallelism(pieces.sparkSession)), key_length
    )
    spans = _merge_runs_to_spans(runs, length, key_length)
    if not has_skew:
        return spans
    contexts = materialize(
        with_anchors.mapInArrow(_extract_skewed_contexts, _PIECE_SCHEMA)
    )
    return spans.union(
        _find_repeated_spans(contexts, length, longer_key_lengths, crowd)
    )


def _extract_anchors(pieces: DataFrame, length: int, key_length: int) -> DataFrame:
    """Return one row per anchor, materialized as per-piece arrays to use a third of the space."""
    field_types = dict.fromkeys((*_POSITION_FIELDS, "context"), "INT") | {
        "print": "BIGINT"
    }

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            text_idx, anchors = find_anchors(
                batch["text"].to_pylist(), length, key_length
            )
            bounds = run_bounds(text_idx)
            columns = {"piece": batch["piece"].take(text_idx[bounds[:-1]])}
            for name, dtype in field_types.items():
                values = anchors[name].astype(np.int32 if dtype == "INT" else np.int64)
                columns[name] = list_array(bounds, values)
            yield pa.record_batch(columns)

    schema = "piece BINARY, " + ", ".join(
        f"{name} ARRAY<{dtype}>" for name, dtype in field_types.items()
    )
    anchor_arrays = materialize(
        pieces.select("piece", text_bytes().alias("text")).mapInArrow(
            compute_anchors, schema
        )
    )
    return anchor_arrays.select("piece", F.inline(F.arrays_zip(*field_types)))


def _iter_pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, int, bytes, Iterable]]:
    """Yield (row key, offset in the text, bytes, anchors) for each piece that has anchors."""
    for batch in bounded_batches(
        batch.select(["piece", "text", "anchors"]) for batch in batches
    ):
        batch = batch.filter(batch["anchors"].is_valid())
        fields = batch["anchors"].flatten().flatten()
        anchors = list(
            zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in fields))
        )
        bounds = lengths_to_offsets(
            batch["anchors"].value_lengths().to_numpy()
        ).tolist()
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for piece, data, start, end in zip(
            batch["piece"].to_pylist(), texts, bounds, bounds[1:]
        ):
            offset = (
                struct.unpack(_SPAN_FORMAT, piece)[1] if len(piece) > _KEY_BYTES else 0
            )
            yield piece[:_KEY_BYTES], offset, data, anchors[start:end]


def _extract_skewed_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches):
        contexts = [
            (
                struct.pack(_SPAN_FORMAT, key, offset + start, offset + end),
                data[start:end],
            )
            for key, offset, data, anchors in _iter_pieces([batch])
            for start, _, end, _, is_skewed in anchors
            if is_skewed
        ]
        if contexts:
            yield pa.record_batch(
                list(map(pa.array, zip(*contexts))), ["piece", "text"]
            )


class _RunBuilder:
    """Buffers suffixes for one set of runs, each with the reversed bytes preceding its anchor."""

    def __init__(self, buckets: int):
        self.size = 0
        self._buckets = buckets
        self._places: dict[tuple[bytes, bytes], bytes] = {}
        self._settled = bytearray()

    def add(self, key: bytes, offset: int, data: bytes, anchors: Iterable) -> None:
        """Add a piece's suffixes, recording duplicate contexts as repeats immediately."""
        for start, anchor, end, repeat_end, is_skewed in anchors:
            self.size += _SPAN_BYTES
            if repeat_end:
                self._settle(key, offset + start, offset + repeat_end)
            if is_skewed:
                continue
            context = data[anchor:end], data[start:anchor][::-1]
            prev_location = self._places.get(context)
            if prev_location is None:
                self._places[context] = struct.pack(
                    _LOCATION_FORMAT, key, offset + anchor
                )
                self.size += end - start
                continue
            self._settle(key, offset + start, offset + end)
            if prev_location != _NO_LOCATION:
                prev_key, prev_pos = struct.unpack(_LOCATION_FORMAT, prev_location)
                self._settle(
                    prev_key, prev_pos + start - anchor, prev_pos + end - anchor
                )
                self._places[context] = _NO_LOCATION

    def finish(self, key_length: int) -> pa.RecordBatch:
        """Return a front-coded `run` per `bucket`, plus the confirmed repeat spans in `settled`."""
        runs = defaultdict(list)
        for (suffix, left_context), location in sorted(self._places.items()):
            runs[zlib.crc32(suffix[:key_length]) % self._buckets].append(
                (suffix, location + left_context)
            )
        rows = [(bucket, pack_run(entries), None) for bucket, entries in runs.items()]
        rows.append(
            (zlib.crc32(self._settled) % self._buckets, None, bytes(self._settled))
        )
        columns = map(pa.array, zip(*rows), (pa.int32(), pa.binary(), pa.binary()))
        return pa.record_batch(list(columns), ["bucket", "run", "settled"])

    def _settle(self, key: bytes, start: int, end: int) -> None:
        self._settled += struct.pack(_SPAN_FORMAT, key, start, end)


def _build_sorted_runs(pieces: DataFrame, buckets: int, key_length: int) -> DataFrame:
    """Build sorted runs in each task, then repartition them to one bucket per partition."""

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _RunBuilder(buckets)
        for piece in _iter_pieces(batches):
            builder.add(*piece)
            if builder.size >= RUN_BYTES:
                yield builder.finish(key_length)
                builder = _RunBuilder(buckets)
        if builder.size:
            yield builder.finish(key_length)

    runs = pieces.mapInArrow(build_runs, "bucket INT, run BINARY, settled BINARY")
    return runs.repartitionById(buckets, "bucket")


def _merge_runs_to_spans(runs: DataFrame, length: int, key_length: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = []
        for batch in batches:
            readers += map(unpack_run, batch["run"].drop_null().to_pylist())
            for confirmed_spans in batch["settled"].drop_null().to_pylist():
                yield from _span_batches(
                    struct.iter_unpack(_SPAN_FORMAT, confirmed_spans)
                )
        yield from _span_batches(
            _scan_sorted_suffixes(merge_runs(readers), length, key_length)
        )

    return runs.mapInArrow(merge_partition, "piece BINARY, start INT, end INT")


def _span_batches(spans: Iterator[tuple[bytes, int, int]]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(spans, _SPANS_PER_BATCH)):
        columns = map(pa.array, zip(*chunk), (pa.binary(), pa.int32(), pa.int32()))
        yield pa.record_batch(list(columns), ["piece", "start", "end"])


def _scan_sorted_suffixes(
    entries: Iterable[Entry], length: int, key_length: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield repeated spans from sorted suffixes by a bottom-up traversal of their LCP intervals.

    The stack holds the open intervals of the suffix array, each with its LCP with the interval
    below it. Each interval member holds its reversed left context, its location, and the longest
    known backward and forward match lengths from that location.
    """
    stack: list[tuple[int, list[list]]] = []
    for lcp, _, payload in itertools.chain(entries, [(0, b"", b"")]):
        while len(stack) > 1 and stack[-1][0] >= lcp:
            forward_len, members = stack.pop()
            stack[-1] = stack[-1][0], _merge_lcp_intervals(
                stack[-1][1], members, forward_len, length
            )
        if stack and lcp < key_length:
            for _, location, backward_len, forward_len in stack.pop()[1]:
                if forward_len and location != _NO_LOCATION:
                    key, pos = struct.unpack(_LOCATION_FORMAT, location)
                    yield key, pos - backward_len, pos + forward_len
        stack.append((lcp, [[payload[_PLACE_BYTES:], payload[:_PLACE_BYTES], 0, 0]]))


def _merge_lcp_intervals(
    left: list[list], right: list[list], forward_len: int, length: int
) -> list[list]:
    """Merge two intervals with an LCP of `forward_len`, recording the repeats between them.

    Members are sorted by reversed left context, so an inserted member only needs to be compared
    with its two neighbours: no other member can have a longer backward match.
    """
    smaller, larger = sorted((left, right), key=len)
    for member in smaller:
        pos = bisect.bisect(larger, member)
        for neighbour in larger[max(pos - 1, 0) : pos + 1]:
            backward_len = common_prefix(member[0], neighbour[0])
            if backward_len + forward_len >= length:
                for matched in (member, neighbour):
                    matched[2:] = max(matched[2], backward_len), max(
                        matched[3], forward_len
                    )
        larger.insert(pos, member)
    return larger


def _remove_spans(
    text_col: Column, spans_col: Column, whole_characters: bool, min_words: int
) -> Column:
    @F.arrow_udf(f"STRUCT<spans: {_SPANS_SCHEMA}, kept: BINARY>")
    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(
            *(field.to_numpy().tolist() for field in span_lists.flatten().flatten())
        )
        all_spans, stripped_texts = [], []
        for text, count in zip(
            texts, span_lists.value_lengths().fill_null(0).to_numpy()
        ):
            text, spans = text.as_py(), sorted(itertools.islice(pairs, count))
            spans = _merge_spans(
                _expand_to_char_boundaries(spans, text) if whole_characters else spans
            )
            spans = [span for span in spans if _has_min_words(text, span, min_words)]
            gaps = zip(
                [0, *(end for _, end in spans)], [*(start for start, _ in spans), None]
            )
            all_spans.append(spans)
            stripped_texts.append(
                b"".join(text[start:end] for start, end in gaps) if spans else None
            )
        span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        columns = [
            pa.array(all_spans, span_type),
            pa.array(stripped_texts, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "kept"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return strip_spans.asNondeterministic()(text_col, spans_col)


def _has_min_words(text: bytes, span: tuple[int, int], min_words: int) -> bool:
    return (
        len(list(itertools.islice(_WORD.finditer(text, *span), min_words))) == min_words
    )


def _expand_to_char_boundaries(
    spans: list[tuple[int, int]], text: bytes
) -> Iterator[tuple[int, int]]:
    def is_continuation_byte(pos: int) -> bool:
        return 0 < pos < len(text) and text[pos] & 0xC0 == 0x80

    for start, end in spans:
        while is_continuation_byte(start):
            start -= 1
        while is_continuation_byte(end):
            end += 1
        yield start, end


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
