"""Byte-pair encoding and decoding with an index of pair occurrences.

Each task processes its partition in blocks of a few megabytes, concatenates the block's distinct
words, and indexes the positions of every mergeable pair. Merges are applied in ascending rank
order, each to all its positions at once, and newly created pairs are added to the index. No word
is rescanned, and no shuffle is needed.

Ids are stored as trainers read them: little-endian unsigned 32-bit integers in a binary column.
"""

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    bounded_batches,
    list_array,
    lengths_to_offsets,
    run_bounds,
)
from fleetlens.llm.frames import limit_arrow_batch_size
from fleetlens.llm.vocabulary import LATIN_ONLY, Vocabulary

# Encoding uses roughly 30 times the block size in memory.
BLOCK_BYTES = 2 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SENTINEL = -1


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Encode each document, returning `doc_id`, `n_tokens`, `ids` and optionally `decoded`.

    The ids match those of the `tokenizers` library without added special tokens, truncation or
    padding. Null or blank text yields no tokens, and long text is encoded in full. Rows with a null
    or duplicate `doc_id` are encoded like any others, extra columns are ignored, and empty input
    returns an empty result.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _PairRanks(vocabulary)
        word_splitter = vocabulary.word_splitter()
        tokens = pa.array(vocabulary.tokens)
        for block in bounded_batches(batches, limit=BLOCK_BYTES):
            ids = _encode_block(block["text"], vocabulary, ranks, word_splitter)
            columns = {
                "doc_id": block["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids": _pack_ids(ids),
            }
            for batch in bounded_batches([pa.record_batch(columns)], "ids"):
                if with_decoded:
                    batch = batch.append_column(
                        "decoded", _decode_tokens(batch["ids"], tokens)
                    )
                yield batch

    limit_arrow_batch_size(docs_df.sparkSession)
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    schema = (
        "doc_id BIGINT, n_tokens BIGINT, ids BINARY" + ", decoded STRING" * with_decoded
    )
    texts_df = docs_df.select(F.col("doc_id").cast("long"), text.alias("text"))
    return texts_df.mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `decoded` column: the vocabulary tokens for `ids`, joined by spaces.

    This matches the `tokenizers` library's output for a file without a decoder, including special
    tokens. Null or empty ids decode to an empty string; an out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens)
        return (_decode_tokens(ids, tokens) for ids in batches)

    return encoded_df.withColumn("decoded", decode_ids(F.coalesce("ids", F.lit(b""))))


class _PairRanks:
    """Vectorized lookup of merge ranks for pairs of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        pair_keys = self._codes(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        self._ranks = np.argsort(pair_keys).astype(np.min_scalar_type(len(pair_keys)))
        self._sorted = pair_keys[self._ranks]

    def of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the ranks of those pairs."""
        pair_keys = self._codes(left, right)
        indices = np.minimum(
            self._sorted.searchsorted(pair_keys), len(self._sorted) - 1
        )
        is_mergeable = self._sorted[indices] == pair_keys
        return is_mergeable, self._ranks[indices[is_mergeable]]

    @staticmethod
    def _codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class _OccurrenceIndex:
    """Pair positions by merge rank over a linked list of symbols. `_SENTINEL` delimits words."""

    _FILING_STEP = 1 << 18

    def __init__(self, symbols: np.ndarray, merges: np.ndarray, ranks: _PairRanks):
        self._symbols = symbols
        self._merges = merges
        self._ranks = ranks
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols), self._FILING_STEP):
            self._file(positions[:-1][start : start + self._FILING_STEP])

    def merge_all(self) -> None:
        """Apply all merges in place, replacing each pair with its merged token and `_SENTINEL`."""
        symbols = self._symbols
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = self._merges[rank]
            positions = np.concatenate(self._positions.pop(rank))
            # Lazy deletion: dropping stale entries here avoids searching for them on each merge.
            positions = positions[
                (symbols[positions] == left) & (symbols[self._next[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._every_other(np.unique(positions))
            right_positions = self._next[positions]
            next_positions = self._next[right_positions]
            symbols[positions], symbols[right_positions] = merged, _SENTINEL
            self._next[positions], self._previous[next_positions] = (
                next_positions,
                positions,
            )
            self._file(np.concatenate([self._previous[positions], positions]))

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at `positions` by rank."""
        is_mergeable, ranks = self._ranks.of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        bounds = run_bounds(ranks)
        offsets = bounds.tolist()
        for rank, start, stop in zip(ranks[bounds[:-1]].tolist(), offsets, offsets[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in `aaaa`, keeping those a left-to-right scan merges."""
        indices = np.arange(len(positions))
        overlaps_previous = np.concatenate(
            [[False], self._next[positions[:-1]] == positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]


def _encode_block(
    texts: pa.Array, vocabulary: Vocabulary, ranks: _PairRanks, word_splitter: Callable
) -> pa.ListArray:
    """Encode texts, processing each distinct whitespace-delimited segment and word only once."""
    segments = pc.ascii_split_whitespace(texts)
    distinct_segments = segments.flatten().dictionary_encode()
    is_latin = pc.match_substring_regex(distinct_segments.dictionary, LATIN_ONLY)
    columns = (
        column.to_numpy(zero_copy_only=False)
        for column in (distinct_segments.dictionary, is_latin)
    )
    words = pa.array(map(word_splitter, *columns), pa.list_(pa.string()))
    distinct_words = words.flatten().dictionary_encode()
    word_token_ids = _encode_words(distinct_words.dictionary, vocabulary, ranks)
    segment_token_ids = _concat_lists(
        word_token_ids.take(distinct_words.indices), words.offsets
    )
    return _concat_lists(
        segment_token_ids.take(distinct_segments.indices), segments.offsets
    )


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, ranks: _PairRanks
) -> pa.ListArray:
    joined_words = " ".join(["", *words.to_numpy(zero_copy_only=False), ""]).encode()
    data = np.frombuffer(joined_words, np.uint8)
    space_positions = np.flatnonzero(data == ord(" "))
    symbols = vocabulary.byte_ids[data]
    symbols[space_positions[1:] - 1] = vocabulary.last_byte_ids[
        data[space_positions[1:] - 1]
    ]
    symbols[space_positions] = _SENTINEL
    for token, token_id in vocabulary.special_ids.items():
        if (word_index := words.index(token).as_py()) >= 0:
            symbols[space_positions[word_index] : space_positions[word_index + 1]] = (
                _SENTINEL
            )
            symbols[space_positions[word_index] + 1] = token_id
    _OccurrenceIndex(symbols, vocabulary.merges, ranks).merge_all()
    token_positions = np.flatnonzero(symbols != _SENTINEL)
    return list_array(
        np.searchsorted(token_positions, space_positions), symbols[token_positions]
    )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.values.to_numpy().astype(_TOKEN_ID_DTYPE)
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [flat_ids[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])],
        "binary",
    )


def _decode_tokens(packed_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    rows = packed_ids.to_pylist()
    offsets = lengths_to_offsets([len(row) // _TOKEN_ID_DTYPE.itemsize for row in rows])
    return pc.binary_join(
        list_array(
            offsets, tokens.take(np.frombuffer(b"".join(rows), _TOKEN_ID_DTYPE))
        ),
        " ",
    )
