"""NumPy helpers for the work inside a task: bounded batches, words and their hashes."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a batch to stay in the processor's cache.
BATCH_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


# Ways to split words. Both lower-case A-Z and leave everything beyond ASCII inside words.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start over its length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by where the last one ends."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """An Arrow list column from its offsets and its flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view of `data` whose element i is the little-endian integer that starts at byte i."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def bounded_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut a column between rows into stretches of about `limit` bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `limit` bytes of `column`.

    Python workers outlive their tasks, so what Arrow has freed is handed back along the way.
    """
    for batch in batches:
        for rows in bounded_slices(batch[column], limit):
            yield batch[rows]
        pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by the integer `key`, so that no group spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = int(run_bounds(batch[key].to_numpy())[-2])
        if last_group or (held and held[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


class TokenizedTexts(NamedTuple):
    """The words of several texts. Those of text i are numbered `first[i]` to `first[i + 1]` - 1."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """The words with numbers in a range that is not empty."""
        end = self.starts[stop - 1] + self.lengths[stop - 1]
        return self.data[self.starts[start] : end].split()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: list[bytes], folding: bytes) -> TokenizedTexts:
    """Split texts `AT_WHITE_SPACE` or `AT_PUNCTUATION`."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(folding)
    inside = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts = edges[::2] + 1
    first = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(data, starts, edges[1::2] - edges[::2], first)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of `data`, which must go on for 7 bytes after the last."""
    limbs = sliding_uint64_view(data)
    heads = limbs[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = heads + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long = np.flatnonzero(lengths > 8)
    if len(long):
        further = (lengths[long] - 1) >> 3
        span = np.repeat(long, further)
        skipped = 8 * concat_ranges(np.ones_like(further), further)
        tails = (
            limbs[starts[span] + skipped]
            & _LOW_BYTES[np.minimum(lengths[span] - skipped, 8)]
        )
        tails = mix64(tails + skipped.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long] += np.add.reduceat(tails, lengths_to_offsets(further)[:-1])
    return mix64(hashes)


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` words from each word on. The caller leaves out those across texts."""
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    hashes = word_hashes.copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[step : step + len(hashes)]
    return hashes


def shingle_starts(words: TokenizedTexts, width: int) -> np.ndarray:
    """The numbers of the words at which `width` words of one text start."""
    return concat_ranges(words.first[:-1], np.maximum(words.counts - width + 1, 0))
