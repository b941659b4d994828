"""Word shingle sets with MinHash sketches and exact Jaccard similarity checks."""

from typing import NamedTuple

import numpy as np

from fleetlens.llm.arrays import (
    WHITESPACE_TABLE,
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_bounds,
    shingle_hashes,
    split_words,
)

TOKENS = 256

_TOKEN_BITS = np.uint64(TOKENS.bit_length() - 1)
_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_SHIFT = np.uint64(48)
_MATRIX_CELLS = 1 << 22


class ShingleSets(NamedTuple):
    """A batch of shingle sets: each text's sorted 64-bit hashes, concatenated, and set sizes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], width: int) -> "ShingleSets":
        """Build sets of `width`-word shingles. A shorter text yields one shingle, unless blank."""
        words = split_words(texts, WHITESPACE_TABLE)
        # Zero-pad each text so that a short text still forms one full shingle.
        padded_offsets = lengths_to_offsets(words.counts + width)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = shingle_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]

        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        is_first[offsets] = True
        distinct = np.flatnonzero(is_first[: len(hashes)])
        return cls(hashes[distinct], np.diff(np.searchsorted(distinct, offsets)))

    def digests(self) -> np.ndarray:
        """Return a fingerprint identifying each set, as two 64-bit integers."""
        offsets = lengths_to_offsets(self.sizes)
        sums = (
            np.cumsum(np.append(np.uint64(0), mix64(h)))
            for h in (self.hashes, ~self.hashes)
        )
        return np.column_stack([np.diff(prefix_sum[offsets]) for prefix_sum in sums])

    def minwise_tokens(self) -> np.ndarray:
        """Return `TOKENS` hashes per set. Each one's match probability is the Jaccard similarity.

        Shingles are hashed into bins in rounds until no bin is empty, and each bin keeps the
        minimum from its earliest round (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching",
        2017). This takes about one hash per shingle instead of one per shingle and token.
        """
        tokens = np.full((len(self.sizes), TOKENS), _EMPTY_BIN)
        offsets = lengths_to_offsets(self.sizes)
        pending_sets = np.flatnonzero(self.sizes)
        next_round = 0
        while len(pending_sets):
            rounds = np.arange(
                next_round, next_round + 1 + next_round // 2, dtype=np.uint64
            )[:, None]
            sizes = self.sizes[pending_sets]
            round_hashes = mix64(
                self.hashes[concat_ranges(offsets[pending_sets], sizes)]
                + rounds * GOLDEN_RATIO_64
            )
            bins = (round_hashes >> (np.uint64(64) - _TOKEN_BITS)).view(np.int64)
            bins += np.repeat(pending_sets * TOKENS, sizes)
            values = (
                round_hashes % (np.uint64(1) << _ROUND_SHIFT) | rounds << _ROUND_SHIFT
            )
            np.minimum.at(tokens.ravel(), bins.ravel(), values.ravel())
            pending_sets = pending_sets[tokens[pending_sets].max(axis=1) == _EMPTY_BIN]
            next_round += len(rounds)
        return tokens

    def similar(
        self, rows: np.ndarray, columns: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return a `rows` by `columns` mask of pairs with Jaccard similarity >= `percent` / 100."""
        overlaps = self._overlaps(rows, columns)
        return 100 * overlaps >= percent * (
            self.sizes[rows, None] + self.sizes[columns] - overlaps
        )

    def _overlaps(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute intersection sizes of different sets from a shared-shingle incidence matrix."""
        order = np.argsort(self.hashes)
        doc_freqs = np.diff(run_bounds(self.hashes[order]))
        set_ids = segment_ids(self.sizes)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
        doc_freqs = doc_freqs[doc_freqs > 1]
        shingle_ids = segment_ids(doc_freqs)
        offsets = lengths_to_offsets(doc_freqs)

        overlaps = np.zeros((len(rows), len(columns)), np.int64)
        chunk_size = max(_MATRIX_CELLS // len(self.sizes), 1)
        for start in range(0, len(doc_freqs), chunk_size):
            end = min(start + chunk_size, len(doc_freqs))
            cells = slice(offsets[start], offsets[end])
            matrix = np.zeros((len(self.sizes), end - start), np.float32)
            matrix[set_ids[cells], shingle_ids[cells] - start] = 1
            overlaps += (matrix[rows] @ matrix[columns].T).astype(np.int64)
        return overlaps
