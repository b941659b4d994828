"""Sample suffixes with minimizers, so that fewer need sorting and no long repeat is missed.

Every window of `length` bytes has one anchor: the start of its minimizer, the substring of
`key_length` bytes with the smallest hash (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004). Identical windows have their anchors at the same offset.
Adjacent windows usually share an anchor, and the byte range they cover is the anchor's context.
"""

from collections.abc import Iterator

import numpy as np

from fleetlens.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    lengths_to_offsets,
    run_bounds,
)

# Fields: context start, anchor position, context end, end of the context's periodic repeats
# (0 if there are none), fingerprint of the anchor's key, and hash of the context.
ANCHOR_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("start", "anchor", "end", "reach", "print", "context")
    ]
)

_CHUNK_SIZE = 1 << 15
_POSITION_BITS = np.uint64(2 * _CHUNK_SIZE - 1)
MAX_LENGTH = _CHUNK_SIZE - 1


def find_anchors(
    texts: list[bytes], length: int, key_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's text index, and the anchors with positions relative to their text.

    Every window of every text is covered by the context or periodic repeats of exactly one anchor.
    """
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchors = np.concatenate(
        [
            np.empty(0, ANCHOR_DTYPE),
            *_iter_anchor_chunks(data, offsets, length, key_length),
        ]
    )
    text_indices = np.searchsorted(offsets, anchors["start"], side="right") - 1
    for field in ("start", "anchor", "end", "reach"):
        anchors[field] = np.maximum(anchors[field] - offsets[text_indices], 0)
    return text_indices, anchors


def _iter_anchor_chunks(
    data: bytes, offsets: np.ndarray, length: int, key_length: int
) -> Iterator[np.ndarray]:
    """Yield anchors for one chunk of windows at a time, to keep the working set in CPU cache."""
    # Positions where the sliding window enters a text or starts to extend past its end.
    breaks = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for base in range(0, len(data) - length + 1, _CHUNK_SIZE):
        fingerprints = _fingerprints(
            data[base : base + _CHUNK_SIZE + length - 1], key_length
        )
        minimizers = _sliding_minimum(fingerprints, length - key_length + 1)
        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[
            breaks[slice(*breaks.searchsorted([base, base + len(minimizers)]))] - base
        ] = True
        bounds = np.flatnonzero(is_boundary)
        start, end = bounds[:-1], bounds[1:] + length - 1
        within_text = (
            base + end <= offsets[offsets.searchsorted(base + start, side="right")]
        )
        start, end = start[within_text], end[within_text]

        anchor_pos = (minimizers[start] & _POSITION_BITS).astype(np.int64)
        key_offsets = np.arange(0, 2 * length, key_length)
        key_hashes = fingerprints[
            np.minimum(start[:, None] + key_offsets, (end - key_length)[:, None])
        ]
        context_hashes = key_hashes @ np.cumprod(
            np.full(len(key_offsets), GOLDEN_RATIO_64)
        )
        anchors = np.zeros(len(start), ANCHOR_DTYPE)
        anchors["start"], anchors["anchor"], anchors["end"] = (
            base + start,
            base + anchor_pos,
            base + end,
        )
        anchors["print"], anchors["context"] = fingerprints[anchor_pos].view(
            np.int64
        ), context_hashes.view(np.int64)
        yield _collapse_periodic_anchors(anchors, data, length)


def _fingerprints(data: bytes, width: int) -> np.ndarray:
    """Hash every window of `width` bytes by repeatedly doubling the hashed span."""
    hashes = sliding_uint64_view(data) * GOLDEN_RATIO_64
    span = 8
    while span < width:
        step = min(span, width - span)
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        span = span + step
    return hashes


def _sliding_minimum(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of `width` hashes, with its position in the low bits."""
    minima = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima


def _collapse_periodic_anchors(
    anchors: np.ndarray, data: bytes, length: int
) -> np.ndarray:
    """Keep only the first anchor of each periodic run, and set its `reach` to the end of the run.

    Periodic text produces one anchor per period, all with the same context.
    """
    start = anchors["start"]
    end = anchors["end"]
    context_hashes = anchors["context"]
    matches_next = (context_hashes[1:] == context_hashes[:-1]) & (
        start[1:] == end[:-1] - length + 1
    )
    if not matches_next.any():
        return anchors
    keep_mask = np.ones(len(anchors), bool)
    bounds = run_bounds(matches_next)
    for first, last in zip(bounds[:-1], bounds[1:]):
        period = start[first + 1] - start[first]
        segment = data[start[first] : end[last]]
        is_periodic = (
            segment[period:] == segment[:-period]
            and len(segment) >= 2 * period + length - 1
        )
        if matches_next[first] and is_periodic:
            anchors["reach"][first] = end[last]
            keep_mask[first + 1 : last + 1] = False
    return anchors[keep_mask]
