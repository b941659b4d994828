"""Sorted suffix runs: front coding for the shuffle, and a longest common prefix (LCP) aware merge.

The merge uses the LCP loser tree of Bingmann, Eberle and Sanders ("Engineering parallel string
sorting", 2017).
"""

import struct
from collections.abc import Iterable, Iterator

import zstandard

# (LCP length with the previous suffix, suffix, payload)
Entry = tuple[int, bytes, bytes]

_LENGTHS = "<HHH"
_LENGTHS_BYTES = struct.calcsize(_LENGTHS)
_EXHAUSTED = (-1, b"", b"")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming their first `known` bytes are equal."""
    end = min(len(a), len(b))
    if known == end or a[known] != b[known]:
        return known
    difference = int.from_bytes(a[known:end], "big") ^ int.from_bytes(
        b[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def pack_run(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Front-code sorted (suffix, payload) pairs, omitting the LCP with the previous suffix."""
    parts, previous = [], b""
    for suffix, payload in entries:
        lcp = common_prefix(previous, suffix)
        tail = suffix[lcp:]
        parts += struct.pack(_LENGTHS, lcp, len(tail), len(payload)), tail, payload
        previous = suffix
    return zstandard.compress(b"".join(parts), 1)


def unpack_run(run: bytes) -> Iterator[Entry]:
    """Decode a packed run and yield its entries in order."""
    data = zstandard.decompress(run)
    pos = 0
    suffix = b""
    while pos < len(data):
        lcp, tail_length, payload_length = struct.unpack_from(_LENGTHS, data, pos)
        tail_start = pos + _LENGTHS_BYTES
        payload_start = tail_start + tail_length
        pos = tail_start + tail_length + payload_length
        suffix = suffix[:lcp] + data[tail_start:payload_start]
        yield lcp, suffix, data[payload_start:pos]


def merge_runs(runs: list[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one, including each suffix's LCP with the previous output suffix.

    Each tree node stores the losing run and its LCP with the winner. Of two suffixes, the one with
    the longer LCP with the last output sorts first, so bytes are compared only on a tie, starting
    from the end of the known prefix.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, _EXHAUSTED) for run in runs] + [_EXHAUSTED] * (
        num_leaves - len(runs)
    )
    losers = [(0, 0)] * num_leaves

    def update_node(node: int, candidate: int, known: int) -> tuple[int, int]:
        stored, stored_lcp = losers[node]
        if known < stored_lcp:
            losers[node] = candidate, known
            return stored, stored_lcp
        if known == stored_lcp and known >= 0:
            candidate_suffix = heads[candidate][1]
            stored_suffix = heads[stored][1]
            lcp = common_prefix(candidate_suffix, stored_suffix, known)
            if candidate_suffix[lcp : lcp + 1] > stored_suffix[lcp : lcp + 1]:
                candidate, stored = stored, candidate
            losers[node] = stored, lcp
        return candidate, known

    def init_subtree(node: int) -> tuple[int, int]:
        if node >= num_leaves:
            return node - num_leaves, heads[node - num_leaves][0]
        losers[node] = init_subtree(2 * node)
        return update_node(node, *init_subtree(2 * node + 1))

    winner, known = init_subtree(1)
    while known >= 0:
        yield known, heads[winner][1], heads[winner][2]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        node, known = (num_leaves + winner) // 2, heads[winner][0]
        while node:
            if known <= losers[node][1]:
                winner, known = update_node(node, winner, known)
            node //= 2
