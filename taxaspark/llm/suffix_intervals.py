"""Maximal repeat detection in anchored text segments, using a stack-based scan of an enhanced suffix array.

The suffix array is sparse: it stores one suffix per segment, starting at the anchor. A bottom-up traversal of its
longest common prefix (LCP) intervals (Abouelhoda, Kurtz and Ohlebusch 2004) yields the sets of segments that share a
right-maximal repeat. Within each set, the left extensions are scanned the same way to find where they diverge.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple


class Repeat(NamedTuple):
    """A repeat of ``left`` bytes before the anchor and ``right`` bytes from it, with all segments that contain it."""

    left: int
    right: int
    members: Sequence[int]


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )


def lcp_intervals(
    lcp_values: Iterable[int], min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the ``(depth, start, stop)`` nodes of the LCP interval tree over sorted strings, in post-order.

    ``lcp_values`` holds the LCP length of each string and the next. Nodes shallower than ``min_depth`` are skipped.
    """
    stack = []
    for i, lcp in enumerate(chain(lcp_values, [-1])):
        start = i
        while stack and stack[-1][0] > lcp:
            depth, start = stack.pop()
            yield depth, start, i + 1
        if lcp >= min_depth and not (stack and stack[-1][0] == lcp):
            stack.append((lcp, start))


def _right_intervals(
    buckets: Sequence[int],
    suffixes: Sequence[bytes],
    extensions: Sequence[bytes],
    min_length: int,
) -> Iterator[tuple[int, list[int], Iterator[int]]]:
    """Yield each interval's depth, its candidate members sorted by extension, and the LCPs of adjacent extensions."""
    entry_pairs = pairwise(zip(buckets, suffixes))
    lcps = (
        common_prefix(a, b) if bucket == next_bucket else -1
        for (bucket, a), (next_bucket, b) in entry_pairs
    )
    for right, start, stop in lcp_intervals(lcps, 1):
        candidates = (
            i for i in range(start, stop) if len(extensions[i]) + right >= min_length
        )
        members = sorted(candidates, key=extensions.__getitem__)
        yield right, members, (
            common_prefix(extensions[a], extensions[b]) for a, b in pairwise(members)
        )


def find_maximal_repeats(
    buckets: Sequence[int],
    suffixes: Sequence[bytes],
    extensions: Sequence[bytes],
    min_length: int,
) -> Iterator[Repeat]:
    """Yield every repeat of at least ``min_length`` bytes that is both left-maximal and right-maximal.

    Segments must be sorted by bucket and suffix, and are only compared within a bucket. An extension is the bytes
    before the anchor, reversed. A segment boundary always counts as a mismatch.
    """
    for right, members, left_lcps in _right_intervals(
        buckets, suffixes, extensions, min_length
    ):
        for left, start, stop in lcp_intervals(left_lcps, max(min_length - right, 0)):
            group = members[start:stop]
            # A group within a single child interval extends further right and was already reported for that child.
            if common_prefix(suffixes[min(group)], suffixes[max(group)]) == right:
                yield Repeat(left, right, group)


def max_repeat_extents(
    buckets: Sequence[int],
    suffixes: Sequence[bytes],
    extensions: Sequence[bytes],
    min_length: int,
) -> tuple[list[int], list[int]]:
    """Return each segment's maximum ``left`` and ``right`` over ``find_maximal_repeats``, or 0 if it has no repeats.

    Near-duplicates produce a repeat for almost every pair of edits, and most copies contain most of those repeats.
    Members are therefore not enumerated: within an interval, a segment shares its longest repeat with an adjacent one.
    """
    lefts = [0] * len(buckets)
    rights = [0] * len(buckets)
    for right, members, left_lcps in _right_intervals(
        buckets, suffixes, extensions, min_length
    ):
        for pair, left in zip(pairwise(members), left_lcps):
            if left + right >= min_length:
                for member in pair:
                    if left > lefts[member]:
                        lefts[member] = left
                    if right > rights[member]:
                        rights[member] = right
    return lefts, rights
