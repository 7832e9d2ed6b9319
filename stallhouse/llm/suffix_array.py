"""Per-task routines for repeated substring detection: split texts into tiles and scan a bucket's suffix array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from stallhouse.llm.batches import eight_byte_windows, run_starts
from stallhouse.llm.words import GOLDEN

_BLOCK = 1 << 16
_STRIDE = 1024


class Tile(NamedTuple):
    """A text segment with its occurrence count (``copies``) and the offset of its anchor within the segment."""

    variant: int
    anchor: int
    copies: int
    text: bytes


class _Suffix(NamedTuple):
    text: bytes
    byte_before: bytes
    variant: int
    start: int
    to_anchor: int


def split_into_tiles(
    data: np.ndarray, offsets: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Split the texts delimited by ``offsets`` into tiles: runs of sliding windows that share an anchor.

    A window's anchor is its minimizer: the position with the smallest hash among the first ``choices``, with ties
    going to the leftmost. It depends only on the window's bytes, so identical windows get the same anchor regardless
    of location. Returns the text index, start, end and anchor of each tile.
    """
    ngram_mask = np.uint64((1 << 8 * min(8, window - choices + 1)) - 1)
    ngrams = eight_byte_windows(data)
    empty = np.zeros(0, np.int64)
    change_points, anchors = [empty], [empty]
    for base in range(0, len(data) - window + 1, _BLOCK):
        ranks = (
            ngrams[base : base + _BLOCK + choices - 1] & ngram_mask
        ) * GOLDEN & np.uint64(0xFFFFFFFF00000000)
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        width = 1
        while width < choices:
            step = min(width, choices - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width += step
        change_idx = run_starts(ranks)
        change_points.append(base + change_idx)
        anchors.append(base + ranks[change_idx].astype(np.uint32).astype(np.int64))
    anchors = np.concatenate(anchors)
    distinct_idx = run_starts(anchors)
    change_points = np.concatenate(change_points)[distinct_idx]
    anchors = anchors[distinct_idx]

    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([change_points, offsets, start_limits]))
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < start_limits[text_idx]
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid] + window - 1
    return (
        text_idx[is_valid],
        starts,
        ends,
        anchors[np.searchsorted(change_points, starts, "right") - 1],
    )


def collapse_duplicate_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collapse duplicate spans while preserving occurrence counts and byte coverage. Spans must be in ascending order.

    The first span with each hash carries the total count for that hash. Later spans are known to be full duplicates,
    so each overlapping run of them is reduced to its first span plus a *tail*: the number of bytes the run covers
    past that span's end. Returns the index, count and tail of each retained span.
    """
    _, first_idx, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    totals = np.zeros(len(hashes), np.int64)
    is_merged = np.zeros(len(hashes) + 1, bool)
    np.add.at(totals, first_idx[inverse], counts)
    is_merged[1:-1] = (totals[1:] == 0) & (totals[:-1] == 0) & (starts[1:] < ends[:-1])
    keep_idx = np.flatnonzero(~is_merged[:-1])
    run_end_idx = np.flatnonzero(~is_merged[1:])
    return keep_idx, totals[keep_idx], ends[run_end_idx] - ends[keep_idx]


def maximal_repeats(
    tiles: Sequence[Tile], min_length: int
) -> Iterator[tuple[bytes, set[tuple[int, int]]]]:
    """Yield each maximal repeat spanning the tiles' shared anchor, with the ``(variant, start)`` of every occurrence.

    A single stack-based pass over the longest common prefix (LCP) array visits every node of the LCP interval tree
    (Abouelhoda et al., "Replacing suffix trees with enhanced suffix arrays"). Each node's string is right-maximal; it
    is also left-maximal if its suffixes are not all preceded by the same byte. Tile boundaries act as unique sentinels.
    """
    suffixes = sorted(
        _candidate_suffixes(
            [tile for tile in tiles for _ in range(min(tile.copies, 2))], min_length
        )
    )
    lcp_array = [
        _common_prefix_length(prev.text, curr.text) for prev, curr in pairwise(suffixes)
    ]
    left_differs = (
        not curr.start or prev.byte_before != curr.byte_before
        for prev, curr in pairwise(suffixes)
    )
    left_changes = list(accumulate(left_differs, initial=0))

    open_intervals = [(0, 0)]
    for last, lcp in enumerate([*lcp_array, 0]):
        first = last
        while open_intervals[-1][0] > lcp:
            length, first = open_intervals.pop()
            long_enough = length >= min_length and length > suffixes[first].to_anchor
            if long_enough and left_changes[last] > left_changes[first]:
                yield suffixes[first].text[:length], {
                    (s.variant, s.start) for s in suffixes[first : last + 1]
                }
        if open_intervals[-1][0] < lcp:
            open_intervals.append((lcp, first))


def _candidate_suffixes(tiles: Sequence[Tile], min_length: int) -> Iterator[_Suffix]:
    """Yield suffixes that can start a maximal repeat: those where two tiles diverge, scanning left from the anchor."""
    sorted_tiles = sorted((tile.text[: tile.anchor][::-1], tile) for tile in tiles)
    lcp_array = [
        _common_prefix_length(prev, curr)
        for (prev, _), (curr, _) in pairwise(sorted_tiles)
    ]

    def update_distance_mask(mask: int, lcp: int) -> int:
        return mask & ((1 << lcp) - 1) | 1 << lcp

    forward_masks = accumulate(lcp_array, update_distance_mask, initial=0)
    backward_masks = reversed(
        list(accumulate(reversed(lcp_array), update_distance_mask, initial=0))
    )
    for (_, tile), forward_mask, backward_mask in zip(
        sorted_tiles, forward_masks, backward_masks
    ):
        distance_mask = forward_mask | backward_mask
        while distance_mask:
            distance = distance_mask.bit_length() - 1
            distance_mask ^= 1 << distance
            start = tile.anchor - distance
            if len(tile.text) - start >= min_length:
                yield _Suffix(
                    tile.text[start:],
                    tile.text[:start][-1:],
                    tile.variant,
                    start,
                    distance,
                )


def extend_matching_span(
    first: bytes, second: bytes, start: int, end: int, shift: int
) -> tuple[int, int]:
    """Extend a span of ``first`` in both directions while it matches ``second`` at an offset of ``shift`` bytes."""
    left_match = right_match = _STRIDE
    while right_match == _STRIDE:
        right_match = _common_prefix_length(
            first[end : end + _STRIDE], second[end + shift : end + shift + _STRIDE]
        )
        end += right_match
    while left_match == _STRIDE:
        lower = start - min(_STRIDE, start, start + shift)
        left_match = _common_prefix_length(
            first[lower:start][::-1], second[lower + shift : start + shift][::-1]
        )
        start -= left_match
    return start, end


def _common_prefix_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length], "big") ^ int.from_bytes(
        second[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8
