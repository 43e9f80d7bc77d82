"""Suffix selection, suffix sorting and longest previous factor (LPF) computation.

A *window* is a substring of fixed `length` starting at any byte offset of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_POSITION_BITS = 15
_BLOCK_SIZE = 1 << 14
_MULTIPLIER = 0x9E3779B97F4A7C15

MAX_LENGTH = (1 << _POSITION_BITS) - _BLOCK_SIZE


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. `n_anchors` exceeds 1 if the anchor repeats within a run."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    n_anchors: np.ndarray


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the span each element covers."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    return left * np.uint64(pow(_MULTIPLIER, span, 1 << 64)) + right


def _find_anchor_changes(
    block: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets in a block where the anchor changes, with each new anchor's position and hash."""
    hashes = _sliding_reduce(
        block.astype(np.uint64) + np.uint64(1), anchor_length, _combine_hashes
    ) * np.uint64(_MULTIPLIER)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_reduce(
        packed,
        length - anchor_length + 1,
        lambda left, right, _: np.minimum(left, right),
    )
    starts = np.flatnonzero(np.concatenate([[True], minimizers[1:] != minimizers[:-1]]))
    positions = (minimizers[starts] & position_mask).astype(np.int64)
    return starts, positions, hashes[positions].view(np.int64)


def find_anchor_runs(
    data: bytes, bounds: np.ndarray, length: int, anchor_length: int
) -> AnchorRuns:
    """Group all windows of the texts in `data` into runs by anchor.

    A window's anchor (minimizer) is its `anchor_length`-byte substring with the smallest hash, so equal windows have
    equal anchors; see Schleimer, Wilkerson and Aiken, "Winnowing", 2003. A run has fewer than 2 * `length` windows.
    """
    values = np.frombuffer(data, np.uint8)
    changes = [np.empty((3, 0), np.int64)]
    for block_start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        starts, positions, hashes = _find_anchor_changes(
            values[block_start : block_start + _BLOCK_SIZE + length - 1],
            length,
            anchor_length,
        )
        changes.append(
            np.stack([starts + block_start, positions + block_start, hashes])
        )
    changes = np.concatenate(changes, axis=1)
    change_offsets, _, hashes = changes[:, np.diff(changes[1], prepend=-1) != 0]

    window_stops = np.maximum(bounds[:-1], bounds[1:] - length + 1)
    split_points = np.sort(np.concatenate([change_offsets, bounds, window_stops]))
    starts = split_points[:-1][np.diff(split_points) > 0]
    sizes = np.diff(split_points)[np.diff(split_points) > 0]
    rows = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < window_stops[rows]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    anchors = hashes[np.searchsorted(change_offsets, starts, "right") - 1]

    # In periodic text the anchor's position changes every period while its hash stays the same, so merge those runs.
    is_run_start = np.ones(len(rows), bool)
    segment = (starts - bounds[rows]) // length
    is_run_start[1:] = (
        (anchors[1:] != anchors[:-1]) | (np.diff(rows) != 0) | (np.diff(segment) != 0)
    )
    run_starts = np.flatnonzero(is_run_start)
    n_anchors = np.diff(run_starts, append=len(rows))
    return AnchorRuns(
        rows[run_starts],
        starts[run_starts],
        np.add.reduceat(sizes, run_starts),
        anchors[run_starts],
        n_anchors,
    )


def suffix_array(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes.

    Returns the sort order and each suffix's longest common prefix (LCP) length with its predecessor in that order.
    """
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, return the LCP length and index of the nearest preceding suffix with a smaller position."""
    lengths = lcp.copy()
    candidates = np.arange(len(positions)) - 1
    active = np.flatnonzero(lengths >= at_least)
    while len(active := active[positions[candidates[active]] > positions[active]]):
        skipped = candidates[active]
        lengths[active], candidates[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            candidates[skipped],
        )
        active = active[lengths[active] >= at_least]
    return np.where(lengths >= at_least, lengths, 0), candidates


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted suffix, return the length of its longest prefix that occurs earlier, and the matching suffix.

    The match is the previous or next suffix with a smaller position; see Crochemore and Ilie, "Computing
    longest previous factor in linear time", 2008. Factors shorter than `at_least` are reported as 0.
    """
    prev_lengths, prev_indices = _previous_smaller(positions, lcp, at_least)
    next_lengths, next_indices = _previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), at_least
    )
    next_lengths = next_lengths[::-1]
    next_indices = len(positions) - 1 - next_indices[::-1]
    return np.maximum(prev_lengths, next_lengths), np.where(
        prev_lengths >= next_lengths, prev_indices, next_indices
    )
