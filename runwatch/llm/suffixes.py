"""Minimizer-based suffix sampling and duplicate detection for byte windows.

A *window* is any ``width`` consecutive bytes of a text. Its *anchor* is the position of its minimizer
(Roberts et al., Bioinformatics 2004): the short substring with the smallest hash, called the *head*. The
anchor depends only on the window's content, so identical windows have the same head at the same offset.
Adjacent windows usually share an anchor, and the bytes they cover form its *fragment*. A suffix array
over just the anchors is therefore enough to group all identical windows together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from runwatch.llm.arrays import (
    distinct,
    concat_ranges,
    run_starts,
    scramble,
    find_true_runs,
)

_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)


class Anchors(NamedTuple):
    """Each anchor's text index, plus its position and fragment bounds in the concatenated bytes."""

    texts: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, width: int, head: int
) -> Anchors:
    """Find the anchors in concatenated texts. Each text must be at least ``width`` bytes long."""
    # Pack the hash into the high bits and the position into the low bits, so the minimum carries its position and ties go left.
    keys = _rolling_hashes(data, head)
    keys *= np.uint64(_BASE)
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    minimizers = _rolling_minima(keys, width - head + 1)
    starts = distinct(np.concatenate([run_starts(minimizers), offsets[:-1]]))
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)) - 1 + width, offsets[text_indices + 1]
    )
    has_full_window = ends - starts >= width
    starts = starts[has_full_window]
    return Anchors(
        text_indices[has_full_window],
        (minimizers[starts] & _POSITION_MASK).astype(np.int64),
        starts,
        ends[has_full_window],
    )


def find_first_occurrence_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of first-occurrence windows in concatenated fragments.

    Returns each run's fragment index, offset within the fragment and window count. Candidate duplicates
    are found by hash and verified byte by byte.
    """
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    position_bits = np.uint64(len(data).bit_length())
    keys = np.sort(
        scramble(_rolling_hashes(data, width)[positions])
        >> position_bits
        << position_bits
        | positions.astype(np.uint64)
    )
    sorted_positions = (keys & (np.uint64(1) << position_bits) - np.uint64(1)).astype(
        np.int32
    )
    group_starts = run_starts(keys >> position_bits)
    distances = np.zeros(len(data), np.int32)
    distances[sorted_positions] = sorted_positions - np.repeat(
        sorted_positions[group_starts], np.diff(group_starts, append=len(keys))
    )

    is_first = np.zeros(len(data), bool)
    is_first[sorted_positions[group_starts]] = True
    seen: set[bytes] = set()
    for position in _find_mismatched_windows(data, distances, width).tolist():
        window = data[position : position + width].tobytes()
        is_first[position] = window not in seen
        seen.add(window)

    starts, ends = find_true_runs(is_first)
    fragment_indices = np.searchsorted(offsets, starts, side="right") - 1
    return fragment_indices, starts - offsets[fragment_indices], ends - starts


def _find_mismatched_windows(
    data: np.ndarray, distances: np.ndarray, width: int
) -> np.ndarray:
    """Return the positions of hash collisions: windows that differ from their candidate ``distances`` bytes earlier."""
    windows = sliding_window_view(data, width)

    def find_mismatches(positions: np.ndarray) -> np.ndarray:
        chunks = np.array_split(positions, len(positions) // _WINDOW_BATCH_SIZE + 1)
        return np.concatenate(
            [
                chunk[(windows[chunk] != windows[chunk - distances[chunk]]).any(axis=1)]
                for chunk in chunks
            ]
        )

    # In a run of windows with the same distance, compare the first in full and only the last byte of the others.
    candidates = np.flatnonzero(distances)
    starts = run_starts(distances)
    last_bytes = windows[:, -1]
    if np.array_equal(
        last_bytes[candidates], last_bytes[candidates - distances[candidates]]
    ):
        if not len(find_mismatches(starts[distances[starts] > 0])):
            return candidates[:0]
    return find_mismatches(candidates)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte window by combining the hashes of its two halves, which may overlap."""
    if width < 8:
        hashes, current_width = data.astype(np.uint64), 1
    else:
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(_BASE)
        current_width = 8
        hashes ^= hashes >> np.uint64(32)
    while current_width < width:
        shift = min(current_width, width - current_width)
        hashes = (
            hashes[:-shift] * np.uint64(pow(_BASE, current_width, 1 << 64))
            + hashes[shift:]
        )
        current_width += shift
    return hashes


def _rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = np.minimum(values[:-shift], values[shift:])
        current_size += shift
    return values
