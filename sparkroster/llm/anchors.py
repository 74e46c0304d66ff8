"""Split texts into segments so that identical byte windows can be shuffled to the same task.

A window's anchor is the minimum hash over its n-grams of `gram` bytes (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows always share an anchor, and adjacent ones usually do. A
segment is a run of adjacent windows with the same anchor, so each window is in exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from sparkroster.functions.arrays import mix_hash64
from sparkroster.llm.buffers import RaggedArray, sliding_uint64, is_run_start, ranges

# Longer runs only occur in periodic text and are split into multiple segments.
MAX_WINDOWS = 1024
# Number of windows hashed per chunk, sized to keep the working set in the CPU cache.
_STRIDE = 15_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte offset in that text, byte size and anchor.

    A segment can only contain duplicate windows if `is_periodic` is true.
    """

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    is_periodic: np.ndarray


def split_into_segments(texts: RaggedArray, window: int, gram: int) -> Segments:
    """Split texts into segments. Each text must be at least `window` bytes long."""
    changes, anchors, repeats = _find_anchor_changes(texts.values, window, gram)
    starts = np.union1d(changes, texts.offsets[:-1])
    text_ids = np.searchsorted(texts.offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(texts.values)),
        texts.offsets[text_ids + 1] - window + 1,
    )
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    is_periodic = np.searchsorted(repeats, stops) > np.searchsorted(
        repeats, starts, "right"
    )

    segments_per_run = -(-np.maximum(stops - starts, 0) // MAX_WINDOWS)
    run_ids = np.repeat(np.arange(len(starts)), segments_per_run)
    starts = starts[run_ids] + ranges(0, segments_per_run) * MAX_WINDOWS
    return Segments(
        texts=text_ids[run_ids],
        starts=starts - texts.offsets[text_ids[run_ids]],
        sizes=np.minimum(stops[run_ids] - starts, MAX_WINDOWS) + window - 1,
        anchors=anchors[run_ids].view(np.int64),
        is_periodic=is_periodic[run_ids],
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return anchor change positions, the new anchors, and positions where an anchor repeats."""
    changes, anchors, repeats = [], [], []
    grams_per_window = window - gram + 1
    for start in range(0, len(data) - window + 1, _STRIDE):
        # Chunks overlap by one window so that every window is compared with its predecessor.
        hashes = _hash_ngrams(data[start : start + _STRIDE + window], gram)
        min_hashes = _sliding_minimum(hashes, grams_per_window)
        is_change = is_run_start(min_hashes)
        repeats.append(
            start
            + np.flatnonzero((hashes[-len(min_hashes) :] == min_hashes) & ~is_change)
        )
        is_change[0] = start == 0
        changes.append(start + np.flatnonzero(is_change))
        anchors.append(min_hashes[is_change])
    return np.concatenate(changes), np.concatenate(anchors), np.concatenate(repeats)


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    hashes, width = (sliding_uint64(data)[:-7], 8) if gram >= 8 else (data, 1)
    hashes = hashes.astype(np.uint64)
    while step := min(width, gram - width):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return mix_hash64(hashes)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while step := min(width, window_size - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
