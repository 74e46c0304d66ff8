"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for one shard of texts."""

from typing import NamedTuple

import numpy as np

from sparkroster.llm.buffers import RaggedArray, is_run_start, ranges

_BYTE_VALUES = 256


class BurrowsWheelerTransform(NamedTuple):
    """Suffix array and BWT of concatenated texts, each followed by a terminator.

    `symbols` holds the symbol preceding each suffix: 0 for a terminator, otherwise the byte plus 1.
    """

    suffixes: np.ndarray
    symbols: np.ndarray


def transform(texts: RaggedArray) -> BurrowsWheelerTransform:
    """Compute the BWT. Terminators are unique and sort first, so matches never span texts."""
    ends = texts.offsets[1:]
    symbols = np.insert(texts.values.astype(np.uint16) + 1, ends, 0)
    ranks = np.insert(
        texts.values.astype(np.int32) + len(ends), ends, np.arange(len(ends))
    )
    suffixes = _sort_suffixes(ranks)
    return BurrowsWheelerTransform(suffixes, symbols[suffixes - 1])


def _sort_suffixes(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting only the tied suffixes in each pass."""
    bits = (len(ranks) + _BYTE_VALUES).bit_length()
    suffix_array = np.arange(len(ranks))
    tied_rows = suffix_array.copy()
    suffixes = suffix_array.copy()
    ranks = np.append(ranks, np.int32(0))
    prefix_length = 1
    while len(tied_rows):
        keys = (
            ranks[suffixes].astype(np.int64) << bits | ranks[prefix_length:][suffixes]
        )
        keys, suffixes = _sort_by_key(keys, suffixes, bits)
        suffix_array[tied_rows] = suffixes
        is_first = is_run_start(keys)
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_first)
        still_tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        tied_rows = tied_rows[still_tied]
        suffixes = suffixes[still_tied]
        prefix_length *= 2
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Sort keys and values by key.

    Packs each pair into one integer when it fits, which is several times faster than `argsort`.
    """
    if 3 * bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << bits | values
    packed.sort()
    return packed >> bits, packed & (2**bits - 1)


def compute_lcp_array(symbols: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute each sorted suffix's LCP with its predecessor, in bytes, capped at `max_lcp`.

    Suffixes with a common prefix form an interval of rows. Extending all intervals for prefixes of
    length n backwards by one byte gives the intervals for length n + 1. A row that first appears as
    an exclusive interval end at that step has an LCP of exactly n. Values are therefore computed in
    increasing order, only intervals with a new end are extended, and the search can stop at
    `max_lcp` (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
    based on the Burrows-Wheeler transform", 2013).
    """
    run_index = _RunLengthIndex(symbols)
    bucket_ends = np.cumsum(np.bincount(symbols))
    boundaries = np.union1d(np.arange(bucket_ends[0]), bucket_ends)
    starts, stops = boundaries[:-1], boundaries[1:]
    lcp = np.full(len(symbols) + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[boundaries] = 0
    for length in range(1, max_lcp):
        starts, stops = run_index.extend_backwards(starts, stops)
        unvisited = np.flatnonzero(lcp[stops] == max_lcp)
        if not len(unvisited):
            break
        starts = starts[unvisited]
        stops = stops[unvisited]
        lcp[stops] = length
    return lcp[:-1]


class _RunLengthIndex:
    """Run-length index over the BWT symbols, used in place of a rank data structure."""

    def __init__(self, symbols: np.ndarray):
        is_start = is_run_start(symbols)
        run_starts = np.flatnonzero(is_start)
        run_stops = np.append(run_starts[1:], len(symbols))
        symbol_order = np.argsort(symbols[run_starts], kind="stable")
        run_starts = run_starts[symbol_order]
        run_stops = run_stops[symbol_order]
        is_first_run = is_run_start(symbols[run_starts])
        # LF mapping: a row plus its run's offset is the row of the suffix that is one byte longer.
        lf_offsets = np.cumsum(run_stops - run_starts) - run_stops
        prev_stops = np.where(is_first_run, 0, np.roll(run_stops, 1))
        next_starts = np.where(
            np.roll(is_first_run, -1), len(symbols), np.roll(run_starts, -1)
        )
        self._run_of = np.cumsum(is_start, dtype=np.int32) - 1
        self._facts = np.empty((len(run_starts), 5), np.int32)
        self._facts[symbol_order] = np.stack(
            [run_starts, run_stops, lf_offsets, prev_stops, next_starts],
            axis=1,
            dtype=np.int32,
        )

    def extend_backwards(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Extend disjoint intervals backwards, giving one interval per distinct symbol in each."""
        first_runs = self._run_of[starts]
        counts = self._run_of[stops - 1] - first_runs + 1
        run_metadata = self._facts.take(ranges(first_runs, counts), axis=0)
        run_starts, run_stops, lf_offsets, prev_stops, next_starts = run_metadata.T
        starts = np.repeat(starts, counts)
        stops = np.repeat(stops, counts)
        # A symbol's first run in an interval gives the new start, and its last run the new stop.
        new_starts = (np.maximum(run_starts, starts) + lf_offsets).compress(
            prev_stops <= starts
        )
        new_stops = (np.minimum(run_stops, stops) + lf_offsets).compress(
            next_starts >= stops
        )
        return np.sort(new_starts), np.sort(new_stops)
