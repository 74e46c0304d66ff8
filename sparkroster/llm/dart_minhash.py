"""Batch computation of weighted word shingles and their DartMinHash signatures.

A shingle's weight is its frequency in the text. Each unit of weight is a *region*, identified by a
hash of the shingle and its occurrence index. The weighted Jaccard similarity of two texts (sum of
minimum weights over sum of maximum weights) thus equals the Jaccard similarity of their regions.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkroster.functions.arrays import mix_hash64
from sparkroster.llm.buffers import (
    RaggedArray,
    to_ragged_bytes,
    sliding_uint64,
    is_run_start,
    lengths_to_offsets,
    ranges,
)

_NO_DART = np.uint64(2**64 - 1)
# CDF of the Poisson distribution with mean 1 at 0, 1, 2, ..., scaled to 32 bits.
_POISSON_CDF = np.uint32(
    np.cumsum([2**32 / math.e / math.factorial(n) for n in range(12)])
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_BATCH = 2048


def shingle_regions(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> RaggedArray:
    """Return region hashes, unique within each text, for shingles of `shingle_size` words.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words
    produces one shingle, and a text with no words produces none.
    """
    words = _hash_words(to_ragged_bytes(pc.utf8_lower(texts)))
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    # Zero-pad each text so that its shingles do not extend into the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_size), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    text_starts = words.offsets[:-1] + np.arange(len(counts)) * shingle_size
    shingles = RaggedArray(
        hashes[ranges(text_starts, counts)], lengths_to_offsets(counts)
    )

    for row in shingles.rows():
        row.sort()
    is_first = is_run_start(shingles.values)
    is_first[shingles.offsets[:-1][counts > 0]] = True
    positions = np.arange(len(is_first), dtype=np.uint64)
    occurrence_indices = positions - np.maximum.accumulate(positions * is_first)
    return RaggedArray(
        mix_hash64(shingles.values + occurrence_indices), shingles.offsets
    )


def _hash_words(texts: RaggedArray) -> RaggedArray:
    """Hash each word by summing the hashes of all its 8-byte chunks."""
    data = np.insert(texts.values, texts.offsets[1:], ord(" "))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    chunk_counts = (stops - starts + 7) >> 3
    offsets = ranges(0, chunk_counts) * 8
    values = sliding_uint64(data)[np.repeat(starts, chunk_counts) + offsets]
    last_chunks = np.cumsum(chunk_counts) - 1
    values[last_chunks] <<= (((starts - stops) & 7) * 8).view(np.uint64)
    sums = np.cumsum(mix_hash64(values + offsets.view(np.uint64) * _HASH_MULTIPLIER))[
        last_chunks
    ]
    text_offsets = texts.offsets + np.arange(len(texts.offsets))
    return RaggedArray(
        np.diff(sums, prepend=np.uint64(0)), np.searchsorted(starts, text_offsets)
    )


def signatures(regions: RaggedArray, size: int) -> np.ndarray:
    """Compute a DartMinHash signature with `size` coordinates for each text.

    Two texts match on a coordinate with probability equal to their weighted Jaccard similarity.
    Each region generates hashed darts at an average rate of one per time step, and each dart maps
    to one coordinate. A coordinate stores the earliest dart across the text's regions. Generation
    stops once all coordinates are filled, so the cost is the text's weight plus `size` log `size`
    rather than their product (Christiani, "DartMinHash: fast sketching for weighted sets", 2020).
    """
    weights = regions.lengths
    min_hashes = np.full((len(weights), size), _NO_DART)
    steps = np.ceil(size * (math.log(size) + 1) / np.maximum(weights, 1)).astype(
        np.int64
    )
    steps_done = np.zeros_like(steps)
    unfilled = np.flatnonzero(weights)
    while len(unfilled):
        text_ids = np.repeat(unfilled, steps[unfilled])
        _throw_darts(
            regions, text_ids, ranges(steps_done[unfilled], steps[unfilled]), min_hashes
        )
        steps_done += steps
        steps = steps_done // 3 + 1
        unfilled = unfilled[(min_hashes[unfilled] == _NO_DART).any(axis=1)]
    return min_hashes


def _throw_darts(
    regions: RaggedArray,
    text_ids: np.ndarray,
    steps: np.ndarray,
    min_hashes: np.ndarray,
) -> None:
    """Update `min_hashes` in place with the darts of text `text_ids[i]` at step `steps[i]`."""
    size = min_hashes.shape[1]
    weights = regions.lengths[text_ids]
    steps = steps.view(np.uint64)
    area_hashes = regions.values[ranges(regions.offsets[text_ids], weights)]
    area_hashes = mix_hash64(area_hashes + np.repeat(steps, weights))
    uniform_draws = area_hashes.astype(np.uint32)
    dart_counts = np.zeros(len(area_hashes), np.uint8)
    for threshold in _POISSON_CDF:
        dart_counts += uniform_draws >= threshold
    dart_counts = dart_counts.astype(np.int64)
    darts = mix_hash64(ranges(area_hashes.view(np.int64), dart_counts))

    darts_per_step = np.add.reduceat(dart_counts, lengths_to_offsets(weights)[:-1])
    coords = ((darts & 0xFFFF) * size >> 16).view(np.int64)
    times = np.repeat(steps << 48, darts_per_step) | darts >> 16
    np.minimum.at(
        min_hashes.ravel(), np.repeat(text_ids * size, darts_per_step) + coords, times
    )


def band_hashes(signature_rows: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal-sized LSH bands and hash each band."""
    coords = mix_hash64(signature_rows).reshape(len(signature_rows), num_bands, -1)
    return coords.sum(axis=2).view(np.int64)


def paired_similarities(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the exact row-wise weighted Jaccard similarity between `left` and `right`."""
    intersections = np.array(
        [
            len(np.intersect1d(left_row, right_row, assume_unique=True))
            for left_row, right_row in zip(left.rows(), right.rows(), strict=True)
        ]
    )
    return intersections / (left.lengths + right.lengths - intersections)


def similarity_matrix(regions: RaggedArray) -> np.ndarray:
    """Compute the exact all-pairs weighted Jaccard similarity for a bounded number of texts."""
    weights = regions.lengths
    order = np.argsort(regions.values)
    is_first = is_run_start(regions.values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    text_ids = regions.owners[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    num_cols = columns[-1] + 1 if len(columns) else 0
    intersections = np.zeros((len(weights), len(weights)))
    for offset in range(0, num_cols, _COLUMNS_PER_BATCH):
        start, stop = np.searchsorted(columns, [offset, offset + _COLUMNS_PER_BATCH])
        incidence = np.zeros(
            (len(weights), min(_COLUMNS_PER_BATCH, num_cols - offset)), np.float32
        )
        incidence[text_ids[start:stop], columns[start:stop] - offset] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, weights)
    return intersections / (weights[:, None] + weights - intersections)
