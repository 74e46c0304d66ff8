"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

A corpus-wide suffix array does not fit in a single task. Instead, texts are split into segments so
that identical byte windows share an anchor (see `anchors`), and the segments are hash-partitioned
by anchor into small shards. Within a shard, interval expansion on the Burrows-Wheeler transform
finds suffixes with a common prefix of at least one window (see `burrows_wheeler`). Three
optimizations limit the shard count and skew:

- Segments whose anchor occurs only once cannot contain a duplicate and are filtered out.
- Identical segments are collapsed into one row with an occurrence count.
- Hot anchors are salted across several shards. Each shard finds its local duplicates and emits one
  occurrence of every window, which is then re-segmented with longer anchors. In the final round an
  anchor spans a whole window, so all of its segments are duplicates.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sparkroster.functions.numbers import sum_or_zero
from sparkroster.llm.anchors import split_into_segments
from sparkroster.llm.buffers import (
    RaggedArray,
    to_ragged_bytes,
    lengths_to_offsets,
    ranges,
    slice_batches,
)
from sparkroster.llm.burrows_wheeler import compute_lcp_array, transform
from sparkroster.llm.corpus import document_key, text_or_empty
from sparkroster.operators.joins import join_null_safe, join_salted
from sparkroster.sources.storage import materialize, materialize_with_metrics, release

MIN_LENGTH = 400
SHARD_BYTES = 2**18
# An anchor with more distinct segments than this is treated as a hot key (`is_crowded`).
SEGMENTS_PER_ANCHOR = 512

_SLICE_BYTES = 2**20
_DIGEST_BYTES = 16
_SEGMENTS_SCHEMA = """key binary, start int, size int, anchor bigint, digest binary, copies bigint,
    is_periodic boolean"""
_SPANS_SCHEMA = "key binary, start bigint, end bigint"
_REMOVALS_SCHEMA = (
    "key binary, spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of at least `min_length` bytes.

    Texts are compared as UTF-8. Occurrences may be in the same text and may overlap. All of them
    are removed, so a duplicated row loses its entire text. Matches never cross document boundaries.

    Returns one row per affected `document_key`, with the `key`, the maximal removed `spans` as
    half-open byte ranges, and the remaining bytes as `kept`. Null, empty and short texts are
    unaffected, and empty input produces no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = docs.select(
        document_key().alias("key"),
        text_or_empty().cast("binary").alias("data"),
        F.lit(1).cast("bigint").alias("copies"),
    ).filter(F.length("data") >= min_length)
    gram_sizes = sorted(
        {math.ceil(min_length * fraction) for fraction in (0.25, 0.9, 1)}
    )
    candidates, spans = _find_duplicate_spans(
        texts, min_length, gram_sizes, segments_per_anchor
    )
    return candidates.join(spans, "key").mapInArrow(_remove_spans, _REMOVALS_SCHEMA)


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Apply `deduplicate_substrings` to `text`, preserving all rows and columns of `docs`.

    Partially removed multi-byte characters become the Unicode replacement character.
    """
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    text = F.coalesce(F.make_valid_utf8(F.col("kept").cast("string")), "row.text")
    return (
        join_salted(keyed_df, deduplicate_substrings(docs, min_length), ["key"], "left")
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, gram_sizes: Sequence[int], segments_per_anchor: int
) -> tuple[DataFrame, DataFrame]:
    """Find duplicate windows in a DataFrame with `key`, `data` and `copies` columns.

    Returns the candidate texts (`key`, `data`) and, for each `key` that has duplicate windows, the
    maximal `spans` they cover.
    """
    gram, *larger_gram_sizes = gram_sizes
    occurrences = _find_shared_segments(texts, window, gram)
    segments = occurrences.groupBy("anchor", "digest", "size").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    hot_anchors = (
        segments.groupBy("anchor").count().filter(F.col("count") > segments_per_anchor)
    )
    is_crowded = F.isnotnull("count") & F.lit(bool(larger_gram_sizes))
    salt = F.pmod(F.xxhash64("digest"), F.ceil(F.col("count") / segments_per_anchor))
    anchor = F.when(is_crowded, F.xxhash64("anchor", salt)).otherwise(F.col("anchor"))
    segments, metrics = materialize_with_metrics(
        join_null_safe(segments, hot_anchors, ["anchor"], "left")
        .withColumns({"anchor": anchor, "is_crowded": is_crowded})
        .select("place.*", "size", "anchor", "digest", "copies", "is_crowded"),
        "segments",
        crowded_bytes=sum_or_zero(F.when(F.col("is_crowded"), F.col("size"))),
        bytes=sum_or_zero(F.when(~F.col("is_crowded"), F.col("size"))),
    )
    candidates = _fetch_candidate_texts(texts, occurrences, segments)
    release(segments)

    matches = _group_by_shard(
        _extract_segment_bytes(candidates, is_crowded=False), metrics["bytes"]
    ).applyInArrow(lambda shard: _search_shard(shard, window), _SPANS_SCHEMA)
    if metrics["crowded_bytes"]:
        salted_shards = _group_by_shard(
            _extract_segment_bytes(candidates, is_crowded=True),
            metrics["crowded_bytes"],
        )
        matches = matches.union(
            _search_across_shards(
                salted_shards, window, larger_gram_sizes, segments_per_anchor
            )
        )
    covered = join_salted(
        occurrences.select(
            "digest", "key", F.col("start").cast("bigint").alias("origin")
        ),
        matches.withColumnRenamed("key", "digest"),
        ["digest"],
    )
    return candidates.select("key", "data"), _merge_spans(_to_absolute_offsets(covered))


def _group_by_shard(segments: DataFrame, total_bytes: int) -> GroupedData:
    shard = F.pmod(F.xxhash64("anchor"), total_bytes // SHARD_BYTES + 1)
    return segments.withColumn("shard", shard).groupBy("shard")


def _search_across_shards(
    shards: GroupedData,
    window: int,
    gram_sizes: Sequence[int],
    segments_per_anchor: int,
) -> DataFrame:
    """Find the spans covered by duplicate windows when duplicates may be in different shards.

    Each shard emits the first occurrence of every window for a cross-shard comparison. This covers
    the windows that are unique within their shard; all others are already known to be duplicates.
    """
    shard_results = materialize(
        shards.applyInArrow(
            lambda shard: _deduplicate_shard(shard, window),
            f"{_SPANS_SCHEMA}, data binary",
        ),
        "crowd",
    )
    # Key each span by its segment's digest followed by its start offset in decimal.
    first_occurrences = shard_results.filter(F.isnotnull("data")).select(
        F.concat("key", F.col("start").cast("string").cast("binary")).alias("key"),
        "data",
        F.lit(1).cast("bigint").alias("copies"),
    )
    _, spans = _find_duplicate_spans(
        first_occurrences, window, gram_sizes, segments_per_anchor
    )
    cross_shard_spans = spans.select(
        F.substring("key", 1, _DIGEST_BYTES).alias("key"),
        F.substr("key", F.lit(_DIGEST_BYTES + 1))
        .cast("string")
        .cast("bigint")
        .alias("origin"),
        F.inline("spans"),
    )
    covered = (
        shard_results.filter(F.isnull("data"))
        .drop("data")
        .union(_to_absolute_offsets(cross_shard_spans))
    )
    matches = materialize(
        _merge_spans(covered).select("key", F.inline("spans")), "crowd-spans"
    )
    release(shard_results)
    return matches


def _to_absolute_offsets(spans: DataFrame) -> DataFrame:
    bounds = (
        (F.col("origin") + F.col(bound)).alias(bound) for bound in ("start", "end")
    )
    return spans.select("key", *bounds)


def _merge_spans(covered: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per key. With starts and ends sorted independently, there
    is a gap wherever a start exceeds the previous end."""
    bounds = covered.groupBy("key").agg(
        *(
            F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
            for bound in ("start", "end")
        )
    )
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    spans = F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))
    return bounds.select("key", spans.alias("spans"))


def _find_shared_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one metadata row per occurrence of a segment whose anchor appears more than once."""
    segments = materialize(
        texts.mapInArrow(
            partial(_list_segments, window=window, gram=gram), _SEGMENTS_SCHEMA
        ),
        "anchors",
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.sum(F.col("copies") + F.col("is_periodic").cast("int")).alias(
                "occurrences"
            )
        )
        .filter(F.col("occurrences") > 1)
    )
    occurrences = materialize(
        join_null_safe(segments, shared_anchors, ["anchor"], "left_semi")
        .groupBy("key", "start", "size", "anchor", "digest")
        .agg(F.sum("copies").alias("copies")),
        "places",
    )
    release(segments)
    return occurrences


def _fetch_candidate_texts(
    texts: DataFrame, occurrences: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the texts referenced by `occurrences`, each with the `segments` to extract from it."""
    segments_by_key = segments.groupBy("key").agg(
        F.collect_list(F.struct(*segments.drop("key").columns)).alias("segments")
    )
    candidate_keys = (
        occurrences.select("key").distinct().join(segments_by_key, "key", "left")
    )
    return materialize(
        texts.drop("copies").dropDuplicates(["key"]).join(candidate_keys, "key"),
        "suspects",
    )


def _extract_segment_bytes(candidates: DataFrame, is_crowded: bool) -> DataFrame:
    """Extract the segments matching `is_crowded` as standalone texts, keyed by digest."""
    selected_segments = F.filter(
        "segments", lambda segment: segment["is_crowded"] == is_crowded
    )
    return (
        candidates.select("data", selected_segments.alias("segments"))
        .filter(F.size("segments") > 0)
        .mapInArrow(
            _copy_segments, "key binary, data binary, copies bigint, anchor bigint"
        )
    )


def _list_segments(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        texts = to_ragged_bytes(batch["data"])
        segments = split_into_segments(texts, window, gram)
        data, starts = (
            memoryview(texts.values),
            texts.offsets[segments.texts] + segments.starts,
        )
        digests = [
            xxhash.xxh3_128_digest(data[start : start + size])
            for start, size in zip(
                starts.tolist(), segments.sizes.tolist(), strict=True
            )
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(segments.texts),
                "start": segments.starts.astype(np.int32),
                "size": segments.sizes.astype(np.int32),
                "anchor": segments.anchors,
                "digest": pa.array(digests, pa.binary()),
                "copies": batch["copies"].take(segments.texts),
                "is_periodic": segments.is_periodic,
            }
        )


def _copy_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        texts = to_ragged_bytes(batch["data"])
        segments, base_offsets = _flatten(batch["segments"], texts)
        data, starts = (
            texts.values.tobytes(),
            base_offsets + segments["start"].to_numpy(),
        )
        bounds = zip(
            starts.tolist(),
            (starts + segments["size"].to_numpy()).tolist(),
            strict=True,
        )
        yield pa.record_batch(
            {
                "key": segments["digest"],
                "data": pa.array(
                    [data[start:stop] for start, stop in bounds], pa.binary()
                ),
                "copies": segments["copies"],
                "anchor": segments["anchor"],
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans of a shard's segments that are covered by duplicate windows."""
    index = _WindowIndex(shard, window)
    return index.stretches(index.repeated())


def _deduplicate_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return a shard's first-occurrence spans (with `data`) and duplicate spans (null `data`)."""
    index = _WindowIndex(shard, window)
    first_occurrences = index.stretches(index.first_of_their_kind(), with_data=True)
    duplicates = index.stretches(index.repeated())
    return pa.concat_tables([first_occurrences, duplicates], promote_options="default")


class _WindowIndex:
    """Suffix array over a shard, in which identical windows form a contiguous interval."""

    def __init__(self, shard: pa.Table, window: int):
        self._keys = shard["key"]
        self._segments = to_ragged_bytes(shard["data"])
        self._window = window
        self._suffixes, symbols = transform(self._segments)
        self._opens_interval = compute_lcp_array(symbols, window) < window
        self._origins = lengths_to_offsets(self._segments.lengths + 1)[:-1]
        window_counts = self._segments.lengths - window + 1
        copies = np.minimum(shard["copies"], 2)
        self._copies = np.zeros(len(symbols), np.uint8)
        self._copies[ranges(self._origins, window_counts)] = np.repeat(
            copies, window_counts
        )

    def repeated(self) -> np.ndarray:
        """Return a mask of the positions where a duplicate window starts."""
        interval_ids = np.cumsum(self._opens_interval)
        counts = np.bincount(interval_ids, self._copies[self._suffixes])
        mask = np.zeros(len(interval_ids), bool)
        mask[self._suffixes] = (counts > 1)[interval_ids]
        return mask

    def first_of_their_kind(self) -> np.ndarray:
        """Return a mask of the positions where each distinct window first occurs."""
        mask = np.zeros(len(self._suffixes), bool)
        mask[
            np.minimum.reduceat(self._suffixes, np.flatnonzero(self._opens_interval))
        ] = True
        return mask & (self._copies > 0)

    def stretches(self, marks: np.ndarray, with_data: bool = False) -> pa.Table:
        """Return the segment `key` and relative `start` and `end` of each run of marked windows."""
        starts, stops = np.flatnonzero(np.diff(marks, prepend=False)).reshape(-1, 2).T
        segment_indices = np.searchsorted(self._origins, starts, "right") - 1
        base_offsets = self._origins[segment_indices]
        starts = starts - base_offsets
        ends = stops - base_offsets + self._window - 1
        columns = {
            "key": self._keys.take(segment_indices),
            "start": starts,
            "end": ends,
        }
        if with_data:
            data = self._segments.values.tobytes()
            offsets = self._segments.offsets[segment_indices]
            bounds = zip(
                (offsets + starts).tolist(), (offsets + ends).tolist(), strict=True
            )
            columns["data"] = pa.array(
                [data[start:stop] for start, stop in bounds], pa.binary()
            )
        return pa.table(columns)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        texts = to_ragged_bytes(batch["data"])
        spans, base_offsets = _flatten(batch["spans"], texts)
        starts, ends = (
            base_offsets + spans[bound].to_numpy() for bound in ("start", "end")
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
        )
        remaining_bytes = RaggedArray(
            texts.values[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)],
            texts.offsets
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, texts.offsets)],
        )
        yield batch.select(["key", "spans"]).append_column(
            "kept", remaining_bytes.to_binary()
        )


def _flatten(
    lists: pa.ListArray, texts: RaggedArray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Flatten per-text lists of structs, returning the structs and their texts' start offsets."""
    base_offsets = np.repeat(texts.offsets[:-1], pc.list_value_length(lists).to_numpy())
    return pa.RecordBatch.from_struct_array(lists.flatten()), base_offsets
