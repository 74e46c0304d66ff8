"""Substring deduplication matches a brute-force count of every sliding window."""

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkroster.llm import substring_dedup
from sparkroster.llm.anchors import split_into_segments
from sparkroster.llm.buffers import to_ragged_bytes
from sparkroster.llm.burrows_wheeler import compute_lcp_array, transform
from sparkroster.llm.queries import repeated_passages
from sparkroster.llm.substring_dedup import (
    deduplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    replace_random_words,
    make_documents,
    generate_text,
    read_corpus,
)
from tests.support.compare import assert_rows_equal

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=30).map(bytes)


def brute_force_substring_dedup(texts, window_size):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        mask = bytearray(len(text))
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                mask[start : start + window_size] = b"x" * window_size
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(text, mask, strict=True)
            if not is_duplicate
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], remaining


@settings(database=None, deadline=None)
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=6), st.integers(1, 12))
def test_suffix_and_lcp_arrays_match_brute_force(texts, limit):
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    suffix_array, symbols = transform(to_ragged_bytes(pa.array(texts)))
    assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
    expected = [
        min(len(commonprefix(pair)), limit) for pair in pairwise(sorted(suffixes))
    ]
    assert compute_lcp_array(symbols, limit).tolist() == [0, *expected]


@pytest.mark.parametrize("gram", [1, 10, 40])
def test_every_window_is_in_one_segment_and_equal_windows_share_an_anchor(gram):
    rng = Random(gram)
    passage = generate_text(rng, 4000).encode()
    texts = [passage, b"ab" * 3000, passage[7:], passage[:40], b"q" * 41]
    anchors, starts = {}, []
    for text_index, start, size, anchor, is_periodic in zip(
        *split_into_segments(to_ragged_bytes(pa.array(texts)), 40, gram), strict=True
    ):
        offsets = range(start, start + size - 39)
        windows = {texts[text_index][offset : offset + 40] for offset in offsets}
        assert is_periodic or len(windows) == len(offsets)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        starts += [(text_index, offset) for offset in offsets]
    assert starts == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 39)
    ]


def test_repeated_passages_match_brute_force_on_sample_and_edge_cases(spark, mixed_dir):
    documents = read_corpus(mixed_dir)
    dedup_results = brute_force_substring_dedup(
        [document.text for document in documents], 400
    )
    expected = []
    for document, (spans, remaining) in zip(documents, dedup_results, strict=True):
        size = len((document.text or "").encode())
        digest = sha256(remaining).hexdigest()
        expected.append(
            (document.doc_id, size, size - len(remaining), len(spans), digest)
        )
    assert_rows_equal(repeated_passages(spark, mixed_dir), expected)


def test_resegmenting_hot_anchors_does_not_change_the_result(shuffling_spark):
    rng = Random(1)
    passage = generate_text(rng, 20)
    texts = [
        f"{generate_text(rng, 9)}{passage[n % 30 :]}{generate_text(rng, 9)}"
        for n in range(60)
    ]
    texts += [replace_random_words(rng, passage, 1) for _ in range(9)] + [
        "y" * n for n in range(48, 60)
    ]
    expected = [
        ([{"start": start, "end": end} for start, end in spans], remaining)
        for spans, remaining in brute_force_substring_dedup(texts, 50)
        if spans
    ]
    docs_df = create_corpus_df(shuffling_spark, make_documents(texts))
    assert_rows_equal(
        deduplicate_substrings(docs_df, 50, segments_per_anchor=2).drop("key"), expected
    )


def assert_dedup_matches_brute_force(spark, texts, window_size, segments_per_anchor):
    expected = [
        ([{"start": start, "end": end} for start, end in spans], remaining)
        for spans, remaining in brute_force_substring_dedup(texts, window_size)
        if spans
    ]
    deduplicated_df = deduplicate_substrings(
        create_corpus_df(spark, make_documents(texts)), window_size, segments_per_anchor
    )
    assert_rows_equal(deduplicated_df.drop("key"), expected)


def test_frequent_phrase_does_not_emit_one_span_per_window(spark, monkeypatch):
    original_merge_spans = substring_dedup._merge_spans
    span_counts = []

    def merge_spans_spy(spans_df):
        span_counts.append(spans_df.count())
        return original_merge_spans(spans_df)

    monkeypatch.setattr(substring_dedup, "_merge_spans", merge_spans_spy)
    # Synthetic spam: each text repeats the same two words between a unique prefix and suffix.
    texts = [f"<{n}>{'on an ' * (100 + n)}[{n}]" for n in range(40)]
    assert_dedup_matches_brute_force(spark, texts, 400, segments_per_anchor=16)
    assert sum(span_counts) < 20 * len(texts)


def test_finds_duplicates_across_shards_of_a_hot_anchor(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 200)
    rng = Random(2)
    passage = generate_text(rng, 20)[:46]
    affixes = ["".join(rng.choices("xyz", k=8)) for _ in range(120)]
    texts = [f"{prefix}{passage}{suffix}" for prefix, suffix in pairwise(affixes)]
    assert_dedup_matches_brute_force(spark, texts, 50, segments_per_anchor=3)


def test_removes_only_duplicate_substrings_and_preserves_other_columns(spark):
    expected_by_input = {
        "one 12345678 two": "one  two",
        "<12345678>": "<>",
        "only:1234567": "only:1234567",
        "8 is not joined on": "8 is not joined on",
        "ababababab": "",
        "éABCDEFG": "�",
        "©ABCDEFG": "�",
        None: None,
    }
    cleaned_df = remove_duplicate_substrings(
        create_corpus_df(spark, make_documents(expected_by_input), clashing=True), 8
    )
    assert_rows_equal(
        cleaned_df,
        [
            (*document, *CONFLICTING_COLUMNS)
            for document in make_documents(expected_by_input.values())
        ],
    )
