"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from sparkroster.llm import near_dedup
from sparkroster.llm.dart_minhash import shingle_regions, signatures, similarity_matrix
from sparkroster.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from sparkroster.llm.queries import near_duplicate_classes
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    Document,
    create_corpus_df,
    replace_random_words,
    make_documents,
    generate_text,
    read_corpus,
)
from tests.support.compare import assert_rows_equal


def shingles_of(text):
    words = (text or "").lower().encode().split()
    starts = range(max(len(words) - 4, bool(words)))
    counts = Counter(tuple(words[start : start + 5]) for start in starts)
    return {
        (shingle, occurrence)
        for shingle, count in counts.items()
        for occurrence in range(count)
    }


def jaccard_similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size and intersection_size / (
        len(left) + len(right) - intersection_size
    )


def brute_force_duplicate_classes(documents):
    """Yield the expected `(doc_id, class_id, class_size, kept)` rows by comparing all document pairs."""
    shingles = [shingles_of(document.text) for document in documents]
    classes = {index: frozenset([index]) for index in range(len(documents))}
    for left, right in combinations(range(len(documents)), 2):
        if jaccard_similarity(shingles[left], shingles[right]) >= 0.8:
            merged_class = classes[left] | classes[right]
            classes |= dict.fromkeys(merged_class, merged_class)
    for members in set(classes.values()):
        doc_ids = sorted(
            (documents[index].doc_id for index in members),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        yield from (
            (doc_id, doc_ids[0], len(doc_ids), not rank)
            for rank, doc_id in enumerate(doc_ids)
        )


def test_similarity_counts_repeated_shingles_and_ignores_case_and_whitespace():
    rng = Random(0)
    line = generate_text(rng, 12, "bb")
    texts = [
        line,
        f"{line} " * 3,
        f"{line}\n" * 4,
        line.title(),
        "a",
        "a a",
        "w" * 16,
        "w" * 17,
    ]
    expected = [
        jaccard_similarity(shingles_of(a), shingles_of(b)) for a in texts for b in texts
    ]
    assert (
        similarity_matrix(shingle_regions(pa.array(texts), 5)).ravel().tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("words", "edits"), [(8, 1), (200, 4), (200, 30), (40_000, 900)]
)
def test_signature_match_rate_approximates_jaccard_similarity(words, edits):
    rng = Random(words)
    text = generate_text(rng, words)
    texts = [
        f"{text} {text}",
        f"{replace_random_words(rng, text, edits)} {text} {text}",
    ]
    left_signature, right_signature = signatures(
        shingle_regions(pa.array(texts), 5), 4000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        jaccard_similarity(*map(shingles_of, texts)), abs=0.03
    )


def test_report_matches_brute_force_on_sample_and_edge_case_documents(spark, mixed_dir):
    expected = brute_force_duplicate_classes(read_corpus(mixed_dir))
    assert_rows_equal(near_duplicate_classes(spark, mixed_dir), expected)


@pytest.mark.parametrize(
    "block_places", [512, 8], ids=["whole_buckets", "tiled_buckets"]
)
def test_finds_all_duplicates_in_buckets_spanning_many_classes(
    shuffling_spark, block_places
):
    rng = Random(1)
    boilerplate = generate_text(rng, 150)
    base_text = generate_text(rng, 200)
    texts = [
        f"{boilerplate} {generate_text(rng, rng.randint(15, 60))}" for _ in range(90)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[::3]]
    texts += [replace_random_words(rng, base_text, 3) for _ in range(40)]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 3))
    documents = make_documents(rng.sample(texts, len(texts)))
    classes_df = group_near_duplicates(
        create_corpus_df(shuffling_spark, documents),
        NearDedupSettings(block_places=block_places),
    )
    assert_rows_equal(classes_df.drop("key"), brute_force_duplicate_classes(documents))


def test_large_class_is_compared_with_non_members_once_across_bands(spark, monkeypatch):
    rng = Random(2)
    base_text = generate_text(rng, 300)
    texts = [
        replace_random_words(rng, base_text, 1 if i < 200 else 9) for i in range(212)
    ]
    verified_row_count = spark.sparkContext.accumulator(0)
    original_verify_tile = near_dedup._verify_tile

    def count_and_verify(tile, settings):
        verified_row_count.add(len(tile))
        return original_verify_tile(tile, settings)

    monkeypatch.setattr(near_dedup, "_verify_tile", count_and_verify)
    classes_df = group_near_duplicates(create_corpus_df(spark, make_documents(texts)))
    assert_rows_equal(
        classes_df.drop("key"), brute_force_duplicate_classes(make_documents(texts))
    )
    assert 0 < verified_row_count.value < 1.2 * len(texts)


def test_deduplicates_at_or_above_threshold_and_preserves_all_columns(spark):
    def make_range_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    # Sharing 12 of 15 shingles is exactly at the similarity threshold; 11 of 14 is below it.
    retained_docs = make_documents(
        [
            make_range_text(0, 19),
            make_range_text(100, 118),
            make_range_text(100, 115),
            "",
            None,
        ]
    )
    dropped_docs = [
        Document(7, make_range_text(0, 16)),
        Document(None, make_range_text(0, 19)),
        retained_docs[0],
    ]
    docs_df = create_corpus_df(spark, retained_docs + dropped_docs, clashing=True)
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(*document, *CONFLICTING_COLUMNS) for document in retained_docs],
    )
