"""Tests that source mixing meets its targets, samples without bias and is independent of partitioning."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from sparkroster.llm.mixing import MixConfig, mix_sources, plan_mix
from sparkroster.llm.queries import source_mix
from sparkroster.sources.storage import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    Document,
    create_corpus_df,
    read_corpus,
)
from tests.support.compare import assert_rows_equal, collect_rows


def create_weights_df(spark, **weights):
    return create_small_df(spark, list(weights.items()), "source string, weight double")


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * source_sizes[source]
            del weights[source]


def test_report_meets_capped_targets_on_sample_and_edge_case_documents(
    spark, mixed_dir
):
    documents = read_corpus(mixed_dir)
    source_sizes = Counter()
    word_counts = [
        len((document.text or "").encode().split()) for document in documents
    ]
    for document, size in zip(documents, word_counts, strict=True):
        source_sizes[document.source] += size
    targets = compute_expected_targets(source_sizes)
    report = source_mix(spark, mixed_dir).toArrow()
    assert_rows_equal(
        report.select(["doc_id", "size", "source_size", "target"]),
        [
            (
                document.doc_id,
                size,
                source_sizes[document.source],
                targets[document.source],
            )
            for document, size in zip(documents, word_counts, strict=True)
        ],
    )
    rows_by_source = defaultdict(list)
    for source, size, sampled_size in collect_rows(
        report.select(["source", "size", "taken"])
    ):
        sampling_rate = targets[source] / source_sizes[source]
        assert sampled_size in (
            math.floor(sampling_rate) * size,
            math.ceil(sampling_rate) * size,
        )
        rows_by_source[source].append((size, sampled_size))
    for source, rows in rows_by_source.items():
        assert (
            abs(sum(sampled_size for _, sampled_size in rows) - targets[source])
            <= max(rows)[0] / 2
        )


def test_sampling_with_deep_tree_is_accurate_unbiased_and_deterministic(
    shuffling_spark,
):
    documents = [
        Document(doc_id, "w " * (2 + doc_id % 2 * 18)) for doc_id in range(4000)
    ]
    weights_df = create_weights_df(shuffling_spark, web=1)
    config = MixConfig(share=0.3, fan_in=10)
    plan = plan_mix(
        create_corpus_df(shuffling_spark, documents), weights_df, config
    ).toArrow()
    sampled_counts = Counter(
        size for size, copies in collect_rows(plan.select(["size", "copies"])) if copies
    )
    assert 2 * sampled_counts[2] + 20 * sampled_counts[20] == pytest.approx(
        0.3 * 44_000, abs=10
    )
    assert [sampled_counts[2], sampled_counts[20]] == pytest.approx([600, 600], abs=60)

    reordered_df = create_corpus_df(
        shuffling_spark, Random(0).sample(documents, 4000)
    ).repartition(5)
    assert_rows_equal(plan_mix(reordered_df, weights_df, config), plan)


def test_short_documents_offset_rounding_error_of_long_document(spark):
    documents = [
        Document(doc_id, "w " * (10 if doc_id else 2000)) for doc_id in range(601)
    ]
    plan_df = plan_mix(
        create_corpus_df(spark, documents),
        create_weights_df(spark, web=1),
        MixConfig(share=1.5),
    )
    rows = collect_rows(plan_df.select("size", "copies"))
    assert {copies for _, copies in rows} == {1, 2}
    assert sum(size * copies for size, copies in rows) == pytest.approx(
        1.5 * 8000, abs=5
    )


def test_upsampling_and_downsampling_preserve_all_columns(spark):
    rare_doc = Document(1, "a b", source="rare")
    common_doc = Document(2, "c d", source="common")
    unweighted_doc = Document(3, "e f", source="other")
    null_text_doc = Document(4, None, source="rare")
    docs_df = create_corpus_df(
        spark,
        [rare_doc, *[common_doc] * 10, unweighted_doc, null_text_doc],
        clashing=True,
    )
    mixed_df = mix_sources(
        docs_df, create_weights_df(spark, rare=1, common=1, absent=5)
    )
    assert_rows_equal(
        mixed_df,
        [(*rare_doc, *CONFLICTING_COLUMNS)] * 3
        + [(*common_doc, *CONFLICTING_COLUMNS)] * 9,
    )
